"""Classify strings as random or ordinary identifiers with two character-level Markov chains in native Spark."""

import math
import string
from collections import Counter
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    elt,
    explode,
    get,
    initcap,
    instr,
    left,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    rtrim,
    sha2,
    split,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from clickmill.functions.projection import let
from clickmill.llm.rows import bounded_sample
from clickmill.llm.text import text_or_empty
from clickmill.operators.joins import union_by_name
from clickmill.sources.scratch import materialise

ALPHABET = string.ascii_letters + string.digits + "+/_-"
# State 0 represents both the start of a string and any character outside the alphabet.
_NUM_STATES = len(ALPHABET) + 1
# Total pseudocount used to smooth each state's transitions towards the overall character frequencies.
_PRIOR_TRANSITIONS = 100

# Common words in variable, file and setting names.
_NAME_WORDS = """abstract access account action adapter address application archive array async attribute background
backup batch binary block browser buffer build button cache callback change channel check class click client column
command common component config connection content context control convert copy count create current customer data
debug default delete description device display document download dynamic element empty enable engine error event
example exception execute export extension factory field file filter find first folder format frame function get
global graph group handler header height helper history host image import index info input instance internal item json
key label language layout length level library limit link list load local lock logger lookup manager map max memory
message method model module name network next node null number object offset option order output package page parse
path policy private process product property provider proxy public query queue range read record remove request
resource response result return save schema search select server service session set size socket source start state
status storage stream string style switch system table target task template test text thread time type update upload
user utils valid value version view width window worker wrapper write""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """The log ratio of each transition's probability in random strings to its probability in ordinary strings."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio in nats. Positive means more likely random than ordinary."""
        lookup = split(
            lit(",".join(f"{ratio:.3f}" for ratio in self.log_ratios)), ","
        ).cast("array<double>")
        return aggregate(
            _transitions(token),
            lit(0.0),
            lambda acc, transition: acc + lookup[transition],
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains on all (`sample`, `is_random`) rows, ignoring those where either is null.

    Only transition counts are collected to the driver, so the alphabet size bounds the data collected. A class with
    no samples gets a uniform distribution.
    """
    transitions = samples.dropna(subset=["sample", "is_random"]).select(
        col("is_random").cast("boolean"),
        explode(_transitions(col("sample"))).alias("transition"),
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, transition, count in (
        transitions.groupBy("is_random", "transition").count().collect()
    ):
        counts[is_random][divmod(transition, _NUM_STATES)] = count
    probabilities = zip(
        _transition_probabilities(counts[True]),
        _transition_probabilities(counts[False]),
        strict=True,
    )
    return RandomnessModel(
        tuple(math.log(p_random / p_ordinary) for p_random, p_ordinary in probabilities)
    )


def generate_training_samples(
    documents: DataFrame, size: int = 20_000, max_documents: int = 500
) -> DataFrame:
    """Generate synthetic labelled samples for use when no training data is available.

    Produces `size` random strings in common secret key alphabets and `size` identifiers built from common
    programming words. Up to `size` more identifiers are built from the words of at most `max_documents` documents,
    so that the model learns the languages of the corpus.
    """
    ids = documents.sparkSession.range(size, numPartitions=1)
    digest = sha2(col("id").cast("string"), 256)
    base64 = rtrim(F.base64(unhex(digest)), lit("="))
    alnum = translate(base64, "+/", "")
    keys = (
        digest,
        upper(digest),
        base64,
        translate(base64, "+/", "-_"),
        alnum,
        upper(alnum),
        lower(alnum),
    )
    key = left(_pick_choice(keys, col("id")), lit(32))
    random_samples = ids.select(key.alias("sample"), lit(True).alias("is_random"))

    vocabulary = split(lit(" ".join(_NAME_WORDS)), " ")
    sampled_words = (
        vocabulary[pmod(xxhash64("id", lit(i)), len(_NAME_WORDS))] for i in range(3)
    )
    texts = bounded_sample(
        documents.select(text_or_empty().alias("text")), max_documents
    )
    phrase = explode(
        regexp_extract_all(lower("text"), lit("(?<![a-z])[a-z]++ [a-z]++ [a-z]++"), 0)
    )
    phrases = bounded_sample(materialise(texts.select(phrase.alias("phrase"))), size)
    words = ids.select(array(*sampled_words).alias("words")).union(
        phrases.select(split("phrase", " "))
    )
    return union_by_name(
        [
            random_samples,
            words.select(
                _generate_identifier(col("words")).alias("sample"),
                lit(False).alias("is_random"),
            ),
        ]
    )


def _generate_identifier(words: Column) -> Column:
    """Build an identifier in a common naming style. Some styles include a number, and one is only a long number."""
    number = F.abs(xxhash64(words, words) % 10**16)
    capitalised = transform(words, lambda word: initcap(word))
    styles = [array_join(words, separator) for separator in ("", "_", "-", "/")]
    styles += [
        array_join(capitalised, ""),
        concat(words[0], capitalised[1], capitalised[2]),
    ]
    styles += [upper(styles[0]), upper(styles[1]), number.cast("string")]
    styles += [
        concat_ws(separator, words[0], words[1], number % 3000)
        for separator in ("_", "-", "/")
    ]
    styles += [
        concat(words[0], (number % 100).cast("string"), capitalised[1], capitalised[2])
    ]
    return _pick_choice(styles, xxhash64(words))


def _pick_choice(
    choices: list[Column] | tuple[Column, ...], selector: Column
) -> Column:
    return elt((pmod(selector, len(choices)) + 1).cast("int"), *choices)


def _transitions(token: Column) -> Column:
    """Encode each character transition in the token as an integer, starting from state 0."""

    def encode_transitions(states: Column) -> Column:
        return transform(
            states,
            lambda state, i: coalesce(get(states, i - 1), lit(0)) * _NUM_STATES + state,
        )

    return let(
        transform(split(token, ""), lambda char: instr(lit(ALPHABET), char)),
        encode_transitions,
    )


def _transition_probabilities(counts: Counter) -> list[float]:
    """Return the smoothed probability of every transition."""
    outgoing, incoming = Counter(), Counter()
    for (source, target), count in counts.items():
        outgoing[source] += count
        incoming[target] += count
    prior = [
        (incoming[state] + 1) / (incoming.total() + _NUM_STATES)
        for state in range(_NUM_STATES)
    ]
    return [
        (counts[source, target] + _PRIOR_TRANSITIONS * prior[target])
        / (outgoing[source] + _PRIOR_TRANSITIONS)
        for source, target in product(range(_NUM_STATES), repeat=2)
    ]
