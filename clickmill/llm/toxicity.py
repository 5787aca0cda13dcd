"""Toxicity classifier with a counterfactual fairness penalty (Garg et al. 2019).

Abusive text often mentions identity groups, so an unconstrained classifier learns that the identity term itself is
toxic and filters neutral text about that group out of the corpus. To counter this, each labelled text with identity
terms is paired with counterfactuals that swap those terms, and a logistic regression is penalised for the logit
difference within each pair (counterfactual logit pairing).

For a linear model, the logit difference equals the logit of the feature difference. Adding that vector to the
training set once per label adds 2 log cosh(difference / 2) to the loss, so Spark's built-in distributed solver can
fit the penalised model.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exp,
    explode,
    lit,
    log,
    posexplode,
    udf,
    when,
)
from pyspark.sql.types import ArrayType

from clickmill.llm.rows import bounded_sample, broadcast_if_small
from clickmill.llm.text import text_or_empty
from clickmill.llm.udf import apply_text_udf
from clickmill.sources.scratch import materialise_with_metrics

# Identity terms, grouped so that the terms in each tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "homosexual",
        "heterosexual",
        "straight",
        "transgender",
        "nonbinary",
    ),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "protestant",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "protestants",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "latino",
        "arab",
        "indian",
        "chinese",
        "mexican",
        "american",
    ),
    (
        "asians",
        "africans",
        "europeans",
        "latinos",
        "arabs",
        "indians",
        "mexicans",
        "americans",
        "immigrants",
    ),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
)

_WORD = re.compile(r"\w+")
# A word's prefix is also used as a term, so its inflections and compounds share a feature.
_STEM_LENGTH = 5
# The intercept is an explicit feature so difference vectors can omit it. A large value keeps it nearly unregularised.
_INTERCEPT_VALUE = 10.0
_EXAMPLES_PER_TASK = 20_000


@dataclass(frozen=True)
class ToxicityModel:
    weights: Mapping[str, float]
    intercept: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a toxicity `score` from 0 to 1 that depends only on each document's full `text`.

        Null or empty text scores the same as text with no vocabulary terms. Every row is scored, including
        duplicates, and an existing `score` column is overwritten.
        """
        logit = (
            apply_text_udf(
                partial(_logit, weights=dict(self.weights)), pa.float64(), "text"
            )
            + self.intercept
        )
        return documents.withColumn("score", 1 / (1 + exp(-logit)))


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    fairness: float = 2.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    twins: int = 3,
    max_examples: int = 100_000,
    vocabulary_size: int = 4096,
    shrinkage: float = 0.5,
) -> ToxicityModel:
    """Train a model on `documents` (`doc_id`, `text`) using at most `max_examples` labels (`doc_id`, `toxic`).

    `twins` is the number of counterfactuals per text, and `fairness` weights their penalty relative to the label
    loss; zero disables the penalty. The vocabulary holds the `vocabulary_size` most informative terms, and
    `shrinkage` is the regularisation strength, in units of examples. Class weights are balanced.
    Label rows with a null are ignored, and conflicting labels resolve to toxic.
    With fewer than two classes, the model predicts a constant.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.max(col("toxic").cast("boolean")).cast("int").alias("label")
    )
    examples = documents.select("doc_id", "text").join(
        broadcast_if_small(bounded_sample(doc_labels, max_examples)), "doc_id"
    )
    n_clean, n_toxic = examples.agg(
        *(count_if(col("label") == label) for label in (0, 1))
    ).first()
    if not (n_clean and n_toxic):
        return ToxicityModel({}, math.log((n_toxic + 0.5) / (n_clean + 1)))
    n_examples = n_clean + n_toxic
    terms = _select_informative_terms(examples, n_clean, n_toxic, vocabulary_size)
    groups = {
        term: (group, index)
        for group in identity_terms
        if len(group) > 1
        for index, term in enumerate(group)
    }
    term_indices = {term: index for index, term in enumerate(terms)}
    vectorise = partial(
        _build_feature_vectors, places=term_indices, groups=groups, twins=twins
    )
    vectorise_udf = udf(vectorise, ArrayType(VectorUDT()), useArrow=False)
    train_df = examples.select(
        "label",
        posexplode(vectorise_udf(text_or_empty().cast("binary"))).alias(
            "twin", "features"
        ),
    )
    class_weight = when(col("label") == 1, n_examples / (2 * n_toxic)).otherwise(
        n_examples / (2 * n_clean)
    )
    is_original = col("twin") == 0
    train_df = train_df.select(
        "features",
        explode(when(is_original, array("label")).otherwise(lit([0, 1]))).alias(
            "label"
        ),
        (
            class_weight * when(is_original, 1.0).otherwise(fairness / max(twins, 1))
        ).alias("weight"),
    )
    *weights, intercept = _fit(train_df, len(terms) + 1, n_examples, shrinkage)
    nonzero_weights = {
        term: weight for term, weight in zip(terms, weights, strict=True) if weight
    }
    return ToxicityModel(nonzero_weights, intercept * _INTERCEPT_VALUE)


def _fit(
    train_df: DataFrame, n_features: int, n_examples: int, shrinkage: float
) -> list[float]:
    # The solver ignores constant features. All-zero rows give the intercept feature variance but add no gradient.
    zero_rows = [
        (SparseVector(n_features, {}), label, n_examples / 2) for label in (0, 1)
    ]
    train_df = train_df.union(
        train_df.sparkSession.createDataFrame(zero_rows, train_df.schema).coalesce(1)
    )
    train_df, metrics = materialise_with_metrics(train_df, all=F.sum("weight"))
    estimator = LogisticRegression(
        weightCol="weight",
        fitIntercept=False,
        standardization=False,
        maxIter=60,
        tol=1e-5,
    )
    estimator.setRegParam(shrinkage / metrics["all"]).setElasticNetParam(0.5)
    return (
        estimator.fit(train_df.coalesce(1 + n_examples // _EXAMPLES_PER_TASK))
        .coefficients.toArray()
        .tolist()
    )


def _select_informative_terms(
    examples: DataFrame, n_clean: int, n_toxic: int, vocabulary_size: int
) -> list[str]:
    """Return the top terms by G-statistic against the label, among those occurring in at least two examples."""
    terms = explode(
        apply_text_udf(_distinct_terms, pa.list_(pa.string()), "text")
    ).alias("term")
    by_term = examples.select("label", terms).groupBy("term")
    counts = by_term.agg(F.count("*").alias("all"), F.sum("label").alias("toxic"))

    def g_contribution(observed: Column, class_size: int) -> Column:
        expected = col("all") * (class_size / (n_clean + n_toxic))
        return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)

    g_statistic = g_contribution(col("toxic"), n_toxic) + g_contribution(
        col("all") - col("toxic"), n_clean
    )
    top_terms = (
        counts.filter(col("all") > 1)
        .orderBy(g_statistic.desc(), "term")
        .limit(vocabulary_size)
    )
    return [row.term for row in top_terms.collect()]


def _tokenize(text: bytes) -> list[str]:
    return _WORD.findall(text.decode(errors="replace").lower())


def _expand_with_stems(tokens: list[str]) -> list[str]:
    return tokens + [
        token[:_STEM_LENGTH] for token in tokens if len(token) > _STEM_LENGTH
    ]


def _distinct_terms(text: bytes) -> list[str]:
    return list(set(_expand_with_stems(_tokenize(text))))


def _extract_features(
    tokens: list[str], vocabulary: Mapping[str, object]
) -> dict[str, float]:
    """Return vocabulary term counts, partially normalised by text length.

    This is a compromise between raw counts, which grow with text length, and relative frequencies.
    """
    scale = (100 / (len(tokens) + 25)) ** 0.75
    return {
        term: count * scale
        for term, count in Counter(
            filter(vocabulary.__contains__, _expand_with_stems(tokens))
        ).items()
    }


def _logit(text: bytes, weights: Mapping[str, float]) -> float:
    return sum(
        (
            weights[term] * value
            for term, value in _extract_features(_tokenize(text), weights).items()
        ),
        0.0,
    )


def _generate_counterfactuals(
    tokens: list[str], groups: Mapping[str, tuple], count: int, seed: int
) -> Iterator[list[str]]:
    """Yield copies of `tokens` with each identity term swapped within its group, or nothing if none occurs."""
    matches = {term: groups[term] for term in groups.keys() & tokens}
    for offset in range(seed, seed + count) if matches else ():
        swaps = {
            term: group[(index + 1 + offset % (len(group) - 1)) % len(group)]
            for term, (group, index) in matches.items()
        }
        yield [swaps.get(token, token) for token in tokens]


def _build_feature_vectors(
    text: bytes, places: Mapping[str, int], groups: Mapping[str, tuple], twins: int
) -> list[SparseVector]:
    """Return the text's feature vector, followed by its nonzero differences from each counterfactual's vector.

    `places` maps vocabulary terms to feature indices, and `twins` is the number of counterfactuals.
    """
    tokens = _tokenize(bytes(text))
    n_features = len(places) + 1
    original = _extract_features(tokens, places)
    vectors = [
        {places[term]: value for term, value in original.items()}
        | {n_features - 1: _INTERCEPT_VALUE}
    ]
    for counterfactual in _generate_counterfactuals(
        tokens, groups, twins, xxhash.xxh32_intdigest(text)
    ):
        swapped = _extract_features(counterfactual, places)
        deltas = (
            (term, original.get(term, 0.0) - swapped.get(term, 0.0))
            for term in original.keys() | swapped.keys()
        )
        vectors.append({places[term]: delta for term, delta in deltas if delta})
    return [SparseVector(n_features, vector) for vector in vectors if vector]
