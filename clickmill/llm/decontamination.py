"""Detect benchmark questions and answers in training documents.

Texts are normalised into words: A to Z is lower-cased, and every non-alphanumeric ASCII character is a separator.
All benchmark items are compiled into one Aho-Corasick automaton (see `matching`), so each document is scanned once
regardless of the item count, and the corpus is never shuffled. Matches are mapped back to the original text.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_set,
    element_at,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    when,
    xxhash64,
)

from clickmill.functions.projection import expand_struct_once
from clickmill.llm.matching import WORD, WindowMatcher, normalise_words
from clickmill.llm.rows import row_key, exclude_by_key
from clickmill.llm.udf import apply_text_udf
from clickmill.operators.joins import join_aggregate, union_by_name
from clickmill.sources.scratch import materialise

WINDOW = 10
AUTOMATON_BYTES = 6 << 20

_SPAN_TYPE = pa.struct(
    {name: pa.int64() for name in ("first_word", "end_word", "start", "end")}
)
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Return the passages that each row of `documents` (`doc_id`, `text`) shares with `benchmark`.

    A benchmark item has an `item_id` and the text columns `fields`, such as a question and its answer. Each field
    yields all its n-grams of `window` words, or a single n-gram if it is shorter but not empty. Output columns:

    - `doc_id`, `row_key`, `n_words`, and `n_hit`: the number of words covered by any matched n-gram;
    - `item_ids`: the ids of the matched items, as sorted strings;
    - `spans`: the contiguous ranges of matched words, as word offsets `first_word` and `end_word` and as code point
      offsets `start` and `end` in the original text. End offsets are exclusive.

    An automaton uses about 20 bytes per byte of benchmark text, so a benchmark larger than `automaton_bytes` is
    split into shards of about that size. Each shard costs one scan; the result is the same.

    Null and empty texts have no words, in either input. Items without an id are matched but not listed. Duplicate
    documents each produce a row, duplicate items count once, and other columns are ignored.
    """
    scans = []
    for automaton, is_last in _broadcast_automata(
        benchmark, fields, window, automaton_bytes
    ):
        scan_columns = expand_struct_once(
            apply_text_udf(partial(_scan_text, automaton), _SCAN_RESULT_TYPE, "text")
        )
        scanned = documents.select(
            "doc_id", row_key("doc_id", "text").alias("row_key"), scan_columns
        )
        scans.append(scanned if is_last and not scans else materialise(scanned))
    combined = scans[0] if len(scans) == 1 else _combine_scans(scans)
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda total, span: total + span.end_word - span.first_word,
    )
    return combined.select(
        "doc_id", "row_key", "n_words", n_hit.alias("n_hit"), "item_ids", "spans"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Return the documents in which `find_contamination` finds no match, preserving all columns."""
    key = row_key("doc_id", "text")
    previous_matches = []
    for automaton, is_last in _broadcast_automata(
        benchmark, fields, window, automaton_bytes
    ):
        is_contaminated = apply_text_udf(
            partial(_has_match, automaton), pa.bool_(), "text"
        )
        # A task holds one automaton at a time, so materialise the matches of every shard but the last.
        if not is_last:
            previous_matches.append(
                materialise(
                    documents.filter(is_contaminated).select(key.alias("row_key"))
                )
            )
    clean = documents.filter(~is_contaminated)
    return (
        exclude_by_key(clean, key, union_by_name(previous_matches))
        if previous_matches
        else clean
    )


def scan(
    matcher: WindowMatcher, text: bytes
) -> tuple[int, list[str], list[tuple[int, int, int, int]]]:
    """Return the word count, matched item ids and matched spans for one text."""
    words = normalise_words(text)
    matched_ids, ranges = set(), []
    for start, end, item_ids in matcher.occurrences(words):
        if ranges and start <= ranges[-1][1]:
            ranges[-1][1] = max(ranges[-1][1], end)
        else:
            ranges.append([start, end])
        matched_ids.add(item_ids)
    offsets = (
        [word.span() for word in WORD.finditer(text.decode(errors="replace"))]
        if ranges
        else []
    )
    spans = [
        (start, end, offsets[start][0], offsets[end - 1][1]) for start, end in ranges
    ]
    return len(words), sorted(set().union(*matched_ids) - {None}), spans


def _broadcast_automata(
    benchmark: DataFrame, fields: Sequence[str], window: int, automaton_bytes: int
) -> Iterator[tuple[Broadcast, bool]]:
    """Yield `(automaton, is_last)` per benchmark shard. Each broadcast is destroyed before the next is created."""
    texts = explode(
        array(*(col(name).cast("string").cast("binary") for name in fields))
    )
    items = (
        benchmark.select(col("item_id").cast("string"), texts.alias("text"))
        .dropna(subset="text")
        .distinct()
    )
    n_shards = (
        1
        + (items.agg(F.sum(octet_length("text") + 1)).first()[0] or 0)
        // automaton_bytes
    )
    for shard_index in reversed(range(n_shards)):
        shard = items.filter(pmod(xxhash64("item_id", "text"), n_shards) == shard_index)
        automaton = benchmark.sparkSession.sparkContext.broadcast(
            WindowMatcher(shard.collect(), window)
        )
        yield automaton, shard_index == 0
        if shard_index:
            automaton.destroy()


def _scan_text(automaton: Broadcast, text: bytes) -> tuple:
    return scan(automaton.value, text)


def _has_match(automaton: Broadcast, text: bytes) -> bool:
    return any(automaton.value.occurrences(normalise_words(text)))


def _combine_scans(scans: list[DataFrame]) -> DataFrame:
    """Merge the scan results of several automata. A document contributes at most one row to its group per scan."""
    grouped_matches = union_by_name(scans).filter(size("spans") > 0).groupBy("row_key")
    merged_matches = grouped_matches.agg(
        array_sort(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
        _merge_spans(array_sort(flatten(collect_set("spans")))).alias("spans"),
    )
    joined = join_aggregate(
        scans[0].select("doc_id", "row_key", "n_words"),
        merged_matches,
        "row_key",
        "left",
    )
    return joined.withColumns(
        {name: coalesce(name, array()) for name in ("item_ids", "spans")}
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans in a sorted array."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = element_at(acc, -1)
        extended = last.withField("end_word", greatest(last.end_word, span.end_word))
        extended = extended.withField("end", greatest(last["end"], span["end"]))
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended)
        return when(span.first_word <= last.end_word, merged).otherwise(
            array_append(acc, span)
        )

    return aggregate(spans, F.slice(spans, 1, 1), merge_span)
