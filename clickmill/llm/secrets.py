"""Credential detection using three regex patterns and a Markov model that flags random-looking tokens.

The scan is a single projection using built-in Spark functions. Offsets are in code points, with exclusive ends.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from clickmill.functions.projection import let
from clickmill.llm.markov import ALPHABET, RandomnessModel
from clickmill.llm.text import running_totals, text_or_empty

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
_HEX = "[0-9a-f]{24,}"


def find_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    min_length: int = 16,
    min_log_ratio: float = 12.0,
    whole_assignments: bool = False,
) -> DataFrame:
    """Add a `secrets` array of the (`kind`, `start`, `end`) spans detected in `text`, sorted by start and kind.

    - `assign`: a value of six or more characters assigned to a name such as `password` or `api_key`. With
      `whole_assignments`, the span covers the full match, from the name to the end of the value;
    - `access`: a cloud access key id;
    - `hex`: 24 or more lower-case hexadecimal digits;
    - `random`: `min_length` or more `ALPHABET` characters with a log-likelihood ratio of at least `min_log_ratio`.

    Each kind is matched independently, so spans of different kinds may overlap. Null or empty text yields no spans.
    All rows are preserved, including duplicates, and any existing `secrets` column is overwritten.
    """

    def find_spans(text: Column) -> Column:
        tokens = _find_matches(text, f"[{re.escape(ALPHABET)}]{{{min_length},}}")
        matches_by_kind = (
            _find_assignments(text, whole_assignments),
            _find_matches(text, _ACCESS_KEY),
            _find_matches(text, _HEX),
            F.filter(
                tokens,
                lambda match: model.log_likelihood_ratio(match.value) >= min_log_ratio,
            ),
        )
        sorted_spans = sort_array(
            concat(
                *(
                    _to_ranked_spans(matches, rank)
                    for rank, matches in enumerate(matches_by_kind)
                )
            )
        )
        kinds = lit(list(KINDS))
        return transform(
            sorted_spans, lambda span: struct(kinds[span.rank], span.start, span.end)
        )

    secrets = let(text_or_empty(), find_spans).cast(
        "array<struct<kind: string, start: int, end: int>>"
    )
    return documents.withColumn("secrets", secrets)


def _find_assignments(text: Column, full_match: bool) -> Column:
    """Find assignments whose value meets the minimum length, returning either the full match or only the value."""

    def extract_value(match: Column) -> Column:
        return regexp_extract(match.value, _ASSIGNMENT, 2)

    matches = F.filter(
        _find_matches(text, _ASSIGNMENT),
        lambda match: length(extract_value(match)) >= _MIN_ASSIGNED_LENGTH,
    )
    return (
        matches
        if full_match
        else transform(
            matches, lambda match: match.withField("value", extract_value(match))
        )
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the `value` and `end` offset of each regex match.

    Spark does not return match offsets, so they are computed as cumulative sums of gap and match lengths.
    """

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = running_totals(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        )
        matches = zip_with(
            values,
            ends,
            lambda value, end: struct(value.alias("value"), end.alias("end")),
        )
        return when(size(values) > 0, matches).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _to_ranked_spans(matches: Column, rank: int) -> Column:
    def to_span(match: Column) -> Column:
        start = match.end - length(match.value)
        return struct(
            start.alias("start"), lit(rank).alias("rank"), match.end.alias("end")
        )

    return transform(matches, to_span)
