"""Filter out documents that are statistical outliers for their language and source.

Fixed rules first reject texts that are too short or too repetitive. The rest are converted to feature vectors of
transformed statistics and rejected if their robust Mahalanobis distance is too large. This avoids tuning a threshold
per statistic and language. Only native Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    flatten,
    length,
    lit,
    max_by,
    regexp_count,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    substring_index,
    transform,
    when,
)

from clickmill.functions.projection import expand_struct_once, let
from clickmill.llm.robust import chi_square_quantile, fit_mcd, squared_distance
from clickmill.llm.rows import row_key, exclude_by_key
from clickmill.llm.text import split_lines, strip_whitespace, text_or_empty, split_words
from clickmill.sources.scratch import materialise

# Feature expressions and their minimum standard deviations, so that differences this small are never flagged.
# Proportions use the arcsine square root transform to stabilise their variance.
_FEATURE_FLOORS = {
    "ln(word_chars / n_words)": 0.08,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.07,
    "asin(sqrt(n_non_letters / word_chars))": 0.10,
    "asin(sqrt(n_dup_lines / n_lines))": 0.16,
    "asin(sqrt(n_repeat_words / n_words))": 0.16,
}


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for the whole text, splitting words on ASCII whitespace.

    - `n_words` and `word_chars`: words and the code points in them;
    - `n_symbols` (any of `#*$%&|<>`), `n_capitals` and `n_non_letters` (ASCII digits and punctuation);
    - `n_lines` and `n_dup_lines`: non-blank lines and those that duplicate an earlier one;
    - `n_repeat_words`: words covered by a repeated trigram, including its first occurrence.
    """

    def build_counts(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(text, lit(r"[!-@\[-`{-~]")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in fields.items())
        )

    non_blank_lines = F.filter(
        split_lines(text), lambda line: strip_whitespace(line) != ""
    )
    return let(
        split_words(text),
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def evaluate_quality(
    documents: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    level: float = 0.9999,
    min_group: int = 50,
) -> DataFrame:
    """Return the `row_key`, `text_statistics` and quality flags for each row (`doc_id`, `text`, `lang`, `source`).

    `base_failed` flags texts with fewer than `min_words` words or more than `max_repeat_percent` percent repeated
    words. The remaining rows are used to fit the estimates and get a `distance`. They are `kept` unless the squared
    distance exceeds the chi-square quantile at `level`. A source with fewer than `min_group` distinct texts in a
    language falls back to the language-level estimate, and a language that small falls back to the whole corpus.

    Null text has no words and fails. A null language or source is treated as a regular value. Duplicates count only
    once when fitting, so they cannot bias an estimate, but every row is evaluated. Other columns are ignored.
    """
    stats = documents.select(
        "doc_id",
        _key().alias("row_key"),
        struct("lang", "source")
        .cast("struct<lang: string, source: string>")
        .alias("origin"),
        expand_struct_once(text_statistics(text_or_empty())),
    )
    n_words = col("n_words")
    base_failed = (n_words < max(min_words, 1)) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    vector = when(~base_failed, array(*map(expr, _FEATURE_FLOORS)))
    features = materialise(stats).withColumns(
        {"base_failed": base_failed, "vector": vector}
    )

    n_features = len(_FEATURE_FLOORS)
    with_estimates = features.join(
        _fit_group_estimates(features.filter(~base_failed), min_group), "origin", "left"
    )
    scored = with_estimates.withColumn(
        "distance", sqrt(squared_distance(n_features))
    ).drop("vector", "centre", "precision")
    is_inlier = col("distance") <= chi_square_quantile(level, n_features) ** 0.5
    return scored.withColumn("kept", ~col("base_failed") & is_inlier).drop("origin")


def drop_low_quality(documents: DataFrame, **options) -> DataFrame:
    """Return the documents that pass `evaluate_quality`, with all their columns."""
    return exclude_by_key(
        documents, _key(), evaluate_quality(documents, **options).filter(~col("kept"))
    )


def _key() -> Column:
    return row_key("doc_id", "text", "lang", "source")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Sorting makes equal trigrams adjacent, with no shuffle or risk of hash collisions. Each entry encodes a trigram
    and its position as one string, which sorts ten times faster than a struct.
    """
    last_index = size(words) - 3

    def encode_entry(i: Column) -> Column:
        return concat_ws(" ", words[i], words[i + 1], words[i + 2], i.cast("string"))

    def count_covered_words(entries: Column) -> Column:
        def get_trigram(k: Column) -> Column:
            return substring_index(entries[k], " ", 3)

        def get_positions(k: Column) -> Column:
            return let(
                substring_index(entries[k], " ", -1).cast("int"),
                lambda i: array(i, i + 1, i + 2),
            )

        duplicate_indices = F.filter(
            sequence(lit(1), last_index), lambda k: get_trigram(k - 1) == get_trigram(k)
        )
        positions = transform(
            duplicate_indices, lambda k: concat(get_positions(k - 1), get_positions(k))
        )
        return size(array_distinct(flatten(positions)))

    return when(
        last_index > 0,
        let(
            sort_array(transform(sequence(lit(0), last_index), encode_entry)),
            count_covered_words,
        ),
    ).otherwise(0)


def _fit_group_estimates(features: DataFrame, min_group: int) -> DataFrame:
    """Estimate `centre` and `precision` for each `origin` from its most specific group that is large enough."""
    lang = col("origin.lang")
    source = col("origin.source")
    group = explode(array(array(), array(lang), array(lang, source))).alias("group")
    deduplicated = materialise(
        features.select("origin", "vector", "row_key.digest").distinct()
    )
    estimates = fit_mcd(
        deduplicated.select(group, "vector"), list(_FEATURE_FLOORS.values())
    )
    eligible = estimates.filter((col("size") >= min_group) | (size("group") == 0))
    candidates = (
        deduplicated.select("origin")
        .distinct()
        .select("origin", group)
        .join(eligible, "group")
    )
    selected = candidates.groupBy("origin").agg(
        max_by(struct("centre", "precision"), size("group")).alias("chosen")
    )
    return materialise(selected.select("origin", "chosen.*"))
