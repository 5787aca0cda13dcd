"""Incremental line-level deduplication across documents.

Each line is normalised to a key by trimming ASCII whitespace and lower-casing A to Z. A key of at least `min_length`
code points is owned by the smallest `doc_id` in the first batch that contains it. The owner keeps all its lines with
that key, and they are removed from every other document. Keys are compared by SHA-256 truncated to 128 bits.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    sha2,
    size,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from clickmill.functions.projection import let
from clickmill.llm.rows import (
    NARROW_ROW_BYTES,
    broadcast_if_small,
    row_key,
    unused_column_name,
)
from clickmill.llm.sorted_runs import SortedRuns
from clickmill.llm.text import ascii_lower, split_lines, strip_whitespace, text_or_empty
from clickmill.operators.joins import union_by_name
from clickmill.sources.scratch import materialise, create_scratch_folder, scratch_scope


def dedup_batch(batch: DataFrame, runs: SortedRuns, min_length: int = 10) -> DataFrame:
    """Remove duplicate lines from a batch (`doc_id`, `text`) and record its new lines in `runs`.

    Returns all rows and columns, with the deduplicated `text` and the counts `n_lines` and `n_dropped`, which
    overwrite existing columns of those names. Null or empty text counts as one empty line and is returned as an
    empty string. Rows with the same id are treated as one document, as are all rows with a null id, which have the
    lowest priority in their batch. The operation is idempotent, so a batch can be retried after a crash.
    """
    return _remove_lines(batch, _find_duplicate_lines(batch, runs, min_length))


def dedup_lines(
    documents: DataFrame, batches: int = 4, fan_in: int = 3, min_length: int = 10
) -> DataFrame:
    """Deduplicate a whole corpus like `dedup_batch`, assigning each key to the smallest `doc_id` that contains it.

    The corpus is processed through temporary sorted runs in `batches` ascending id ranges to limit the size of each
    shuffle. The result is independent of the number of batches.
    """
    spark = documents.sparkSession
    runs = SortedRuns(spark, create_scratch_folder(spark, "line-runs"), fan_in=fan_in)
    id_filters = _id_ranges(documents, batches)
    return _remove_lines(
        documents,
        union_by_name(
            [
                _find_duplicate_lines(documents.filter(id_filter), runs, min_length)
                for id_filter in id_filters
            ]
        ),
    )


def _id_ranges(documents: DataFrame, num_ranges: int) -> list[Column]:
    """Return predicates that split the documents into id ranges of similar size, with null ids in the last."""
    doc_id = col("doc_id")
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    boundaries = (
        sorted(
            set(
                documents.agg(percentile_approx(doc_id, quantiles, 1000)).first()[0]
                or []
            )
        )
        if quantiles
        else []
    )
    if not boundaries:
        return [lit(True)]
    inner_ranges = [
        (doc_id > low) & (doc_id <= high) for low, high in pairwise(boundaries)
    ]
    return [
        doc_id <= boundaries[0],
        *inner_ranges,
        (doc_id > boundaries[-1]) | doc_id.isNull(),
    ]


def _find_duplicate_lines(
    batch: DataFrame, runs: SortedRuns, min_length: int
) -> DataFrame:
    """Return the `row_key` of each document with lines to remove, and their zero-based indices as `dropped`."""
    spark = batch.sparkSession
    keys = transform(
        split_lines(text_or_empty()),
        lambda line: let(strip_whitespace(line), ascii_lower),
    )
    indexed_lines = batch.select(
        _key().alias("row_key"), posexplode(keys).alias("number", "key")
    )
    lines = indexed_lines.filter(length("key") >= min_length).select(
        "row_key",
        "number",
        unhex(substring(sha2("key", 256), 1, 32)).alias("line_hash"),
        col("row_key.id").cast("long").alias("owner"),
    )
    runs.compact()
    output_path = create_scratch_folder(spark, "dropped-lines")
    with scratch_scope():
        lines = materialise(lines)
        claims = runs.claim(
            lines.groupBy("line_hash").agg(F.min("owner").alias("owner"))
        )
        # Join on both hash and document to avoid skew from hot keys, e.g. a line found in a third of all documents.
        claims = claims.select(struct("line_hash", "owner").alias("claim"))
        duplicates = lines.join(
            claims, struct("line_hash", "owner") == col("claim"), "left_anti"
        )
        dropped_lines = duplicates.groupBy("row_key").agg(
            collect_set("number").alias("dropped")
        )
        dropped_lines.write.parquet(output_path, mode="append")
    return spark.read.schema(dropped_lines.schema).parquet(output_path)


def _remove_lines(documents: DataFrame, dropped_lines: DataFrame) -> DataFrame:
    key_column = unused_column_name(documents, "row_key")
    dropped_column = unused_column_name(documents, "dropped")
    dropped_lines = broadcast_if_small(
        dropped_lines.toDF(key_column, dropped_column),
        NARROW_ROW_BYTES + 4 * size(dropped_column),
    )
    lines = split_lines(text_or_empty())
    dropped_indices = coalesce(dropped_column, array())

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), dropped_indices
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    output_columns = {
        "text": when(col(dropped_column).isNull(), text_or_empty()).otherwise(
            let(lines, join_remaining_lines)
        ),
        "n_lines": size(lines).cast("long"),
        "n_dropped": size(dropped_indices).cast("long"),
    }
    return (
        documents.join(dropped_lines, _key() == col(key_column), "left")
        .withColumns(output_columns)
        .drop(key_column, dropped_column)
    )


def _key() -> Column:
    return row_key("doc_id", "text")
