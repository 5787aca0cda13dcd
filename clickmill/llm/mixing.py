"""Sample documents to meet target token proportions by source, language and topic simultaneously."""

from collections import Counter
from collections.abc import Mapping
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    octet_length,
    struct,
    to_json,
    when,
)

from clickmill.functions.projection import expand_struct_once
from clickmill.llm.raking import Target, rake_probabilities
from clickmill.llm.rows import (
    NARROW_ROW_BYTES,
    broadcast_if_small,
    row_key,
    unused_column_name,
    deterministic_uniform,
)
from clickmill.llm.udf import apply_text_udf
from clickmill.sources.scratch import materialise

# Weighting by token count to the power 0.7 downweights the largest sources, languages and topics.
DEFAULT_TARGETS: Mapping[str, Target] = {"topic": 0.7, "lang": 0.7, "source": 0.7}

_DEFAULT_NUM_TOPICS = 8
_MIN_KEYWORD_BYTES = 6
_SUMMARY_TYPE = pa.struct({"n_tokens": pa.int64(), "topic": pa.int32()})


def profile_documents(
    documents: DataFrame,
    topics: int = _DEFAULT_NUM_TOPICS,
    *,
    topic_column: str | None = None,
    tokens_column: str | None = None,
) -> DataFrame:
    """Return `doc_id`, `row_key`, `source`, `lang`, `n_tokens` and `topic` for each row.

    `n_tokens` and `topic` are read from `tokens_column` and `topic_column` if given, with null or negative counts
    treated as zero. Otherwise they are derived from `text`. Tokens are split on ASCII whitespace. The topic is a
    coarse, model-free label: the most frequent long word (the earliest on a tie), hashed into one of `topics`
    buckets. It is null if the text has no long word.
    """
    return materialise(
        documents.select(
            "doc_id", *_profile_columns(topics, topic_column, tokens_column)
        )
    )


def build_sampling_plan(
    profiles: DataFrame,
    targets: Mapping[str, Target] = DEFAULT_TARGETS,
    keep_share: float = 0.6,
    seed: int = 0,
    **raking_options,
) -> DataFrame:
    """Add a `probability` and a `sampled` flag to rows with `row_key`, `n_tokens` and the columns in `targets`.

    Probabilities are raked so that, in expectation, the sample contains `keep_share` of the tokens, distributed
    according to each target; see `raking.rake_probabilities`. Values missing from a target's weights are excluded.
    Null is treated as a regular value, and rows with no tokens are never sampled. Sampling uses a hash of `seed` and
    `row_key`, so it is deterministic and duplicate rows get the same outcome. Existing `probability` and `sampled`
    columns are overwritten.
    """
    cell_column = unused_column_name(profiles, "cell")
    probability_column = unused_column_name(profiles, "chance")
    raked = rake_probabilities(
        profiles.groupBy(*targets).agg(F.sum("n_tokens").alias("tokens")),
        targets,
        keep_share,
        **raking_options,
    )
    raked = raked.select(
        struct(*targets).alias(cell_column),
        col("probability").alias(probability_column),
    )
    raked = broadcast_if_small(
        raked, NARROW_ROW_BYTES + octet_length(to_json(cell_column))
    )
    probability = when(col("n_tokens") > 0, col(probability_column)).otherwise(0.0)
    output_columns = {
        "probability": probability,
        "sampled": deterministic_uniform(lit(seed), "row_key") < probability,
    }
    return (
        profiles.join(raked, struct(*targets) == col(cell_column), "left")
        .withColumns(output_columns)
        .drop(cell_column, probability_column)
    )


def sample_mixture(
    documents: DataFrame,
    topics: int = _DEFAULT_NUM_TOPICS,
    *,
    topic_column: str | None = None,
    tokens_column: str | None = None,
    **options,
) -> DataFrame:
    """Profile documents as in `profile_documents` and return those `build_sampling_plan` samples, with all columns.

    The texts are scanned twice: once to aggregate tokens per cell and once to sample. Sampling a row needs only the
    row and its cell's probability, so the joined lookup table grows with the number of cells, not documents.
    """
    profiles = documents.select(
        struct("*").alias("row"), *_profile_columns(topics, topic_column, tokens_column)
    )
    return build_sampling_plan(profiles, **options).filter("sampled").select("row.*")


def _profile_columns(
    topics: int, topic_column: str | None, tokens_column: str | None
) -> list[Column]:
    summary = apply_text_udf(
        partial(_tokens_and_topic, topics=topics), _SUMMARY_TYPE, "text"
    )
    if topic_column or tokens_column:
        n_tokens = (
            greatest(col(tokens_column).cast("long"), lit(0))
            if tokens_column
            else summary["n_tokens"]
        )
        topic = col(topic_column) if topic_column else summary["topic"]
        summary = struct(n_tokens.alias("n_tokens"), topic.alias("topic"))
    origin_columns = (col(name).cast("string") for name in ("source", "lang"))
    return [
        row_key("doc_id", "text", "lang", "source").alias("row_key"),
        *origin_columns,
        expand_struct_once(summary),
    ]


def _tokens_and_topic(text: bytes, topics: int) -> tuple[int, int | None]:
    words = text.lower().split()
    counts = Counter([word for word in words if len(word) >= _MIN_KEYWORD_BYTES])
    return len(words), (
        xxhash.xxh64_intdigest(max(counts, key=counts.get)) % topics if counts else None
    )
