"""Queries that run each operator on a full table in a data directory and summarise the output as counts and digests.

The directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, toxic), `benchmark` (item_id, text)
and `pages` (page_id, url, html), each stored as `<name>.parquet`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from clickmill.llm.decontamination import find_contamination
from clickmill.llm.extraction import extract_main_text
from clickmill.llm.line_dedup import dedup_lines
from clickmill.llm.markov import generate_training_samples, train_randomness_model
from clickmill.llm.mixing import profile_documents, build_sampling_plan
from clickmill.llm.quality import evaluate_quality
from clickmill.llm.secrets import PATTERN_KINDS, find_secrets
from clickmill.llm.simhash import group_near_duplicates
from clickmill.llm.token_store import TokenStore
from clickmill.llm.toxicity import train_toxicity_model
from clickmill.llm.url_filter import classify_urls
from clickmill.llm.urls import ALLOW, BLOCK
from clickmill.sources.scratch import create_scratch_folder
from clickmill.sources.tables import table_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a temporary token store, then read back a summary of each."""
    return store_and_verify(
        load(spark, data_dir, "documents"),
        create_scratch_folder(spark, "tokens"),
        tokenizer_dir,
    )


def store_and_verify(
    documents: DataFrame, path: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store and read back each document's offset, token count and token id checksum.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    store = TokenStore(documents.sparkSession, path)
    store.write(
        documents,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER),
        END_ID,
    )
    return store.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matching items."""
    contamination = find_contamination(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    formatted_spans = transform(
        "spans", lambda span: concat_ws(":", span["start"], span["end"])
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        array_join(formatted_spans, ",").alias("spans"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in documents with smaller ids, and return line counts and a digest of the remaining text."""
    deduplicated = dedup_lines(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed rules and the robust distance threshold."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = evaluate_quality(load(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        F.round("distance", 3).alias("distance"),
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text from the consensus content container for its host."""
    pages = extract_main_text(load(spark, data_dir, "pages"))
    return pages.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "content_path",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its near-duplicate group (Hamming distance <= 2)."""
    groups = group_near_duplicates(load(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans in each document, with counts and a digest for the fixed-pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    documents = load(spark, data_dir, "documents")
    model = train_randomness_model(generate_training_samples(documents))
    return find_secrets(documents, model, whole_assignments=True).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by the longest matching rule, or else by trees trained on rule-labelled URLs."""
    classified = classify_urls(
        load(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_chance"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and outcome for a rebalanced source, language and topic mix."""
    return build_sampling_plan(
        profile_documents(load(spark, data_dir, "documents"))
    ).drop("row_key")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels for a fifth of the ids so accuracy can be measured."""
    documents = load(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
    model = train_toxicity_model(
        documents, load(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return model.score(documents).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
