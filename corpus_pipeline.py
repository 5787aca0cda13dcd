"""From raw documents to token files: quality rules, near-duplicates, decontamination, mixing and encoding.

Each stage takes `(spark, docs, data_dir)`. Its output is written to Parquet and read back by the next stage, so losing
an executor recomputes only part of one stage. All stages but the last preserve the input columns, including extra
ones. Every stage processes texts without truncation and returns empty output for empty input.

    spark-submit corpus_pipeline.py DATA_FOLDER TOKEN_STORE
"""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from clickmill.llm.decontamination import drop_contaminated
from clickmill.llm.mixing import sample_mixture
from clickmill.llm.quality import drop_low_quality
from clickmill.llm.queries import load, store_and_verify
from clickmill.llm.simhash import drop_near_duplicates
from clickmill.session import create_session
from clickmill.sources.scratch import create_scratch_folder, scratch_scope

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or outliers for their language and source.

    Null and empty texts are dropped. A null language or source forms its own group. Duplicate rows get the same result.
    """
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents with SimHash fingerprints within Hamming distance 2, keeping each group's smallest id.

    Texts without words form one group. One copy of each duplicate row is kept, and null ids rank last.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item.

    Null and empty texts are kept. Duplicate rows get the same result.
    """
    return drop_contaminated(docs, load(spark, data_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents to flatten the distribution of sources, languages and topics.

    Texts without words are dropped. Null is a regular source or language. Duplicate rows get the same random draw.
    """
    return sample_mixture(docs)


def token_ids(
    spark: SparkSession, docs: DataFrame, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write the token store to `store` (default: scratch space), read it back and summarise each document.

    A null or empty text is encoded as just the end token. Duplicate rows are all stored, and null ids sort last.
    """
    return store_and_verify(docs, store or create_scratch_folder(spark, "tokens"))


STAGES: list[Stage] = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("token_ids", token_ids),
]


def run(
    spark: SparkSession, data_dir: str, stages: Sequence[Stage] | None = None
) -> DataFrame:
    """Run the stages (default: all) on a data folder's `documents` table and return the last stage's output."""
    docs = load(spark, data_dir, "documents")
    for name, stage in stages or STAGES:
        path = create_scratch_folder(spark, name)
        with scratch_scope():
            result = stage(spark, docs, data_dir)
            result.write.parquet(path, mode="append", compression="zstd")
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("store", help="a new folder for the token store")
    args = parser.parse_args()
    stages = [*STAGES[:-1], ("token_ids", partial(token_ids, store=args.store))]
    summary_df = run(create_session("corpus pipeline"), args.data, stages)
    document_count, token_count = summary_df.agg(count("*"), F.sum("n_tokens")).first()
    print(
        f"{document_count} documents and {token_count or 0} tokens are in {args.store}"
    )


if __name__ == "__main__":
    main()
