"""Text operators wrapped as table-to-table jobs. Each job's parameters become the options of its CLI command."""

from typing import NewType

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from clickmill.llm import decontamination, markov, mixing, quality, simhash
from clickmill.llm.extraction import extract_main_text
from clickmill.llm.line_dedup import dedup_batch
from clickmill.llm.secrets import find_secrets
from clickmill.llm.sorted_runs import SortedRuns
from clickmill.llm.token_store import TokenStore
from clickmill.llm.toxicity import train_toxicity_model
from clickmill.llm.url_filter import classify_urls, train_url_model
from clickmill.llm.urls import ALLOW

ColumnName = NewType("ColumnName", str)


def filter_urls(
    pages: DataFrame,
    rules: dict | None = None,
    rule_table: DataFrame | None = None,
    labelled: DataFrame | None = None,
) -> DataFrame:
    """Keep pages with allowed URLs, using rules such as {"example.com/ads/": "block"} and a tree model as fallback.

    The model is trained on the labelled URLs (url, blocked) if provided, and otherwise on the pages matched by a rule.
    Pass a long list of rules as a table (rule, verdict) instead.
    """
    if (rules is None) == (rule_table is None):
        raise ValueError("give either rules or a rule table")
    model = None if labelled is None else train_url_model(labelled)
    return classify_urls(pages, rule_table if rules is None else rules, model).filter(
        col("verdict") == ALLOW
    )


def extract_articles(pages: DataFrame) -> DataFrame:
    """Replace each page's html column with the extracted article text."""
    return extract_main_text(pages).drop("html")


def drop_junk(
    documents: DataFrame, min_words: int = 50, level: float = 0.9999
) -> DataFrame:
    """Drop documents that are short, repetitive, or outliers for their language and source at the given level."""
    return quality.drop_low_quality(documents, min_words=min_words, level=level)


def drop_seen_lines(documents: DataFrame, runs: str, min_length: int = 10) -> DataFrame:
    """Deduplicate lines across documents and batches, persisting seen lines in the runs folder for the next batch."""
    return dedup_batch(documents, SortedRuns(documents.sparkSession, runs), min_length)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of similar SimHash fingerprints."""
    return simhash.drop_near_duplicates(
        documents, shingle_words=shingle_words, max_distance=max_distance
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: tuple = ("text",),
    window: int = decontamination.WINDOW,
) -> DataFrame:
    """Drop documents that share an n-gram of `window` words with a benchmark item.

    The benchmark has an item_id and the text columns listed in fields, such as a question and its answer.
    """
    return decontamination.drop_contaminated(documents, benchmark, fields, window)


def list_secrets(documents: DataFrame, samples: DataFrame | None = None) -> DataFrame:
    """List the doc_id, kind, start and end of each secret, but not its value.

    The Markov chains are trained on the samples (sample, is_random) if provided, and otherwise on generated samples.
    """
    model = markov.train_randomness_model(
        markov.generate_training_samples(documents) if samples is None else samples
    )
    return find_secrets(documents, model).select("doc_id", inline("secrets"))


def score_toxicity(
    documents: DataFrame, labels: DataFrame, fairness: float = 2.0
) -> DataFrame:
    """Add a toxicity score to each document, using a model trained on a labelled subset (doc_id, toxic)."""
    return train_toxicity_model(documents, labels, fairness=fairness).score(documents)


def mix_sources(
    documents: DataFrame,
    keep_share: float,
    targets: dict | None = None,
    topic_column: ColumnName | None = None,
    tokens_column: ColumnName | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample a fraction of the tokens towards a target mixture such as {"lang": 0.5, "source": {"web": 3, "books": 1}}.

    A numeric target is an exponent applied to the current shares. By default, the source, language and topic
    distributions are all flattened, the topic is a hashed keyword, and the token count is the word count.
    """
    columns = {"topic_column": topic_column, "tokens_column": tokens_column}
    return mixing.sample_mixture(
        documents,
        **columns,
        targets=targets or mixing.DEFAULT_TARGETS,
        keep_share=keep_share,
        seed=seed
    )


def write_tokens(
    documents: DataFrame, store: str, tokenizer: str, end_id: int
) -> DataFrame:
    """Encode documents into a new token store using a tokenizer file, and return the index of document locations."""
    token_store = TokenStore(documents.sparkSession, store)
    token_store.write(documents, tokenizer, end_id)
    return token_store.index()
