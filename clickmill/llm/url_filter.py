"""URL filtering with allow/block rules, falling back to gradient-boosted trees on features of the URL string."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    avg,
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    get,
    greatest,
    length,
    lit,
    log2,
    lower,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from clickmill.functions.projection import let
from clickmill.llm.rows import NARROW_ROW_BYTES, bounded_sample, broadcast_if_small
from clickmill.llm.text import text_or_empty
from clickmill.llm.urls import (
    ALLOW,
    BLOCK,
    extract_host,
    extract_path,
    extract_query,
    apply_url_rules,
)
from clickmill.sources.scratch import materialise, materialise_with_metrics

_FOLDS = 5
# Pseudo-count used to smooth each suffix's block rate towards the overall rate.
_PRIOR_URLS = 10


@dataclass(frozen=True)
class UrlModel:
    """Gradient-boosted trees, with a lookup table of total and blocked URL counts for each kind of suffix."""

    trees: GBTClassificationModel | None
    suffix_counts: dict[str, DataFrame]
    base_rate: float

    def score(self, df: DataFrame) -> DataFrame:
        """Add `block_chance`, the block probability of each `url`. Uses the base rate if the model has no trees."""
        if self.trees is None:
            return df.withColumn("block_chance", lit(self.base_rate))
        wrapped = df.select(struct("*").alias("row"), "url")
        scored = self.trees.transform(
            _with_features(wrapped, self.suffix_counts, self.base_rate)
        )
        probability = vector_to_array("probability")[1]
        return scored.select(
            col("row").withField("block_chance", probability).alias("row")
        ).select("row.*")


def train_url_model(
    labelled: DataFrame, max_examples: int = 50_000, trees: int = 15, max_depth: int = 4
) -> UrlModel:
    """Train a URL classifier on rows of `url` and `blocked`.

    Suffix statistics use all rows, while the trees are fitted on a sample of at most `max_examples` distinct rows.
    Training features use out-of-fold statistics to prevent target leakage. Unlabelled rows are ignored.
    With fewer than two classes no trees are fitted, and with no labels at all the model blocks nothing.
    """
    df = labelled.select(
        text_or_empty("url").alias("url"), col("blocked").cast("boolean")
    ).dropna(subset="blocked")
    df, metrics = materialise_with_metrics(df, rate=avg(col("blocked").cast("double")))
    base_rate = metrics["rate"] or 0.0
    fold = pmod(xxhash64("url"), _FOLDS).cast("int")
    if base_rate in (0, 1):
        return UrlModel(None, {}, base_rate)
    counts = _suffix_counts(df.withColumn("fold", fold))
    examples = _with_features(
        materialise(bounded_sample(df, max_examples)), counts, base_rate, fold
    )
    # A single sorted partition makes training deterministic across clusters.
    examples = examples.repartition(1).sortWithinPartitions("url", "blocked")
    examples = materialise(
        examples.select("features", col("blocked").cast("double").alias("label"))
    )
    estimator = GBTClassifier(
        maxIter=trees,
        maxDepth=max_depth,
        stepSize=0.3,
        minInstancesPerNode=2,
        checkpointInterval=-1,
    )
    return UrlModel(estimator.setSeed(0).fit(examples), counts, base_rate)


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str] | DataFrame,
    model: UrlModel | None = None,
) -> DataFrame:
    """Classify each page's `url`, adding `host`, `path`, `rule`, `block_chance` and `verdict`.

    `rules` maps rules such as `example.com/en/` to `allow` or `block`, and the longest match wins. Unmatched URLs are
    blocked if their block probability exceeds 0.5. If no `model` is given, one is trained on the matched pages, which
    generalises the rules to similar URLs. Pass large rule sets as a DataFrame; see `urls.apply_url_rules`.

    A null URL, or one without `://`, has an empty host and path and falls back to the model. Every row gets a verdict,
    including duplicates. Existing columns with the same names as the output columns are overwritten.
    """
    with_rules = apply_url_rules(pages, rules)
    model = model or train_url_model(
        with_rules.select("url", (col("verdict") == BLOCK).alias("blocked"))
    )
    predicted_verdict = when(col("block_chance") > 0.5, BLOCK).otherwise(ALLOW)
    return model.score(with_rules).withColumn(
        "verdict", coalesce("verdict", predicted_verdict)
    )


def lexical_features(url_col: str = "url") -> dict[str, Column]:
    """Return feature expressions computed from the URL string alone."""
    url = text_or_empty(url_col)
    host = extract_host(url_col)
    path = extract_path(url_col)
    query = extract_query(url_col)

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / greatest(length(text), lit(1))

    return {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "entropy": let(url, _entropy),
        "host_entropy": let(host, _entropy),
        "parameters": count_matches(query, "[^&]+"),
        "query_length": length(query),
    }


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy in bits per character."""
    chars = array_remove(array_distinct(split(text, "")), "")
    probabilities = transform(
        chars, lambda char: 1 - length(replace(text, char)) / length(text)
    )
    return aggregate(
        probabilities, lit(0.0), lambda acc, p: acc - coalesce(p * log2(p), lit(0.0))
    )


def _suffixes() -> dict[str, Column]:
    """Return expressions for the host's trailing labels, the file extension and the first path segment."""
    host = extract_host("url")
    path = extract_path("url")
    host_suffixes = {
        f"last_{n_labels}_labels": substring_index(host, ".", -n_labels)
        for n_labels in (1, 2, 3)
    }
    path_patterns = {"extension": r"\.([A-Za-z0-9]{1,5})$", "section": "^/([^/]*)/"}
    return host_suffixes | {
        kind: lower(regexp_extract(path, pattern, 1))
        for kind, pattern in path_patterns.items()
    }


def _suffix_counts(labelled: DataFrame) -> dict[str, DataFrame]:
    """Build a lookup table per suffix kind, mapping each `suffix` to arrays of per-fold `urls` and `blocks` counts."""
    suffixes = _suffixes()
    suffix_map = create_map(
        *(part for kind, suffix in suffixes.items() for part in (lit(kind), suffix))
    )
    in_fold = [col("fold") == fold for fold in range(_FOLDS)]
    grouped = labelled.select(
        "fold", "blocked", explode(suffix_map).alias("kind", "suffix")
    ).groupBy("kind", "suffix")
    url_counts = array(*map(count_if, in_fold))
    block_counts = array(
        *(count_if(condition & col("blocked")) for condition in in_fold)
    )
    counts = materialise(
        grouped.agg(
            struct(url_counts.alias("urls"), block_counts.alias("blocks")).alias(
                "counts"
            )
        )
    )
    row_bytes = 3 * NARROW_ROW_BYTES + octet_length("suffix")
    return {
        kind: broadcast_if_small(
            counts.filter(col("kind") == kind).drop("kind"), row_bytes
        )
        for kind in suffixes
    }


def _with_features(
    df: DataFrame,
    suffix_counts: dict[str, DataFrame],
    base_rate: float,
    excluded_fold: Column | None = None,
) -> DataFrame:
    def sum_folds(counts_col: str) -> Column:
        excluded_count = 0 if excluded_fold is None else get(counts_col, excluded_fold)
        return coalesce(
            sum(col(counts_col)[fold] for fold in range(_FOLDS)) - excluded_count,
            lit(0),
        )

    smoothed_rate = (sum_folds("counts.blocks") + _PRIOR_URLS * base_rate) / (
        sum_folds("counts.urls") + _PRIOR_URLS
    )
    for kind, suffix in _suffixes().items():
        joined = df.join(suffix_counts[kind], suffix == col("suffix"), "left")
        df = joined.withColumn(kind, smoothed_rate).drop("suffix", "counts")
    features = [*lexical_features().values(), *map(col, suffix_counts)]
    return df.withColumn(
        "features",
        array_to_vector(array(*(feature.cast("double") for feature in features))),
    )
