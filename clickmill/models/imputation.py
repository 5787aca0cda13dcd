"""Naive Bayes imputation of the department for products with an unknown category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    ln,
    log1p,
    log2,
    min_by,
    sqrt,
    struct,
    when,
)

from clickmill.analytics.journeys import build_undirected_product_edges
from clickmill.functions.parsing import finite_or_null
from clickmill.functions.shop import UNKNOWN, department
from clickmill.operators.joins import join_aggregate, union_by_name
from clickmill.sources.scratch import materialise

# Pseudo-count used to smooth each feature's votes, distributed in proportion to the department priors.
_PRIOR_VOTES = 2


def predict_departments(events: DataFrame, hold_out_every: int = 5) -> DataFrame:
    """Predict each product's department, returning its `known_l1`, `role` and `predicted_l1`.

    The features are the product's brand, price band and neighbours in the browsing graph. Labelled products whose id
    is divisible by `hold_out_every` get the role `test`: their labels are held out from training, so they can be
    used to measure accuracy.
    """
    products = materialise(_build_product_features(events, hold_out_every))
    train_df = products.filter(col("role") == "train").withColumnRenamed(
        "known_l1", "label"
    )
    priors = materialise(
        train_df.groupBy("label").agg(
            (count("*") / max(train_df.count(), 1)).alias("prior")
        )
    )

    def count_votes_by(feature_col: str) -> DataFrame:
        label_counts = train_df.groupBy(feature_col, "label").agg(
            count("*").alias("votes")
        )
        return join_aggregate(products, label_counts, feature_col).select(
            "product_id", "label", "votes"
        )

    neighbour_votes = (
        build_undirected_product_edges(events)
        .join(
            train_df.select(col("product_id").alias("neighbour"), "label"), "neighbour"
        )
        .groupBy("product_id", "label")
        .agg(F.sum(sqrt("weight")).alias("votes"))
    )
    log_likelihood = F.sum(log1p(col("votes") / (_PRIOR_VOTES * col("prior"))))
    predictions = (
        union_by_name(
            [count_votes_by("brand"), count_votes_by("price_band"), neighbour_votes]
        )
        .join(priors, "label")
        .groupBy("product_id", "label", "prior")
        .agg(F.round(ln("prior") + log_likelihood, 9).alias("score"))
        .groupBy("product_id")
        .agg(min_by("label", struct(-col("score"), "label")).alias("label"))
    )
    majority_label = priors.agg(
        min_by("label", struct(-col("prior"), "label"))
    ).scalar()
    return products.join(predictions, "product_id", "left").select(
        "product_id",
        "known_l1",
        "role",
        coalesce("label", majority_label).alias("predicted_l1"),
    )


def _build_product_features(events: DataFrame, hold_out_every: int) -> DataFrame:
    # Aggregate the features separately from the category code to prevent target leakage through tie-breaking.
    latest = events.groupBy("product_id").agg(
        F.max(struct("event_time", "category_code"))["category_code"].alias(
            "category_code"
        ),
        F.max(
            struct("event_time", "brand", finite_or_null(col("price")).alias("price"))
        ).alias("offer"),
    )
    is_known = ~department().isin(UNKNOWN, "")
    role = (
        when(~is_known, "unknown")
        .when(col("product_id") % hold_out_every == 0, "test")
        .otherwise("train")
    )
    return latest.select(
        "product_id",
        when(is_known, department()).alias("known_l1"),
        role.alias("role"),
        when(~col("offer.brand").isin(UNKNOWN, ""), col("offer.brand")).alias("brand"),
        floor(log2("offer.price")).alias("price_band"),
    )
