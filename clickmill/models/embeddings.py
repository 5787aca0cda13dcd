"""Product embeddings computed by iteratively averaging random vectors over neighbours in the browsing graph.

This is a random projection of random-walk transition probabilities (Chen et al. 2019), so products that are close
in the graph get similar embeddings. Unlike Word2Vec, it never holds the full product table on a single machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count_distinct,
    expr,
    lit,
    sqrt,
    transform,
    when,
    zip_with,
)

from clickmill.analytics.journeys import build_undirected_product_edges
from clickmill.functions.shop import SESSION_KEY, has_session
from clickmill.operators.joins import join_aggregate, union_by_name
from clickmill.sources.scratch import materialise

# Self-loop weight: the fraction of its own vector that a product retains in each iteration.
_SELF_WEIGHT = 0.3


def compute_product_embeddings(
    events: DataFrame, n_dims: int = 32, min_sessions: int = 5, iterations: int = 4
) -> DataFrame:
    """Compute a unit-length `embedding` for each product that appears in at least `min_sessions` sessions."""
    dim_cols = [f"x{dim}" for dim in range(n_dims)]
    products = materialise(
        events.filter(has_session())
        .groupBy("product_id")
        .agg(count_distinct(*SESSION_KEY).alias("session_count"))
    )
    neighbour_weights = materialise(_compute_neighbour_weights(events, products))
    init_exprs = (
        f"xxhash64(product_id, '{dim}') / pow(2, 63) AS {dim}" for dim in dim_cols
    )
    vectors = products.selectExpr("product_id", *init_exprs)
    weighted_sums = [expr(f"float(sum({dim} * share)) AS {dim}") for dim in dim_cols]
    for _ in range(iterations):
        neighbour_vectors = neighbour_weights.join(
            vectors.withColumnRenamed("product_id", "neighbour"), "neighbour"
        )
        vectors = materialise(
            neighbour_vectors.groupBy("product_id").agg(*weighted_sums)
        )
    # Subtract the mean, which carries no signal. Dividing by count + 1 keeps a single product's vector nonzero.
    means = vectors.selectExpr(
        *(f"sum({dim}) / (count(*) + 1)" for dim in dim_cols)
    ).first()
    centred = zip_with(
        array(*dim_cols),
        lit(list(means)).cast("array<double>"),
        lambda x, mean: x - mean,
    )
    return (
        products.filter(col("session_count") >= min_sessions)
        .join(vectors, "product_id")
        .withColumn("vector", centred)
        .withColumn(
            "length", sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
        )
        .select(
            "product_id",
            "session_count",
            _normalise_vector("vector", "length").alias("embedding"),
        )
    )


def _compute_neighbour_weights(events: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the weight (`share`) of each `neighbour` in a product's vector update, including self-loops."""
    edges = materialise(
        build_undirected_product_edges(events).withColumn("weight", sqrt("weight"))
    )
    totals = edges.groupBy("product_id").agg(F.sum("weight").alias("all_weight"))
    share = (1 - _SELF_WEIGHT) * col("weight") / col("all_weight")
    normalised_edges = join_aggregate(edges, totals, "product_id").select(
        "product_id", "neighbour", share.alias("share")
    )
    self_loops = products.select(
        "product_id",
        col("product_id").alias("neighbour"),
        lit(_SELF_WEIGHT).alias("share"),
    )
    return union_by_name([normalised_edges, self_loops])


def _normalise_vector(vector_col: str, norm_col: str) -> Column:
    return when(col(norm_col) > 0, transform(vector_col, lambda x: x / col(norm_col)))
