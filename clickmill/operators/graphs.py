"""Iterative graph algorithms as joins and aggregations.

The state is written to shared storage as the iterations go, which keeps the plan short and makes a lost executor
cost only the work since then.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, greatest, least, lit, when

from clickmill.operators.joins import join_aggregate, union_by_name
from clickmill.sources.scratch import checkpoint, materialise, materialise_with_metrics

# The iterations of one job share a single shuffle of the edges.
_ITERATIONS_PER_JOB = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """`node` and `root`, the smallest node connected to it, for every node that is not its own root.

    `edges` has the columns `a` and `b`. Alternating large-star and small-star steps (Kiveris et al. 2014) turn
    each component into a star; even a long chain takes a logarithmic number of them.
    """
    links = materialise(_orient_edges(edges, "a", "b"))
    while not _is_forest_of_stars(links):
        links = materialise(_small_star(checkpoint(_large_star(links))))
    return links.toDF("node", "root")


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Each `node` with its PageRank `score`, over `edges` with the columns `source`, `target` and `weight`.

    Random jumps, and the whole score of a node without edges, are spread evenly over all nodes. They pass through
    one added node, the hub, whose id is null. So an iteration is just a join and a sum, and several fit one job.
    """
    outgoing = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("outgoing")
    )
    jumping = when(col("outgoing").isNull(), 1.0).otherwise(1 - damping)
    nodes, seen = materialise_with_metrics(
        nodes.join(outgoing, "node", "left").withColumn("jump", jumping), n=count("*")
    )
    even_share = lit(1 / max(seen["n"], 1))
    flows = materialise(_build_transition_weights(nodes, edges, damping, even_share))
    at_hub = nodes.agg(avg("jump").alias("score"))
    scores = union_by_name([nodes.select("node", even_share.alias("score")), at_hub])
    for iteration in range(1, iterations + 1):
        arriving = flows.join(scores, col("source").eqNullSafe(col("node"))).groupBy(
            col("target").alias("node")
        )
        scores = arriving.agg(F.sum(col("score") * col("share")).alias("score"))
        if iteration % _ITERATIONS_PER_JOB == 0:
            scores = materialise(scores)
    return scores.filter(col("node").isNotNull())


def _build_transition_weights(
    nodes: DataFrame, edges: DataFrame, damping: float, even_share: Column
) -> DataFrame:
    """The `share` of its score that a `source` gives to a `target` in one iteration, the hub included."""
    along_edges = edges.join(
        nodes.withColumnRenamed("node", "source"), "source"
    ).select(
        "source", "target", (damping * col("weight") / col("outgoing")).alias("share")
    )
    to_nodes = union_by_name(
        [
            along_edges,
            nodes.select(col("node").alias("target"), even_share.alias("share")),
        ]
    )
    # The hub is told at once how much of what arrives at a node will jump on in the next iteration.
    onward = to_nodes.join(nodes.withColumnRenamed("node", "target"), "target")
    return union_by_name(
        [
            to_nodes,
            onward.groupBy("source").agg(
                F.sum(col("share") * col("jump")).alias("share")
            ),
        ]
    )


def _orient_edges(edges: DataFrame, one: str, other: str) -> DataFrame:
    """Distinct links from the greater node to the smaller."""
    ends = edges.filter(col(one) != col(other))
    return ends.select(
        greatest(one, other).alias("high"), least(one, other).alias("low")
    ).distinct()


def _find_min_neighbours(links: DataFrame, name: str) -> DataFrame:
    return links.groupBy(col("high").alias(name)).agg(F.min("low").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Hand each node's greater neighbours over to its lowest one."""
    moved = join_aggregate(links, _find_min_neighbours(links, "low"), "low", "left")
    return moved.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the lowest of them."""
    lowest = _find_min_neighbours(links, "high")
    neighbours = join_aggregate(links, lowest, "high").select(
        col("low").alias("high"), "lowest"
    )
    return _orient_edges(union_by_name([neighbours, lowest]), "high", "lowest")


def _is_forest_of_stars(links: DataFrame) -> bool:
    """Whether every node that points down has just that one link."""
    ends = union_by_name(
        [
            links.select(col("high").alias("node"), "low"),
            links.select(col("low").alias("node")),
        ]
    )
    unsettled = (count("low") > 0) & (count("*") > 1)
    return (
        ends.groupBy("node")
        .agg(unsettled.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
