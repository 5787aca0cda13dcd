"""Tests for graph algorithms against reference results computed in plain Python."""

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import pyarrow.parquet as pq
import pytest

from clickmill.analytics.queries import product_rank
from clickmill.operators.graphs import connected_components
from clickmill.sources.tables import table_path


def test_connected_components_handles_chain_star_and_self_loop(spark):
    chain_nodes = Random(0).sample(range(-100, 100), 200)
    star_edges = [(1500, leaf) for leaf in range(1000, 1100)]
    edges_df = spark.createDataFrame(
        [*pairwise(chain_nodes), *star_edges, *star_edges, (5000, 5000)],
        "a bigint, b bigint",
    )
    expected = dict.fromkeys(range(-99, 100), -100) | dict.fromkeys(
        [*range(1001, 1100), 1500], 1000
    )
    assert sorted(connected_components(edges_df).collect()) == sorted(expected.items())


def test_product_rank_matches_power_iteration(spark, sliced, odd_folder):
    events = pq.read_table(table_path(odd_folder, "silver_events")).to_pylist()
    session_paths = defaultdict(list)
    for row in sorted(events, key=lambda row: (row["event_time"], row["product_id"])):
        if row["user_session"]:
            session_paths[row["user_id"], row["user_session"]].append(row["product_id"])
    edges = [
        (src, dst)
        for path in session_paths.values()
        for src, dst in pairwise(path)
        if src != dst
    ]
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    products = {row["product_id"] for row in events}
    assert products - out_degree.keys(), "the test needs a product that leads nowhere"
    scores = dict.fromkeys(products, 1 / len(products))
    for _ in range(20):
        contributions = dict.fromkeys(
            products,
            sum(scores[product] for product in products - out_degree.keys())
            / len(products),
        )
        for src, dst in edges:
            contributions[dst] += scores[src] / out_degree[src]
        scores = {
            product: 0.15 / len(products) + 0.85 * contributions[product]
            for product in products
        }

    ranked_rows = product_rank(spark, odd_folder).collect()

    assert {row.product_id: row.score for row in ranked_rows} == pytest.approx(
        scores, rel=1e-9
    )
    assert {row.product_id: row.in_weight for row in ranked_rows} == {
        product: in_degree[product] for product in products
    }
