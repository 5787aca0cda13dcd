"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force pairwise reference."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from clickmill.llm import simhash
from clickmill.llm.queries import load, simhash_groups
from tests.llm.corpus import (
    document,
    documents,
    make_numbered_documents,
    make_edge_case_documents,
    prose,
)
from tests.support import order, collect_sorted_rows, get_sample_folder


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def reference_groups(fingerprints: set[int], max_distance: int) -> dict[int, set[int]]:
    groups = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (left ^ right).bit_count() <= max_distance and groups[left] is not groups[
            right
        ]:
            merged_group = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged_group, merged_group))
    return groups


def reference_components(rows: list[dict], max_distance: int = 2) -> list[tuple]:
    doc_fingerprints = [
        (row["doc_id"], reference_fingerprint(row["text"])) for row in rows
    ]
    groups = reference_groups(
        {fingerprint for _, fingerprint in doc_fingerprints}, max_distance
    )

    def get_min_doc_id(group: set[int]) -> int | None:
        return min(
            (
                doc_id
                for doc_id, fingerprint in doc_fingerprints
                if fingerprint in group and doc_id is not None
            ),
            default=None,
        )

    return sorted(
        (
            (doc_id, fingerprint, get_min_doc_id(groups[fingerprint]))
            for doc_id, fingerprint in doc_fingerprints
        ),
        key=order,
    )


def collect_components(df) -> list[tuple]:
    rows = collect_sorted_rows(df, "doc_id", "fingerprint", "component_id")
    return sorted(
        (
            (doc_id, fingerprint % 2**64, component_id)
            for doc_id, fingerprint, component_id in rows
        ),
        key=order,
    )


def make_near_duplicates(count: int) -> list[dict]:
    rng, texts = Random(0), []
    for i in range(count):
        words = prose(i % 3, 150).split()
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(150)] = f"new{i}"
        texts.append(" ".join(words))
    return make_numbered_documents(texts)


@pytest.mark.parametrize(
    ("distance", "crowded_shard"), [(2, 4096), (2, 2), (0, 4096), (3, 5)]
)
def test_components_match_reference_regardless_of_index_sharding(
    spark, distance, crowded_shard
):
    rows = make_near_duplicates(240)
    components_df = simhash.group_near_duplicates(
        documents(spark, rows), max_distance=distance, crowded_shard=crowded_shard
    )
    assert collect_components(components_df) == reference_components(rows, distance)


def test_count_filtering_finds_transitive_matches_and_verifies_hamming_distance():
    rng, random_walk = Random(1), [0]
    for _ in range(400):
        random_walk.append(
            rng.choice(random_walk)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        )
    fingerprints = sorted({*random_walk, 0xFF << 56})
    groups = reference_groups(set(fingerprints), 2)
    labels = simhash.label_components(
        np.array(fingerprints, np.uint64).view(np.int64), 2
    )
    assert [fingerprints[label] for label in labels] == [
        min(groups[fingerprint]) for fingerprint in fingerprints
    ]


def test_handles_edge_case_rows(odd):
    assert collect_components(
        simhash.group_near_duplicates(odd)
    ) == reference_components(make_edge_case_documents())


def test_deduplication_keeps_exactly_one_row_per_group(odd, no_broadcasts):
    deduplicated_df = simhash.drop_near_duplicates(odd)
    assert deduplicated_df.columns == odd.columns
    expected = [None, -7, 100, 103, 104, 105, 106, 107, 108, 109, 200, 200, 2**62]
    assert [
        row[0] for row in collect_sorted_rows(deduplicated_df, "doc_id")
    ] == expected


def test_deduplicates_rows_that_differ_only_in_metadata(spark):
    rows = [document(1, "same text", source=source) for source in ("b", "a", "c")]
    assert collect_sorted_rows(
        simhash.drop_near_duplicates(documents(spark, rows)), "source"
    ) == [("a",)]


def test_handles_empty_input(empty):
    assert simhash.drop_near_duplicates(empty).count() == 0


def test_simhash_groups_query_matches_reference_on_sample_data(spark):
    folder = get_sample_folder("sf0.001")
    expected = reference_components(
        load(spark, folder, "documents").toArrow().to_pylist()
    )
    assert collect_sorted_rows(simhash_groups(spark, folder)) == [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    ]
