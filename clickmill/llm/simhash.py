"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar 2002; Manku et al. 2007).

Fingerprints within Hamming distance `d` match in at least 8 - d of their eight bytes. An inverted index from
(position, byte) to fingerprints counts the matching bytes of each pair; candidate pairs that reach this minimum are
then verified by exact Hamming distance.

A single index over the whole corpus would have only 2,048 posting lists, making the counting quadratic. The index is
therefore sharded on sets of anchor bytes, chosen so that every near-duplicate pair shares at least one shard.
Oversized shards are split using additional anchor bytes. Each shard emits a spanning forest of its similarity graph
rather than every matching pair.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from clickmill.llm.rows import (
    broadcast_if_small,
    row_key,
    unused_column_name,
    exclude_by_key,
)
from clickmill.llm.udf import apply_text_udf
from clickmill.operators.graphs import connected_components
from clickmill.operators.joins import join_aggregate, aggregate_after_join
from clickmill.sources.scratch import materialise

_FINGERPRINT_BYTES = 8
_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    crowded_shard: int = 4096,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns each row's `doc_id`, `row_key`, `fingerprint`, `component_id` (the component's smallest id) and
    `group_key` (its smallest fingerprint, which also distinguishes components whose ids are all null).

    Documents are connected if their fingerprints differ in at most `max_distance` bits (up to 3). Shards with more
    than `crowded_shard` fingerprints are split, which affects the execution plan but not the result.

    Null or blank texts have fingerprint zero and are matched like any other. A row with a null id gets its group's
    smallest id, if one exists. Duplicate rows are preserved. Other columns are ignored.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be between 0 and 3")
    simhash = apply_text_udf(
        partial(fingerprint, shingle_words=shingle_words), pa.int64(), "text"
    )
    fingerprinted = materialise(
        documents.select(
            "doc_id", _key().alias("row_key"), simhash.alias("fingerprint")
        )
    )
    # Deduplicate by fingerprint so that exact duplicates become a single graph node.
    distinct_fingerprints = materialise(
        fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    shards = _build_shards(distinct_fingerprints, max_distance, crowded_shard)
    edges = shards.mapInArrow(partial(_link_shards, max_distance), "a long, b long")
    roots = connected_components(edges).toDF("fingerprint", "root")
    grouped = distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "group_key", coalesce("root", "fingerprint")
    )
    component_ids = aggregate_after_join(
        grouped, ["group_key"], F.min("first_id").alias("component_id")
    )
    labels = join_aggregate(grouped, component_ids, "group_key").select(
        "fingerprint", "component_id", "group_key"
    )
    return fingerprinted.join(labels, "fingerprint").select(
        "doc_id", "row_key", "fingerprint", "component_id", "group_key"
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep the row with the smallest id in each group from `group_near_duplicates`, preserving all columns.

    Null ids sort last. Ties are broken by the text hash, then by the row's JSON representation.
    """
    grouped = group_near_duplicates(documents, **options)
    key_counts = materialise(
        aggregate_after_join(
            grouped, ["group_key", "row_key"], count("*").alias("copies")
        )
    )
    sort_key = struct(col("row_key.id").isNull(), "row_key")
    canonical_keys = key_counts.groupBy("group_key").agg(
        min_by("row_key", sort_key).alias("winner")
    )
    candidates = join_aggregate(key_counts, canonical_keys, "group_key")
    is_canonical = col("row_key") == col("winner")
    is_duplicated = col("copies") > 1
    unique_rows = exclude_by_key(
        documents, _key(), candidates.filter(~is_canonical | is_duplicated)
    )
    key_column = unused_column_name(documents, "row_key")
    tied_keys = broadcast_if_small(
        candidates.filter(is_canonical & is_duplicated).select(
            col("row_key").alias(key_column)
        )
    )
    if tied_keys.isEmpty():
        return unique_rows
    tied_rows = documents.select(
        _key().alias(key_column), struct("*").alias("row")
    ).join(tied_keys, key_column, "left_semi")
    return unique_rows.union(
        aggregate_after_join(
            tied_rows, [key_column], min_by("row", to_json("row")).alias("row")
        ).select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a signed 64-bit SimHash whose bits are those set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A to Z lower-cased. Text with too few words forms a single shingle.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(
            *(islice(words, offset, None) for offset in range(shingle_size)),
            strict=False,
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def label_components(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Label each fingerprint in a shard with the smallest index in its connected component."""
    bits = fingerprints.view(np.uint64)
    octets = fingerprints.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)
    # Bytes that are constant across the shard match for every pair, so they need no posting lists.
    varying_bytes = octets[:, (octets != octets[0]).any(axis=0)]
    min_matches = varying_bytes.shape[1] - max_distance
    postings = defaultdict(list)
    labels = np.arange(len(fingerprints))
    for index, byte_values in enumerate(varying_bytes.tolist()):
        match_counts = np.zeros(index, np.int8)
        for posting_key in enumerate(byte_values):
            if posting_list := postings[posting_key]:
                match_counts[posting_list] += 1
            posting_list.append(index)
        candidates = np.flatnonzero(match_counts >= min_matches)
        matched_labels = np.unique(
            labels[
                candidates[
                    np.bitwise_count(bits[candidates] ^ bits[index]) <= max_distance
                ]
            ]
        )
        if len(matched_labels):
            labels[index] = matched_labels[0]
        if len(matched_labels) > 1:
            labels[np.isin(labels, matched_labels)] = matched_labels[0]
    return labels


def _key() -> Column:
    return row_key("doc_id", "text")


def _mask(positions: Iterable[int]) -> int:
    return int.from_bytes(
        [0xFF * (position in positions) for position in range(_FINGERPRINT_BYTES)],
        signed=True,
    )


def _build_shards(
    distinct_fingerprints: DataFrame, max_distance: int, crowded_shard: int
) -> DataFrame:
    """Assign fingerprints to shards and return the `members` of each shard with more than one.

    The bytes are divided into d + 2 bands, and a near-duplicate pair matches in at least two. An oversized shard is
    split by extending its anchors to 8 - d bytes, which bounds each sub-shard at 256^d fingerprints.
    """
    bands = [
        range(start, _FINGERPRINT_BYTES, max_distance + 2)
        for start in range(max_distance + 2)
    ]
    coarse_masks = lit(
        [_mask([*band_a, *band_b]) for band_a, band_b in combinations(bands, 2)]
    ).cast("array<long>")
    fine_masks = lit(
        [
            _mask(anchors)
            for anchors in combinations(
                range(_FINGERPRINT_BYTES), _FINGERPRINT_BYTES - max_distance
            )
        ]
    ).cast("array<long>")
    mask = col("mask")
    shard_key = struct(
        mask, col("fingerprint").bitwiseAND(mask).alias("anchors")
    ).alias("shard")
    assignments = distinct_fingerprints.select(
        "fingerprint", explode(coarse_masks).alias("mask")
    ).select("*", shard_key)
    oversized_shards = broadcast_if_small(
        assignments.groupBy("shard").count().filter(col("count") > crowded_shard)
    )
    subshard_masks = F.filter(
        fine_masks, lambda fine_mask: fine_mask.bitwiseAND(mask) == mask
    )
    masks = when(col("count").isNull(), array(mask)).otherwise(subshard_masks)
    assignments = assignments.join(oversized_shards, "shard", "left").select(
        "fingerprint", explode(masks).alias("mask")
    )
    shards = assignments.groupBy(shard_key).agg(
        collect_set("fingerprint").alias("members")
    )
    return shards.filter(size("members") > 1).select(
        sort_array("members").alias("members")
    )


def _link_shards(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shards = [members.values.to_numpy() for members in batch["members"]]
        if shards:
            roots = np.concatenate(
                [members[label_components(members, max_distance)] for members in shards]
            )
            yield pa.record_batch({"a": np.concatenate(shards), "b": roots})
