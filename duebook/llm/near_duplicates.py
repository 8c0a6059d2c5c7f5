"""Near-duplicate document detection using the Hamming distance between SimHash fingerprints.

Fingerprints are deduplicated first. Each one is then indexed by its key in every bit partition of a generalised
pigeonhole plan, and probes the keys within that partition's threshold. Tasks verify the candidate pairs in each
bucket and emit only a spanning forest of the resulting edges, so a dense group costs a few rows per member.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.columns import DOC_ID, TEXT, deduplicate_and_key, temp_column_name
from duebook.llm.pigeonhole import Partition, plan_search
from duebook.llm.simhash import (
    FINGERPRINT,
    SHINGLE_WORDS,
    to_signed_long,
    shingle_hashes,
    simhash,
)
from duebook.llm.tiles import BUCKET, SLICE_ROWS, tile_skewed_buckets
from duebook.operators.graph import component_roots
from duebook.operators.skew import salted_join, with_group_aggregates
from duebook.sources.scratch import stage

MAX_DISTANCE = 4

# Per-task limits: candidate pairs verified per batch, and spanning forest edges buffered before flushing.
_CANDIDATE_BATCH_SIZE = 2**20
_FOREST_EDGES = 2**18


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (the lowest id in its component).

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. Null texts and texts without
    words have fingerprint 0 and are matched like any other. Rows with the same id and text are deduplicated to one row.
    Null ids are ignored when taking the minimum, so a group with only null ids has a null ``component_id``.
    """
    documents, key = deduplicate_and_key(documents)
    groups = _assign_groups(documents, key, shingle_words, max_distance)
    return groups.select(DOC_ID, FINGERPRINT, "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the lowest id, unchanged, from each group found by :func:`find_near_duplicate_groups`.

    Ties on id are broken by a text hash, and null ids sort last.
    """
    documents, key = deduplicate_and_key(documents)
    groups = _assign_groups(documents, key, shingle_words, max_distance)
    key_col = temp_column_name()
    duplicates = stage(
        groups.filter(F.col("document") != F.col("keeper")).select(
            F.col("document").alias(key_col)
        )
    )
    # The duplicates grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting the texts.
    return documents.join(
        duplicates.hint("shuffle_hash"), key == F.col(key_col), "left_anti"
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    plan: Sequence[Partition],
    max_distance: int,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return edges (``node``, ``root``) spanning the components formed by distinct fingerprints within ``max_distance``."""
    fingerprint = F.col(FINGERPRINT)
    probes = [
        (i, to_signed_long(part.mask), to_signed_long(flip))
        for i, part in enumerate(plan)
        for flip in part.flips
    ]
    indices, masks, flips = (
        F.lit(np.array(values, np.int64)) for values in zip(*probes)
    )
    probes_df = fingerprints.select(
        fingerprint,
        F.inline(F.arrays_zip(indices, masks, flips)).alias("n", "mask", "flip"),
    )
    index_key = fingerprint.bitwiseAND(F.col("mask"))
    probe_key = index_key.bitwiseXOR(F.col("flip"))
    # Matching is symmetric, so only the larger of two nearby keys needs to probe the smaller.
    entries = probes_df.filter(probe_key <= index_key).select(
        F.xxhash64("n", probe_key).alias(BUCKET),
        (probe_key != index_key).alias("is_visitor"),
        fingerprint,
    )
    buckets = (
        tile_skewed_buckets(entries, FINGERPRINT, slice_rows)
        .repartition(BUCKET)
        .sortWithinPartitions(BUCKET, "is_visitor")
    )
    return buckets.mapInArrow(
        partial(_build_spanning_forest, max_distance=max_distance),
        "node long, root long",
    )


def _assign_groups(
    documents: DataFrame, key: Column, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each ``document`` with its id and fingerprint, plus the minimum document key and id of its group."""
    hashes = shingle_hashes(F.col(TEXT), shingle_words)
    doc_fingerprints = stage(simhash(documents, hashes, key.alias("document"), DOC_ID))
    min_aggs = [F.min("document").alias("document"), F.min(DOC_ID).alias(DOC_ID)]
    distinct_df = stage(doc_fingerprints.groupBy(FINGERPRINT).agg(*min_aggs))

    edges = find_near_duplicate_edges(
        distinct_df, plan_search(distinct_df, max_distance), max_distance
    )
    with_roots = distinct_df.join(
        component_roots(edges).toDF(FINGERPRINT, "root"), FINGERPRINT, "left"
    )
    with_roots = stage(with_roots.withColumn("root", F.coalesce("root", FINGERPRINT)))
    min_aggs = [F.min("document").alias("keeper"), F.min(DOC_ID).alias("component_id")]
    groups = with_group_aggregates(with_roots, "root", FINGERPRINT, *min_aggs).select(
        FINGERPRINT, "keeper", "component_id"
    )
    return salted_join(doc_fingerprints, groups, [FINGERPRINT])


def _build_spanning_forest(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    forest = np.empty((2, 0), np.int64)
    for candidates in _iter_candidate_pairs(batches):
        edges = candidates[
            :,
            np.bitwise_count((candidates[0] ^ candidates[1]).view(np.uint64))
            <= max_distance,
        ]
        if edges.size:
            forest = _to_star_edges(np.hstack([forest, edges]))
        if forest.shape[1] > _FOREST_EDGES:
            yield pa.record_batch(list(forest), ["node", "root"])
            forest = forest[:, :0]
    yield pa.record_batch(list(forest), ["node", "root"])


def _iter_candidate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Pair each entry with every earlier indexed entry in its bucket. Input must be sorted by bucket, probes last."""
    carryover = (np.empty(0, np.int64), np.empty(0, bool), np.empty(0, np.int64))
    for batch in batches:
        columns = [
            np.concatenate([old, new.to_numpy(zero_copy_only=False)])
            for old, new in zip(carryover, batch)
        ]
        buckets, is_probe, fingerprints = columns
        bucket_starts = np.searchsorted(buckets, buckets)
        num_indexed_before = np.cumsum(~is_probe) - ~is_probe
        pair_counts = num_indexed_before - num_indexed_before[bucket_starts]
        pair_counts[: len(carryover[0])] = 0

        rows = np.flatnonzero(pair_counts)
        for chunk in np.split(
            rows,
            np.flatnonzero(
                np.diff(np.cumsum(pair_counts[rows]) // _CANDIDATE_BATCH_SIZE)
            )
            + 1,
        ):
            counts = pair_counts[chunk]
            indexed_rows = np.arange(counts.sum()) + np.repeat(
                bucket_starts[chunk] - np.cumsum(counts) + counts, counts
            )
            yield np.stack(
                [np.repeat(fingerprints[chunk], counts), fingerprints[indexed_rows]]
            )
        carryover = tuple(
            column[(buckets == buckets[-1]) & ~is_probe] for column in columns
        )


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce each connected component to a star, with one edge from every other node to its minimum node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = roots != np.arange(len(nodes))
    return np.stack([nodes[is_non_root], nodes[roots[is_non_root]]])
