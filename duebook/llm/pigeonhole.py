"""Plan a Hamming-distance search using the generalised pigeonhole principle.

Split the bits into ``m`` partitions and assign thresholds of at least -1 that sum to ``distance - m + 1``. Two
fingerprints within ``distance`` bits are then within the threshold on at least one partition (Qin et al., "GPH:
Similarity Search in Hamming Space", 2018). Any such plan finds every pair, so estimates only affect the cost.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.simhash import BITS, FINGERPRINT

# Three partitions work for up to a few hundred million fingerprints; two give keys long enough for many billions.
PARTITION_COUNTS = (2, 3)
# Cost of shuffling one probe, relative to verifying one candidate.
PROBE_COST = 100

# Number of pairs sampled per fingerprint to estimate the distance distribution on each bit partition.
_SAMPLE_PAIRS_PER_ROW = 16


class Partition(NamedTuple):
    """A set of bit positions and the maximum Hamming distance between candidates on them (-1 if unused)."""

    bits: tuple[int, ...]
    threshold: int

    @property
    def mask(self) -> int:
        return _bit_mask(self.bits)

    @property
    def flips(self) -> list[int]:
        """All XOR masks that flip at most ``threshold`` of this partition's bits."""
        return [
            _bit_mask(flipped)
            for count in range(self.threshold + 1)
            for flipped in combinations(self.bits, count)
        ]


def plan_search(
    fingerprints: DataFrame,
    distance: int,
    partition_counts: Sequence[int] = PARTITION_COUNTS,
) -> list[Partition]:
    """Choose the lowest-cost partitions and thresholds for joining distinct fingerprints, using global statistics."""
    moments = _sum_over_batches(fingerprints, _bit_moments, (BITS + 1, BITS + 1))
    layouts = [
        group_correlated_bits(_correlations(moments), count)
        for count in partition_counts
    ]
    groups = [group for layout in layouts for group in layout]
    histograms = _sum_over_batches(
        fingerprints,
        lambda values: _sample_distance_histograms(values, groups),
        (len(groups), BITS + 1),
    )
    costs = {
        group: _estimate_threshold_costs(len(group), hist, moments[-1, -1], distance)
        for group, hist in zip(groups, histograms)
    }

    plans = (
        (*allocate_thresholds([costs[group] for group in layout], distance), layout)
        for layout in layouts
    )
    _, thresholds, layout = min(plans)
    return list(map(Partition, layout, thresholds))


def group_correlated_bits(
    correlations: np.ndarray, num_groups: int
) -> list[tuple[int, ...]]:
    """Split the bits into evenly sized groups, greedily adding the unassigned bit most correlated with each group.

    Correlated bits are less discriminative, so grouping them together makes the other groups more selective.
    """
    abs_corr = np.abs(correlations) * (1 - np.eye(len(correlations)))
    unassigned = list(range(len(correlations)))
    groups = []
    for remaining_groups in range(num_groups, 0, -1):
        group: list[int] = []
        for _ in range(math.ceil(len(unassigned) / remaining_groups)):
            group.append(
                unassigned.pop(
                    abs_corr[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(tuple(sorted(group)))
    return groups


def allocate_thresholds(
    costs: Sequence[Sequence[float]], distance: int
) -> tuple[float, tuple[int, ...]]:
    """Return the minimum total cost and its thresholds, given ``costs[partition][t]`` for ``t`` in 0..``distance``.

    Uses dynamic programming. A threshold of ``t`` covers ``t + 1`` of the ``distance + 1`` bit differences that must
    be ruled out. ``best[n]`` is the lowest-cost allocation that covers ``n`` with the partitions processed so far.
    """
    best = [(0.0, ())] + [(math.inf, ())] * (distance + 1)
    for partition_costs in costs:
        coverage_costs = [0.0, *partition_costs]
        best = [
            min(
                (best[n - k][0] + coverage_costs[k], (*best[n - k][1], k - 1))
                for k in range(n + 1)
            )
            for n in range(distance + 2)
        ]
    return best[-1]


def _estimate_threshold_costs(
    num_bits: int, histogram: np.ndarray, num_fingerprints: int, distance: int
) -> list[float]:
    """Estimate the per-fingerprint cost of each threshold on a partition, in units of candidate verifications."""
    probes = np.cumsum(
        [float(math.comb(num_bits, num_flips)) for num_flips in range(distance + 1)]
    )
    # Sampling can't resolve very small match rates, so use the rate for independent bits as a lower bound.
    match_rate = np.maximum(
        np.cumsum(histogram)[: distance + 1] / max(histogram.sum(), 1),
        probes / 2.0**num_bits,
    )
    return (match_rate * num_fingerprints / 2 + PROBE_COST * (probes + 1) / 2).tolist()


def _sum_over_batches(
    fingerprints: DataFrame,
    count_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply ``count_fn`` to every batch of fingerprints and sum the resulting fixed-shape arrays."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (count_fn(batch[0].to_numpy().view(np.uint64)) for batch in batches),
            np.zeros(shape, np.int64),
        )
        yield pa.record_batch({"cell": np.arange(total.size), "count": total.ravel()})

    partial_sums = fingerprints.select(FINGERPRINT).mapInArrow(
        sum_partition, "cell long, count long"
    )
    total = np.zeros(shape, np.int64)
    for cell, count in partial_sums.groupBy("cell").agg(F.sum("count")).collect():
        total.flat[cell] = count
    return total


def _bit_moments(values: np.ndarray) -> np.ndarray:
    """Return the co-occurrence matrix of set bits. An extra always-set bit provides per-bit counts and the total."""
    bits = np.ones((len(values), BITS + 1))
    bits[:, :BITS] = values[:, None] >> np.arange(BITS, dtype=np.uint64) & np.uint64(1)
    return (bits.T @ bits).astype(np.int64)


def _correlations(moments: np.ndarray) -> np.ndarray:
    frequencies = moments / max(moments[-1, -1], 1)
    covariances = frequencies[:BITS, :BITS] - np.outer(
        frequencies[-1, :BITS], frequencies[-1, :BITS]
    )
    stddev = np.sqrt(np.diag(covariances)) + 1e-9
    return covariances / np.outer(stddev, stddev)


def _sample_distance_histograms(
    values: np.ndarray, groups: Sequence[tuple[int, ...]]
) -> np.ndarray:
    """Return a Hamming-distance histogram for each bit group, computed over randomly sampled pairs."""
    values = np.random.default_rng(0).permutation(values)
    differences = np.concatenate(
        [values[lag:] ^ values[:-lag] for lag in range(1, _SAMPLE_PAIRS_PER_ROW + 1)]
    )
    distances = (
        np.bitwise_count(differences & np.uint64(_bit_mask(group))) for group in groups
    )
    return np.array(
        [
            np.bincount(group_distances, minlength=BITS + 1)
            for group_distances in distances
        ]
    )


def _bit_mask(bits: Sequence[int]) -> int:
    return sum(1 << bit for bit in bits)
