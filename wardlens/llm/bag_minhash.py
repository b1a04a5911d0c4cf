"""BagMinHash (Ertl, 2018): signatures whose components match with probability equal to weighted Jaccard similarity.

Weights are integers. Each unit weight level of each element has a rate-1 Poisson process, seeded only by the element,
whose points are each assigned to a random component. An element contributes the levels up to its weight, and each
component keeps its earliest point. Two bags keep the same point exactly when it comes from a level they share.

Levels are organized hierarchically, so a weight of w needs about log w processes rather than w. One process runs for
each of the ranges (0, 1], (1, 2], (2, 4] and so on, and random bits bisect the range to select each point's level.
A process stops once it passes a time horizon by which all components of its bag are filled.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wardlens.llm.arrays import GOLDEN_RATIO_64, list_element_indices, mix64
from wardlens.llm.words import TokenizedTexts

_EMPTY_SENTINEL = np.iinfo(np.uint64).max
# Even a single-element bag needs thousands of points, so limit how many bags are sampled at once.
_BAG_BATCH_SIZE = 256


class Bags(NamedTuple):
    """One multiset per text: its sorted distinct `elements` and their `weights`. `sizes` holds each total weight."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, shingle_size: int) -> "Bags":
        shingles, offsets = TokenizedTexts(texts).shingles(shingle_size)
        for start, stop in zip(offsets, offsets[1:]):
            shingles[start:stop].sort()
        is_run_start = np.ones(len(shingles) + 1, bool)
        is_run_start[1:-1] = shingles[1:] != shingles[:-1]
        is_run_start[offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        return cls(
            shingles[run_starts[:-1]],
            np.diff(run_starts),
            np.searchsorted(run_starts, offsets),
            np.diff(offsets),
        )

    def similarity(self, left: int, right: int) -> float:
        """Return the exact weighted Jaccard similarity of two bags, or 1 if both are empty."""
        left_slice, right_slice = (
            slice(*self.bounds[bag_idx : bag_idx + 2]) for bag_idx in (left, right)
        )
        _, left_idx, right_idx = np.intersect1d(
            self.elements[left_slice],
            self.elements[right_slice],
            True,
            return_indices=True,
        )
        intersection = np.minimum(
            self.weights[left_slice][left_idx], self.weights[right_slice][right_idx]
        ).sum()
        union = self.sizes[left] + self.sizes[right] - intersection
        return intersection / union if union else 1.0


def compute_signatures(bags: Bags, signature_size: int) -> np.ndarray:
    """Return one signature of `signature_size` components per bag. All empty bags have the same signature."""
    bag_idx = np.repeat(np.arange(len(bags.sizes)), np.diff(bags.bounds))
    element_idx, range_idx = list_element_indices(np.frexp(bags.weights - 1)[1] + 1)
    range_start = (1 << range_idx) >> 1
    seeds = mix64(bags.elements[element_idx] + range_idx.astype(np.uint64))
    processes = (
        bag_idx[element_idx],
        seeds,
        np.maximum(range_start, 1),
        bags.weights[element_idx] - range_start,
    )

    min_points = np.full((len(bags.sizes), signature_size), _EMPTY_SENTINEL)
    # Most bags fill every component within this horizon. The rest are retried with the horizon doubled.
    horizon = (
        signature_size * (math.log(signature_size) + 2) / np.maximum(bags.sizes, 1)
    )
    while len(processes[0]):
        batch_offsets = np.searchsorted(
            processes[0], range(_BAG_BATCH_SIZE, len(min_points), _BAG_BATCH_SIZE)
        )
        for batch in zip(*(np.split(values, batch_offsets) for values in processes)):
            _sample_points_until(horizon, min_points, *batch)
        is_unfinished = (min_points == _EMPTY_SENTINEL).any(axis=1)[processes[0]]
        processes, horizon = [
            values[is_unfinished] for values in processes
        ], 2 * horizon
    return min_points.astype(np.uint32)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into `num_bands` equal LSH bands and hash each band to a 64-bit key."""
    keys = np.tile(np.arange(num_bands, dtype=np.uint64), (len(signatures), 1))
    for components in signatures.reshape(len(signatures), num_bands, -1).transpose(
        2, 0, 1
    ):
        keys = mix64(keys * GOLDEN_RATIO_64 + components)
    return keys.view(np.int64)


def _sample_points_until(
    horizon: np.ndarray,
    min_points: np.ndarray,
    bag_idx: np.ndarray,
    seed: np.ndarray,
    rate: np.ndarray,
    num_levels: np.ndarray,
) -> None:
    """Update `min_points` in place with the points before each bag's horizon.

    Only points in the first `num_levels` levels of their process's range count. Each is packed as its time in the
    high 32 bits and an identifier in the low 32 bits. Active processes draw twice as many points on each iteration.
    """
    current_time = np.zeros(len(bag_idx))
    num_drawn = 0
    while len(bag_idx):
        draws = mix64(
            seed
            + np.arange(num_drawn + 1, 2 * num_drawn + 2, dtype=np.uint64)[:, None]
            * GOLDEN_RATIO_64
        )
        arrival_times = (
            current_time
            - np.cumsum(np.log(((draws >> 11).view(np.int64) + 1) * 2.0**-53), axis=0)
            / rate
        )
        is_before_horizon = arrival_times < horizon[bag_idx]
        point_idx = np.flatnonzero(is_before_horizon)
        process_idx = point_idx % len(bag_idx)
        bits = mix64(draws.ravel()[point_idx])
        is_within_weight = (
            bits.view(np.int64) & (rate[process_idx] - 1) < num_levels[process_idx]
        )
        component_idx = ((bits >> 32) * min_points.shape[1] >> 32).view(np.int64)
        packed_points = (
            arrival_times.ravel()[point_idx]
            .astype(np.float32)
            .view(np.uint32)
            .astype(np.uint64)
            << 32
            | bits & 0xFFFFFFFF
        )
        np.minimum.at(
            min_points.ravel(),
            (bag_idx[process_idx] * min_points.shape[1] + component_idx)[
                is_within_weight
            ],
            packed_points[is_within_weight],
        )
        active_idx = np.flatnonzero(is_before_horizon[-1])
        current_time, bag_idx, seed, rate, num_levels = (
            values[active_idx]
            for values in (arrival_times[-1], bag_idx, seed, rate, num_levels)
        )
        num_drawn += len(draws)
