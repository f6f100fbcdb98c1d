"""BagMinHash (Ertl, 2018): signatures whose slot match rate estimates weighted Jaccard similarity.

Weights are integers. Each unit of an element's weight has its own Poisson process, seeded only by
the element and the unit, whose points are assigned to random slots. Each slot stores its minimum
arrival time.

Units are not enumerated individually. A single process represents a range of units and is split in
two only if it has a point early enough to affect the signature, so large weights add little cost.
"""

import math
from typing import NamedTuple

import numpy as np

from candlemill.llm.batches import (
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

# Times are integer ticks, so sums are exact and a given point has the same time in every bag.
_TICKS_PER_UNIT_TIME = 1 << 40
_INFINITE_TIME = np.iinfo(np.int64).max
_SPLITMIX_GAMMA = 0x9E3779B97F4A7C15


class _Processes(NamedTuple):
    """Poisson processes and their next arrival times, stored as parallel arrays.

    Each process covers ``width`` weight units, of which the first ``held`` fall within the
    element's weight in that bag.
    """

    seed: np.ndarray
    time: np.ndarray
    bag: np.ndarray
    width: np.ndarray
    held: np.ndarray

    def only(self, selection: np.ndarray) -> "_Processes":
        selection = np.flatnonzero(selection)
        return _Processes(*(column[selection] for column in self))


def compute_signatures(
    elements: np.ndarray, weights: np.ndarray, bag_sizes: np.ndarray, n_slots: int
) -> np.ndarray:
    """Return a signature of ``n_slots`` minimum arrival times for each bag.

    ``elements`` holds the 64-bit elements of all bags, concatenated, with lengths ``bag_sizes``.

    Only points up to a time horizon are sampled. The horizon is doubled for bags that still have
    an empty slot, so the result is the same as sampling every point.
    """
    bag_ids = parent_indices(bag_sizes)
    total_weights = np.maximum(np.bincount(bag_ids, weights, len(bag_sizes)), 1)
    horizon = (
        _TICKS_PER_UNIT_TIME * n_slots * (math.log(n_slots) + 2) / total_weights
    ).astype(np.int64) + 1
    signatures = np.full((len(bag_sizes), n_slots), _INFINITE_TIME)
    processes = _init_processes(elements, weights, bag_ids)
    while len(processes.bag):
        _sample_points(
            _split_to_unit_processes(processes, horizon), horizon, signatures
        )
        processes = processes.only((signatures.max(axis=1) > horizon)[processes.bag])
        horizon *= 2
    return signatures


def _init_processes(
    elements: np.ndarray, weights: np.ndarray, bag_ids: np.ndarray
) -> _Processes:
    """Create the top-level processes, covering weight units 1, 2, 3-4, 5-8 and so on."""
    n_levels = np.frexp(weights - 1)[1] + 1
    element_idx = parent_indices(n_levels)
    level = concat_ranges(0, n_levels)
    lower_bound = (1 << level) >> 1
    width = np.maximum(lower_bound, 1)
    seed = mix64(mix64(elements)[element_idx] + level.view(np.uint64) * _SPLITMIX_GAMMA)
    return _Processes(
        seed,
        _sample_exponential(seed) // width,
        bag_ids[element_idx],
        width,
        weights[element_idx] - lower_bound,
    )


def _split_to_unit_processes(processes: _Processes, horizon: np.ndarray) -> _Processes:
    """Split processes into single units, pruning any beyond the horizon or the element's weight."""
    units = []
    while len(processes.bag):
        is_active = (processes.time <= horizon[processes.bag]) & (processes.held > 0)
        units.append(processes.only(is_active & (processes.width == 1)))
        seed, time, bag, width, remaining_weight = processes.only(
            is_active & (processes.width > 1)
        )
        width, inheriting_side = width // 2, seed & 1
        children = []
        for side in (0, 1):
            # One child inherits the parent's point. The process is memoryless, so the other
            # child draws a new waiting time starting from that point.
            child_seed = mix64(seed - (side + 1))
            child_time = time + np.where(
                inheriting_side == side, 0, _sample_exponential(child_seed) // width
            )
            children.append(
                _Processes(
                    child_seed, child_time, bag, width, remaining_weight - side * width
                )
            )
        processes = _concat_processes(children)
    return _concat_processes(units)


def _sample_points(
    units: _Processes, horizon: np.ndarray, signatures: np.ndarray
) -> None:
    n_slots = signatures.shape[1]
    while len(units.bag):
        counts = (horizon[units.bag] - units.time) // _TICKS_PER_UNIT_TIME + 1
        unit_idx = parent_indices(counts)
        offsets = lengths_to_offsets(counts)
        states = (
            units.seed[unit_idx]
            + concat_ranges(1, counts).view(np.uint64) * _SPLITMIX_GAMMA
        )
        random_bits = mix64(states)
        cumulative_wait = lengths_to_offsets(_sample_exponential(random_bits))
        base_time = units.time - cumulative_wait[offsets[:-1]]
        flat_idx = (units.bag * n_slots)[unit_idx] + (
            (random_bits & 0xFFFF) * n_slots >> 16
        ).view(np.int64)
        np.minimum.at(
            signatures.ravel(), flat_idx, base_time[unit_idx] + cumulative_wait[:-1]
        )
        units = units._replace(
            seed=states[offsets[1:] - 1], time=base_time + cumulative_wait[offsets[1:]]
        )
        units = units.only(units.time <= horizon[units.bag])


def _sample_exponential(random_bits: np.ndarray) -> np.ndarray:
    """Convert the upper 48 random bits to unit-rate exponential waiting times, in ticks."""
    uniform = ((random_bits >> 16).view(np.int64) + 0.5) * 2.0**-48
    return (np.log(uniform) * -_TICKS_PER_UNIT_TIME).astype(np.int64)


def _concat_processes(parts: list[_Processes]) -> _Processes:
    return _Processes(*map(np.concatenate, zip(*parts)))
