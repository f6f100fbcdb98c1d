"""Partition suffixes so that those with equal windows always share a bucket.

A suffix's window is its first ``window`` bytes. The window's anchor is the position of its
minimiser, the k-gram with the smallest hash, which depends only on the window's contents
(winnowing; Schleimer et al., 2003). Adjacent suffixes usually share an anchor, so they are shuffled
together as one contiguous stretch of text, with the k-gram's hash as the bucket key.

A skewed bucket is split by anchor offset, the distance from the start of a suffix to its anchor.
Suffixes with similar offsets share a longer k-gram, whose hash is their sub-bucket key. At the last
level, the k-gram is the whole window.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from candlemill.llm.batches import mix64, parent_indices, concat_ranges, run_bounds

_FAN_OUT = 16
_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_MASK = 0xFFFF_FFFF


class Stretches(NamedTuple):
    """Runs of ``count`` consecutive suffixes from ``start``, in a batch of concatenated texts."""

    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray

    def only(self, selection: np.ndarray) -> "Stretches":
        return Stretches(*(column[selection] for column in self))


class StretchPartitioner:
    """Splits batches of texts into stretches and assigns them to buckets."""

    def __init__(self, window: int):
        self._window = window
        # Number of distinct anchor offsets that share a bucket at each level.
        self._widths = [1 << (max(1, window * 3 // 4).bit_length() - 1)]
        while self._widths[-1] > 1:
            self._widths.append(max(1, self._widths[-1] // _FAN_OUT))
        self._powers = self._inverses = self._sums = np.zeros(0, np.uint64)
        self._text = b""

    def at_every_level(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield the stretches' bucket keys and content hashes at each level that can be split."""
        stretches = self._anchored(data, offsets)
        for width in self._widths[:-1]:
            stretches, buckets = self._split(stretches, width)
            yield buckets, self._contents(stretches)

    def deal(
        self, data: np.ndarray, offsets: np.ndarray, hot_keys: np.ndarray
    ) -> Iterator[tuple]:
        """Yield stretches covering all suffixes, with their bucket keys and content hashes.

        ``hot_keys`` holds the keys of the skewed buckets to split, in ascending order.
        """
        stretches = self._anchored(data, offsets)
        for width in self._widths:
            stretches, buckets = self._split(stretches, width)
            hashes = self._contents(stretches)
            is_skewed = hot_keys.searchsorted(buckets) < hot_keys.searchsorted(
                buckets, "right"
            )
            is_final = ~is_skewed | (width == 1)
            yield stretches.only(is_final), buckets[is_final], hashes[is_final]
            if is_final.all():
                return
            stretches = stretches.only(~is_final)
            hashes = hashes[~is_final]
            # Duplicates are bucketed by content hash, so only one copy needs to be split further.
            _, first_indices, inverse_indices, counts = np.unique_all(hashes)
            is_duplicate = counts[inverse_indices] > 1
            yield stretches.only(is_duplicate), hashes[is_duplicate], hashes[
                is_duplicate
            ]
            stretches = stretches.only(first_indices)

    def _anchored(self, data: np.ndarray, offsets: np.ndarray) -> Stretches:
        """Load a batch and return its maximal runs of suffixes that share an anchor."""
        self._take(data)
        counts = np.maximum(np.diff(offsets) - self._window + 1, 0)
        if not counts.any():
            return Stretches(*np.zeros((3, 0), np.int64))
        kgram_length = self._window - self._widths[0] + 1
        minimisers = self._sums[kgram_length:] - self._sums[:-kgram_length]
        minimisers *= self._inverses[: len(minimisers)]
        minimisers &= ~np.uint64(_POSITION_MASK)
        minimisers |= np.arange(len(minimisers), dtype=np.uint64)
        for step in range(self._widths[0].bit_length() - 1):
            minimisers = np.minimum(minimisers[: -(1 << step)], minimisers[1 << step :])
        valid_starts = offsets[:-1][counts > 0]
        valid_ends = (offsets[:-1] + counts)[counts > 0]
        bounds = np.unique(
            np.concatenate([run_bounds(minimisers), valid_starts, valid_ends])
        )
        starts = bounds[:-1]
        is_valid = np.searchsorted(valid_starts, starts, "right") > np.searchsorted(
            valid_ends, starts, "right"
        )
        anchors = (minimisers[starts] & _POSITION_MASK).view(np.int64)
        return Stretches(starts, np.diff(bounds), anchors).only(is_valid)

    def _take(self, data: np.ndarray) -> None:
        """Precompute the rolling-hash prefix sums used to hash any substring."""
        if len(self._powers) < len(data):
            self._powers, self._inverses = (
                np.cumprod(np.full(len(data) * 9 // 8, base, np.uint64))
                for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
            )
        self._text = data.tobytes()
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=self._sums[1:])

    def _split(self, stretches: Stretches, width: int) -> tuple[Stretches, np.ndarray]:
        """Split stretches into anchor-offset bins of size ``width`` and hash their k-grams."""
        max_offset = stretches.anchor - stretches.start
        first_bin = (max_offset - stretches.count + 1) // width
        n_bins = max_offset // width - first_bin + 1
        start, count, anchor = stretches.only(parent_indices(n_bins))
        anchor_offset = concat_ranges(first_bin, n_bins) * width
        kgram_start = anchor - anchor_offset
        first = np.maximum(kgram_start - width + 1, start)
        end = np.minimum(kgram_start + 1, start + count)
        sums = (
            self._sums[kgram_start + self._window - width + 1] - self._sums[kgram_start]
        )
        buckets = mix64(
            mix64(sums * self._inverses[kgram_start]) + anchor_offset.view(np.uint64)
        )
        return Stretches(first, end - first, anchor), buckets.view(np.int64)

    def _contents(self, stretches: Stretches) -> np.ndarray:
        ends = stretches.start + stretches.count + self._window - 1
        spans = (
            self._text[a:b] for a, b in zip(stretches.start.tolist(), ends.tolist())
        )
        return np.fromiter(map(xxh3_64_intdigest, spans), np.uint64, len(ends)).view(
            np.int64
        )
