"""Binary codes for vectors, and multi-index hashing over them (Norouzi et al., 2014)."""

from collections.abc import Iterator

import numpy as np

from candlemill.llm.batches import lengths_to_offsets, concat_ranges

SUBSTRING_BITS = 16

_KEYS_PER_TABLE = 1 << SUBSTRING_BITS
_ITQ_ITERATIONS = 30


def learn_rotation(sample: np.ndarray, bits: int) -> np.ndarray:
    """Learn a projection with low binarisation error, by iterative quantisation (Gong et al., 2013).

    It is orthonormal and the sample isn't centred, so Hamming distance still estimates the angle.
    """
    unit_vectors = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    rotation = _orthonormalise(
        np.random.default_rng(0).normal(size=(sample.shape[1], bits))
    )
    for _ in range(_ITQ_ITERATIONS):
        # Adding the previous rotation determines the directions that the sample doesn't span.
        rotation = _orthonormalise(
            unit_vectors.T @ np.sign(unit_vectors @ rotation) + rotation
        )
    return rotation


def compute_binary_codes(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Return the sign bits of each rotated vector, packed into a row of bytes."""
    return np.packbits(vectors @ rotation > 0, axis=1)


class MultiIndex:
    """An index with one hash table per code substring. Code length must be a multiple of 64 bits."""

    def __init__(self, codes: np.ndarray):
        self._words = np.ascontiguousarray(codes.view("<u8").T)
        substrings = codes.view("<u2")
        self._tables = _KEYS_PER_TABLE * np.arange(substrings.shape[1])
        keys = (substrings + self._tables).ravel()
        bucket_sizes = np.bincount(keys, minlength=_KEYS_PER_TABLE * len(self._tables))
        rows = np.argsort(substrings.T, kind="stable").ravel()
        # Probing is memory-bound, so store the tables in the smallest dtypes that fit.
        self._sizes, self._starts, self._rows = (
            array.astype(np.min_scalar_type(array.max()))
            for array in (bucket_sizes, lengths_to_offsets(bucket_sizes), rows)
        )
        popcounts = np.bitwise_count(np.arange(_KEYS_PER_TABLE))
        self._flips = [
            np.flatnonzero(popcounts == count) for count in range(SUBSTRING_BITS + 1)
        ]

    def rings(self, code: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield increasing Hamming radii, each with all rows within it that weren't yielded before.

        By the pigeonhole principle, a code that differs in fewer than ``tables * (n + 1)`` bits
        differs in at most ``n`` bits of some substring, and probing that table finds it.
        """
        keys = code.view("<u2") + self._tables
        seen = np.zeros(self._words.shape[1], bool)
        distances = np.full(len(seen), -1, np.int16)
        for n_flipped, flip_masks in enumerate(self._flips):
            probes = (keys[:, None] ^ flip_masks).ravel()
            probes = probes.compress(self._sizes.take(probes) > 0)
            entries = concat_ranges(
                self._starts.take(probes), self._sizes.take(probes).astype(np.int64)
            )
            previously_seen = seen.copy()
            seen.put(self._rows.take(entries), True)
            new_rows = np.flatnonzero(seen != previously_seen)
            differing_bits = (
                self._words.take(new_rows, axis=1) ^ code.view("<u8")[:, None]
            )
            distances[new_rows] = np.bitwise_count(differing_bits).sum(
                axis=0, dtype=np.int16
            )
            min_distance = len(self._tables) * n_flipped
            radius = len(self._tables) * (n_flipped + 1) - 1
            yield radius, np.flatnonzero(
                (distances >= min_distance) & (distances <= radius)
            )


def _orthonormalise(matrix: np.ndarray) -> np.ndarray:
    """Return the nearest matrix with orthonormal rows or columns."""
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt
