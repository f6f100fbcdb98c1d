"""Arrow batches as flat NumPy arrays, for the steps that run inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

Batches = Iterable[pa.RecordBatch]
RaggedArray = tuple[np.ndarray, np.ndarray]

_ROW_OVERHEAD_BYTES = 256


def rebatch_by_size(
    batches: Batches, column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of a column; no row is cut."""
    for batch in batches:
        before = flat(batch[column])[1][:-1] + _ROW_OVERHEAD_BYTES * np.arange(
            len(batch)
        )
        for start, end in pairwise(run_bounds(before // limit)):
            yield batch.slice(start, end - start)


def rebatch_by_group(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Recut sorted batches so that none ends inside a group. Groups must be of bounded size."""
    held = []
    for batch in filter(len, batches):
        last_start = run_bounds(batch[key].to_numpy())[-2]
        if last_start or (held and held[-1][key][0] != batch[key][0]):
            yield pa.concat_batches([*held, batch.slice(0, last_start)])
            held = []
        held.append(batch.slice(last_start))
    if held:
        yield pa.concat_batches(held)


def flat(column: pa.Array, dtype: str = "u1") -> RaggedArray:
    """The contents of a string or binary column end to end, and where each row starts and ends."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat``."""
    offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def delete_elements(
    data: np.ndarray, offsets: np.ndarray, places: np.ndarray
) -> RaggedArray:
    """Flat rows less the elements at these ascending places."""
    return np.delete(data, places), offsets - np.searchsorted(places, offsets)


def to_bytes_list(column: pa.Array) -> list[bytes]:
    """The rows of a string or binary column."""
    return column.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start and end when they lie end to end."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each pair, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of pieces that lie end to end, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any key."""
    starts = np.ones(len(keys[0]), bool)
    starts[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return starts


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Where the runs of rows with equal keys start and end."""
    return np.append(np.flatnonzero(run_starts(*keys)), len(keys[0]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def is_space(data: np.ndarray) -> np.ndarray:
    """Whether each byte is ASCII white space."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of the texts, with A-Z in lower case, and where each text's start and end."""
    data, offsets = flat(texts)
    inside = ~is_space(data)
    opens = np.append(True, ~inside)
    opens[offsets] = True
    opens = opens[:-1] & inside
    letters = data[inside]
    letters |= ((letters >= ord("A")) & (letters <= ord("Z"))).view(
        np.uint8
    ) * np.uint8(0x20)
    words = to_binary_array(
        letters, np.append(np.flatnonzero(opens[inside]), len(letters))
    )
    return words.dictionary_encode(), np.searchsorted(np.flatnonzero(opens), offsets)
