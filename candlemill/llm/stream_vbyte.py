"""Stream VByte codec (Lemire et al., 2018): stores each uint32 in one to four bytes.

Byte lengths are stored separately from the data, four per control byte. A lookup table maps each
control byte to a mask of which of its values' sixteen bytes are stored, so decoding takes one
lookup and one masked copy.
"""

import numpy as np

GROUP_SIZE = 4

_BYTE_LENGTHS = 1 + (np.arange(256)[:, None] >> 2 * np.arange(GROUP_SIZE) & 3)
_STORED_BYTE_MASKS = (np.arange(4) < _BYTE_LENGTHS[:, :, None]).reshape(
    256, 4 * GROUP_SIZE
)

DATA_BYTES = _BYTE_LENGTHS.sum(axis=1)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as control and data bytes. Their count must be a multiple of ``GROUP_SIZE``."""
    values = np.ascontiguousarray(values, "<u4")
    codes = sum((values >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return control, values.view(np.uint8)[_stored_byte_indices(control)]


def decode(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode the control and data bytes produced by ``encode``."""
    values = np.zeros(GROUP_SIZE * len(control), "<u4")
    values.view(np.uint8)[_stored_byte_indices(control)] = data
    return values


def _stored_byte_indices(control: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))
