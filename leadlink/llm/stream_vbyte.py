"""Stream VByte encoding of unsigned 32-bit integers (Lemire, Kurz and Rupp, 2018).

Each value takes one to four data bytes. Its length is a two-bit code, and four codes are packed into one byte
of a separate control stream. A lookup table maps each control byte to a mask of which of the 16 bytes are stored.
"""

from __future__ import annotations

import numpy as np

_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
_STORED_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)
_DATA_BYTES = _LENGTHS.sum(axis=1)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` as control bytes and data bytes, zero-padding the input to a multiple of four values."""
    padded = np.pad(values.astype("<u4", copy=False), (0, -len(values) % 4))
    codes = (padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return control, padded.view(np.uint8).compress(
        _STORED_BYTE_MASKS.take(control, axis=0).ravel()
    )


def data_size(control: np.ndarray) -> int:
    """Return the number of data bytes described by the control bytes."""
    return int(_DATA_BYTES[control].sum())


def decode(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode four values per control byte, including any padding."""
    decoded_bytes = np.zeros(len(control) * 16, np.uint8)
    decoded_bytes[np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))] = data
    return decoded_bytes.view("<u4")
