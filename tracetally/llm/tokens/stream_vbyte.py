"""Stream VByte codec (Lemire, Kurz and Rupp, 2018): one to four bytes per 32-bit integer.

Lengths are stored separately from the data as 2-bit codes, four per control byte. One table
lookup per control byte determines which of the 16 bytes of its four integers are stored.
"""

from __future__ import annotations

import numpy as np

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
_EXTRA_BYTES = np.arange(256)[:, None] >> _SHIFTS & 3
_IS_STORED = (np.arange(4) <= _EXTRA_BYTES[:, :, None]).reshape(256, 16)


def count_control_bytes(count: int) -> int:
    """Return the number of control bytes needed for ``count`` integers."""
    return (count + 3) // 4


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode unsigned integers and return the control bytes and data bytes."""
    padded = np.zeros(4 * count_control_bytes(len(values)), "<u4")
    padded[: len(values)] = values
    length_codes = sum((padded >= 2**bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(length_codes[i::4] << shift for i, shift in enumerate(_SHIFTS))
    data = padded.view(np.uint8).take(_stored_byte_indices(control, len(values)))
    return control.tobytes(), data.tobytes()


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode ``count`` integers from the output of :func:`encode`."""
    buffer = np.zeros(4 * count, np.uint8)
    buffer[_stored_byte_indices(np.frombuffer(control, np.uint8), count)] = (
        np.frombuffer(data, np.uint8)
    )
    return buffer.view("<u4")


def _stored_byte_indices(control: np.ndarray, count: int) -> np.ndarray:
    return np.flatnonzero(_IS_STORED.take(control, axis=0).ravel()[: 4 * count])
