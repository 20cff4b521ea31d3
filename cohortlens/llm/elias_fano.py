"""Rising lists of numbers in few bytes, by the method of Elias and Fano.

The low bits of each number stand as they are.  The high bits are gaps in a row of bits:
a one for each number, after as many zeros as its high part.  A list of n numbers below
2**bits takes about n * (2 + bits - log2(n)) bits.
"""

from __future__ import annotations

import numpy as np


def packed(values: np.ndarray, bits: int) -> bytes:
    """A rising list of unsigned numbers below 2**bits."""
    n = len(values)
    width = max(0, bits - max(n, 1).bit_length() + 1)
    places = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
    row = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
    row[places] = 1
    # Whole bytes of the low part first, then the bits left over.
    low = values.astype("<u8").view(np.uint8).reshape(n, 8)
    rest = np.unpackbits(low[:, width // 8 : width // 8 + 1], axis=1, count=width % 8, bitorder="little") if width % 8 else low[:, :0]
    head = np.array([n, width], "<u4").tobytes()
    return b"".join([head, low[:, : width // 8].tobytes(), np.packbits(rest, bitorder="little").tobytes(), np.packbits(row, bitorder="little").tobytes()])


def unpacked(raw: bytes) -> np.ndarray:
    """The list of `packed`."""
    n, width = np.frombuffer(raw, "<u4", 2).tolist()
    data, whole, left = np.frombuffer(raw, np.uint8, offset=8), width // 8, width % 8
    low = np.zeros((n, 8), np.uint8)
    low[:, :whole] = data[: n * whole].reshape(n, whole)
    at = n * whole + -(-n * left // 8)
    if left:
        bits = np.unpackbits(data[n * whole : at], count=n * left, bitorder="little").reshape(n, left)
        low[:, whole] = np.packbits(bits, axis=1, bitorder="little")[:, 0]
    high = np.flatnonzero(np.unpackbits(data[at:], bitorder="little")) - np.arange(n)
    return (high.astype(np.uint64) << np.uint64(width)) | low.view("<u8").ravel()
