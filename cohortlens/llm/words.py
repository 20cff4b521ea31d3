"""Words and word n-grams of Arrow string arrays, as numpy arrays.

Spark hands these helpers one Arrow batch at a time.  `pieces` cuts a batch so
that temporary arrays stay small whatever the batch size; a single longer text is
a piece of its own.  Hashes are 64 bits wide, the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 2_000_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)
ROLL = np.uint64(0xD6E8FEB86659FD93)
ROLL_INVERSE = np.uint64(pow(int(ROLL), -1, 1 << 64))

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Words:
    """Words of some texts in order; `doc` is the text's position in its array."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    docs: int

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        lanes = np.lib.stride_tricks.as_strided(padded[:8].view(np.uint64), (len(padded) - 7,), (1,))
        left = self.end - self.start
        at, h = self.start.copy(), left.astype(np.uint64) * FACTOR
        live = slice(None)
        while True:
            cut = (8 - np.minimum(left[live], 8)).astype(np.uint64) * np.uint64(8)
            h[live] = mix(h[live] ^ (lanes[at[live]] << cut))
            live = np.flatnonzero(left > 8)
            if not len(live):
                return h
            left = left - 8
            at = at + 8


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h * FACTOR
    h ^= h >> np.uint64(29)
    h *= ROLL
    h ^= h >> np.uint64(32)
    return h


def pieces(texts: pa.Array, size: int = PIECE_BYTES) -> Iterator[pa.Array]:
    """Slices of a string array of about `size` bytes; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("")
    ends = offsets(texts)
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
        yield texts.slice(at, upto - at)
        at = upto


def offsets(texts: pa.Array) -> np.ndarray:
    """Where each text begins in the array's bytes, and the end of the last."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(1, np.int64)
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


def split(texts: pa.Array, lower: bool = False, kinds: np.ndarray | None = None) -> Words:
    """Words between ASCII white space; `lower` turns A-Z into a-z.

    kinds: a class for each of the 256 byte values, 0 for space.  A word then also
    ends where the class changes.
    """
    cut = offsets(texts)
    raw = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(raw, np.uint8)[cut[0] : cut[-1]] if raw is not None else np.zeros(0, np.uint8)
    cut = cut - cut[0]
    if lower:
        data = _LOWER[data]
    first = np.zeros(len(data) + 1, bool)
    first[cut] = True
    if kinds is None:
        inside = ~_SPACE[data]
        first[1:-1] |= inside[1:] & ~inside[:-1]
        last = first[1:].copy()
        last[:-1] |= inside[:-1] & ~inside[1:]
    else:
        kind = kinds[data]
        inside = kind > 0
        first[1:-1] |= kind[1:] != kind[:-1]
        last = first[1:].copy()
        last[-1:] = True
    start = np.flatnonzero(first[:-1] & inside)
    end = np.flatnonzero(last & inside) + 1
    return Words(data, start, end, np.searchsorted(cut, start, "right") - 1, len(texts))


def windows(hashes: np.ndarray, doc: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hashes of every n consecutive words of one text, and where each begins."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if n <= 6:
        h = np.zeros(count, np.uint64)
        for k in range(n):
            h = h * ROLL + hashes[k : k + count]
    else:
        powers = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(hashes) - 1, ROLL)]))
        total = np.concatenate([[np.uint64(0)], np.cumsum(hashes * powers)])
        back = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(count - 1, ROLL_INVERSE)]))
        h = (total[n:] - total[:-n]) * back
    at = np.flatnonzero(doc[:count] == doc[n - 1 :])
    return mix(h[at]), at
