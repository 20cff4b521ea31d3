"""Words by number."""

from __future__ import annotations

import numpy as np


class Vocabulary:
    """Numbers of words, by their hashes in rising order."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.append(hashes, np.uint64(0xFFFFFFFFFFFFFFFF))
        self.shift = np.uint64(64 - max(1, len(hashes).bit_length()))
        self.first = np.searchsorted(hashes, np.arange(1 << int(64 - self.shift)).astype(np.uint64) << self.shift)

    def find(self, h: np.ndarray) -> np.ndarray:
        """Number of each word, or -1."""
        at = self.first[h >> self.shift]
        live = np.flatnonzero(self.hashes[at] < h)
        while len(live):
            at[live] += 1
            live = live[self.hashes[at[live]] < h[live]]
        return np.where((self.hashes[at] == h) & (at < len(self.hashes) - 1), at, -1)
