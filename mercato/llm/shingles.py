"""Hashed word shingles of a text, computed on whole byte arrays."""

from __future__ import annotations

import numpy as np

SIZE = 3
_BASE = 0x9E3779B97F4A7C15
_LETTERS = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_MIX = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93,
                 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX[0]
    return (x ^ (x >> np.uint64(29))) * _MIX[1]


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    if n:
        steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class Shingler:
    """Sorted distinct 64-bit hashes of a text's runs of ``size`` words (5 at most)."""

    def __init__(self, size: int = SIZE):
        if not 1 <= size <= len(_MIX):
            raise ValueError(f"shingles have 1 to {len(_MIX)} words, not {size}")
        self.size = size
        self._up = self._down = np.empty(0, np.uint64)

    def words(self, text: str) -> np.ndarray:
        """One hash per word, with A-Z lower-cased; words end at ASCII white space. A word's
        hash is a polynomial in its bytes, read off running sums over the text."""
        data = np.frombuffer(text.encode().lower(), np.uint8)
        if len(data) > len(self._up):
            n = max(2 * len(self._up), len(data))
            self._up, self._down = _powers(_BASE, n), _powers(pow(_BASE, -1, 2**64), n)
        edges = np.flatnonzero(np.diff(~_SPACE[data], prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LETTERS[data] * self._up[:len(data)], dtype=np.uint64)])
        return _mix((sums[ends] - sums[starts]) * self._down[starts])

    def shingles(self, text: str | None) -> np.ndarray:
        """The text's set: fewer words than ``size`` are one shingle, no words none."""
        w = self.words(text) if text else np.empty(0, np.uint64)
        if not len(w):
            return w
        if len(w) < self.size:
            return _mix(np.array([int((w * _MIX[:len(w)]).sum(dtype=np.uint64)) ^ len(w)], np.uint64))
        n = len(w) - self.size + 1
        return np.unique(_mix(sum(w[i:i + n] * _MIX[i] for i in range(self.size))))
