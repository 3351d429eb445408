"""Vectorised hashing of the words of many texts at once."""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
#: Bytes that are hashed at once; a longer word makes its part longer.
PART = 1 << 19


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Finds the words of texts (runs of the bytes that ``word_bytes`` marks) and hashes them."""

    def __init__(self, word_bytes: np.ndarray):
        self.word_bytes = word_bytes
        self.up, self.down = _powers(_BASE, PART), _powers(_INVERSE, PART)

    def _part(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(data) > len(self.up):
            self.up, self.down = _powers(_BASE, len(data)), _powers(_INVERSE, len(data))
        inside = self.word_bytes[data]
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        first, last = edges[::2], edges[1::2]
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * self.up[:len(data)], out=total[1:])
        return mix((total[last] - total[first]) * self.down[first]), first

    def hashes(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and the number of words of each text."""
        joined = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
        found, at, start = [], [], 0
        while start < len(joined):
            end = min(start + PART, len(joined))
            while end < len(joined) and self.word_bytes[joined[end - 1]]:
                step = np.flatnonzero(~self.word_bytes[joined[end:end + PART]])
                end = end + int(step[0]) + 1 if len(step) else min(end + PART, len(joined))
            words, first = self._part(joined[start:end])
            found.append(words)
            at.append(first + start)
            start = end
        if not found:
            return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
        bounds = np.cumsum([len(t) + 1 for t in texts])
        upto = np.searchsorted(np.concatenate(at), bounds)
        return np.concatenate(found), np.diff(upto, prepend=0)


def byte_table(separators: bytes) -> np.ndarray:
    """Marks every byte value except ``separators``."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


class WindowHasher:
    """Hashes of all windows of a fixed number of bytes, equal for equal windows."""

    def __init__(self, longest: int):
        self.up, self.down = _powers(_BASE, longest), _powers(_INVERSE, longest)

    def sums(self, data: np.ndarray) -> np.ndarray:
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * self.up[:len(data)], out=total[1:])
        return total

    def spans(self, sums: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hash of the bytes from each ``first`` up to, not including, ``last``."""
        return mix((sums[last] - sums[first]) * self.down[first])

    def windows(self, sums: np.ndarray, size: int) -> np.ndarray:
        return mix((sums[size:] - sums[:-size]) * self.down[:len(sums) - size])
