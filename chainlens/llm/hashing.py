"""Word hashes of a whole batch of texts at once, on flat numpy arrays.

A batch is one long byte array; words, n-grams and documents are ranges in it. This keeps
the work per word at a few vectorised steps instead of a Python call."""

from __future__ import annotations

import numpy as np

_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (splitmix finaliser)."""
    x = np.asarray(x, _U)
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTES = mix(np.arange(1, 257, dtype=_U) * _U(0x9E3779B97F4A7C15))
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(max(n, 1), _U(base))
    out[0] = _U(1)
    return np.multiply.accumulate(out)


class Words:
    """The words of a batch of texts (null counts as empty).

    ``hashes``: one 64-bit hash per word; ``first``: index of each text's first word, with
    the number of all words at the end; ``begin``, ``end``: byte ranges in ``data``."""

    def __init__(self, texts: list[str | None]):
        raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        # a space after each text keeps words of neighbouring texts apart
        self.data = b" ".join(raw) + b" "
        codes = np.frombuffer(self.data, np.uint8)
        blank = (codes == 32) | ((codes >= 9) & (codes <= 13))
        change = np.flatnonzero(np.diff(blank, prepend=True))
        self.begin, self.end = change[::2], change[1::2]
        ends = np.cumsum([len(r) + 1 for r in raw])
        self.first = np.concatenate([[0], np.searchsorted(self.begin, ends)]).astype(np.int64)
        terms = _BYTES[codes]
        terms *= _powers(_BASE, len(codes))
        total = np.concatenate([np.zeros(1, _U), np.cumsum(terms, dtype=_U)])
        del terms
        back = _powers(_INVERSE, len(codes))
        self.hashes = mix((total[self.end] - total[self.begin]) * back[self.begin]
                          + (self.end - self.begin).astype(_U))

    def __len__(self) -> int:
        return len(self.first) - 1

    def doc(self) -> np.ndarray:
        """The index of the text that holds each word."""
        return np.repeat(np.arange(len(self)), np.diff(self.first))


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` hashes, by the place of its first one."""
    n = max(len(hashes) - length + 1, 0)
    out = np.zeros(n, _U)
    for k in range(length):
        out = out * _U(0x9E3779B97F4A7C15) + hashes[k:k + n]
    return mix(out)


def run_starts(first: np.ndarray, length: int) -> np.ndarray:
    """Which words begin a run of ``length`` words of one text, as indices."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    offsets = np.repeat(first[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
    return np.arange(counts.sum()) + offsets
