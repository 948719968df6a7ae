"""Words of many texts at once, as positions and hashes in numpy arrays.

A word is a run of letters, digits and characters beyond ASCII; A-Z count as
a-z. Texts are laid end to end and every step works on the whole block, so a
batch costs a few passes over its bytes and no Python per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BLOCK_BYTES = 2_000_000  # of text handled at once; a longer text is a block of its own

_bytes = np.arange(256)
LOWER = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes).astype(np.uint8)
IS_WORD = (_bytes >= 128) | ((LOWER >= 97) & (LOWER <= 122)) | ((_bytes >= 48) & (_bytes <= 57))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))[LOWER]
BASE = 0x5851F42D4C957F2D
UNBASE = pow(BASE, -1, 1 << 64)
_powers = {BASE: np.ones(1, np.uint64), UNBASE: np.ones(1, np.uint64)}


def powers_of(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        full = np.full(max(n, 2 * len(_powers[base])), base, np.uint64)
        full[0] = 1
        _powers[base] = np.cumprod(full)
    return _powers[base][:n]


class Words:
    """The words of a block of texts: byte ranges, 64-bit hashes, and each text's first word."""

    def __init__(self, texts: Sequence[str | None]):
        data = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        self.raw = np.frombuffer(b"\n".join([*data, b""]), np.uint8)
        inside = np.concatenate([[False], IS_WORD[self.raw], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        sums = np.zeros(len(self.raw) + 1, np.uint64)
        np.cumsum(BYTE_VALUE[self.raw] * powers_of(BASE, len(self.raw)), out=sums[1:])
        self.hashes = mix((sums[self.ends] - sums[self.starts]) * powers_of(UNBASE, len(self.raw) + 1)[self.starts])
        ends = np.cumsum([len(d) + 1 for d in data])
        self.firsts = np.concatenate([[0], np.searchsorted(self.starts, ends)]).astype(np.int64)

    def grams(self, n: int) -> np.ndarray:
        """Hash of the n words from each word on, across text borders; empty if there are fewer."""
        size = len(self.hashes) - n + 1
        if size <= 0:
            return np.zeros(0, np.uint64)
        out = np.zeros(size, np.uint64)
        for j in range(n):
            out = out * np.uint64(BASE) + self.hashes[j:j + size]
        return mix(out)

    def whole(self, n: int) -> np.ndarray:
        """For each gram of n words, whether it lies in one text."""
        size = max(0, len(self.hashes) - n + 1)
        text = np.repeat(np.arange(len(self.firsts) - 1), np.diff(self.firsts))
        return text[:size] == text[n - 1:n - 1 + size]

    def spell(self, start: int, end: int) -> list[str]:
        """The words from `start` up to `end`, in lower case."""
        return [LOWER[self.raw[self.starts[i]:self.ends[i]]].tobytes().decode("utf-8", "replace") for i in range(start, end)]


def blocks(texts: Sequence[str | None], most: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about `most` characters each."""
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t or "") + 1
        if size >= most:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
