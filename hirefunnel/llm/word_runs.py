"""Words of many texts at once, as places in one array of bytes, and hashes of runs of words.

Texts are translated byte by byte, so a caller's table decides what a word is:
bytes that it maps to ``SPACE`` part words, and bytes mapped to ``BREAK`` also
end a piece that no run of words may cross. Each run's hash comes from two
prefix sums of one polynomial (Rabin-Karp), however long the run is.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

SPACE, BREAK = 0x20, 0x0A
PORTION_CHARS = 1 << 18  # of texts handled at once; a longer text is handled alone
BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses modulo 2**64
BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)


def byte_table(part: Callable[[int], int]) -> bytes:
    """A translation table from a function of each byte value."""
    return bytes(map(part, range(256)))


def portions(texts: list[str | None]) -> Iterator[slice]:
    """Parts of the list with texts of about ``PORTION_CHARS`` characters each."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= PORTION_CHARS or i == len(texts) - 1:
            yield slice(first, i + 1)
            first, size = i + 1, 0


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(BASE)
    return x ^ (x >> np.uint64(29))


@dataclass
class Words:
    """``data`` holds the words with one space after each; ``doc`` and ``piece`` number where each word belongs."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray
    piece: np.ndarray

    @cached_property
    def prefixes(self) -> tuple[np.ndarray, np.ndarray]:
        """Sums of the polynomial up to each byte, and the inverse power that shifts a run starting there to 0."""
        powers = np.full(len(self.data) + 1, BASE, np.uint64)
        inverse = np.full(len(self.data) + 1, pow(BASE, -1, 1 << 64), np.uint64)
        powers[0] = inverse[0] = 1
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[self.data] * np.cumprod(powers)[:-1], out=sums[1:])
        return sums, np.cumprod(inverse)

    def runs(self, width: int) -> np.ndarray:
        """The first words of all runs of ``width`` words within a piece."""
        if width > len(self.starts):
            return np.zeros(0, np.int64)
        return np.flatnonzero(self.piece[: len(self.piece) - width + 1] == self.piece[width - 1 :])

    def hashes(self, first: np.ndarray, width: int) -> np.ndarray:
        """A 64-bit number for each run of ``width`` words, equal for equal words."""
        return self._hashed(self.starts[first], self.ends[first + width - 1])

    def stem_hashes(self, size: int) -> np.ndarray:
        """A 64-bit number for the first ``size`` bytes of each word."""
        return self._hashed(self.starts, np.minimum(self.starts + size, self.ends))

    def _hashed(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums, inverse = self.prefixes
        return mixed((sums[ends] - sums[starts]) * inverse[starts])


def find_words(texts: list[str | None], table: bytes) -> Words:
    """The words of all texts; a null text has none."""
    encoded = [(t or "").encode("utf-8", "replace") for t in texts]
    doc_ends = np.cumsum(np.fromiter((len(e) + 1 for e in encoded), np.int64, len(encoded)))
    data = np.frombuffer((b"\n".join(encoded) + b"\n").translate(table) if encoded else b"", np.uint8)
    breaks = data == BREAK
    breaks[doc_ends - 1] = True
    in_word = (data != SPACE) & ~breaks
    edges = np.diff(in_word.astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    in_word[ends] = True  # one byte after each word stays
    kept = np.where(breaks, SPACE, data)[in_word].astype(np.uint8)
    lengths = ends - starts
    new_ends = np.cumsum(lengths + 1) - 1
    return Words(kept, new_ends - lengths, new_ends, np.searchsorted(doc_ends, starts, side="right"), np.cumsum(breaks)[starts])
