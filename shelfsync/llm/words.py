"""Words and word windows of whole Arrow text batches as numpy arrays.

Tasks of the language-data operators use this to hash every word of a batch at once instead of
looping over words in Python. Texts are handled in slices of bounded size, so a task's memory does
not grow with the batch; one text is never cut, so the longest text sets the floor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa

#: Bytes that end a word: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Bytes of one slice of texts.
SLICE_BYTES = 1 << 20
#: Longer words are hashed with BLAKE2: a polynomial modulo 2**64 can be made to collide on them.
LONG_WORD = 512

_BYTE_BASE = 0x9E3779B97F4A7C15 | 1
_WORD_BASE = 0xD6E8FEB86659FD93 | 1


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i below size."""
    out = []
    for b in (base, pow(base, -1, 1 << 64)):
        p = np.full(size, b, dtype=np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(base, 1 << max(16, (size - 1).bit_length()))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the SplitMix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """Words of consecutive texts: text ``i`` has the words ``first[i]`` to ``first[i + 1]``."""

    rows: slice  # of the batch
    data: np.ndarray  # UTF-8 bytes of all texts
    starts: np.ndarray  # of words, in data
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        n = len(self.data)
        up, down = powers(_BYTE_BASE, n + 1)
        total = np.zeros(n + 1, dtype=np.uint64)
        np.multiply(up[:n], self.data, out=total[1:], casting="unsafe")
        np.cumsum(total, out=total)
        size = (self.ends - self.starts).astype(np.uint64)
        out = mixed((total[self.ends] - total[self.starts]) * down[self.starts] + size)
        for i in np.flatnonzero(size > LONG_WORD):
            word = self.data[self.starts[i] : self.ends[i]].tobytes()
            out[i] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return out

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def window_hashes(hashes: np.ndarray, length: int, base: int = _WORD_BASE) -> np.ndarray:
    """A hash of each run of ``length`` hashes, by its start; windows may span texts."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    up, down = powers(base, len(hashes) + 1)
    total = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=total[1:])
    return mixed((total[length:] - total[:n]) * down[:n])


def window_fits(first: np.ndarray, length: int) -> np.ndarray:
    """For each word, whether a window of ``length`` words from it ends inside its text."""
    n = np.diff(first)
    left = np.repeat(first[1:], n) - np.arange(first[0], first[-1])
    return left >= length


def sliding(reduce: np.ufunc, values: np.ndarray, length: int) -> np.ndarray:
    """np.minimum or np.maximum over each run of ``length`` values, in log2(length) passes."""
    done = 1
    while done < length:
        step = min(done, length - done)
        values = reduce(values[:-step], values[step:])
        done += step
    return values


@lru_cache(maxsize=8)
def _in_word(separators: bytes) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and UTF-8 bytes of a string array; a null text is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    at = at[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return at, np.frombuffer(data or b"", dtype=np.uint8)


def words_of(texts: pa.Array, separators: bytes = SPACES, lower: bool = False) -> Iterator[Words]:
    """The words of a batch, in slices of whole texts of about SLICE_BYTES.

    ``separators`` are the bytes between words; ``lower`` maps A-Z to a-z first.
    """
    if not len(texts):
        return
    offsets, every = text_buffers(texts)
    at, table = 0, _in_word(separators)
    while at < len(texts):
        to = int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1
        to = min(max(to, at + 1), len(texts))
        data = every[offsets[at] : offsets[to]]
        edges = offsets[at : to + 1] - offsets[at]
        if lower:
            data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
        inside = table[data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        full = np.flatnonzero(np.diff(edges))
        opens[edges[full]] = inside[edges[full]]
        closes[edges[full + 1] - 1] = inside[edges[full + 1] - 1]
        starts = np.flatnonzero(opens)
        yield Words(slice(at, to), data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, edges))
        at = to
