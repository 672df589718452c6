"""Words and shingles of Arrow text batches as NumPy arrays.

The functions work on the UTF-8 bytes of a whole batch at once, so a text costs no Python
loop over its words. A word is identified by a 64-bit hash in which A-Z equal a-z; other
characters keep their case.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Everything but ASCII white space is part of a word.
SPACED = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])
# ASCII letters and digits and every character beyond ASCII are part of a word.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])

# Bytes hashed in one step, and text bytes handed out per slice of a batch. Arrays made from a slice take
# many times its size, and a worker process keeps much of that memory for as long as it lives.
_STEP = 1 << 16
_SLICE = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray | np.uint64) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random value per byte (A-Z as a-z), powers of an odd base, and their inverses."""
    byte = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
    byte[65:91] = byte[97:123]
    base = 0xD6E8FEB86659FD93
    inverse = pow(base, -1, 1 << 64)
    powers = np.ones((2, _STEP + 1), np.uint64)
    with np.errstate(over="ignore"):
        for row, factor in zip(powers, (base, inverse)):
            row[1:] = np.uint64(factor)
            np.cumprod(row, out=row)
    return byte, powers[0], powers[1]


@dataclass
class Words:
    """Words of a batch: text i has the words ``first[i]`` to ``first[i + 1]``."""

    first: np.ndarray
    hashes: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def texts(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offset of each text in them; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, letters: np.ndarray = SPACED, prefix: int | None = None) -> Words:
    """Find and hash the maximal runs of bytes marked in ``letters`` in every text.

    With ``prefix``, only so many bytes at the start of each word are hashed.
    """
    data, offsets = text_bytes(texts)
    inside = letters[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(begins, offsets)
    return Words(first, _hash_spans(data, begins, ends if prefix is None else np.minimum(ends, begins + prefix)))


def _hash_spans(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    byte, powers, inverses = _tables()
    out = np.zeros(len(begins), np.uint64)
    at = 0
    with np.errstate(over="ignore"):
        while at < len(begins):
            low = begins[at]
            stop = max(at + 1, np.searchsorted(ends, low + _STEP, "right"))
            if ends[stop - 1] - low > _STEP:  # one word longer than a step
                for part in range(low, ends[at], _STEP):
                    piece = byte[data[part : min(part + _STEP, ends[at])]]
                    out[at] = mix(out[at] + _ODD) + (piece * powers[: len(piece)]).sum(dtype=np.uint64)
            else:
                total = np.zeros(ends[stop - 1] - low + 1, np.uint64)
                np.cumsum(byte[data[low : ends[stop - 1]]] * powers[: len(total) - 1], out=total[1:])
                start = begins[at:stop] - low
                out[at:stop] = (total[ends[at:stop] - low] - total[start]) * inverses[start]
            at = stop
        return mix(out + (ends - begins).astype(np.uint64) * _ODD)


def combine(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every ``width`` consecutive words, by the position of the first."""
    n = max(0, len(hashes) - width + 1)
    out = np.full(n, width, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(width):
            out = out * _ODD + hashes[i : n + i]
            out ^= out >> np.uint64(29)
    return mix(out)


def shingle_sets(words: Words, width: int) -> list[np.ndarray]:
    """The sorted distinct ``width``-word shingles of every text.

    A text of fewer words has its whole sequence as the only shingle; one without words has none.
    """
    runs = combine(words.hashes, width)
    sets = []
    for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if high - low >= width:
            sets.append(np.unique(runs[low : high - width + 1]))
        else:
            sets.append(combine(words.hashes[low:high], high - low) if high > low else runs[:0])
    return sets


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts of a slice take about a megabyte (or are a single one)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_bytes(batch[column])[1][1:]
        low = 0
        while low < len(ends):
            before = ends[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(ends, before + _SLICE, "right")))
            yield batch.slice(low, high - low)
            low = high
