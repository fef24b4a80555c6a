"""Words of a batch of texts as 64-bit hashes, computed with numpy over the UTF-8 bytes.

A word is a run of characters other than space and tab to carriage return
(U+0020, U+0009 to U+000D). Texts of a batch are handled together in slices of
bounded size, so short texts cost little each and memory does not depend on
the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute

_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_PRIME = np.uint64(0x9E3779B97F4A7C15)

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_SLICE_BYTES = 1 << 20


class Words(NamedTuple):
    """The words of some texts: `data` holds their bytes, `bounds[i]` the first word of text i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values (one to one)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_slices(texts: pa.Array, limit: int = _SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of about `limit` bytes (one text may be longer), with their offset."""
    lengths = np.asarray(pa.compute.fill_null(pa.compute.binary_length(texts), 0)).astype(np.int64)
    ends = np.cumsum(lengths)
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield first, texts.slice(first, last - first)
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and where each text starts (nulls are empty)."""
    texts = pa.compute.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where words start and end; no word reaches over the end of a text."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~SPACE[data]
    new_text = np.zeros(len(data) + 1, bool)
    new_text[offsets] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | new_text[1:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | new_text[1:-1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; equal spans have equal hashes. Spans are not empty."""
    hashes = np.zeros(len(starts), np.uint64)
    lengths = ends - starts
    total = np.cumsum(lengths)
    first = 0
    while first < len(starts):
        before = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, before + _SLICE_BYTES, "right")))
        part = lengths[first:last]
        heads = np.concatenate(([0], np.cumsum(part)[:-1]))
        place = np.arange(part.sum()) - np.repeat(heads, part)
        powers = np.full(int(part.max()), _PRIME)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        values = _BYTE_VALUES[data[place + np.repeat(starts[first:last], part)]] * powers[place]
        hashes[first:last] = np.add.reduceat(values, heads)
        first = last
    return mix(hashes + lengths.astype(np.uint64))


def find_words(texts: pa.Array, lower: bool = False) -> Words:
    """All words of the texts, in order. `lower` folds A-Z first and nothing else."""
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    starts, ends = word_spans(data, offsets)
    return Words(data, starts, ends, np.searchsorted(starts, offsets), hash_spans(data, starts, ends))


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every run of `width` words of one text; a shorter text is a single run."""
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    runs = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        runs = mix(runs * _PRIME + hashes[k : len(hashes) - width + 1 + k])
    return runs
