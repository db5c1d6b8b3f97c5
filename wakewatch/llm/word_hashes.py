"""Hashes all words of a batch of texts at once, in numpy.

Words are runs of bytes other than ASCII white space, with A-Z in lower case.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD = np.ones(256, bool)
_WORD[[32, *range(9, 14)]] = False
_VALUE = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)[_LOWER]


def _powers(base: int) -> np.ndarray:
    out = np.full(BLOCK + 1, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_BASE = 0x5851F42D4C957F2D
_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads a number's bits over all of it."""
    h = h ^ (h >> np.uint64(32))
    h *= MULTIPLIER
    h ^= h >> np.uint64(29)
    return h


def lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def text_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in one array, and where each text starts, with the end."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def by_bytes(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """Slices with about ``size`` bytes of ``text`` each; a longer text is a slice of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(batch):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right")))
        yield batch.slice(at, to - at)
        at = to


def word_spans(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = _WORD) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends; words end with their text. ``letters`` says of each
    byte whether words may hold it."""
    inside = letters[data]
    edge = np.empty(len(data) + 1, bool)
    edge[0] = edge[-1] = True
    np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
    edge[offsets] = True
    edges = np.flatnonzero(edge)
    keep = inside[edges[:-1]] if len(data) else np.zeros(0, bool)
    return edges[:-1][keep], edges[1:][keep]


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, worked out for about a megabyte of text at a time."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        first = starts[at]
        to = int(np.searchsorted(ends, first + BLOCK, "right"))
        if to <= at:  # a single word longer than a block
            digest = hashlib.blake2b(_LOWER[data[first:ends[at]]].tobytes(), digest_size=8).digest()
            out[at] = int.from_bytes(digest, "little")
            at += 1
            continue
        values = _VALUE[data[first:ends[to - 1]]]
        values *= _UP[:len(values)]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
        s, e = starts[at:to] - first, ends[at:to] - first
        out[at:to] = mix((sums[e] - sums[s]) * _DOWN[s])
        at = to
    return out


def words(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, and where each text's words start, with the end."""
    data, offsets = text_bytes(texts)
    starts, ends = word_spans(data, offsets)
    return hash_words(data, starts, ends), np.searchsorted(starts, offsets)
