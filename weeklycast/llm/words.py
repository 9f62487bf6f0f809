"""Vectorised hashing of the words in an Arrow column of texts.

A word is a run of bytes other than the six ASCII white-space characters. Hashes are 64-bit and
depend only on the word's bytes, so they agree between tasks, runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
HASHED_BYTES = 1 << 19
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its n + 1 offsets into them; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def is_space(raw: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return _SPACES[raw]


def byte_windows(raw: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one little-endian number, zeros past the end."""
    padded = np.concatenate([raw, np.zeros(16, np.uint8)])
    found = np.empty(len(raw), np.uint64)
    for i in range(min(8, len(raw))):
        found[i::8] = np.frombuffer(padded, "<u8", (len(padded) - i) // 8, i)[: len(found[i::8])]
    return found


def word_spans(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of each word in the buffer and the index of the text that holds it."""
    if not len(raw):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~_SPACES[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(raw)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    return starts, np.searchsorted(offsets, starts, side="right") - 1


class WordHasher:
    """Hashes the words of texts; make one per task, as it keeps its tables of powers."""

    def __init__(self, lower: bool):
        """With ``lower``, A-Z count as a-z."""
        codes = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
        if lower:
            codes[65:91] = codes[97:123]
        codes[_SPACES] = 0
        self.codes = codes
        self.up = self.down = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        """Powers of an odd number modulo 2**64, and of its inverse, for n places."""
        n = 1 << max(19, (n - 1).bit_length())
        up, down = np.full(n, _STEP), np.full(n, pow(int(_STEP), -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        self.up, self.down = np.multiply.accumulate(up), np.multiply.accumulate(down)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every word in order, and the n + 1 offsets of the texts into those hashes."""
        parts, at = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        for batch in slices([pa.RecordBatch.from_arrays([texts], names=["text"])], HASHED_BYTES):
            hashes, counts = self._hashes(batch.column(0))
            parts.append(hashes)
            at.append(counts)
        return np.concatenate(parts), np.cumsum(np.concatenate(at))

    def _hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every word, and the number of words of each text."""
        raw, offsets = text_buffer(texts)
        starts, owner = word_spans(raw, offsets)
        counts = np.bincount(owner, minlength=len(texts)).astype(np.int64)
        if not len(starts):
            return np.zeros(0, np.uint64), counts
        if len(self.up) < len(raw):
            self._grow(len(raw))
        sums = np.add.reduceat(self.codes[raw] * self.up[: len(raw)], starts)
        return mix(sums * self.down[starts]), counts


def slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches with a text column into runs of rows of about ``size`` bytes, at least one row each."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index("text")).fill_null("")
        ends = np.cumsum(np.asarray(pc.binary_length(texts), np.int64))
        start = 0
        while start < len(batch):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def window_hashes(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words inside one text, and the offsets of the texts into those hashes."""
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - width + 1, 0)
    at = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    if not at[-1]:
        return np.zeros(0, np.uint64), at
    total = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        total = total * _STEP + words[i : len(words) - width + 1 + i]
    begin = np.repeat(offsets[:-1] - at[:-1], counts) + np.arange(at[-1])
    return mix(total[begin]), at
