"""Finding benchmark passages in documents by the q-gram lemma.

An occurrence of a passage of m bytes with at most k edits shares at least m + 1 - q * (k + 1)
q-grams with it, and these lie on diagonals within k of each other. Shared q-grams are counted in
overlapping bands of diagonals; only bands that reach that count are aligned, within the band. With q = 10, every
passage that may differ by a twentieth of its bytes has at least one q-gram to share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weeklycast.llm.words import byte_windows, slices, text_buffer

LEAKS = "doc_id long, item_id long, start long, length long, edits int"
Q = 10
LEAST_BYTES = 12
_TABLE_BITS = 22


def _plain(text: str) -> bytes:
    """Lower case, with every run of white space as one space."""
    return b" ".join(text.encode().lower().split())


def _grams(raw: np.ndarray) -> np.ndarray:
    """Hash of the q bytes from each position on."""
    n = max(0, len(raw) - Q + 1)
    eight = byte_windows(raw)
    return eight[:n] * np.uint64(0x9E3779B97F4A7C15) + eight[Q - 8 : Q - 8 + n]


def banded_distance(item: np.ndarray, text: np.ndarray, low: int, width: int, budget: int) -> tuple[int, int, int] | None:
    """Fewest edits that turn the item into some part of the text, with that part's start and end.

    Only alignments on the ``width`` diagonals from ``low`` on count, where the item's byte i meets the text's byte
    i + diagonal. None if they need more than ``budget`` edits.
    """
    first, last = max(0, low), min(len(text), low + width - 1 + len(item))
    if (at := text[first:last].tobytes().find(item.tobytes())) >= 0:
        return 0, first + at, first + at + len(item)
    if budget == 0:
        return None
    # Places outside the text equal no byte: meeting one costs as much as leaving out the item's byte.
    region = np.full(len(item) + width - 1, -1, np.int16)
    region[first - low : last - low] = text[first:last]
    steps = np.arange(width)
    cost, origin = np.zeros(width, np.int64), steps.copy()
    for row, char in enumerate(item):
        new, source = cost + (region[row : row + width] != char), origin.copy()
        # The item's byte is left out: from the next diagonal of the row before.
        fewer = cost[1:] + 1 < new[:-1]
        new[:-1][fewer], source[:-1][fewer] = cost[1:][fewer] + 1, origin[1:][fewer]
        # Bytes of the text that the item lacks: carry the cheapest value to the right.
        best = np.minimum.accumulate((new - steps) * width + steps) % width
        cost, origin = new[best] + steps - best, source[best]
        if cost.min() > budget:
            return None
    end = int(cost.argmin())
    return int(cost[end]), max(0, low + int(origin[end])), min(len(text), low + len(item) + end)


class PassageIndex:
    """The q-grams of a bounded set of passages, sorted, with the place of each."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float):
        self.items = [(item_id, _plain(text)) for item_id, text in items]
        # More edits than this could leave no shared q-gram.
        self.budgets = np.array([min(int(len(p) * edit_share), len(p) // Q - 1) for _, p in self.items], np.int64)
        lengths = np.array([len(p) for _, p in self.items], np.int64)
        self.least = lengths + 1 - Q * (self.budgets + 1)
        grams = [_grams(np.frombuffer(p, np.uint8)) for _, p in self.items]
        keys = np.concatenate([*grams, np.zeros(0, np.uint64)])
        owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([*map(np.arange, map(len, grams)), np.zeros(0, np.int64)]).astype(np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.owner, self.place = keys[order], owner[order], place[order]
        self.table = np.zeros(1 << _TABLE_BITS, bool)
        self.table[self._slot(self.keys)] = True

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - _TABLE_BITS)

    def find(self, raw: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, item, start, length, edits) of each passage found in the texts of a buffer."""
        grams = _grams(raw)
        at = np.flatnonzero(self.table[self._slot(grams)])
        low = np.searchsorted(self.keys, grams[at], side="left")
        counts = np.searchsorted(self.keys, grams[at], side="right") - low
        at, low, counts = at[counts > 0], low[counts > 0], counts[counts > 0]
        text = np.searchsorted(offsets, at, side="right") - 1
        # Texts with fewer shared q-grams than the least demanding passage needs are done.
        enough = np.bincount(text, minlength=len(offsets) - 1)[text] >= self.least.min(initial=1)
        at, low, counts, text = at[enough], low[enough], counts[enough], text[enough]
        hit = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        at, text, item = np.repeat(at, counts), np.repeat(text, counts), self.owner[hit]
        width = self.budgets[item] + 1
        diagonal = at - self.place[hit] + (1 << 40)
        found: set[tuple[int, int, int]] = set()
        for shift in (0, 1):  # bands are two budgets wide and begin one budget apart
            band = (diagonal + shift * width) // (2 * width)
            rows, inverse, n = np.unique(
                np.stack([text, item, band], 1), axis=0, return_inverse=True, return_counts=True
            )
            first = np.full(len(rows), np.iinfo(np.int64).max)
            np.minimum.at(first, inverse.ravel(), diagonal)
            for k in np.flatnonzero(n >= self.least[rows[:, 1]] if len(rows) else []):
                found.add((int(rows[k, 0]), int(rows[k, 1]), int(first[k]) - (1 << 40)))
        yield from self._aligned(raw, offsets, found)

    def _aligned(self, raw: np.ndarray, offsets: np.ndarray, found: set) -> Iterator[tuple[int, int, int, int, int]]:
        places: dict[tuple[int, int], set[tuple[int, int, int]]] = {}
        for text, item, diagonal in sorted(found):
            passage, budget = np.frombuffer(self.items[item][1], np.uint8), int(self.budgets[item])
            own = raw[offsets[text] : offsets[text + 1]]
            # The band's shared q-grams lie on up to 2 * (budget + 1) diagonals, and edits lead up to a budget away.
            if aligned := banded_distance(passage, own, diagonal - int(offsets[text]) - budget, 4 * budget + 2, budget):
                edits, start, stop = aligned
                places.setdefault((text, item), set()).add((start, stop, edits))
        for (text, item), spans in places.items():
            kept: list[tuple[int, int, int]] = []
            for span in sorted(spans):
                if not kept or span[0] >= kept[-1][1]:
                    kept.append(span)
                elif span[2] < kept[-1][2]:
                    kept[-1] = span
            for start, stop, edits in kept:
                yield text, item, start, stop - start, edits


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.05, shard_bytes: int = 8 << 20) -> DataFrame:
    """Benchmark passages in documents: ``doc_id``, ``item_id``, ``start``, ``length``, ``edits``.

    Texts are compared in lower case (A-Z) with white-space runs as one space; ``start`` and
    ``length`` count bytes of that form. An occurrence may differ from the passage by ``edit_share``
    of its bytes, rounded down, and by at most one edit less than it has tens of bytes. Of overlapping occurrences of one
    passage, one with the fewest edits is told. Passages shorter than 12 bytes, empty or null are left out, and so are null
    texts. Ids may be null or repeat.
    Only a shard of the benchmark of about ``shard_bytes`` is sent to the tasks at a time; documents are
    read once for each shard.
    """
    benchmark = benchmark.select(F.col("item_id").cast("long"), "text").where(F.octet_length("text") >= LEAST_BYTES).distinct()
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + size // shard_bytes
    docs = docs.select(F.col("doc_id").cast("long"), "text").where(F.octet_length("text") >= LEAST_BYTES)
    parts = []
    for k in range(shards):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(shards)) == k).orderBy("item_id", "text").collect()
        items = [(r.item_id, r.text) for r in rows if len(_plain(r.text)) >= LEAST_BYTES]
        parts.append(docs.mapInArrow(_finder(items, edit_share), LEAKS))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionAll(part)
    return found


def _finder(items: list[tuple[int, str]], edit_share: float):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = PassageIndex(items, edit_share) if items else None
        for batch in slices(batches, 1 << 20) if index else ():
            ids = batch.column(0)
            plain = pa.array([_plain(t) for t in batch.column(1).to_pylist()], pa.large_binary())
            raw, offsets = text_buffer(plain)
            rows = [(ids[t].as_py(), index.items[i][0], start, n, edits) for t, i, start, n, edits in index.find(raw, offsets)]
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)],
                names=["doc_id", "item_id", "start", "length", "edits"],
            )

    return find
