"""Compressing vectors to short codes: each part of a vector becomes the number of its codebook's nearest entry.

Codebooks start from given vectors and move to the means of their parts, round after round. The nearest entry is
found through a coarse grid. For a grid cell, the entries that can be nearest to some point in it are worked out
once: an entry drops out if even its smallest distance to the cell's box is over another one's largest. A
task keeps these lists by cell, and measures exact distances to the listed entries only. All numbers are whole, so
results don't depend on how rows are dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weeklycast.llm.vectors import whole_vectors
from weeklycast.session import work_path

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Side of a grid cell, as a share of the codebook's mean spread along an axis.
CELL_SHARE = 1.0
#: A task forgets its cells when it holds so many; they are then worked out again.
KEPT_CELLS = 1 << 18


class NearestEntries:
    """The nearest entry of one codebook, which has some, for many parts at once; lower numbers first among equals."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.side = max(1, int(CELL_SHARE * entries.std(0).mean()))
        self.lists: dict[bytes, int] = {}

    def candidates(self, cells: np.ndarray) -> np.ndarray:
        """For each cell a bit for every entry that can be nearest to a point in its box."""
        low = cells[:, None, :] * self.side
        below, above = low - self.entries, self.entries - (low + self.side - 1)
        least = (np.maximum(np.maximum(below, above), 0).astype(np.float64) ** 2).sum(2)
        most = (np.maximum(np.abs(below), np.abs(above)).astype(np.float64) ** 2).sum(2)
        # The slack covers rounding, so an entry is never left out wrongly.
        near = least <= most.min(1, keepdims=True) * (1 + 1e-9)
        return near @ (1 << np.arange(len(self.entries), dtype=np.int64))

    def __call__(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of and squared distance to the nearest entry of each part."""
        cells = np.ascontiguousarray(parts // self.side)
        keys, first, cell_of = np.unique(cells.view(np.dtype((np.void, cells.shape[1] * 8))).ravel(), return_index=True, return_inverse=True)
        keys = [key.tobytes() for key in keys]
        if len(self.lists) > KEPT_CELLS:
            self.lists.clear()
        new = [i for i, key in enumerate(keys) if key not in self.lists]
        for start in range(0, len(new), 1024):
            some = new[start : start + 1024]
            self.lists.update(zip((keys[i] for i in some), self.candidates(cells[first[some]]).tolist()))
        listed = np.array([self.lists[key] for key in keys], np.int64)[cell_of]
        nearest, least = np.zeros(len(parts), np.int64), np.full(len(parts), np.iinfo(np.int64).max)
        for number, entry in enumerate(self.entries):
            at = np.flatnonzero(listed >> number & 1)
            distance = ((parts[at] - entry) ** 2).sum(1)
            closer = distance < least[at]
            nearest[at[closer]], least[at[closer]] = number, distance[closer]
        return nearest, least


def _parts_of(column: pa.Array, parts: int) -> np.ndarray:
    """Parts, rows and positions within the part."""
    return np.ascontiguousarray(column.flatten().to_numpy().reshape(len(column), parts, -1).transpose(1, 0, 2))


def _sums(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """For each part and entry the sums of the assigned parts' components, and their number as the last one."""
    shape = (*books.shape[:2], books.shape[2] + 1)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest, sums = [NearestEntries(book) for book in books], np.zeros(shape, np.int64)
        for batch in batches:
            if len(batch):
                for part, values in enumerate(_parts_of(batch.column(0), shape[0])):
                    np.add.at(sums[part], nearest[part](values)[0], np.pad(values, ((0, 0), (0, 1)), constant_values=1))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], names=["place", "total"])

    # One row for each number in the codebooks, however many vectors there are.
    totals = rows.select("vector").mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    sums = np.zeros(np.prod(shape), np.int64)
    for place, total in totals.collect():
        sums[place] = total
    return sums.reshape(shape)


def learn_codebooks(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks by part, entry and position, from rows with ``vec_id`` and a whole-number ``vector``.

    They start as the vectors of the smallest ids, fewer if there are fewer. In each round an entry becomes the
    mean of the parts nearest to it, rounded down; an entry without parts stays.
    """
    start = rows.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").collect()
    if not start:
        return np.zeros((parts, 0, 0), np.int64)
    books = np.array([r.vector for r in start], np.int64).reshape(len(start), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        sums = _sums(rows, books)
        books = np.where(sums[..., -1:] > 0, sums[..., :-1] // np.maximum(sums[..., -1:], 1), books)
    return books


def compress_vectors(
    spark: SparkSession, rows: DataFrame, vector: str = "embedding", scale: int = 4096,
    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks by part, entry and position.

    Components count as whole numbers, ``floor(scale * x)``. Returned rows have ``vec_id``, ``label``, ``code``, two hex
    digits for each part, and ``error``, the squared distance between the vector and what its code stands for.

    Rows without a usable vector are left out; rows without id or label and repeated rows stay. If the length isn't
    a multiple of ``parts``, vectors end in zeros. Other columns are ignored. At most 256 entries; squared distances have to fit into 64 bits.
    """
    rows = whole_vectors(rows.select(F.col("vec_id").cast("long"), "label", F.col(vector).alias("vector")), "vector", scale, parts)
    folder = work_path(spark, "vector_codes", spark.sql("select uuid()").first()[0])
    rows.write.parquet(f"{folder}/vectors")
    rows = spark.read.parquet(f"{folder}/vectors")
    books = learn_codebooks(rows, parts, entries, rounds)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = [NearestEntries(book) for book in books if book.size]
        for batch in batches:
            if len(batch):
                found = [find(values) for find, values in zip(nearest, _parts_of(batch.column(2), parts))]
                codes = np.stack([n for n, _ in found], 1).astype(np.uint8)
                error = sum(d for _, d in found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array([c.tobytes().hex() for c in codes]), pa.array(error)], names=["vec_id", "label", "code", "error"]
                )

    label = rows.schema["label"].dataType.simpleString()
    rows.select("vec_id", "label", "vector").mapInArrow(encode, f"vec_id long, label {label}, code string, error long").write.parquet(f"{folder}/codes")
    return spark.read.parquet(f"{folder}/codes"), books


def codebooks_checksum(books: np.ndarray) -> str:
    """SHA-256 of all components in order, written as decimal numbers between commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def with_label_errors(codes: DataFrame) -> DataFrame:
    """Codes with ``label_error``, the sum of ``error`` over all rows of the same label; rows without one belong together."""
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of"))).drop("of")
