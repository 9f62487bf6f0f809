"""Sets of items that many baskets hold.

Baskets are kept as blocks of bits, one row per item, so a set's count in a block is the number of bits that its
items' rows share. Tasks count in their own blocks and Spark adds the counts up. Sets grow by one item at a time
from those that are frequent, which are all that the driver and every task see besides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weeklycast.operators.grouped import ship_package
from weeklycast.operators.panel import materialize

BLOCK_BYTES = 8 << 20


def bit_blocks(items: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns baskets into blocks of bits; those with fewer than two of the sorted ``items`` are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = lambda parts: pa.RecordBatch.from_arrays([pa.array([np.hstack(parts).tobytes()], pa.binary())], names=["bits"])
        parts, size = [], 0
        for batch in batches:
            baskets = batch.column(0)
            values = baskets.flatten().to_numpy(zero_copy_only=False)
            basket = np.repeat(np.arange(len(baskets)), np.diff(baskets.offsets.to_numpy()))
            item = np.minimum(np.searchsorted(items, values), len(items) - 1)
            known = items[item] == values
            item, basket = item[known], basket[known]
            several = np.bincount(basket, minlength=len(baskets)) > 1
            kept, place = several[basket], np.cumsum(several) - 1
            held = np.zeros((len(items), -(-int(several.sum()) // 64) * 64), bool)
            held[item[kept], place[basket[kept]]] = True
            parts.append(np.packbits(held, axis=1))
            size += parts[-1].size
            if size >= BLOCK_BYTES:
                yield block(parts)
                parts, size = [], 0
        if size:
            yield block(parts)

    return run


def counter(sets: np.ndarray, n_items: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the unions of each two ``sets`` that differ in their last item only; ``a`` and ``b`` are their places.

    Sets are rows of ascending item places, in ascending order.
    """
    starts = np.flatnonzero(np.append(True, (sets[1:, :-1] != sets[:-1, :-1]).any(1)))
    ends = np.repeat(np.append(starts[1:], len(sets)), np.diff(np.append(starts, len(sets))))
    first = np.append(0, np.cumsum(ends - np.arange(len(sets)) - 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(first[-1], np.int64)
        for batch in batches:
            for bits in batch.column(0):
                held = np.frombuffer(bits.as_buffer(), np.uint8).view(np.uint64).reshape(n_items, -1)
                for a in np.flatnonzero(np.diff(first)):
                    own = np.bitwise_and.reduce(held[sets[a]], axis=0)
                    some = np.flatnonzero(own)
                    both = held[np.ix_(sets[a + 1 : ends[a], -1], some)] & own[some]
                    counts[first[a] : first[a + 1]] += np.bitwise_count(both).sum(1, dtype=np.int64)
        found = np.flatnonzero(counts)
        a = np.searchsorted(first, found, "right") - 1
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(found - first[a] + a + 1), pa.array(counts[found])], names=["a", "b", "freq"])

    return run


def frequent_sets(baskets: DataFrame, least: int) -> DataFrame:
    """``items``, ascending, and ``freq`` of every set that at least ``least`` baskets hold, single items included.

    ``baskets`` has an array of different whole numbers per row, ``items``.
    """
    ship_package()
    count = F.count(F.lit(1)).alias("freq")
    single = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(count).where(F.col("freq") >= least).orderBy("item").toArrow()
    items, sets = single["item"].to_numpy(), np.arange(len(single))[:, None]
    found = [(sets, single["freq"].to_numpy())]
    blocks = materialize(baskets.select("items").mapInArrow(bit_blocks(items), "bits binary")) if len(items) > 1 else None
    while len(sets) > 1:
        counts = blocks.mapInArrow(counter(sets, len(items)), "a long, b long, freq long").groupBy("a", "b").agg(F.sum("freq").alias("freq"))
        table = counts.where(F.col("freq") >= least).orderBy("a", "b").toArrow()
        sets = np.hstack([sets[table["a"].to_numpy()], sets[table["b"].to_numpy()][:, -1:]])
        found.append((sets, table["freq"].to_numpy()))
    parts = [pa.table({"items": pa.array(list(items[s]), pa.list_(pa.int64())), "freq": pa.array(freq, pa.int64())}) for s, freq in found]
    return baskets.sparkSession.createDataFrame(pa.concat_tables(parts), "items array<bigint>, freq bigint")
