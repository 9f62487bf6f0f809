"""Hard negatives for contrastive training: for an anchor and each of its closest rows of the same label, the
closest rows of other labels whose score is high, but clearly below the positive's.

Anchors meet all rows in tiles: a slice of the rows against a block of the anchors. Two passes over the tiles
keep little of each anchor: first its best positives, and then, as these set the windows in which negatives
count, the best negatives of each window. What is kept is packed into keys that sort by anchor, falling score and
id. One shuffle sorts the keys within its partitions, and an iterator reads them in that order: a positive
opens a window, and a negative is given out for each open window that it fits. It holds one anchor's few open
windows at a time.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weeklycast.llm.vectors import whole_vectors
from weeklycast.session import work_path

#: Rows in a slice and anchors in a block at most. A task holds one of each.
SLICE_ROWS, BLOCK_ANCHORS = 1 << 16, 1 << 13
#: Scores held at a time.
TILE_CELLS = 1 << 22
SIGN = 1 << 63
#: Anchor, falling score, positives before negatives, id: big-endian, so that bytes sort as the numbers do.
KEY = ">QQBQ"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def pack_key(anchor: int, score: int, negative: bool, row: int) -> bytes:
    return struct.pack(KEY, anchor + SIGN, SIGN - 1 - score, negative, row + SIGN)


def unpack_key(key: bytes) -> tuple[int, int, bool, int]:
    anchor, score, negative, row = struct.unpack(KEY, key)
    return anchor - SIGN, SIGN - 1 - score, bool(negative), row - SIGN


def window_of(positive: int) -> tuple[int, int]:
    """The lowest and highest score of a negative for this positive score: 50% and 95% of it."""
    return -(-positive // 2), positive * 95 // 100


def open_windows(keys: Iterator[bytes], negatives: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Rows of the result from keys in sorted order."""
    current, windows = None, []
    for anchor, score, negative, row in map(unpack_key, keys):
        if anchor != current:
            current, windows = anchor, []
        if not negative:
            windows.append([row, score, *window_of(score), 0])
            continue
        for window in windows:
            positive, positive_score, low, high, found = window
            if low <= score <= high and found < negatives:
                window[4] += 1
                yield anchor, positive, found + 1, row, positive_score, score


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _best(scores: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The k best columns of each row, one after the other, first column first among equals; ``scores`` is used up.

    Gives the rows that have one more column, and these columns. Columns that don't count hold the smallest value.
    """
    lowest = np.iinfo(np.int64).min if scores.dtype.kind == "i" else -np.inf
    at = np.arange(len(scores))
    for _ in range(min(k, scores.shape[1])):
        column = scores.argmax(1)
        there = np.flatnonzero(scores[at, column] > lowest)
        yield there, column[there]
        scores[at, column] = lowest


def _tiles(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Some anchors at a time: their places, their scores with all rows, and masks of the same label and of the anchor itself."""
    a, r = _matrix(anchors["vector"]), _matrix(rows["vector"])
    # Doubles hold these sums exactly, and multiply much faster.
    if float(np.abs(a).max(initial=0)) * float(np.abs(r).max(initial=0)) * a.shape[1] < 2**53:
        a, r = a.astype(np.float64), r.astype(np.float64)
    labels, ids = rows["label"].to_numpy(), rows["vec_id"].to_numpy()
    own_labels, own_ids = anchors["label"].to_numpy(), anchors["vec_id"].to_numpy()
    step = max(1, TILE_CELLS // max(1, len(rows)))
    for start in range(0, len(anchors), step):
        part = slice(start, start + step)
        yield part, a[part] @ r.T, own_labels[part, None] == labels, own_ids[part, None] == ids


def _found(anchors: list, scores: list, rows: list) -> pa.Table:
    whole = lambda parts: pa.array(np.concatenate([np.zeros(0, np.int64), *parts]).astype(np.int64))
    return pa.table({"anchor_id": whole(anchors), "score": whole(scores), "vec_id": whole(rows)})


def _best_positives(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows, out = rows.sort_by("vec_id"), ([], [], [])
        ids, own = rows["vec_id"].to_numpy(), anchors["vec_id"].to_numpy()
        for part, scores, same, itself in _tiles(anchors, rows) if len(anchors) and len(rows) else ():
            lowest = np.iinfo(np.int64).min if scores.dtype.kind == "i" else -np.inf
            for at, column in _best(np.where(same & ~itself, scores, lowest), k):
                for to, what in zip(out, (own[part][at], scores[at, column], ids[column])):
                    to.append(what)
        return _found(*out)

    return find


def _best_negatives(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows, out = rows.sort_by("vec_id"), ([], [], [])
        ids, own = rows["vec_id"].to_numpy(), anchors["vec_id"].to_numpy()
        positives = anchors["positives"].to_pylist()
        for part, scores, same, _ in _tiles(anchors, rows) if len(anchors) and len(rows) else ():
            lowest = np.iinfo(np.int64).min if scores.dtype.kind == "i" else -np.inf
            scores[same] = lowest
            here = positives[part]
            for nth in range(max(map(len, here))):
                has = np.flatnonzero([len(x) > nth for x in here])
                low, high = np.array([window_of(here[i][nth]) for i in has], scores.dtype).T[..., None]
                mine = scores[has]
                for at, column in _best(np.where((mine >= low) & (mine <= high), mine, lowest), k):
                    for to, what in zip(out, (own[part][has[at]], mine[at, column], ids[column])):
                        to.append(what)
        # Windows overlap, so one row can be found for several positives.
        found = _found(*out)
        return found.group_by(found.column_names).aggregate([]).select(found.column_names)

    return find


def _meet(anchors: DataFrame, rows: DataFrame, find: Callable[[pa.Table, pa.Table], pa.Table]) -> DataFrame:
    """``find`` for every block of anchors and slice of rows; both have their number in ``place``."""
    n_anchors, n_rows = anchors.count(), rows.count()
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks, slices = -(-n_anchors // BLOCK_ANCHORS), max(-(-n_rows // SLICE_ROWS), min(tasks, n_rows))
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(max(0, n - 1)))).alias(name)
    own = lambda n, name: F.pmod(F.xxhash64("vec_id"), F.lit(max(1, n))).cast("int").alias(name)
    left = anchors.select("*", own(blocks, "block"), every(slices, "slice")).groupBy("block", "slice")
    right = rows.select("*", own(slices, "slice"), every(blocks, "block")).groupBy("block", "slice")
    return left.cogroup(right).applyInArrow(find, "anchor_id long, score long, vec_id long")


def mine_hard_negatives(
    spark: SparkSession, rows: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 3, vector: str = "embedding", scale: int = 256
) -> DataFrame:
    """Negatives for each anchor and each of its best positives, as ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    ``rows`` has a long ``vec_id``, an int ``label`` and the ``vector``; ``is_anchor`` is a condition on them. A score
    is the inner product of the vectors' components times ``scale``, rounded down; equal scores go by smaller id.
    An anchor's positives are its ``positives`` best other rows of its label. Negatives are rows of other labels with
    50% to 95% of the positive's score, so a negative positive score has none; ``rank`` counts them from 1.

    Rows without id, label or a usable vector take no part, and of rows with the same id one does. Scores are taken in 64 bits.
    Other columns are ignored. An anchor without positives or negatives has no rows.
    """
    rows = whole_vectors(rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col(vector).alias("vector")).dropna(), "vector", scale)
    path = work_path(spark, "hard_negatives", spark.sql("select uuid()").first()[0])
    one = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    one.write.parquet(path)
    rows, anchors = spark.read.parquet(path), spark.read.parquet(path).where(is_anchor)

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    near = _meet(anchors, rows, _best_positives(positives)).withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= positives)
    near = near.drop("nth").checkpoint()
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("positives"))
    far = _meet(anchors.join(windows, "vec_id"), rows, _best_negatives(negatives))

    both = near.withColumn("negative", F.lit(False)).unionByName(far.withColumn("negative", F.lit(True)))
    keys = both.rdd.map(lambda x: (pack_key(x.anchor_id, x.score, x.negative, x.vec_id), None))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = keys.repartitionAndSortWithinPartitions(tasks, lambda key: zlib.crc32(key[:8]))
    return spark.createDataFrame(dealt.mapPartitions(lambda part: open_windows((key for key, _ in part), negatives)), RESULT)
