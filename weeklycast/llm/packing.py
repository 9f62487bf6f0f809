"""Best-fit packing of tokenised documents into fixed-length sequences.

The packing is planned on a histogram of piece lengths: at most one count per length, however many
documents there are. The plan gives runs of equal pieces their places in runs of equal sequences,
and each piece takes the place that belongs to its rank among the pieces of its length.
"""

from __future__ import annotations

import base64
import bisect
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weeklycast.llm.words import slices

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLAN = "length long, first long, last long, base_sequence long, offset long"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The tokenizer's added token. It has the id after the last rank and is that one token wherever it stands in a text.
END_OF_TEXT = "<|endoftext|>"


class ChunkEncoder:
    """Token ids of texts as little-endian 32-bit numbers, with the ids of known words remembered.

    The tokenizer's pattern never joins two words over a single space, so a text's ids are those of
    its words one after the other, each with the space before it. Chunks that touch other white space
    can't be told apart like this; their texts are encoded whole.
    """

    def __init__(self, ranks: dict[bytes, int], limit: int = 600_000):
        import tiktoken

        added = max(ranks.values()) + 1
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: added})
        self.sizes = np.zeros(added + 1, np.int64)
        self.sizes[added] = len(END_OF_TEXT)
        for token, rank in ranks.items():
            self.sizes[rank] = len(token)
        self.known: dict[str, bytes | None] = {}
        self.limit = limit

    def whole(self, text: str) -> bytes:
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()

    def learn(self, chunks: set[str]) -> None:
        """Remember the ids of chunks, found by encoding all of them as one text."""
        plain = [c for c in chunks if c and not c[0].isspace() and not c[-1].isspace()]
        self.known.update(dict.fromkeys(chunks))
        if not plain:
            return
        ids = self.encoding.encode_to_numpy(" " + " ".join(plain), allowed_special="all")
        ends = np.cumsum([len(c.encode()) + 1 for c in plain])
        stops = (4 * np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 4).tolist()
        raw = ids.astype("<u4").tobytes()
        self.known.update(zip(plain, map(raw.__getitem__, map(slice, [0, *stops], stops))))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text in turn."""
        split = [text.split(" ") for text in texts]
        if len(self.known) > self.limit:
            self.known.clear()
        self.learn(set().union(*(chunks[1:] for chunks in split)).difference(self.known))
        for text, (first, *rest) in zip(texts, split):
            parts = list(map(self.known.__getitem__, rest))
            if None in parts or not first or first[-1].isspace():
                yield self.whole(text)
            else:
                yield self.whole(first) + b"".join(parts)


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: a base64 token and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def token_pieces(docs: DataFrame, ranks_path: str, max_length: int = 1024, end_id: int = 2) -> DataFrame:
    """Cut tokenised documents into pieces of at most ``max_length`` tokens: ``doc_id``, ``piece``,
    ``start``, ``length``, ``ids_crc32``.

    Each document ends with ``end_id``; a null text counts as empty and is that one token. Only longer
    documents are cut, and then only the first piece may be shorter than ``max_length``. The checksum is
    over the piece's ids as little-endian 32-bit numbers. ``<|endoftext|>`` in a text is
    one token, as the tokenizer has it.
    """
    end = np.array([end_id], "<u4").tobytes()
    ranks = read_ranks(ranks_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(ranks)
        for batch in slices(batches):
            rows = []
            texts = encoder.encode([text or "" for text in batch.column(1).to_pylist()])
            for doc_id, ids in zip(batch.column(0).to_pylist(), texts):
                ids += end
                total = len(ids) // 4
                start, stop = 0, (total - 1) % max_length + 1
                for piece in range(-(-total // max_length)):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    start, stop = stop, stop + max_length
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit-decreasing places for ``counts[length]`` pieces, as runs of equal moves.

    Each row (length, first, last, base_sequence, offset) says that the pieces of that length with ranks
    first to last go to the sequences from base_sequence on, one each, at that offset. Pieces of
    one length go to the fullest sequences that still hold them, several in a row where they fit.
    """
    plan: list[tuple[int, int, int, int, int]] = []
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # runs (first sequence, number) by room left
    spaces: list[int] = []  # the keys of room that have runs, sorted
    sequences = 0

    def add(space: int, run: tuple[int, int]) -> None:
        if space:
            if not room[space]:
                bisect.insort(spaces, space)
            room[space].append(run)

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect.bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                base, number = room[space].pop()
                if not room[space]:
                    del spaces[at]
            else:
                space, base, number = capacity, sequences, max(1, -(-left // (capacity // length)))
                sequences += number
            used = min(number, left)
            if used < number:
                add(space, (base + used, number - used))
            plan.append((length, rank, rank + used - 1, base, capacity - space))
            add(space - length, (base, used))
            left, rank = left - used, rank + used
    return plan


def pack_pieces(spark: SparkSession, pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (``doc_id``, ``piece``, ``length``, ...).

    Ranks within a length come from counts per (length, slot of the document's hash), so no task ranks
    all pieces of a length. The plan has a bounded number of rows, as it depends on lengths alone.
    No pieces give no rows.
    """
    slots = max(64, int(spark.conf.get("spark.sql.shuffle.partitions")))
    pieces = pieces.withColumn("__slot", F.pmod(F.xxhash64("doc_id"), F.lit(slots)))
    counts = pieces.groupBy("length", "__slot").agg(F.count("*").alias("__n"))
    totals = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("__n").alias("n")).collect()}
    plan = spark.createDataFrame(plan_packing(totals, capacity), PLAN)

    before = Window.partitionBy("length").orderBy("__slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "__slot", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    own = Window.partitionBy("length", "__slot").orderBy("doc_id", "piece")
    ranked = (
        pieces.withColumn("__row", F.row_number().over(own) - 1)
        .join(starts, ["length", "__slot"])
        .withColumn("__rank", F.col("__row") + F.col("__before"))
    )
    place = F.broadcast(plan.withColumnRenamed("length", "__length"))
    fits = (F.col("length") == F.col("__length")) & F.col("__rank").between(F.col("first"), F.col("last"))
    return ranked.join(place, fits).select(
        *(c for c in pieces.columns if c != "__slot"),
        (F.col("base_sequence") + F.col("__rank") - F.col("first")).alias("sequence_id"),
        "offset",
    )


def pack_documents(
    spark: SparkSession, docs: DataFrame, ranks_path: str | None = None, capacity: int = 1024
) -> DataFrame:
    """Tokenise, cut and pack documents: the columns of ``token_pieces`` and ``pack_pieces``.

    ``ranks_path`` defaults to ``byte_bpe_50k.tiktoken`` in the folder named by ``TOKENIZER_DIR``.
    The pieces are kept in the checkpoint folder, as they are counted before they are placed.
    """
    from weeklycast.session import checkpoint_root

    checkpoint_root(spark)
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_pieces(spark, token_pieces(docs, path, capacity).checkpoint(), capacity)
