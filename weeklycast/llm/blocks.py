"""Counting hashed keys over a whole corpus and bringing the counts back to the documents.

Documents are packed into blocks of some megabytes of text. A block asks for each of its distinct keys
once, so a very common key costs one entry per block. Keys are dealt by hash into ranges; a task adds up
the entries of its range and answers each block in the order in which the block asked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20


def squeeze(numbers: np.ndarray) -> bytes:
    """Numbers as compressed bytes in order of significance, so that small numbers leave runs of zeros."""
    return zstd.compress(numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes(), 1)


def unsqueeze(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zstd.decompress(data), np.uint8).reshape(width, -1).T).view(kind).ravel()


def pack_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of documents with the same ``role``: ``block``, ``role``, ``size`` in bytes and ``payload``.

    ``docs`` has a long ``doc_id``, which may repeat or be null, ``text`` and an int ``role``. A block's id is made of
    its partition and its number there.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[pa.RecordBatch]] = {}
        sizes: dict[int, int] = {}
        numbers = count(TaskContext.get().partitionId() << 32)

        def block(role: int) -> pa.RecordBatch:
            parts, size = held.pop(role), sizes.pop(role)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, parts[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(pa.Table.from_batches(parts).combine_chunks())
            return pa.RecordBatch.from_arrays(
                [pa.array([next(numbers)]), pa.array([role], pa.int32()), pa.array([size]), pa.array([sink.getvalue().to_pybytes()])],
                names=["block", "role", "size", "payload"],
            )

        for batch in batches:
            roles = batch.column(2).to_numpy()
            for role in np.unique(roles).tolist():
                rows = batch.take(pa.array(np.flatnonzero(roles == role))).select(["doc_id", "text"])
                step = max(1, int(len(rows) * (BLOCK_BYTES / 4) / max(1, rows.nbytes)))
                for start in range(0, len(rows), step):
                    part = rows.slice(start, step)
                    held.setdefault(role, []).append(part)
                    sizes[role] = sizes.get(role, 0) + part.get_total_buffer_size() * len(part) // max(1, len(rows))
                    if sizes[role] >= BLOCK_BYTES:
                        yield block(role)
        for role in list(held):
            yield block(role)

    docs = docs.select(F.col("doc_id").cast("long"), "text", F.col("role").cast("int"))
    return docs.mapInArrow(pack, "block long, role int, size long, payload binary").checkpoint()


def documents_in(payload: bytes) -> pa.Table:
    """``doc_id`` and ``text`` of a block."""
    return pa.ipc.open_stream(payload).read_all().combine_chunks()


def tally(
    blocks: DataFrame, make_keys: Callable[[], Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]], roles: int = 1
) -> DataFrame:
    """Totals of keys: ``block``, ``role``, ``part`` and ``totals``, for each role a squeezed uint64 per key.

    ``make_keys`` is called in each task and gives a function from a block's documents to its sorted
    distinct uint64 keys and their counts. Put in order of ``part``, a block's totals follow its keys. Blocks of roles from ``roles`` on ask but don't count.
    Each part also has a row without a block. Its ``odd`` has the sum of the totals of odd keys and the number
    of odd keys with a total, for role 0, then for all roles; it is null in other rows.
    """
    parts = 1 + (blocks.agg(F.sum("size")).first()[0] or 0) // BLOCK_BYTES

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys_of = make_keys()
        for batch in batches:
            for block, role, payload in zip(*(batch.column(i) for i in (0, 1, 3))):
                keys, counts = keys_of(documents_in(payload.as_py()))
                dealt = ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
                own, at = np.unique(dealt, return_index=True)
                for part, start, stop in zip(own.tolist(), at, [*at[1:], len(keys)]):
                    gaps = np.diff(keys[start:stop], prepend=np.uint64(0))
                    counted = squeeze(counts[start:stop].astype(np.uint32)) if role.as_py() < roles else b""
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part]), pa.array([block.as_py()]), pa.array([role.as_py()], pa.int32()), pa.array([squeeze(gaps)]), pa.array([counted])],
                        names=["part", "block", "role", "gaps", "counts"],
                    )

    def add_up(asked: pa.Table) -> pa.Table:
        keys = [np.cumsum(unsqueeze(x.as_py(), np.uint64), dtype=np.uint64) for x in asked["gaps"]]
        known = np.unique(np.concatenate(keys))
        places = [np.searchsorted(known, k) for k in keys]
        totals = np.zeros((roles, len(known)), np.uint64)
        for place, role, counts in zip(places, asked["role"].to_pylist(), asked["counts"]):
            if role < roles:
                totals[role, place] += unsqueeze(counts.as_py(), np.uint32)
        answers = [[squeeze(row[place]) for row in totals] for place in places]
        odd = totals[:, known % np.uint64(2) == 1].astype(np.int64)
        sizes = [int(f(x)) for x in (odd[0], odd.sum(0)) for f in (np.sum, np.count_nonzero)]
        return pa.table({
            "block": pa.array([*asked["block"].to_pylist(), None], pa.int64()), "role": pa.array([*asked["role"].to_pylist(), None], pa.int32()),
            "part": pa.array([asked["part"][0].as_py()] * (len(asked) + 1), pa.int64()), "totals": pa.array([*answers, None], pa.list_(pa.binary())),
            "odd": pa.array([None] * len(asked) + [sizes], pa.list_(pa.int64())),
        })

    asked = blocks.mapInArrow(ask, "part long, block long, role int, gaps binary, counts binary")
    return asked.groupBy("part").applyInArrow(add_up, "block long, role int, part long, totals array<binary>, odd array<long>")


def totals_of(answers: pa.Table) -> np.ndarray:
    """A block's totals in the order of its keys, with a row for each role."""
    parts = [[unsqueeze(x, np.uint64) for x in roles] for roles in answers.sort_by("part")["totals"].to_pylist()]
    return np.concatenate([np.stack(x) for x in parts], axis=1) if parts else np.zeros((1, 0), np.uint64)
