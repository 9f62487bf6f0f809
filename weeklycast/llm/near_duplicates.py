"""Near-duplicate documents by a Hamming join over b-bit minhash signatures.

A signature has 9 chunks of 6 symbols of 16 bits. Two signatures that differ in at most 17 symbols
have, by the pigeonhole principle, a chunk with at most one error. So each chunk is looked up under 6
keys, each leaving out one symbol, and every pair within that distance meets under some key. Links
are then confirmed on the documents' full sets of five-word shingles.

Documents with equal sets are one class and compared once. Under a key, all classes are first compared
with its smallest one; after that only pairs that are still in different components are. Under keys
with many classes this happens inside tasks, in blocks, and gives only the links that join components.
Large groups of similar texts therefore don't become pairs of everything with everything.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weeklycast.llm.components import connected_components
from weeklycast.llm.words import WordHasher, mix, slices, window_hashes
from weeklycast.session import checkpoint_root

SHINGLE_WORDS = 5
CHUNKS, CHUNK_SYMBOLS = 9, 6
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
#: Pairs with more different symbols are not compared on full sets; at a similarity of 0.85 about 8 differ.
MOST_DIFFERENT = 25
#: Keys with more classes than this are compared in blocks inside tasks, not as rows of pairs.
CROWD, BLOCK = 32, 2000


def shingle_sets(texts: pa.Array, hasher: WordHasher) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of one to four words has one."""
    words, at = hasher(texts)
    shingles, into = window_hashes(words, at, SHINGLE_WORDS)
    for i in range(len(texts)):
        if into[i] < into[i + 1]:
            yield np.unique(shingles[into[i] : into[i + 1]])
        else:
            whole, _ = window_hashes(words[at[i] : at[i + 1]], np.array([0, at[i + 1] - at[i]]), max(1, at[i + 1] - at[i]))
            yield whole


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, two hashes of the whole set and the signature ``symbols``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=True)
        factors = mix(np.arange(1, SYMBOLS + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in slices(batches, 1 << 20):
            sets = list(shingle_sets(batch.column(1), hasher))
            sizes = np.array([len(s) for s in sets], np.int64)
            full = np.flatnonzero(sizes)
            flat = np.concatenate([*sets, np.zeros(0, np.uint64)])
            starts = (np.cumsum(sizes) - sizes)[full]
            symbols = np.zeros((len(batch), SYMBOLS), np.uint16)
            totals = np.zeros((2, len(batch)), np.uint64)
            if len(full):
                for k, factor in enumerate(factors):
                    symbols[full, k] = mix(np.minimum.reduceat(flat * factor, starts)) >> np.uint64(48)
                totals[0, full] = np.add.reduceat(flat, starts)
                totals[1, full] = np.add.reduceat(mix(flat), starts)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(sizes), pa.array(totals[0].view(np.int64)),
                    pa.array(totals[1].view(np.int64)), pa.array([row.tobytes() for row in symbols], pa.binary()),
                ],
                names=["doc_id", "n_shingles", "set_a", "set_b", "symbols"],
            )

    schema = "doc_id long, n_shingles long, set_a long, set_b long, symbols binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, schema)


def _lookup_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each class and key: a chunk without one of its symbols."""
    weights = mix(np.arange(1, SYMBOLS + 1, dtype=np.uint64)).reshape(CHUNKS, CHUNK_SYMBOLS)
    for batch in batches:
        symbols = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, CHUNKS, CHUNK_SYMBOLS)
        terms = mix(symbols + np.uint64(1)) * weights
        keys = mix(terms.sum(2, dtype=np.uint64)[:, :, None] - terms + weights)
        ids = np.repeat(batch.column(0).to_numpy(), SYMBOLS)
        yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(ids)], names=["key", "id"])


def _close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose signatures are close enough to compare their sets."""
    for batch in batches:
        one, two = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint16).reshape(-1, SYMBOLS) for i in (2, 3))
        yield batch.filter(pa.array((one != two).sum(1) <= MOST_DIFFERENT)).select(["a", "b"])


def _sets_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``id`` and the sorted distinct shingle hashes ``set`` of the documents with the given ids."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=True)
        for batch in slices(batches, 1 << 20):
            found = [s.view(np.int64) for s in shingle_sets(batch.column(1), hasher)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["id", "set"])

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(ids.distinct(), "id", "left_semi")
    return texts.mapInArrow(sets, "id long, set array<long>")


def _confirmed(docs: DataFrame, classes: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets share at least ``percent`` hundredths of their union."""
    of = lambda name: classes.select(F.col("id").alias(name), F.col("symbols").alias(f"symbols_{name}"))
    near = pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "symbols_a", "symbols_b")
    near = near.mapInArrow(_close, "a long, b long").checkpoint()
    sets = _sets_of(docs, near.select(F.explode(F.array("a", "b")).alias("id"))).checkpoint()
    side = lambda name: sets.select(F.col("id").alias(name), F.col("set").alias(f"set_{name}"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - shared
    return near.join(side("a"), "a").join(side("b"), "b").where(100 * shared >= percent * union).select("a", "b")


def _crowd_links(docs: DataFrame, crowds: DataFrame, percent: int) -> DataFrame:
    """Links that join the components under crowded keys, compared set by set inside the tasks.

    ``crowds`` has ``key``, ``id``, ``component`` and ``total``, the rows of its key. A crowd is dealt into
    blocks of about ``BLOCK`` rows, and each two blocks meet in a task of their own. A link is only
    returned if it joins components that the task has not yet seen joined.
    """

    def link(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        ids, component = rows["id"].to_numpy(), rows["component"].to_numpy().copy()
        sets = rows["set"].combine_chunks()
        sizes = np.diff(sets.offsets.to_numpy())
        _, flat = np.unique(sets.flatten().to_numpy(), return_inverse=True)
        ends = np.cumsum(sizes)
        starts, held, found = ends - sizes, np.zeros(len(flat), np.int32), []
        for i in range(len(ids)):
            own = flat[starts[i] : ends[i]]
            held[own] = 1
            shared = np.add.reduceat(held[flat], starts)
            held[own] = 0
            linked = (100 * shared >= percent * (sizes + sizes[i] - shared)) & (component != component[i])
            for j in np.flatnonzero(linked):
                if component[j] != component[i]:
                    found.append((ids[i], ids[j]))
                    component[component == component[j]] = component[i]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    blocks = F.ceil(F.col("total") / BLOCK)
    own = F.pmod(F.xxhash64("id"), blocks)
    dealt = crowds.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    dealt = dealt.select("key", "id", "component", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
    sets = _sets_of(docs, crowds.select("id"))
    return dealt.join(sets, "id").groupBy("key", "x", "y").applyInArrow(link, "a long, b long")


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, percent: int = 80) -> DataFrame:
    """Groups of near-duplicates: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Texts are lower-cased (A-Z) and cut into words at ASCII white space. Two documents are linked if
    their sets of five-word shingles share at least ``percent`` hundredths of their union; a text with
    fewer words has its whole sequence as its one shingle. ``component_id`` is the smallest ``doc_id``
    reachable over links, and ``kept`` marks that document. Null texts and texts without words are
    linked with nothing and kept, and so are rows without an id, whose ``component_id`` is null. Rows that
    repeat an id have one fate. A pair misses all keys about once in a million at a similarity of 0.85,
    and 7 times in a hundred thousand at 0.8.
    """
    checkpoint_root(spark)
    signed = signatures(docs).checkpoint()
    same_set = ["set_a", "set_b", "n_shingles"]
    groups = signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same_set).agg(F.min("doc_id").alias("id"))
    classes = signed.select(F.col("doc_id").alias("id"), "symbols").join(groups.select("id"), "id").checkpoint()

    under_key = Window.partitionBy("key")
    met = (
        classes.select("id", "symbols")
        .mapInArrow(_lookup_keys, "key long, id long")
        .select("key", "id", F.min("id").over(under_key).alias("first"), F.max("id").over(under_key).alias("last"))
        .where("first < last")
        .drop("last")
        .checkpoint()
    )
    stars = met.where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    links = _confirmed(docs, classes, stars, percent).checkpoint()

    joined = connected_components(links).withColumnRenamed("node", "id")
    place = (
        met.join(joined, "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
        .withColumn("n", F.count("*").over(Window.partitionBy("key", "component")))
        .withColumn("total", F.count("*").over(under_key))
        .withColumn("main", F.max(F.struct("n", "component")).over(under_key)["component"])
        .where("n < total and total > 2")
        .checkpoint()
    )
    # A pair still apart has at least one side outside the largest component under its key.
    few = place.where((F.col("total") <= CROWD) & (F.col("id") != F.col("first")))
    apart = few.where("component <> main").alias("x").join(few.alias("y"), "key").where(
        "x.component <> y.component and (y.component = y.main or x.id < y.id)"
    ).select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()
    links = links.unionAll(_confirmed(docs, classes, apart, percent))
    links = links.unionAll(_crowd_links(docs, place.where(F.col("total") > CROWD), percent))

    found = connected_components(links).withColumnRenamed("node", "id")
    of_class = groups.join(found, "id", "left").select(*same_set, F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return signed.drop("symbols").join(of_class, same_set, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
