"""Text quality from supervised subword embeddings.

A document is the mean of learned vectors for its words, for pairs of adjacent words and for the 3 to 5 byte runs
inside words, hashed into a fixed number of slots, followed by a softmax over the labels. The vectors are trained by
stochastic gradient descent. As the output is linear in the mean, scoring needs one number per slot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weeklycast.llm.words import WordHasher, byte_windows, is_space, mix, slices, text_buffer

SLOT_BITS = 18
GRAMS = (3, 4, 5)


def subwords(texts: pa.Array, hasher: WordHasher) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The slots of all words, of pairs of words and of the byte runs of each size, each with the texts' offsets.

    A byte run lies in one text and may begin or end with a space, but holds none inside.
    """
    down = np.uint64(64 - SLOT_BITS)
    words, at = hasher(texts)
    yield (words >> down).astype(np.int64), at
    second = np.setdiff1d(np.arange(len(words)), at[:-1], assume_unique=False)
    yield (mix(mix(words[second - 1]) + words[second]) >> down).astype(np.int64), np.searchsorted(second, at)
    raw, offsets = text_buffer(texts)
    next_bytes, space = byte_windows(raw), np.append(is_space(raw), np.ones(max(GRAMS), bool))
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(raw))
    for n in GRAMS:
        good = left >= n
        for i in range(1, n - 1):
            good &= ~space[i : len(raw) + i]
        place = np.flatnonzero(good)
        runs = next_bytes[place] & np.uint64((1 << 8 * n) - 1)
        yield (mix(runs + np.uint64(n << 56)) >> down).astype(np.int64), np.searchsorted(place, offsets)


class QualityModel:
    """Softmax over mean subword vectors; ``fit`` learns it, ``weights`` and ``bias`` are its log-odds."""

    def __init__(self, size: int = 12, epochs: int = 6, rate: float = 0.3, seed: int = 7):
        self.size, self.epochs, self.rate, self.seed = size, epochs, rate, seed
        self.weights, self.bias = np.zeros(1 << SLOT_BITS, np.float32), 0.0

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray, int]]) -> "QualityModel":
        """Learn from (slots, shares, label) of each document; with one label or none, everything scores alike."""
        labels = {label for _, _, label in rows}
        if len(labels) < 2:
            self.bias = {frozenset([0]): -5.0, frozenset([1]): 5.0}.get(frozenset(labels), 0.0)
            return self
        random = np.random.default_rng(self.seed)
        vectors = random.uniform(-1, 1, (1 << SLOT_BITS, self.size)).astype(np.float32) / self.size
        output, bias = np.zeros((2, self.size), np.float32), np.zeros(2, np.float32)
        steps, total = 0, self.epochs * len(rows)
        for _ in range(self.epochs):
            for i in random.permutation(len(rows)):
                slots, shares, label = rows[i]
                mean = shares @ vectors[slots]
                logits = output @ mean + bias
                error = np.exp(logits - logits.max())
                error /= error.sum()
                error[label] -= 1
                rate = self.rate * (1 - steps / total)
                # Shares are small, so the vectors take a step as large as if each slot were the mean.
                vectors[slots] -= rate * np.outer(shares / shares.max(), error @ output)
                output -= rate * np.outer(error, mean)
                bias -= rate * error
                steps += 1
        self.weights = vectors @ (output[1] - output[0])
        self.bias = float(bias[1] - bias[0])
        return self


def labelled_sample(docs: DataFrame, labels: DataFrame | None, rows_per_label: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of about ``rows_per_label`` documents with label 0 and as many with 1.

    Ids are picked by hash before they meet the texts, so no text is shuffled. Without ``labels``, ``docs`` has the labels.
    """
    known = (docs if labels is None else labels).where("label in (0, 1)").withColumn("label", F.col("label").cast("int"))
    labelled = known if labels is None else docs.select("doc_id").join(known, "doc_id")
    counts = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    one, zero = (rows_per_label / counts[label] if label in counts else 0.0 for label in (1, 0))
    picked = known.where(part < F.when(F.col("label") == 1, one).otherwise(zero))
    if labels is not None:
        picked = docs.join(F.broadcast(picked.select("doc_id", "label")), "doc_id")
    return picked.select(F.col("doc_id").cast("long"), "text", "label")


def train_quality(docs: DataFrame, labels: DataFrame | None = None, rows_per_label: int = 2_000, **settings) -> QualityModel:
    """A model from documents with ``doc_id`` and ``text`` and their ``label`` (0 or 1; others are ignored).

    Labels are a column of ``docs`` or a table of their own, with ``doc_id``. About ``rows_per_label`` whole texts of
    each label are used. Tasks turn them into slots and shares, and only those reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=False)
        for batch in slices(batches, 1 << 20):
            groups, found, shares = list(subwords(batch.column(1), hasher)), [], []
            for i in range(len(batch)):
                slots, n = np.unique(np.concatenate([s[at[i] : at[i + 1]] for s, at in groups]), return_counts=True)
                found.append(slots.astype(np.int32))
                shares.append((n / max(1, n.sum())).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32())), batch.column(2), batch.column(0)],
                names=["slots", "shares", "label", "doc_id"],
            )

    schema = "slots array<int>, shares array<float>, label int, doc_id long"
    table = labelled_sample(docs, labels, rows_per_label).mapInArrow(count, schema).toArrow().sort_by("doc_id")
    columns = [table[c].combine_chunks() for c in ("slots", "shares", "label")]
    rows = [(s.values.to_numpy(), w.values.to_numpy(), y.as_py()) for s, w, y in zip(*columns)]
    return QualityModel(**settings).fit([r for r in rows if len(r[0])])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1; null and empty texts get the model's prior."""
    weights, bias = model.weights, model.bias

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=False)
        for batch in slices(batches, 1 << 20):
            total, n = np.zeros(len(batch)), np.zeros(len(batch))
            for slots, at in subwords(batch.column(1), hasher):
                sums = np.append(0, np.cumsum(weights[slots], dtype=np.float64))
                total += sums[at[1:]] - sums[at[:-1]]
                n += np.diff(at)
            odds = np.clip(total / np.maximum(n, 1) + bias, -50, 50)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-odds)))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
