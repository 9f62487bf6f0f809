"""Scoring texts with an interpolated word-pair model.

A word's probability mixes its share among what followed the word before it with its overall share. How
much each counts depends on how often the word before was seen. These weights are learned by
expectation-maximisation on documents left out of the counts (deleted interpolation).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weeklycast.llm.blocks import documents_in, pack_blocks, tally, totals_of
from weeklycast.llm.words import WordHasher, mix
from weeklycast.session import checkpoint_root

#: Roles of documents: counted, counted but left out while weights are learned, only scored.
COUNTED, DELETED, SCORED = 0, 1, 2
END = np.uint64(0x5851F42D4C957F2D)
#: Ratios of the two probabilities are told apart to an eighth of a power of two.
STEPS, FARTHEST = 8, 512


class TokenKeys:
    """Keys of a block's tokens and token pairs. Each text ends with an end token, which also comes before it."""

    def __init__(self):
        self.hasher = WordHasher(lower=True)

    def tokens(self, docs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Odd keys of the tokens, even keys of each token with the one before, and texts' offsets."""
        words, at = self.hasher(docs["text"].combine_chunks())
        ends = at[1:]
        tokens = np.insert(words, ends, END) | np.uint64(1)
        at = at + np.arange(len(at))
        before = np.append(END | np.uint64(1), tokens[:-1])
        return tokens, mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens) & ~np.uint64(1), at

    def __call__(self, docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        tokens, pairs, _ = self.tokens(docs)
        return np.unique(np.concatenate([tokens, pairs]), return_counts=True)


def context_bucket(seen: np.ndarray) -> np.ndarray:
    """0 for words never seen, else one more than the whole part of the count's binary logarithm."""
    return np.frexp(seen.astype(np.float64))[1]


def mixture_weights(ratios: list[tuple[int, int, int]], rounds: int = 60) -> np.ndarray:
    """Weight of the pair probability for each context bucket, by expectation-maximisation.

    ``ratios`` has (bucket, step, n): n held-out tokens whose pair probability is 2 ** (step / STEPS) times
    their single probability, or zero for the step -FARTHEST. Buckets without tokens take the weight of the
    bucket below; words never seen before have weight 0.
    """
    weights = np.zeros(65)
    table = np.array(ratios, np.float64).reshape(-1, 3)
    for bucket in range(1, 65):
        _, step, n = table[table[:, 0] == bucket].T
        if not n.sum():
            weights[bucket] = weights[bucket - 1]
            continue
        ratio, weight = np.where(step <= -FARTHEST, 0, 2.0 ** (step / STEPS)), 0.5
        for _ in range(rounds):
            weight = (n * weight * ratio / (weight * ratio + 1 - weight)).sum() / n.sum()
        weights[bucket] = min(weight, 0.999)
    return weights


def _probabilities(docs: pa.Table, keys: TokenKeys, totals: np.ndarray, size: list[int]):
    """Per token: its count, single and pair probability, the count of the word before; texts' offsets."""
    tokens, pairs, at = keys.tokens(docs)
    _, place = np.unique(np.concatenate([tokens, pairs]), return_inverse=True)
    count = totals[place]
    single, pair = count[: len(tokens)].astype(np.float64), count[len(tokens) :]
    before = np.append(0, single[:-1])
    before[at[:-1]] = single[at[1:] - 1]
    base = (single + 0.5) / (size[0] + 0.5 * (size[1] + 1))
    return single, base, pair / np.maximum(before, 1), before, at


def score_texts(spark: SparkSession, docs: DataFrame, learn: Column) -> DataFrame:
    """Log10 probabilities of all texts by a model of those for which ``learn`` holds.

    Returns ``doc_id``, ``n_tokens`` with the end token, ``n_known`` tokens seen in training,
    ``train_tokens``, ``base_score`` from single words alone with half a count added to each, and ``score``
    of the mixed model. Letters A-Z count as a-z; words stand between ASCII white space. Null texts
    count as empty and are one end token. Repeated rows and rows without an id count like all others.
    """
    checkpoint_root(spark)
    role = F.when(~F.coalesce(learn, F.lit(False)), SCORED).when(F.pmod(F.xxhash64("doc_id"), F.lit(8)) == 0, DELETED).otherwise(COUNTED)
    blocks = pack_blocks(docs.select("doc_id", "text", role.alias("role")))
    answers = tally(blocks, TokenKeys, roles=2).checkpoint()
    sizes = answers.where("block is null").agg(*(F.sum(F.get("odd", F.lit(i))) for i in range(4))).first()
    sizes = [n or 0 for n in sizes]
    counted, total = sizes[:2], sizes[2:]
    answers = answers.where("block is not null").drop("odd")

    def ratios(block: pa.Table, answer: pa.Table) -> pa.Table:
        texts = documents_in(block["payload"][0].as_py())
        _, base, pair, before, _ = _probabilities(texts, TokenKeys(), totals_of(answer)[COUNTED], counted)
        ratio = pair / base
        step = np.clip(np.round(STEPS * np.log2(np.maximum(ratio, 2.0**-60))), 1 - FARTHEST, FARTHEST)
        step[ratio == 0] = -FARTHEST
        cells, n = np.unique(np.stack([context_bucket(before), step.astype(np.int64)]), axis=1, return_counts=True)
        return pa.table({"bucket": cells[0].astype(np.int64), "step": cells[1].astype(np.int64), "n": n})

    deleted = F.col("role") == DELETED
    held = _together(blocks.where(deleted), answers.where(deleted), ratios, "bucket long, step long, n long")
    weights = mixture_weights([tuple(r) for r in held.groupBy("bucket", "step").agg(F.sum("n")).collect()])

    def score(block: pa.Table, answer: pa.Table) -> pa.Table:
        texts = documents_in(block["payload"][0].as_py())
        totals = totals_of(answer).sum(0)
        single, base, pair, before, at = _probabilities(texts, TokenKeys(), totals, total)
        weight = weights[context_bucket(before)]
        add = lambda x: np.add.reduceat(x, at[:-1])
        return pa.table({
            "doc_id": texts["doc_id"], "n_tokens": np.diff(at), "n_known": add((single > 0).astype(np.int64)),
            "train_tokens": np.full(len(texts), total[0]), "base_score": add(np.log10(base)),
            "score": add(np.log10(weight * pair + (1 - weight) * base)),
        })

    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return _together(blocks, answers, score, schema)


def _together(blocks: DataFrame, answers: DataFrame, work: Callable, schema: str) -> DataFrame:
    """Apply ``work`` to each block and its answers."""
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(work, schema)
