"""Removal of passages that an earlier document already has, with suffix automata.

Every run of ``width`` words is assigned to the smallest hash among the five-word runs in it, which equal
runs share. Runs whose hash occurs in one document only can't repeat and are done. The others are dealt by
that hash into shards, or by the hash of the whole run where very many passages share the smaller one. A task builds the suffix automaton of its shard's distinct passages, each state
knowing the smallest document that holds it, and streams the passages through it for matching statistics.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weeklycast.llm.blocks import documents_in, pack_blocks, squeeze, tally, totals_of, unsqueeze
from weeklycast.llm.words import WordHasher, mix, window_hashes
from weeklycast.session import checkpoint_root

KEY_WORDS = 5
SHARDS_PER_PART = 4
#: Stretches of passages under one key from which its runs are dealt one by one.
CROWD = 10_000
NOBODY = 1 << 62


class SuffixAutomaton:
    """All runs of words in a set of passages; each state has the smallest owner of its runs."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.owner = [-1], [0], [NOBODY]

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.owner.append(NOBODY)
        return len(self.link) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for the longest run of ``state`` followed by the word, on its own."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[int], owner: int) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word)
            else:
                new, state = self._state(self.length[last] + 1, 0, {}), last
                while state >= 0 and word not in self.next[state]:
                    self.next[state][word] = new
                    state = self.link[state]
                if state >= 0:
                    self.link[new] = self._split(state, word)
                last = new
            if owner < self.owner[last]:
                self.owner[last] = owner

    def finish(self) -> None:
        """Tell each state's owner to the states of its endings; to be called after the last ``add``."""
        for state in np.argsort(self.length)[:0:-1].tolist():
            link = self.link[state]
            if self.owner[state] < self.owner[link]:
                self.owner[link] = self.owner[state]

    def owners(self, words: list[int], width: int) -> Iterator[int]:
        """For each run of ``width`` words, the smallest owner of the same run, or NOBODY."""
        state = matched = 0
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            while self.length[self.link[state]] >= width and state:
                state = self.link[state]
                matched = self.length[state]
            if i + 1 >= width:
                yield self.owner[state] if matched >= width else NOBODY


class Passages:
    """The runs of ``width`` words in a block's documents and the keys that equal runs share."""

    def __init__(self, width: int, crowd: int = CROWD):
        self.width, self.crowd, self.hasher = width, crowd, WordHasher(lower=False)

    def read(self, docs: pa.Table) -> None:
        self.words, self.at = self.hasher(docs["text"].combine_chunks())
        runs = np.maximum(np.diff(self.at) - self.width + 1, 0)
        self.runs_at = np.append(0, np.cumsum(runs))
        self.doc = np.repeat(np.arange(len(docs)), runs)
        #: Where each run starts among the words.
        self.start = np.arange(self.runs_at[-1]) + (self.at[:-1] - self.runs_at[:-1])[self.doc]
        short, short_at = window_hashes(self.words, self.at, KEY_WORDS)
        first = self.start - (self.at[:-1] - short_at[:-1])[self.doc]
        self.key = short[first] if len(first) else np.zeros(0, np.uint64)
        for i in range(1, self.width - KEY_WORDS + 1):
            self.key = np.minimum(self.key, short[first + i])
        self.fresh = np.ones(len(self.key), bool)  # runs whose key or document differs from the run before
        self.fresh[1:] = (self.key[1:] != self.key[:-1]) | (self.doc[1:] != self.doc[:-1])

    def __call__(self, docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """The keys and how many stretches of passages they have.

        A stretch is as many runs as can share one place of a key, so long passages, where the key recurs, count
        by their length.
        """
        self.read(docs)
        at = np.arange(len(self.key))
        nth = at - np.maximum.accumulate(np.where(self.fresh, at, 0))
        return np.unique(self.key[nth % (self.width - KEY_WORDS + 1) == 0], return_counts=True)

    def repeated(self, totals: np.ndarray, ids: np.ndarray) -> None:
        """Find the distinct passages, adjacent runs with one key, whose key has a total of two or more.

        Runs under a crowded key are passages of their own, and the hash of the whole run is their key.
        """
        keys, place = np.unique(self.key, return_inverse=True)
        total = totals[place] if len(keys) else np.zeros(0, np.uint32)
        self.shared = np.flatnonzero(total > 1)
        whole = window_hashes(self.words, self.at, self.width)[0][self.shared]
        crowded = total[self.shared] > self.crowd
        key, fresh = np.where(crowded, whole, self.key[self.shared]), self.fresh[self.shared] | crowded
        first = np.flatnonzero(fresh)
        begin = self.shared[first]
        self.passage = np.cumsum(fresh) - 1
        runs = np.bincount(self.passage, minlength=len(begin))
        self.nth = np.arange(len(self.shared)) - first[self.passage]
        # The tag covers every run of the passage and its place.
        tag = mix(np.add.reduceat(mix(whole + mix(self.nth.astype(np.uint64) + np.uint64(1))), first)) if len(first) else whole
        order = np.stack([key[first], tag])
        _, sample, self.same = np.unique(order, axis=1, return_index=True, return_inverse=True)
        self.same = self.same.ravel()
        self.tag, self.begin, self.runs = tag[sample], self.start[begin[sample]], runs[sample]
        self.shard_key = key[first[sample]]
        self.owner = np.full(len(sample), NOBODY)
        np.minimum.at(self.owner, self.same, ids[self.doc[begin]])


def _ask(width: int, shards: int, crowd: int):
    """From a block and its totals to the distinct repeated passages, a row for each shard."""

    def ask(block: pa.Table, answer: pa.Table) -> pa.Table:
        docs, found = documents_in(block["payload"][0].as_py()), Passages(width, crowd)
        found.read(docs)
        found.repeated(totals_of(answer)[0], docs["doc_id"].fill_null(NOBODY).to_numpy())
        dealt = ((found.shard_key >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
        rows = []
        for shard in np.unique(dealt).tolist():
            own = np.flatnonzero(dealt == shard)
            lengths = found.runs[own] + width - 1
            place = np.repeat(found.begin[own] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            words, codes = np.unique(found.words[place], return_inverse=True)
            numbers = (np.diff(words, prepend=np.uint64(0)), codes.astype(np.uint32), found.tag[own], lengths.astype(np.uint32), found.owner[own])
            rows.append((shard, block["block"][0].as_py(), *map(squeeze, numbers)))
        names = ["shard", "block", "words", "codes", "tags", "lengths", "owners"]
        types = [pa.int64()] * 2 + [pa.binary()] * 5
        return pa.table({n: pa.array([r[i] for r in rows], t) for i, (n, t) in enumerate(zip(names, types))})

    return ask


def _match(width: int):
    """From all blocks' passages of a shard to the smallest owner of each run in them."""

    def match(rows: pa.Table) -> pa.Table:
        texts: dict[int, list[int]] = {}
        owners: dict[int, int] = {}
        asked = []
        for row in rows.to_pylist():
            words = np.cumsum(unsqueeze(row["words"], np.uint64), dtype=np.uint64)[unsqueeze(row["codes"], np.uint32)]
            tags, ends = unsqueeze(row["tags"], np.uint64).tolist(), np.cumsum(unsqueeze(row["lengths"], np.uint32)).tolist()
            for tag, start, end, owner in zip(tags, [0, *ends], ends, unsqueeze(row["owners"], np.int64).tolist()):
                if tag not in texts:
                    texts[tag], owners[tag] = words[start:end].tolist(), owner
                elif owner < owners[tag]:
                    owners[tag] = owner
            asked.append(tags)
        automaton = SuffixAutomaton()
        for tag, words in texts.items():
            automaton.add(words, owners[tag])
        automaton.finish()
        found = {tag: np.array(list(automaton.owners(words, width)), np.int64) for tag, words in texts.items()}
        answers = [squeeze(np.concatenate([found[tag] for tag in tags])) for tags in asked]
        return pa.table({"block": rows["block"], "part": rows["shard"], "owners": pa.array(answers, pa.binary())})

    return match


def _remove(width: int, crowd: int):
    """From a block with totals and owners to its documents without repeated passages."""

    def remove(block: pa.Table, answer: pa.Table) -> pa.Table:
        docs, found = documents_in(block["payload"][0].as_py()), Passages(width, crowd)
        ids = docs["doc_id"].fill_null(NOBODY).to_numpy()
        found.read(docs)
        found.repeated(totals_of(answer.filter(pc.is_null(answer["owners"])))[0], ids)
        parts = answer.filter(pc.is_valid(answer["owners"])).sort_by("part")["owners"].to_pylist()
        owners = np.concatenate([*(unsqueeze(p, np.int64) for p in parts), np.zeros(0, np.int64)])
        first = (np.cumsum(found.runs) - found.runs)[found.same[found.passage]]
        later = found.shared[owners[first + found.nth] < ids[found.doc[found.shared]]]
        edges = np.zeros(len(found.words) + 1, np.int64)
        np.add.at(edges, found.start[later], 1)
        np.add.at(edges, found.start[later] + width, -1)
        gone = np.cumsum(edges)[:-1] > 0
        rows = []
        for i, text in enumerate(docs["text"].to_pylist()):
            words, out = (text or "").encode().split(), gone[found.at[i] : found.at[i + 1]]
            kept = [w for w, g in zip(words, out.tolist()) if not g] if out.any() else words
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        n, removed, texts = zip(*rows)
        return pa.table({"doc_id": docs["doc_id"], "n_words": pa.array(n, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "text": texts})

    return remove


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, width: int = 13, crowd: int = CROWD) -> DataFrame:
    """Documents without the words of runs that a document with a smaller id also has.

    A run is ``width`` words in a row, exactly as written, between ASCII white space. Runs are looked up in
    the input, not in what is left of it; repeats within one document stay. Returns ``doc_id``,
    ``n_words``, ``n_removed`` and ``text``, the kept words joined by single spaces. Null texts have none. A null
    id counts as larger than all others; rows with the same id take nothing from each other. ``crowd`` bounds the
    passages that meet in one task for sharing a phrase; it doesn't change the result.
    """
    checkpoint_root(spark)
    blocks = pack_blocks(docs.select("doc_id", "text", F.lit(0).alias("role")))
    totals = tally(blocks, lambda: Passages(width)).where("block is not null").select("block", "part", "totals").checkpoint()
    shards = SHARDS_PER_PART * (1 + (totals.agg(F.max("part")).first()[0] or 0))
    schema = "shard long, block long, words binary, codes binary, tags binary, lengths binary, owners binary"
    asked = blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(_ask(width, shards, crowd), schema)
    owners = asked.groupBy("shard").applyInArrow(_match(width), "block long, part long, owners binary")
    answers = totals.withColumn("owners", F.lit(None).cast("binary")).unionByName(owners, allowMissingColumns=True)
    schema = "doc_id long, n_words long, n_removed long, text string"
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_remove(width, crowd), schema)
