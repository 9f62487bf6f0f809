"""Corpus operators on small made-up texts, compared with direct computations in plain Python."""

import hashlib
import itertools
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from weeklycast.llm.benchmark_leaks import find_leaks
from weeklycast.llm.components import connected_components
from weeklycast.llm.fingerprints import edited_fingerprints, id_ranges
from weeklycast.llm.language_model import mixture_weights, score_texts
from weeklycast.llm.languages import identify_languages, language_dictionaries
from weeklycast.llm.line_runs import drop_repeated_lines
from weeklycast.llm.near_duplicates import near_duplicate_groups
from weeklycast.llm.packing import ChunkEncoder, pack_documents, plan_packing, read_ranks
from weeklycast.llm.quality import labelled_sample, score_quality, train_quality
from weeklycast.llm.repeated_passages import Passages, SuffixAutomaton, remove_repeated_passages
from weeklycast.llm.warc import derive_records, readable_text

SCHEMA = "doc_id long, text string, lang string"


def made_up_texts() -> list[tuple[int, str | None, str | None]]:
    """Random words in two invented languages, with copies, edits, shared passages and odd rows."""
    rnd = random.Random(4)
    words = {"aa": [f"{a}{b}o" for a in "bdfgkl" for b in "aeiou"], "bb": [f"{a}{b}x" for a in "mnprst" for b in "aeiou"]}
    rows = []
    for i in range(60):
        lang = "aa" if i % 3 else "bb"
        rows.append((i * 7, "\n".join(" ".join(rnd.choices(words[lang], k=9)) for _ in range(rnd.randrange(2, 12))), lang))
    shared = " ".join(rnd.choices(words["aa"], k=30))
    rows += [(500 + i, f"start{i} {shared} end{i}", "aa") for i in range(4)]
    rows += [(600 + i, rows[5][1], "aa") for i in range(3)]
    rows += [(700, rows[7][1].replace(" ", "  ", 3).upper(), "aa"), (701, rows[7][1] + " tail", None)]
    return rows + [(800, None, None), (801, "", "aa"), (802, " \n\t ", None), (803, "word", "bb"), (804, "12 34 !", "bb"), (805, "é " * 3000, "aa")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return (text or "").encode().split()


def test_languages_of_held_out_texts(docs, nothing):
    learned = language_dictionaries(docs.where("doc_id % 2 = 0"))
    assert sorted(learned) == ["aa", "bb"]
    rows = {r.doc_id: r for r in identify_languages(docs.withColumn("score", F.lit("replaced")), learned).collect()}
    own = [r for r in rows.values() if r.doc_id < 420 and r.doc_id % 2]
    assert all(r.lang_pred == r.lang and r.accepted for r in own)
    assert all((rows[i].lang_pred, rows[i].score, rows[i].accepted) == ("und", 0.0, False) for i in (800, 801, 802, 804))
    assert identify_languages(nothing, learned).count() == 0
    assert language_dictionaries(nothing) == {}
    assert {r.lang_pred for r in identify_languages(docs, {}).collect()} == {"und"}


def test_dictionaries_use_all_parts_of_all_texts(spark):
    # Made-up texts: two short ones, and long ones that change their only word halfway.
    rows = [("aa", "first " * 1000 + "last"), ("aa", "second " * 1000 + "end")]
    rows += [("bb", f"{a} " * 10_000 + f"{b} " * 10_000) for a, b in (("one", "two"), ("six", "ten"))]
    found = language_dictionaries(spark.createDataFrame(rows, "lang string, text string"))
    assert set(found["aa"].split()) == {b"first", b"last", b"second", b"end"}
    assert {b"one", b"two", b"six", b"ten"} <= set(found["bb"].split()) and len(found["bb"]) <= 100_002


def test_repeated_runs_of_lines(spark, nothing):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\ny"), (3, "a\nq\nb"), (4, None), (5, "a\nb\nc\nd"), (6, ""), (7, "m\nn\no\nm\nn\no")]
    # Closing brackets repeat too, but have too few words to go.
    rows += [(8, "if x\n  }\n}"), (9, "for y\n  }\n}\n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_removed", F.lit("replaced"))
    found = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in drop_repeated_lines(docs, line_words=3).collect()}
    assert found == {
        1: ("a\nb\nc\nd", 4, 0), 2: ("x\ny", 5, 3), 3: ("a\nq\nb", 3, 0), 4: (None, 0, 0), 5: ("", 4, 4), 6: ("", 1, 0), 7: ("m\nn\no", 6, 3),
        8: ("if x\n  }\n}", 3, 0), 9: ("for y\n  }\n}\n", 4, 0),
    }
    assert drop_repeated_lines(nothing).count() == 0


def test_lines_match_direct_removal(spark):
    # Made-up lines: common long and short ones among random runs, so that pairs stand in ever new surroundings.
    rnd = random.Random(5)
    lines = [" ".join(rnd.choices("abcdefgh", k=n)) for n in (1, 2, 4, 4, 5, 6, 9, 60)] + ["", "  x y  z ", "\u65e5\u672c\u8a9e\u306e\u6587\u7ae0\u3067\u3059\u3001\u306f\u3044", "\u65e5\u672c"]
    texts = {i: [rnd.choice(lines) if rnd.random() < 0.6 else f"only {i} {k}" for k in range(rnd.randrange(1, 15))] for i in range(60)}
    found = {r.doc_id: (r.text, r.n_removed) for r in drop_repeated_lines(spark.createDataFrame([(i, "\n".join(t)) for i, t in texts.items()], "doc_id long, text string")).collect()}
    seen = set()
    for i, text in texts.items():
        gone = set()
        for k, line in enumerate(text):
            for key in [(line,)] * (len(line.split()) >= 5 or line == lines[10]) + [tuple(text[k : k + 2])] * (k + 1 < len(text)):
                gone.update(range(k, k + len(key)) if key in seen else ())
                seen.add(key)
        words = [5 if line == lines[10] else len(line.split()) for line in text]
        for start in [k for k in gone if k - 1 not in gone]:
            run = list(itertools.takewhile(gone.__contains__, itertools.count(start)))
            if sum(words[k] for k in run) < 5:
                gone = gone - set(run)
        assert found[i] == ("\n".join(x for k, x in enumerate(text) if k not in gone), len(gone))


def test_near_duplicates_match_all_pairs(spark, docs, nothing):
    found = {r.doc_id: r for r in near_duplicate_groups(spark, docs, 85).collect()}
    sets = {}
    for i, text, _ in made_up_texts():
        w = [x.lower() for x in words_of(text)]
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in sets):
            break
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_duplicate_groups(spark, nothing).count() == 0


def test_components_of_a_chain(spark, docs):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 40)] + [(3, 2), (2, 3), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 10 for i in range(10, 41)}, 2: 2, 3: 2, 7: 7}


def test_leaks_with_and_without_edits(spark, nothing):
    passage = "The quick brown fox jumps over the lazy dog while seventeen owls watch from the old barn roof."
    items = spark.createDataFrame([(1, passage), (2, None), (3, "short"), (4, passage)], "item_id long, text string")
    texts = [
        (1, f"Before. {passage} After."), (2, passage.replace("fox", "fax").replace("owls", "owl").upper()), (3, "Nothing of it here at all, only other words."),
        (4, passage[:45]), (5, None), (6, ""), (7, f"{passage} and again {passage}"),
    ]
    found = find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), items).collect()
    assert Counter((r.doc_id, r.item_id, r.edits) for r in found) == {(1, 1, 0): 1, (1, 4, 0): 1, (2, 1, 2): 1, (2, 4, 2): 1, (7, 1, 0): 2, (7, 4, 0): 2}
    assert find_leaks(nothing, items).count() == 0
    assert find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), items.limit(0)).count() == 0


def test_packing_round_trip(spark, docs, nothing):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack_documents(spark, docs, capacity=256).collect()
    ids = {i: [*model.encode(t or "", add_special_tokens=False).ids, 2] for i, t, _ in made_up_texts()}
    places = {}
    for r in rows:
        own = ids[r.doc_id][r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in own)) and (r.piece == 0 or r.length == 256)
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    for own in places.values():
        own.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(own, [*own[1:], (sum(n for _, n in own), 0)])) and sum(n for _, n in own) <= 256
    assert pack_documents(spark, nothing).count() == 0


def test_chunks_encode_like_whole_texts():
    encoder, rnd = ChunkEncoder(read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))), random.Random(1)
    texts = ["".join(rnd.choices([" ", "  ", "\n", "a", "b'll", "é", "..", "日本", "<|endoftext|>"], k=rnd.randrange(9))) for _ in range(500)]
    assert list(encoder.encode(texts)) == [encoder.whole(t) for t in texts]


def test_added_token_in_texts():
    from tokenizers import Tokenizer

    folder, rnd = os.environ["TOKENIZER_DIR"], random.Random(3)
    model = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encoder = ChunkEncoder(read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken")))
    parts = [" ", "  ", "\n", "a", "b'll", "é", "<|endoftext|>", "<|endoftext|>", "<|endoftext", "|>"]
    texts = ["one<|endoftext|>two", "one <|endoftext|> two", *("".join(rnd.choices(parts, k=rnd.randrange(12))) for _ in range(1000))]
    wanted = [b"".join(x.to_bytes(4, "little") for x in model.encode(t, add_special_tokens=False).ids) for t in texts]
    assert list(encoder.encode(texts)) == wanted


def test_plan_fills_sequences_exactly():
    plan = plan_packing({10: 3, 6: 4, 4: 5, 3: 2}, 10)
    used = Counter()
    for length, first, last, base, _ in plan:
        used.update({base + k: length for k in range(last - first + 1)})
    assert len(used) == 8 and max(used.values()) <= 10 and sum(used.values()) == 80


def test_scores_match_counts(spark, docs, nothing):
    learn = F.col("doc_id") % 3 != 0
    texts = {i: [x.lower() for x in words_of(t)] + [None] for i, t, _ in made_up_texts()}
    counts = Counter(w for i, t in texts.items() if i % 3 for w in t)
    total, size = sum(counts.values()), len(counts)
    for r in score_texts(spark, docs, learn).collect():
        text = texts[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (size + 1))) for w in text)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(text), sum(w in counts for w in text), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert score_texts(spark, nothing, learn).count() == 0


def test_weights_find_the_mixture():
    # Three quarters of the tokens came from pairs with 16 times the single probability.
    weights = mixture_weights([(3, 32, 750), (3, -512, 250)])
    assert weights[0] == 0 and weights[3] == pytest.approx(0.75 - 0.25 / 15, abs=0.01) and weights[4] == weights[3]


def assert_passages_removed(rows, found):
    """Each text of ``rows`` has lost the runs of 13 words that a text with a smaller id has, and nothing else."""
    first, texts = {}, {i: words_of(t) for i, t, *_ in rows}
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found.collect()}
    for i in sorted(texts):
        gone = set()
        for k in range(len(texts[i]) - 12):
            if first.setdefault(tuple(texts[i][k : k + 13]), i) < i:
                gone.update(range(k, k + 13))
        kept = b" ".join(w for k, w in enumerate(texts[i]) if k not in gone).decode()
        assert found[i] == (len(texts[i]), len(gone), kept)


def test_passages_match_direct_removal(spark, docs, nothing):
    assert_passages_removed(made_up_texts(), remove_repeated_passages(spark, docs))
    assert remove_repeated_passages(spark, nothing).count() == 0


def test_passages_that_differ_in_their_middle(spark):
    # One word repeated around another: the texts are equal but for the word in the middle.
    rows = [(10 * i + k, f"{'abcdefgh'[i]} " * 30 + f"middle{k}" + f" {'abcdefgh'[i]}" * 30) for i in range(8) for k in range(10)]
    assert_passages_removed(rows, remove_repeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string")))


def common_phrase_texts():
    """A phrase in ever new surroundings, whole copies among them, and one word repeated to many lengths."""
    rnd = random.Random(6)
    word = lambda: "".join(rnd.choices("abcdefgh", k=6))
    rows = [(i, " ".join([*(word() for _ in range(12)), "as we all know too well", *(word() for _ in range(12))])) for i in range(200)]
    return rows + [(300 + i, rows[i][1]) for i in range(0, 200, 9)] + [(600 + i, "again " * (i + 10)) for i in range(50)]


def test_passages_under_a_common_phrase(spark):
    rows = common_phrase_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert_passages_removed(rows, remove_repeated_passages(spark, docs, crowd=5))


def test_common_phrases_are_dealt_out():
    ids, texts = zip(*common_phrase_texts())
    docs, passages = pa.table({"doc_id": ids, "text": texts}), Passages(13)
    keys, _ = passages(docs)
    passages.repeated(np.full(len(keys), 1_000_000, np.uint32), np.array(ids))
    assert np.unique(passages.shard_key, return_counts=True)[1].max() == 1 and passages.runs.max() == 1


def test_automaton_knows_the_smallest_owner():
    rnd, texts, automaton = random.Random(2), {}, SuffixAutomaton()
    for owner in (5, 3, 9, 1, 7):
        texts[owner] = rnd.choices([1, 2], k=30)
        automaton.add(texts[owner], owner)
    automaton.finish()
    runs = lambda t: [tuple(t[i : i + 4]) for i in range(len(t) - 3)]
    query = rnd.choices([1, 2, 3], k=40)
    assert list(automaton.owners(query, 4)) == [min([o for o, t in texts.items() if q in runs(t)], default=1 << 62) for q in runs(query)]


def test_fingerprints_of_edited_texts(spark, docs, nothing):
    rows, texts = {r.doc_id: r for r in edited_fingerprints(spark, docs).collect()}, {i: t or "" for i, t, _ in made_up_texts()}
    ids = sorted(texts)
    for i, following in zip(ids, [*ids[1:], ids[0]]):
        n = len(texts[i])
        edited = texts[i][: n - n // 4] + texts[following][: n // 4]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (n, hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= rows[i].near_edited <= 1 and 0 <= rows[i].near_next <= 1
    assert rows[600].fingerprint == rows[601].fingerprint == rows[35].fingerprint and rows[600].near_next == 1
    assert edited_fingerprints(spark, nothing).count() == 0


def test_quality_of_held_out_texts(spark, docs, nothing):
    labelled = docs.where("doc_id < 420").withColumn("label", (F.col("lang") == "aa").cast("int"))
    model = train_quality(labelled.where("doc_id % 2 = 0"))
    scores = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert all((scores[i] >= 0.5) == (lang == "aa") for i, _, lang in made_up_texts() if i < 420 and i % 2)
    assert scores[800] == scores[801] and 0 <= scores[800] <= 1
    assert score_quality(nothing, model).count() == 0


def test_labels_in_a_table_of_their_own_shuffle_no_text(spark, docs):
    labels = docs.where("doc_id < 420").select("doc_id", (F.col("lang") == "aa").cast("int").alias("label"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        picked = labelled_sample(docs.select("doc_id", "text"), labels, 50)
        rows = {(r.doc_id, r.text, r.label) for r in picked.collect()}
        plan = picked._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    same = labelled_sample(docs.join(labels, "doc_id"), None, 50)
    assert rows == {(r.doc_id, r.text, r.label) for r in same.collect()} and 50 < len(rows) < 150


def test_derived_warc_records(spark):
    page = "<html><script>no()</script><p>One &amp; two</p><p>Three<br>four</p></html>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-Made-Up: 1\r\n\r\n{page}"
    record = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date: 2020-01-01T00:00:00Z\r\nWARC-Payload-Digest: sha1:AB\r\nContent-Length: {len(http)}\r\n\r\n{http}\r\n\r\n"
    rows = [(1, "a", record.encode()), (2, "b", None), (3, "c", b"broken"), (4, "d", record.replace("response", "request").encode())]
    found = derive_records(spark.createDataFrame(rows, "page long, type string, record binary")).collect()
    assert [(r.page, r.type, r.refers_to, r.source_digest) for r in found] == [(1, k, "<urn:x:1>", "sha1:AB") for k in ("metadata", "conversion")]
    assert "http-x-made-up: 1" in found[0].content and found[1].content == "One & two\nThree\nfour" == readable_text(page)


@pytest.mark.parametrize("ids", ["hashed", "far off"])
def test_fingerprints_of_documents_with_any_ids(spark, ids):
    number = F.xxhash64("id") if ids == "hashed" else F.when(F.col("id") == 5, F.lit(2**62)).otherwise(F.col("id"))
    docs = spark.range(20_000).select(number.alias("doc_id"), F.concat_ws(" ", F.lit("text"), F.col("id") % 999, F.col("id") % 77).alias("text"))
    place, _ = id_ranges(docs)
    assert docs.groupBy(place).count().agg(F.max("count")).first()[0] <= 8192
    texts = [r.text for r in docs.orderBy("doc_id").collect()]
    found = [r.edited_sha256 for r in edited_fingerprints(spark, docs).orderBy("doc_id").collect()]
    edited = [a[: len(a) - len(a) // 4] + b[: len(a) // 4] for a, b in zip(texts, [*texts[1:], texts[0]])]
    assert found == [hashlib.sha256(x.encode()).hexdigest() for x in edited]
