"""Every corpus operator and pipeline stage on odd rows: missing and repeated ids, nulls and clashing columns.

All texts are made up from invented words.
"""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from weeklycast.llm.benchmark_leaks import find_leaks
from weeklycast.llm.fingerprints import edited_fingerprints
from weeklycast.llm.language_model import score_texts
from weeklycast.llm.languages import identify_languages, language_dictionaries
from weeklycast.llm.line_runs import drop_repeated_lines
from weeklycast.llm.near_duplicates import near_duplicate_groups
from weeklycast.llm.packing import pack_documents
from weeklycast.llm.quality import score_quality, train_quality
from weeklycast.llm.repeated_passages import remove_repeated_passages

CLASHING = ["id", "key", "a", "b", "component", "block", "role", "part", "range", "nth", "tag", "term", "line", "label", "item_id", "piece", "length"]
RANDOM = random.Random(1)
WORDS = [f"{a}{b}o" for a in "bdfgkl" for b in "aeiou"]


def made_up(lines: int) -> str:
    return "\n".join(" ".join(RANDOM.choices(WORDS, k=8)) for _ in range(lines))


A, B, C, D, E = (made_up(n) for n in (6, 8, 5, 9, 7))
ROWS = [(1, A), (1, A), (2, B), (2, C), (None, A), (None, D), (None, None), (3, None), (4, ""), (5, E), (6, f"{C}\nend"), (7, B)]
IDS = Counter(i for i, _ in ROWS)


@pytest.fixture(scope="module")
def odd(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(3)
    return docs.select("doc_id", "text", F.lit("aa").alias("lang"), F.length("text").alias("n_chars"), *(F.lit("x").alias(c) for c in CLASHING))


def test_each_row_has_a_result(spark, odd):
    results = {
        "languages": identify_languages(odd, language_dictionaries(odd)),
        "lines": drop_repeated_lines(odd),
        "near duplicates": near_duplicate_groups(spark, odd),
        "scores": score_texts(spark, odd, F.col("doc_id") != 2),
        "quality": score_quality(odd, train_quality(odd.withColumn("label", F.col("doc_id") % 2))),
        "passages": remove_repeated_passages(spark, odd),
        "fingerprints": edited_fingerprints(spark, odd),
        "pieces": pack_documents(spark, odd),
    }
    for name, found in results.items():
        assert Counter(r.doc_id for r in found.select("doc_id").collect()) == IDS, name


def test_rows_with_one_id_are_told_apart(odd):
    found = Counter((r.doc_id, r.n_lines, r.n_removed) for r in drop_repeated_lines(odd).collect() if r.doc_id)
    assert found == {(1, 6, 0): 2, (2, 8, 0): 1, (2, 5, 0): 1, (3, 0, 0): 1, (4, 1, 0): 1, (5, 7, 0): 1, (6, 6, 5): 1, (7, 8, 8): 1}


def test_rows_without_an_id(spark, odd):
    near = [(r.component_id, r.kept) for r in near_duplicate_groups(spark, odd).where("doc_id is null").collect()]
    assert near == [(None, True)] * 3
    words = sorted((r.n_words, r.n_removed) for r in remove_repeated_passages(spark, odd).where("doc_id is null").collect())
    assert words == [(0, 0), (48, 48), (72, 0)]
    prints = edited_fingerprints(spark, odd).where("doc_id is null").collect()
    assert all(r.fingerprint == r.edited_fingerprint and r.near_next is None for r in prints)


def test_stages(spark, odd, tmp_path):
    items = spark.createDataFrame([(None, E[:120], "x"), (1, None, "x"), (1, "", None)], "item_id long, text string, doc_id string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    left = {
        "language": IDS - Counter([None, 3, 4]),
        "repeated lines": IDS - Counter([7]),
        "near duplicates": IDS - Counter([6, 7]),
        "benchmark leaks": IDS - Counter([5]),
        "packing": IDS,
    }
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, odd, str(tmp_path))
        assert Counter(r.doc_id for r in found.select("doc_id").collect()) == left[name], name
        assert name == "packing" or found.dtypes == odd.dtypes
        assert stage(spark, odd.limit(0), str(tmp_path)).count() == 0


def test_whole_pipeline(spark, odd, tmp_path):
    odd.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, E[:120])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = Counter(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect())
    assert found == {1: 2, 2: 2, 6: 1, None: 2}


def test_leaks_of_passages_without_an_id(spark, odd):
    items = spark.createDataFrame([(None, E[:120]), (2, E[:120])], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(odd, items).collect()} == {(5, None), (5, 2)}
