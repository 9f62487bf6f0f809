"""A training corpus from raw documents: language filter, line and document deduplication, removal of
benchmark passages' documents, and packing into token sequences.

Each stage takes the session, the documents that the stage before kept, and the folder of the other
tables. All but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weeklycast.llm.benchmark_leaks import find_leaks
from weeklycast.llm.languages import identify_languages, language_dictionaries
from weeklycast.llm.line_runs import drop_repeated_lines
from weeklycast.llm.near_duplicates import near_duplicate_groups
from weeklycast.llm.packing import pack_documents
from weeklycast.session import work_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language can't be told."""
    return identify_languages(docs, language_dictionaries(docs)).where("accepted").select(*docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut later repeats of lines; documents with nothing left go."""
    cut = drop_repeated_lines(docs).where("n_removed = 0 or length(text) > 0")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates; rows without an id stay."""
    copies = near_duplicate_groups(spark, docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their places in sequences of at most 1024 tokens."""
    return pack_documents(spark, docs)


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", cut_repeated_lines),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is stored before the next one."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    run_id = spark.sql("select uuid()").first()[0]
    for number, (_, stage) in enumerate(STAGES):
        path = work_path(spark, "corpus", run_id, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
