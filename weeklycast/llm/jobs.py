"""Jobs over a folder of corpus tables: each takes the session and the folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weeklycast.llm.benchmark_leaks import find_leaks
from weeklycast.llm.fingerprints import edited_fingerprints
from weeklycast.llm.hard_negatives import mine_hard_negatives
from weeklycast.llm.language_model import score_texts
from weeklycast.llm.languages import identify_languages, language_dictionaries
from weeklycast.llm.line_runs import drop_repeated_lines
from weeklycast.llm.near_duplicates import near_duplicate_groups
from weeklycast.llm.packing import pack_documents
from weeklycast.llm.quality import score_quality, train_quality
from weeklycast.llm.repeated_passages import remove_repeated_passages
from weeklycast.llm.url_filters import judge_urls
from weeklycast.llm.vector_codes import codebooks_checksum, compress_vectors, with_label_errors
from weeklycast.session import checkpoint_root

#: Hosts, with the paths below which a rule holds, that are always taken or left out.
HOST_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
#: Addresses of pages that hold forms, lists or files rather than texts.
PATTERN_RULES = [
    (pattern, "block")
    for pattern in (
        "*/login^", "*/signin^", "*/register^", "*/logout^", "*/cart^", "*/checkout^", "*/wp-admin/*", "*/wp-login.php^", "*/search?*", "*/tag/*",
        "*/calendar/*", "*^sessionid=*", "*^phpsessid=*", "*^replytocom=*", "*.jpg^", "*.png^", "*.gif^", "*.zip^", "*.exe^", "*.mp4^", "*.css^", "*.js^",
    )
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(parts: int) -> Column:
    """A document's part, from the CRC-32 of its id written as text."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by dictionaries from three quarters of the labelled ones; the last is held out."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = _fold(4) == 2
    found = identify_languages(docs.drop("lang"), language_dictionaries(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin", "accepted")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines that an earlier document or place already has."""
    return drop_repeated_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near-duplicates of every document, at a shingle similarity of 0.85 or more."""
    return near_duplicate_groups(spark, _table(spark, tables_dir, "documents"), percent=85)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place in the documents that holds a benchmark passage, with up to 5% edits."""
    return find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces with their places in sequences of at most 1024 tokens."""
    return pack_documents(spark, _table(spark, tables_dir, "documents"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document by a model of four fifths of them; the last fifth is held out."""
    held_out = _fold(5) == 1
    scores = score_texts(spark, _table(spark, tables_dir, "documents"), learn=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by a model of the labels of two thirds of them; the last third is held out."""
    docs, held_out = _table(spark, tables_dir, "documents").select("doc_id", "text"), _fold(3) == 1
    labels = _table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    scores = score_quality(docs, train_quality(docs.where(~held_out), labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and checksum of every document after removing passages of 13 words that an earlier one has."""
    kept = remove_repeated_passages(spark, _table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and its edited form, with their likeness."""
    return edited_fingerprints(spark, _table(spark, tables_dir, "documents"))


def hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three hard negatives for each of five positives of every fiftieth vector.

    Every seventh vector gets another label first, which stands in for labelling errors.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(spark, _table(spark, tables_dir, "embeddings").withColumn("label", label), "vec_id % 50 = 0")


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight-byte codes of all vectors with their errors, and a checksum of the codebooks."""
    codes, books = compress_vectors(spark, _table(spark, tables_dir, "embeddings"))
    return with_label_errors(codes).select("vec_id", "code", "error", "label_error", F.lit(codebooks_checksum(books)).alias("codebooks_sha256"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to take, by host rules and, where none fits, by patterns of addresses without text."""
    checkpoint_root(spark)
    rules = spark.createDataFrame(HOST_RULES + PATTERN_RULES, "rule string, verdict string")
    return judge_urls(_table(spark, tables_dir, "pages"), rules)
