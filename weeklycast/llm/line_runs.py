"""Removal of repeated lines: runs of two or more of any length, and single lines of some length.

Every pair of adjacent lines is a fingerprint, and so is every line of some length on its own. Each line of a
repeated run stands in a repeated pair, whatever the run's length and wherever its pairs stood first, so runs are
found as a whole. Runs with few words in all, such as closing brackets, stay. Everything here is DataFrame work
on hashes; texts are read once more to cut the lines out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weeklycast.llm.columns import once

LINE_WORDS = 5
#: Scripts without spaces between words; two of their letters count as a word.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"


def _has_words(line: Column, least: int) -> Column:
    """Whether a line has so many words. The patterns read a line once, also a very long one."""
    spaced = line.rlike(rf"^\s*+(?:\S++\s++){{{least - 1}}}\S")
    return spaced | line.rlike(rf"^(?:[^{UNSPACED}]*+[{UNSPACED}]){{{2 * least}}}")


def _words(line: Column, most: int) -> Column:
    """The number of words in a line, or ``most`` if it has more; only so many are looked at."""
    spaced = F.size(F.filter(F.split(F.ltrim(line), r"\s+", most + 1), lambda word: word != ""))
    return F.when(_has_words(line, most), most).otherwise(F.least(spaced, F.lit(most - 1)))


def _fingerprints(text: Column, line_words: int) -> Column:
    """The fingerprints of a text: ``key``, the first ``line``, and ``words`` with an entry for each of its lines."""

    def found(lines: Column) -> Column:
        pairs = F.transform(F.slice(lines, F.lit(1), F.size(lines) - 1), lambda x, i: F.struct(
            F.xxhash64(x["hash"], F.get(lines, i + 1)["hash"]).alias("key"), i.alias("line"), F.array(x["words"], F.get(lines, i + 1)["words"]).alias("words")
        ))
        single = F.transform(lines, lambda x, i: F.struct(x["hash"].alias("key"), i.alias("line"), F.array(x["words"]).alias("words")))
        return F.concat(pairs, F.filter(single, lambda x: F.get(x["words"], F.lit(0)) == line_words))

    return once(F.transform(F.split(text, "\n"), lambda x: F.struct(F.xxhash64(x).alias("hash"), _words(x, line_words).alias("words"))), found)


def repeated_lines(docs: DataFrame, line_words: int = LINE_WORDS) -> DataFrame:
    """The lines to cut, which repeat earlier ones: ``doc_id``, ``tag`` and ``lines``, counted from 0.

    First means smallest ``doc_id``, then first in the document. Every line named has an equal line
    earlier, so one copy of each always stays. Repeated lines next to each other form a run, and runs with fewer than
    ``line_words`` words in all, such as closing brackets, aren't named. Null texts have no lines, and rows
    without an id are left out. ``tag`` is the text's hash, which tells different texts with the same id apart.
    """
    marks = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("tag"), F.inline(_fingerprints(F.col("text"), line_words)))
    marks = marks.withColumn("size", F.size("words"))
    first = marks.groupBy("key").agg(F.min(F.struct("doc_id", "tag", "line", "size")).alias("first"), F.count("*").alias("n"))
    # With the size as a second key both sides are dealt out for the join, so that Spark can split a very common line.
    first = first.where("n > 1").select("key", "first.size", "first")
    repeats = marks.join(first, ["key", "size"]).where("doc_id <> first.doc_id or tag <> first.tag or line <> first.line")
    lines = repeats.select("doc_id", "tag", "line", F.posexplode("words").alias("after", "words")).withColumn("line", F.col("line") + F.col("after"))
    # In a run, lines and their ranks grow alike.
    run = F.col("line") - F.dense_rank().over(Window.partitionBy("doc_id", "tag").orderBy("line"))
    runs = lines.withColumn("run", run).groupBy("doc_id", "tag", "run").agg(F.collect_set(F.struct("line", "words")).alias("lines"))
    long = F.aggregate("lines", F.lit(0), lambda total, x: total + x["words"]) >= line_words
    return runs.where(long).groupBy("doc_id", "tag").agg(F.flatten(F.collect_list("lines.line")).alias("lines"))


def drop_repeated_lines(docs: DataFrame, line_words: int = LINE_WORDS) -> DataFrame:
    """Documents without later repeats of lines and runs of lines of ``line_words`` words or more, plus ``n_lines`` and ``n_removed``.

    Null texts stay null with 0 lines. A text whose lines all go becomes empty. Other columns pass
    through, and so do rows without an id, unchanged; input columns named ``n_lines`` or ``n_removed`` are replaced.
    """
    docs = docs.drop("n_lines", "n_removed")
    gone = repeated_lines(docs, line_words).select("doc_id", F.col("tag").alias("__tag"), F.col("lines").alias("__gone"))
    kept = F.array_sort(F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), F.col("__gone")))
    cut = F.array_join(F.transform(kept, lambda i: F.get(F.col("__lines"), i)), "\n")
    text = F.when(F.col("__gone").isNull(), F.col("text")).otherwise(cut)
    return (
        docs.withColumn("__tag", F.xxhash64("text"))
        .join(gone, ["doc_id", "__tag"], "left")
        .withColumn("__lines", F.split("text", "\n"))
        .select(
            *(text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns),
            F.when(F.col("text").isNull(), 0).otherwise(F.size("__lines")).alias("n_lines"),
            F.when(F.col("__gone").isNull(), 0).otherwise(F.size("__gone")).alias("n_removed"),
        )
    )
