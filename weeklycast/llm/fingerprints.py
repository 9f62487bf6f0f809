"""I-Match fingerprints of documents, and how well they survive an edit.

A lexicon holds the terms that occur in a chosen band of document shares: neither so common that every
document has them nor so rare that each edit changes them. A document's terms in the lexicon, sorted
and distinct, are hashed once for each of several random parts of the lexicon. The parts come in
five sizes, so that short and long documents both have parts with only a few of their terms.
Everything here is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weeklycast.llm.columns import once
from weeklycast.session import checkpoint_root, work_path

PARTS_PER_SIZE = 8
#: One in so many lexicon terms belongs to a part.
PART_SIZES = (8, 32, 128, 512, 2048)
DOCS_PER_RANGE = 4096
ID_GROUPS = 128


def terms(text: Column) -> Column:
    """Hashes of a text's distinct lower-case terms; terms stand between white space."""
    words = F.filter(F.split(F.lower(text), r"[ \t-\r]+"), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def lexicon(docs: DataFrame, least_share: float = 0.001, most_share: float = 0.05) -> DataFrame:
    """``term`` hashes found in at least ``least_share`` and at most ``most_share`` of the documents.

    A term in two documents always counts as common enough at small sizes. There are at most as many
    terms as the mean number of distinct terms of a document, divided by ``least_share``, however many
    documents there are.
    """
    counts = docs.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").count()
    total = docs.count()
    return counts.where(F.col("count").between(max(2, total * least_share), max(4, total * most_share))).select("term")


def id_ranges(docs: DataFrame) -> tuple[Column, Column]:
    """The range of a document's id, in ascending order, and the group of ranges that it is in.

    Group bounds are quantiles of the ids. Inside a group, ranges are equally wide and as many as it takes to have
    ``DOCS_PER_RANGE`` documents each. So ids far away from all others stretch the ranges of one group at most.
    """
    shares = [i / ID_GROUPS for i in range(ID_GROUPS)]
    bounds = sorted(set(docs.agg(F.percentile_approx("doc_id", shares, 100 * ID_GROUPS)).first()[0] or []))
    group = F.size(F.filter(F.lit(bounds).cast("array<long>"), lambda bound: bound <= F.col("doc_id")))
    group = F.when(F.col("doc_id").isNotNull(), group)
    found = docs.where("doc_id is not null").groupBy(group.alias("group")).agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n"))
    low, width = [0.0] * (len(bounds) + 1), [1.0] * (len(bounds) + 1)
    for x in found.collect():
        low[x.group], width[x.group] = float(x.low), max(1.0, (x.high - x.low + 1) * DOCS_PER_RANGE / x.n)
    # Doubles round large ids, but never change their order.
    nth = F.floor((F.col("doc_id").cast("double") - F.get(F.lit(low), group)) / F.get(F.lit(width), group))
    return group.cast("long") * (1 << 40) + nth, group


def with_next(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with the text of the next larger id; the last is followed by the first.

    A row's place is its ``range`` and its number ``nth`` in it, and the next row's are ``next_range`` and
    ``next_nth``. Rows with the same id follow each other. Rows without an id have no next one.
    Documents are sorted in ranges of ids. The first document of each range also goes to the range
    before it; a stored list of those documents, one in some thousands, says which ones.
    """
    own, group = id_ranges(docs)
    unnamed = docs.where("doc_id is null").count()
    nameless = -1 - F.pmod(F.xxhash64("text"), F.lit(1 + unnamed // DOCS_PER_RANGE))
    heads = docs.where("doc_id is not null").groupBy(group.alias("group"), own.alias("range")).agg(F.min("doc_id").alias("doc_id"))
    lasts = [x.last for x in heads.groupBy("group").agg(F.max("range").alias("last")).orderBy("group").collect()]
    # The first range of a group follows the last one of the group before it.
    before_group = F.coalesce(F.array_max(F.filter(F.lit(lasts).cast("array<long>"), lambda last: last < F.col("range"))), F.lit(max(lasts, default=None)).cast("long"))
    before = F.coalesce(F.lag("range").over(Window.partitionBy("group").orderBy("range")), before_group)
    path = work_path(spark, "range_heads", spark.sql("select uuid()").first()[0])
    heads.select("doc_id", before.alias("also")).write.parquet(path)
    place = lambda at, copy: F.struct(at.alias("range"), F.lit(copy).alias("copy"))
    places = F.array(place(F.coalesce(own, nameless), False), place(F.col("also"), True))
    dealt = docs.join(spark.read.parquet(path), "doc_id", "left").select("doc_id", "text", own.alias("own"), F.inline(places))
    order = Window.partitionBy("range").orderBy("copy", "doc_id", F.xxhash64("text"))
    following = lambda c: F.when(F.col("doc_id").isNotNull(), F.lead(c).over(order))
    nth = F.row_number().over(order)
    return dealt.where("range is not null").select(
        "range", nth.alias("nth"), "copy", "doc_id", "text", following("text").alias("next_text"), following("own").alias("next_range"),
        F.when(F.lead("copy").over(order), 1).otherwise(nth + 1).alias("next_nth"),
    ).where("not copy").drop("copy")


def fingerprint_parts(found: Column) -> Column:
    """A hash for each part of the lexicon over the sorted terms in it, null where there are none."""

    def parts(terms: Column, size: int) -> Column:
        place = lambda t: F.pmod(F.xxhash64(t, F.lit(size)), F.lit(size))
        part = lambda near, k: once(F.filter(near, lambda t: place(t) == k), lambda x: F.when(F.size(x) > 0, F.xxhash64(x)))
        near = F.filter(terms, lambda t: place(t) < PARTS_PER_SIZE)
        return once(near, lambda x: F.array(*(part(x, k) for k in range(PARTS_PER_SIZE))))

    return once(found, lambda terms: F.flatten(F.array(*(parts(terms, size) for size in PART_SIZES))))


def likeness(one: Column, two: Column) -> Column:
    """How many parts are equal, 0 to 1, at the part size where most are; 1 for equal fingerprints.

    Parts that neither fingerprint has don't count, but at least half of the parts of a size do.
    """
    equal = F.zip_with(one, two, lambda a, b: F.when(a.isNull() & b.isNull(), None).otherwise(a.eqNullSafe(b)))

    def share(size: int) -> Column:
        had = F.filter(F.slice(equal, 1 + size * PARTS_PER_SIZE, PARTS_PER_SIZE), lambda x: x.isNotNull())
        return F.size(F.filter(had, lambda x: x)) / F.greatest(F.size(had), F.lit(PARTS_PER_SIZE // 2))

    return F.when(one == two, F.lit(1.0)).otherwise(F.greatest(*map(share, range(len(PART_SIZES)))))


def edited_fingerprints(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Fingerprints of documents and of an edited form, with their likeness.

    In the edited form the last quarter of the characters gives way to as many from the start of the
    next document. Null texts count as empty. Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``, the likeness to the next
    document. Equal texts have equal fingerprints; a text without lexicon terms has an empty one.
    Repeated rows stay. Rows without an id have no next one: their edited form is the text, ``near_next`` is null.
    """
    checkpoint_root(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    words = F.broadcast(lexicon(docs))
    n, cut = F.length("text"), F.floor(F.length("text") / 4).cast("int")
    edited = F.when(F.col("next_text").isNull(), F.col("text")).otherwise(
        F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next_text", F.lit(1), cut))
    )
    # The range stays among the keys, so that documents needn't be dealt out anew to be put together again.
    forms = with_next(spark, docs).select(
        "range", "nth", "doc_id", "next_range", "next_nth", n.cast("long").alias("n_chars"), "text", edited.alias("edited")
    )
    sides = F.array(F.struct(F.lit(0).alias("side"), terms(F.col("text")).alias("terms")), F.struct(F.lit(1).alias("side"), terms(F.col("edited")).alias("terms")))
    rows = forms.select("range", "nth", "doc_id", "next_range", "next_nth", "n_chars", F.sha2("edited", 256).alias("sha"), F.explode(sides).alias("form"))
    # A null after each form's terms keeps a row for every document, and only that row has the other columns.
    rows = rows.withColumn("term", F.explode(F.concat("form.terms", F.array(F.lit(None).cast("long")))))
    alone = (F.when(F.col("term").isNull(), F.col(c)).alias(c) for c in ("doc_id", "next_range", "next_nth", "n_chars", "sha"))
    rows = rows.select("range", "nth", *alone, "form.side", "term")
    of_side = lambda side: F.array_sort(F.collect_list(F.when((F.col("side") == side) & F.col("known"), F.col("term"))))
    found = (
        rows.join(words.withColumn("known", F.lit(True)), "term", "left")
        .where("known or term is null")
        .groupBy("range", "nth")
        .agg(*(F.first(c, ignorenulls=True).alias(c) for c in ("doc_id", "next_range", "next_nth", "n_chars", "sha")), of_side(0).alias("own"), of_side(1).alias("other"))
        .select("range", "nth", "doc_id", "next_range", "next_nth", "n_chars", F.col("sha").alias("edited_sha256"), fingerprint_parts(F.col("own")).alias("own"), fingerprint_parts(F.col("other")).alias("other"))
        .checkpoint()
    )
    text = lambda parts: F.array_join(F.transform(parts, lambda x: F.hex(x)), ".", "-")
    following = found.select(F.col("range").alias("next_range"), F.col("nth").alias("next_nth"), F.col("own").alias("next"))
    return found.join(following, ["next_range", "next_nth"], "left").select(
        "doc_id", "n_chars", "edited_sha256", text(F.col("own")).alias("fingerprint"), text(F.col("other")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("other")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next"),
    )
