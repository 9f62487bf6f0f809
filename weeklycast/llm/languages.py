"""Language identification by compression.

Each language has a raw-content zstandard dictionary cut from labelled texts. A text is compressed
with every dictionary; the language whose dictionary gives the fewest bytes wins, and a narrow win
is marked as not accepted. Only letters and spaces count, in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
ADDED = {"lang_pred": "string", "score": "double", "margin": "double", "accepted": "boolean"}
_NO_LETTERS = bytes(c for c in range(128) if not chr(c).isalpha() and c != 32)


def _letters(text: str) -> bytes:
    return text.lower().encode().translate(None, _NO_LETTERS)


def _piece_length(lengths: list[int], total: int) -> int:
    """The longest pieces that texts of these lengths can each give, shorter texts whole, within a total."""
    lengths = sorted(lengths)
    for i, length in enumerate(lengths):
        if length * (len(lengths) - i) > total:
            return total // (len(lengths) - i)
        total -= length
    return lengths[-1]


def language_dictionaries(labelled: DataFrame, dictionary_chars: int = 100_000, texts: int = 192) -> dict[str, bytes]:
    """One dictionary per non-null ``lang`` from a bounded sample of the labelled texts.

    The sample holds at most ``texts`` different texts of a language, picked by hash over all rows. All of them
    are used: whole if they have ``dictionary_chars`` characters together, else the longer ones give a piece each, all
    of one length, from a place that is picked by hash too. Only these pieces reach the driver. A language
    without any letters in its sample gets no dictionary.
    """
    labelled = labelled.select("lang", "text").where("lang is not null and length(text) > 0")
    tag = F.xxhash64("text")
    picked = labelled.groupBy("lang", F.pmod(tag, F.lit(texts)).alias("slot")).agg(F.min(F.struct(tag.alias("tag"), F.length("text").alias("n"))).alias("text"))
    sample: dict[str, dict[int, int]] = {}
    for r in picked.select("lang", "text.*").collect():
        sample.setdefault(r.lang, {})[r.tag] = r.n
    pieces = []
    for lang, lengths in sample.items():
        most = _piece_length(list(lengths.values()), dictionary_chars)
        start = F.pmod(F.xxhash64(tag), F.greatest(F.length("text") - most, F.lit(0)) + 1).cast("int") + 1
        pieces.append(F.when((F.col("lang") == lang) & tag.isin(list(lengths)), F.col("text").substr(start, F.lit(most))))
    if not pieces:
        return {}
    rows = (
        labelled.select("lang", tag.alias("tag"), F.coalesce(*pieces).alias("piece"))
        .where("piece is not null")
        .groupBy("lang", "tag")
        .agg(F.first("piece").alias("piece"))
        .orderBy("lang", "tag")
        .collect()
    )
    found: dict[str, bytes] = {}
    for r in rows:
        found[r.lang] = found.get(r.lang, b"") + _letters(r.piece) + b" "
    return {lang: data for lang, data in found.items() if len(data) >= 8}


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.001) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``margin`` and ``accepted`` to documents with a ``text`` column.

    ``margin`` is how much smaller the best language's output is than the second's, as a share of
    the second's; a text is accepted if it is at least ``min_margin``. ``score`` weighs the languages
    by two to the power of minus their bytes. Ties go to the first language by name. Null texts and
    texts without a letter get ``und`` and score 0 and are not accepted, and so does every text if
    there are no dictionaries. Input columns with one of the added names are replaced; all others
    pass through unchanged.
    """
    docs = docs.select(*(f"`{c}`" for c in docs.columns if c not in ADDED))
    names = docs.columns
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), *map(" ".join, ADDED.items())])

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = []
        for lang, content in sorted(dictionaries.items()):
            data = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=5)
            coders.append((lang, zstd.ZstdCompressor(level=5, dict_data=data)))
        for batch in batches:
            found = []
            for text in batch.column(names.index("text")).to_pylist():
                if not coders or not text or not any(map(str.isalpha, text)):
                    found.append((UNKNOWN, 0.0, 0.0, False))
                    continue
                raw = _letters(text)
                (best, lang), *rest = sorted((len(coder.compress(raw)), lang) for lang, coder in coders)
                margin = 1 - best / rest[0][0] if rest else 1.0
                score = 1 / (1 + sum(2.0 ** max(best - size, -99) for size, _ in rest))
                found.append((lang, score, margin, margin >= min_margin))
            types = (pa.string(), pa.float64(), pa.float64(), pa.bool_())
            added = [pa.array([x[i] for x in found], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*names, *ADDED])

    return docs.mapInArrow(classify, schema)
