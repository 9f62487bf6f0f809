"""Derived WARC records: metadata and plain text from response records.

Each response gives a ``metadata`` record with its WARC and HTTP headers and digests and, if it holds readable
text, a ``conversion`` record. Both name the response in WARC-Refers-To and keep its URI and date.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame

DERIVED = {
    "type": "string", "record_id": "string", "refers_to": "string", "target_uri": "string", "date": "string",
    "source_digest": "string", "block_digest": "string", "content": "string", "record": "binary",
}
#: Source headers that derived records tell in headers or lines of their own.
RETOLD = {
    "warc-type", "warc-record-id", "warc-target-uri", "warc-date", "warc-payload-digest", "warc-block-digest", "content-type", "content-length",
}
#: Compressed bodies that grow beyond this give no text.
MOST_BYTES = 256 << 20
_TAG = re.compile(r"<(?:(?P<note>!--)|(?P<close>/)?(?P<name>[a-z][a-z0-9]*)|[/!?])", re.I)
_NOTE_END = re.compile("-->")
_UNSEEN_ENDS = {name: re.compile(rf"</{name}\s*+>", re.I) for name in ("script", "style", "noscript", "template")}
_BLOCKS = {
    "p", "div", "br", "hr", "li", "ul", "ol", "tr", "table", "h1", "h2", "h3", "h4", "h5", "h6", "article", "section", "nav", "header", "footer",
    "title", "pre", "blockquote",
}
_CHARSET = re.compile(r"charset=[\"']?([\w-]+)", re.I)


def digest(block: bytes) -> str:
    """A block's SHA-1 in base 32, as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def readable_text(page: str) -> str:
    """A page's text: a line for each block element, entities resolved, white-space runs as one space.

    The page is read once from start to end, also if tags, comments or scripts are never closed. A ``<`` that no
    tag follows is text, and so is all from a last tag without an end.
    """
    page = page.replace("\r", " ").replace("\n", " ")
    parts, at, endless = [], 0, set()
    while tag := _TAG.search(page, at):
        parts.append(page[at : tag.start()])
        at, name = tag.start(), (tag["name"] or "").lower()
        unseen = _NOTE_END if tag["note"] else None if tag["close"] else _UNSEEN_ENDS.get(name)
        if unseen and unseen not in endless:
            if end := unseen.search(page, tag.end()):
                parts.append(" ")
                at = end.end()
                continue
            endless.add(unseen)
        if (end := page.find(">", tag.end())) < 0:
            break
        parts.append("\n" if name in _BLOCKS else "")
        at = end + 1
    lines = "".join([*parts, page[at:]]).split("\n")
    return "\n".join(line for line in (" ".join(html.unescape(x).split()) for x in lines) if line)


def _fields(block: bytes) -> tuple[str, list[tuple[str, str]]]:
    """First line and fields of a header block in their order, names in lower case; folded lines are joined."""
    first, *lines = re.sub(r"\r\n[ \t]+", " ", block.decode("utf-8", "replace")).split("\r\n")
    return first, [(k.strip().lower(), v.strip()) for k, _, v in (x.partition(":") for x in lines) if k.strip()]


def _joined_chunks(body: bytes) -> bytes:
    """A chunked body in one piece. Archives may hold it joined already, so a body without a chunk size stays."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at, at + 1000)) >= 0:
        size = re.fullmatch(rb"\s*([0-9a-fA-F]{1,8})\s*(?:;.*)?", body[at:end], re.S)
        if not size:
            break
        at = end + 2 + int(size[1], 16)
        parts.append(body[end + 2 : at])
        if at == end + 2:
            break
        at += 2
    return b"".join(parts) if parts else body


def _unpacked(stream: gzip.GzipFile | zstd.ZstdDecompressionReader) -> bytes | None:
    """All that a stream gives before it ends or breaks; None if that is more than MOST_BYTES."""
    parts, size = [], 0
    try:
        while part := stream.read1(1 << 20):
            parts.append(part)
            size += len(part)
            if size > MOST_BYTES:
                return None
    except (EOFError, OSError, zlib.error, zstd.ZstdError):
        pass
    return b"".join(parts)


def _inflated(body: bytes) -> bytes | None:
    """A body in deflate form unpacked, with or without a zlib header; one that isn't packed stays."""
    for form in (zlib.MAX_WBITS, -zlib.MAX_WBITS):
        try:
            plain = zlib.decompressobj(form).decompress(body, MOST_BYTES + 1)
            return plain if len(plain) <= MOST_BYTES else None
        except zlib.error:
            continue
    return body


def decoded_body(body: bytes, fields: dict[str, str]) -> bytes | None:
    """A response's body without its transfer and content encodings; None if one is unknown or it gets too large.

    Archives may hold bodies decoded already, so one that doesn't look encoded stays as it is.
    """
    if "chunked" in fields.get("transfer-encoding", "").lower():
        body = _joined_chunks(body)
    for encoding in reversed(fields.get("content-encoding", "").lower().replace(" ", "").split(",")):
        if encoding not in ("", "identity", "gzip", "x-gzip", "deflate", "zstd"):
            return None
        if encoding.endswith("gzip") and body.startswith(b"\x1f\x8b"):
            body = _unpacked(gzip.GzipFile(fileobj=io.BytesIO(body)))
        elif encoding == "deflate":
            body = _inflated(body)
        elif encoding == "zstd" and body.startswith(zstd.FRAME_HEADER):
            body = _unpacked(zstd.ZstdDecompressor().stream_reader(body, read_across_frames=True))
        if body is None:
            return None
    return body


def _record(kind: str, source: dict[str, str], content_type: str, content: str) -> tuple:
    source_id, block = source["warc-record-id"], content.encode()
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id} {kind}')}>"
    date, uri = source.get("warc-date", ""), source.get("warc-target-uri", "")
    origin = source.get("warc-payload-digest") or source.get("warc-block-digest", "")
    head = {
        "WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Refers-To": source_id, "WARC-Target-URI": uri,
        "WARC-Date": date, "WARC-Block-Digest": digest(block), "Content-Type": content_type, "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v)
    whole = b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"
    return kind, record_id, source_id, uri, date, origin, head["WARC-Block-Digest"], content, whole


def derive(response: bytes | None) -> list[tuple]:
    """The derived records of one response record; nothing for any other or broken record."""
    head, _, rest = (response or b"").partition(b"\r\n\r\n")
    version, source_fields = _fields(head)
    source = dict(source_fields)
    if not version.startswith("WARC/") or source.get("warc-type") != "response" or not source.get("warc-record-id"):
        return []
    length = source.get("content-length", "")
    http, _, body = (rest[: int(length)] if length.isdecimal() else rest).partition(b"\r\n\r\n")
    status, http_fields = _fields(http)
    fields = dict(http_fields)
    about = [
        ("http-status", status), *((f"http-{k}", v) for k, v in http_fields),
        ("source-payload-digest", source.get("warc-payload-digest", "")), ("source-block-digest", source.get("warc-block-digest", "")),
        *((f"source-{k}", v) for k, v in source_fields if k not in RETOLD),
        ("payload-digest", digest(body)), ("payload-length", str(len(body))),
    ]
    found = [_record("metadata", source, "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in about if v))]
    kind = fields.get("content-type", "text/html").lower()
    if kind.startswith(("text/", "application/xhtml")) and (plain := decoded_body(body, fields)):
        charset = _CHARSET.search(kind)
        try:
            page = plain.decode(charset[1] if charset else "utf-8", "replace")
        except LookupError:
            page = plain.decode("utf-8", "replace")
        if text := page if kind.startswith("text/plain") else readable_text(page):
            found.append(_record("conversion", source, "text/plain; charset=utf-8", text))
    return found


def derive_records(responses: DataFrame, record: str = "record") -> DataFrame:
    """Metadata and conversion records of the response records in the binary column ``record``.

    The result has the other input columns, save those with a result column's name, and then ``type``,
    ``record_id``, ``refers_to``, ``target_uri``, ``date``, ``source_digest``, ``block_digest``, ``content``
    and the complete ``record``. Ids follow from the response's id, so a repeated run gives the same
    ones. Null, broken and other kinds of records give no rows; pages without text give no conversion, and
    neither do bodies in an unknown encoding or of more than 256 MB once unpacked. Repeated headers are all kept.
    """
    others = [f for f in responses.schema if f.name not in DERIVED and f.name != record]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), *map(" ".join, DERIVED.items())])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                found = [(i, row) for i, raw in enumerate(part.column(0).to_pylist()) for row in derive(raw)]
                kept = part.take(pa.array([i for i, _ in found], pa.int64())).columns[1:]
                types = [pa.binary() if t == "binary" else pa.string() for t in DERIVED.values()]
                made = [pa.array([row[k] for _, row in found], t) for k, t in enumerate(types)]
                yield pa.RecordBatch.from_arrays([*kept, *made], names=[*(f.name for f in others), *DERIVED])

    columns = [f"`{record}`", *(f"`{f.name}`" for f in others)]
    return responses.select(*columns).mapInArrow(convert, schema)
