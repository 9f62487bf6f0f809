"""Benchmark passages against plain edit distances, and WARC records with real-world headers and bodies."""

import gzip
import random
import zlib
from html.parser import HTMLParser

import pytest
import zstandard as zstd

from weeklycast.llm.benchmark_leaks import find_leaks
from weeklycast.llm.warc import derive, readable_text


def fewest_edits(passage: str, text: str) -> int:
    """Edits from the passage to the closest part of the text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        above, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(above[j - 1] + (a != b), above[j] + 1, row[-1] + 1))
    return min(row)


def edited(rnd: random.Random, text: str, n: int) -> str:
    for _ in range(n):
        at, kind = rnd.randrange(len(text)), rnd.randrange(3)
        text = text[:at] + rnd.choice("xyz") * (kind > 0) + text[at + (kind < 2) :]
    return text


@pytest.mark.parametrize("share", [0.05, 0.08])
def test_leaks_match_edit_distances(spark, share):
    # Made-up passages of few letters, some of them periodic, with edits anywhere, also at the ends of texts.
    rnd = random.Random(8)
    letters = lambda n: "".join(rnd.choices("abcd", k=n))
    passages = {i: letters(n) for i, n in enumerate([12, 15, 19, 20, 21, 22, 23, 24, 39, 40, 60, 100, 140])} | {50: "ab" * 15, 51: "a" * 25}
    texts = {}
    for i in range(200):
        passage = edited(rnd, rnd.choice(list(passages.values())), rnd.randrange(9))
        texts[i] = letters(rnd.choice([0, 3, 40])) + passage + letters(rnd.choice([0, 3, 40]))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {}
    for r in find_leaks(docs, spark.createDataFrame(list(passages.items()), "item_id long, text string"), share).collect():
        part = texts[r.doc_id][r.start : r.start + r.length]
        assert fewest_edits(passages[r.item_id], part) <= r.edits
        found[r.doc_id, r.item_id] = min(r.edits, found.get((r.doc_id, r.item_id), 99))
    budget = lambda p: min(int(len(p) * share), len(p) // 10 - 1)
    expected = {(i, k): fewest_edits(p, t) for i, t in texts.items() for k, p in passages.items()}
    assert found == {(i, k): n for (i, k), n in expected.items() if n <= budget(passages[k])}


def test_leak_in_a_very_long_text(spark):
    passage = "a passage that nobody else would write in quite this way"
    text = "many other words " * 60_000 + passage.replace("else", "elsa") + " and so on" * 60_000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    (row,) = find_leaks(docs, spark.createDataFrame([(9, passage)], "item_id long, text string")).collect()
    assert (row.start, row.length, row.edits) == (17 * 60_000, len(passage), 1)


def response(body: bytes, *headers: str) -> bytes:
    """A made-up response record."""
    http = "\r\n".join(["HTTP/1.1 200 OK", "Content-Type: text/html", *headers, "", ""]).encode() + body
    head = ["WARC/1.1", "WARC-Type: response", "WARC-Record-ID: <urn:x:1>", "WARC-IP-Address: 192.0.2.1", "WARC-Truncated: length", f"Content-Length: {len(http)}"]
    return "\r\n".join([*head, "", ""]).encode() + http + b"\r\n\r\n"


def contents(record: bytes) -> dict[str, str]:
    return {row[0]: row[7] for row in derive(record)}


def test_all_headers_stay_in_order():
    lines = contents(response(b"<p>x", "Set-Cookie: a=1", "Link: </one>", "Set-Cookie: b=2", "X-Folded: one", "\ttwo"))["metadata"].split("\r\n")
    assert [x for x in lines if "cookie" in x or "folded" in x] == ["http-set-cookie: a=1", "http-set-cookie: b=2", "http-x-folded: one two"]
    assert "source-warc-ip-address: 192.0.2.1" in lines and "source-warc-truncated: length" in lines


def test_encoded_bodies_give_their_text():
    page = "<p>" + "Grüße und mehr. " * 50
    plain, text = page.encode(), " ".join(page[3:].split())
    raw = zlib.compressobj(wbits=-15)
    half = len(plain) // 2
    chunked = lambda b: b"%x;a=b\r\n%s\r\n%X\r\n%s\r\n0\r\n\r\n" % (len(b) // 2, b[: len(b) // 2], len(b) - len(b) // 2, b[len(b) // 2 :])
    packed = {
        "gzip": [gzip.compress(plain), gzip.compress(plain[:half]) + gzip.compress(plain[half:]), plain],
        "deflate": [zlib.compress(plain), raw.compress(plain) + raw.flush(), plain], "zstd": [zstd.compress(plain), plain], "identity": [plain],
    }
    for encoding, bodies in packed.items():
        for body in bodies:
            assert contents(response(body, f"Content-Encoding: {encoding}"))["conversion"] == text
            assert contents(response(chunked(body), f"Content-Encoding: {encoding}", "Transfer-Encoding: chunked"))["conversion"] == text
    assert contents(response(plain, "Transfer-Encoding: chunked"))["conversion"] == text
    assert "conversion" not in contents(response(b"\x1b\x03\x00", "Content-Encoding: br"))
    cut_off = contents(response(gzip.compress(plain)[:-12], "Content-Encoding: gzip"))["conversion"]
    assert len(cut_off) > 10 and text.startswith(cut_off)


@pytest.mark.parametrize("piece", ["<", "<!--", "<script>", "<a ", "</script ", "<p", "< p", "&"])
def test_large_broken_pages_are_read_once(piece):
    page = "start " + piece * (1_000_000 // len(piece))
    assert readable_text(page).startswith("start") and readable_text(page + "-->end").endswith("end")


class PlainText(HTMLParser):
    """The text of well-formed pages by the standard library's parser."""

    def __init__(self, page: str):
        super().__init__()
        self.parts, self.hidden = [], 0
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.hidden += tag in ("script", "style")
        self.parts.append("\n" if tag in ("p", "div", "br") else "")

    def handle_endtag(self, tag):
        self.hidden -= tag in ("script", "style")
        self.parts.append(" " if tag in ("script", "style") else "\n" if tag in ("p", "div") else "")

    def handle_comment(self, data):
        self.parts.append(" ")

    def handle_data(self, data):
        self.parts.append("" if self.hidden else data.replace("\n", " "))


def test_text_of_well_formed_pages():
    rnd = random.Random(3)
    pieces = ["<p>", "</p>", "<DIV class='a'>", "</div>", "<br/>", "<b>", "</b>", "<!-- <p>no</p> -->", "<script>if (a<b) no()</script>", "<style>p {}</style>", "a < b", "one", " two\n", "&amp;", "&eacute;"]
    for _ in range(300):
        page = "".join(rnd.choices(pieces, k=20))
        lines = "".join(PlainText(page).parts).split("\n")
        assert readable_text(page) == "\n".join(" ".join(x.split()) for x in lines if x.strip())
