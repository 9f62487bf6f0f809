"""Hard negatives, vector codes and URL verdicts against plain loops, on small rows made up for the tests."""

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from weeklycast.llm.hard_negatives import mine_hard_negatives, pack_key, unpack_key
from weeklycast.llm.url_filters import judge_urls
from weeklycast.llm.vector_codes import codebooks_checksum, compress_vectors, with_label_errors

CLASHING = ["vector", "token", "block", "slice", "score", "code", "error", "of", "host", "rule", "pattern", "address"]


def made_up_vectors(n=400, size=16):
    """Vectors around a few centres, with copies, ties and unusable rows."""
    random = np.random.default_rng(5)
    centres = random.normal(0.3, 0.4, (6, size))
    rows = [(int(i), (centres[i % 6] + random.normal(0, 0.2, size)).tolist(), int(i % 3)) for i in random.permutation(n)]
    rows += [(n + i, rows[0][1], i % 3) for i in range(60)]
    rows += [(-50, rows[7][1], 1), (-100, [0.0] * size, 2), (1000, None, 1), (1001, [0.1] * (size - 1) + [None], 1), (1002, [math.nan] * size, 1)]
    return rows + [(1050, [math.inf] * size, 1), (1100, rows[3][1], None), (1150, [], 1), (1200, [x * 3e4 for x in rows[1][1]], 1)]


@pytest.fixture(scope="module")
def vectors(spark):
    rows = spark.createDataFrame(made_up_vectors(), "vec_id long, embedding array<double>, label int").repartition(3)
    return rows.select("*", *(F.lit("x").alias(c) for c in CLASHING))


def usable(labelled):
    for i, vector, label in made_up_vectors():
        if vector and all(x is not None and math.isfinite(x) for x in vector) and (label is not None or not labelled):
            yield i, vector, label


def plain_negatives(rows):
    whole = {i: ([math.floor(256 * x) for x in vector], label) for i, vector, label in rows}
    out = set()
    for anchor in (i for i in whole if i % 50 == 0):
        near = sorted((-sum(x * y for x, y in zip(whole[anchor][0], v)), i, label) for i, (v, label) in whole.items() if i != anchor)
        same, other = ([x for x in near if (x[2] == whole[anchor][1]) == s] for s in (True, False))
        for score, positive, _ in same[:5]:
            fit = [x for x in other if -50 * score <= -100 * x[0] <= -95 * score][:3]
            out |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fit, 1)}
    return out


def test_negatives_equal_a_plain_search(spark, vectors):
    found = [tuple(r) for r in mine_hard_negatives(spark, vectors, "vec_id % 50 = 0").collect()]
    assert len(found) == len(set(found)) > 50
    assert set(found) == plain_negatives(usable(labelled=True))


def test_negatives_of_repeated_and_no_rows(spark, vectors):
    twice = mine_hard_negatives(spark, vectors.union(vectors), "vec_id % 50 = 0")
    assert {tuple(r) for r in twice.collect()} == plain_negatives(usable(labelled=True)) and twice.count() == len(set(twice.collect()))
    assert mine_hard_negatives(spark, vectors.limit(0), "vec_id % 50 = 0").count() == 0
    assert mine_hard_negatives(spark, vectors, "false").count() == 0


def test_keys_sort_as_their_numbers():
    keys = [(a, s, n, i) for a in (-3, 0, 50) for s in (9, 0, -9) for n in (False, True) for i in (-1, 4)]
    packed = sorted((pack_key(*k) for k in reversed(keys)))
    assert [unpack_key(k) for k in packed] == keys


def plain_codes(rows, parts=8, entries=16, rounds=6):
    rows = sorted(rows)
    whole = np.array([[math.floor(4096 * x) for x in vector] for _, vector, _ in rows]).reshape(len(rows), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()
    nearest = lambda: ((whole[:, :, None] - books) ** 2).sum(3)
    for _ in range(rounds):
        assigned = nearest().argmin(2)
        for p in range(parts):
            for e in range(books.shape[1]):
                if (own := whole[assigned[:, p] == e, p]).size:
                    books[p, e] = own.sum(0) // len(own)
    distance = nearest()
    codes = ["".join(f"{c:02x}" for c in row) for row in distance.argmin(2)]
    return {i: (code, int(error)) for (i, _, _), code, error in zip(rows, codes, distance.min(2).sum(1))}, books


def test_codes_equal_plain_rounds(spark, vectors):
    codes, books = compress_vectors(spark, vectors)
    expected, plain = plain_codes(usable(labelled=False))
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == expected
    assert codebooks_checksum(books) == codebooks_checksum(plain)
    totals = {}
    for i, _, label in usable(labelled=False):
        totals[label] = totals.get(label, 0) + expected[i][1]
    assert {(r.label, r.label_error) for r in with_label_errors(codes).collect()} == set(totals.items())


def test_codes_of_few_short_and_no_vectors(spark, vectors):
    few = spark.createDataFrame([(1, [1.0, 2.0], None), (None, [3.0], 1), (1, [1.0, 2.0], None)], "vec_id long, embedding array<float>, label int")
    assert sorted(r.error for r in compress_vectors(spark, few)[0].collect()) == [0, 0, 0]
    assert with_label_errors(compress_vectors(spark, vectors.limit(0))[0]).count() == 0


URLS = [
    "http://A.Example.NET/en/x", "https://example.net/EN/", "http://net/", "http://net", "http://subnet/", "ftp://x.net:80/", "http://b.org/fr/1#top", "http://b.org?x=/fr/",
    "http://shop.example.com/login", "http://shop.example.com/login.html", "http://a.net/cart?x", "http://x.com/a?sessionid=4", "http://x.com/a?mysessionid=4", "http://x.com/photo.jpg", "http://x.com/\\E.jpgs",
    "no address", "://", "", None, "http://x.com/" + "long/" * 20_000 + "login/", "http://é.com/é/login", "http://example.com/de/a://b", "http://x.com/a b\n/login",
]
RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"), ("x.com/ph", "allow"), ("com", "allow"), ("é.com", "block")]
PATTERNS = [("*/login^", "block"), ("*^sessionid=*", "block"), ("*.jpg", "block"), ("*\\E.jpg*", "block"), ("*o*", "allow")]


def plain_verdict(url, rules, patterns):
    host, path, rest = (re.search(r"(?s)://([^/?#]*)([^?#]*)(.*)", url or "") or re.match("()()()", "")).groups()
    host = "".join(c.lower() if c.isascii() else c for c in host)

    def fits(rule):
        of, slash, start = rule.partition("/")
        return (host == of or host.endswith(f".{of}")) and path.startswith(slash + start)

    def matches(pattern):
        parts = [".*" if c == "*" else r"(?:[^\w.%-]|\Z)" if c == "^" else re.escape(c) for c in pattern]
        return re.match("(?s)" + "".join(parts), host + path + rest, re.ASCII)

    for kind, test in ((rules, fits), (patterns, matches)):
        if found := [(len(r), r, v) for r, v in kind if test(r)]:
            _, rule, verdict = max(found)
            return host, path, rule if kind is rules else None, verdict
    return host, path, None, "allow"


@pytest.mark.parametrize("patterns", [[], PATTERNS])
def test_verdicts_equal_trying_every_rule(spark, patterns):
    pages = spark.createDataFrame([(i % 20, url) for i, url in enumerate(URLS * 2)], "page_id long, url string")
    pages = pages.select("*", *(F.lit("x").alias(c) for c in CLASHING))
    rules = spark.createDataFrame([*RULES, *patterns, ("", "block"), (None, "block")], "rule string, verdict string")
    found = judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict").collect()
    expected = [(i % 20, *plain_verdict(url, RULES, patterns)) for i, url in enumerate(URLS * 2)]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert judge_urls(pages.limit(0), rules).count() == 0 and judge_urls(pages, rules.limit(0)).count() == len(URLS) * 2
