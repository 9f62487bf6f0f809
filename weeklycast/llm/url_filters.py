"""Judging URLs by a list of rules, of which each URL only tries a few.

There are two kinds of rules. ``example.net/en/`` fits this host and its subdomains if the path starts like that;
``example.net`` fits all their pages. A rule that begins with ``*`` is a pattern that may fit anywhere in the address: ``*``
stands for any characters, ``^`` for a separator or the end, as in ``*/login^``.

Every rule is filed under one token, a run of letters and digits that each fitting URL must have as a whole. Of a rule's
tokens this is the one that the fewest URLs have. A URL fetches the rules filed under its own tokens, and only
those run their regular expressions. Everything here is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: With more rules than this, tokens and rules are joined by a shuffle instead of sending the rules to all tasks.
SENT_RULES = 200_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: After the first ``://``: host, path, and the rest.
ADDRESS = r"(?s)://([^/?#]*)([^?#]*)(.*)"
#: Runs of letters and digits that don't touch a ``*``, where the URL's run could be longer.
WHOLE_TOKEN = r"(?<![a-z0-9*])([a-z0-9]+)(?![a-z0-9*])"


def host_of(url: Column) -> Column:
    """The host with A-Z in lower case; empty for a null URL or one without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def compiled_rules(rules: DataFrame) -> DataFrame:
    """``rule``, ``verdict``, whether it is a ``pattern``, its regular expression ``regex`` and its whole ``tokens``.

    An empty token, which every URL has, stands in for rules without any.
    """
    rule, pattern = F.col("rule"), F.col("rule").startswith("*")
    plain = F.concat(F.lit(r"\Q"), F.replace(rule, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    wild = F.replace(F.replace(plain, F.lit("*"), F.lit(r"\E.*\Q")), F.lit("^"), F.lit(r"\E(?:[^\w.%-]|\z)\Q"))
    whole_host = ~rule.contains("/")
    regex = F.when(pattern, F.concat(F.lit("(?s)^"), wild)).otherwise(
        F.concat(F.lit(r"^(?:[^/?#]*\.)?"), plain, F.when(whole_host, r"(?:[/?#]|\z)").otherwise(""))
    )
    text = F.lower(F.when(~pattern & whole_host, rule).otherwise(F.concat(rule, F.lit("*"))))
    tokens = F.array_distinct(F.regexp_extract_all(text, F.lit(WHOLE_TOKEN), 1))
    return rules.where("rule <> '' and verdict is not null").select(
        "rule", "verdict", pattern.alias("pattern"), regex.alias("regex"), F.when(F.size(tokens) > 0, tokens).otherwise(F.array(F.lit(""))).alias("tokens")
    ).distinct()


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``pattern`` of every page's ``url``.

    ``rules`` has ``rule`` and ``verdict``. Of the fitting host rules the longest one gives the verdict. Without any, the
    longest fitting pattern does, and without that it is ``default``. ``rule`` and ``pattern`` name which one it was.

    Equal URLs are judged once. A null URL, or one without ``://``, has an empty host and path and fits no host rule.
    Repeated pages and pages without an id stay; other columns are ignored. Hosts of rules are written in lower case.
    """
    pages = pages.select("page_id", "url")
    address = F.concat(host_of(F.col("url")), path_of(F.col("url")), F.regexp_extract("url", ADDRESS, 3))
    tokens = F.array_distinct(F.concat(F.split(F.lower("address"), "[^a-z0-9]+"), F.array(F.lit(""))))
    words = pages.where("url is not null").select("url").distinct().withColumn("address", address).withColumn("token", F.explode(tokens))

    rules = compiled_rules(rules).checkpoint()
    send = F.broadcast if rules.count() <= SENT_RULES else lambda x: x
    asked = rules.select("*", F.explode("tokens").alias("token"))
    counts = words.join(send(asked.select("token").distinct()), "token").groupBy("token").agg(F.count("*").alias("n"))
    filed = asked.join(counts, "token", "left").groupBy("rule", "verdict", "pattern", "regex").agg(
        F.min_by("token", F.struct(F.coalesce("n", F.lit(0)), "token")).alias("token")
    )
    fitting = words.join(send(filed), "token").where(F.expr("address rlike regex"))
    first = F.max(F.struct(~F.col("pattern"), F.length("rule"), "rule", "verdict", "pattern")).alias("best")
    judged = fitting.groupBy("url").agg(first).select("url", "best.rule", "best.verdict", "best.pattern")
    return pages.join(judged, "url", "left").select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), F.when(~F.col("pattern"), F.col("rule")).alias("rule"),
        F.coalesce("verdict", F.lit(default)).alias("verdict"), F.when(F.col("pattern"), F.col("rule")).alias("pattern"),
    )
