"""Allow and block rules for URLs, by host and path.

A rule names a host, which stands for its subdomains too, and the start of a path. Each URL is
expanded into the endings of its host with the starts of its path that end in a slash, as far as
some rule's host and path are as long; so even a path of a million slashes gives few. These
expressions meet the rules on a short prefix of their digest; the whole digest and the rest of
the rule's path then confirm a match. Of the rules that fit a URL the longest decides.

Hosts and paths that repeat are judged once. A URL that is null or lacks "://" has an empty host
and path, which no rule fits; URLs that no rule fits get `DEFAULT`. When two equal rules
disagree, blocking wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK, DEFAULT = "allow", "block", "allow"
PREFIX_DIGITS = 8
RULES = [
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What stands between the first "://" and the next "/", "?" or "#", A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host, up to "?" or "#"."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _starts(path: Column, longest: Column) -> Column:
    """The starts of a path that end in a slash and have at most `longest` characters."""
    head = F.substring(path, F.lit(1), longest)
    at = F.filter(F.sequence(F.lit(1), F.length(head)), lambda i: F.substring(head, i, F.lit(1)) == "/")
    return F.when(F.length(head) > 0, F.transform(at, lambda i: F.substring(head, F.lit(1), i))).otherwise(F.array())


def _endings(host: Column, most: Column) -> Column:
    """The endings of a host that begin at a label and have at most `most` labels."""
    labels = F.split(host, r"\.")
    last = F.slice(labels, F.greatest(F.size(labels) - most, F.lit(0)) + 1, most)
    n = F.size(last)
    return F.transform(F.sequence(F.lit(1), n), lambda i: F.array_join(F.slice(last, i, n), "."))


def _digest(expression: Column) -> Column:
    return F.sha2(expression, 256)


def _stem() -> Column:
    """A rule's path up to its last slash."""
    return F.regexp_extract("path", r"(?s)^(.*/)", 1)


def rules_table(rules: DataFrame) -> DataFrame:
    """`rules` (verdict, host, path) with the digest of host and path up to its last slash."""
    stem = _stem()
    digest = _digest(F.concat("host", stem))
    return rules.select(
        F.substring(digest, 1, PREFIX_DIGITS).alias("prefix"), digest.alias("rule_digest"), "verdict", F.col("path").alias("rule_path"), F.concat("host", "path").alias("rule")
    )


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """page_id, host, path, the deciding `rule` (null if none fits) and `verdict` for each page."""
    split = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    places = split.where("host <> ''").select("host", "path").distinct()
    # One row.
    longest = rules.agg(F.coalesce(F.max(F.length(_stem())), F.lit(0)).alias("longest"), F.coalesce(F.max(F.size(F.split("host", r"\."))), F.lit(1)).alias("most"))
    starts = places.join(longest).select("host", "path", "most", F.explode(_starts(F.col("path"), F.col("longest"))).alias("start"))
    expanded = starts.select("host", "path", F.explode(F.transform(_endings(F.col("host"), F.col("most")), lambda h: F.concat(h, F.col("start")))).alias("expression"))
    keyed = expanded.withColumn("digest", _digest(F.col("expression"))).withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))
    fits = (F.col("digest") == F.col("rule_digest")) & F.col("path").startswith(F.col("rule_path"))
    met = keyed.join(rules_table(rules), "prefix").where(fits)
    longest = F.max(F.struct(F.length("rule"), (F.col("verdict") == BLOCK).alias("blocks"), F.col("rule"), F.col("verdict"))).alias("best")
    decided = met.groupBy("host", "path").agg(longest)
    return split.join(decided, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(DEFAULT)).alias("verdict")
    )
