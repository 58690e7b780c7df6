"""Allow and block rules for URLs, matched over hashes of host suffixes and path prefixes.

A rule names a host and the start of a path; it also holds for all subdomains.  Every URL is expanded into
the expressions that a rule could be stored under.  They meet the rules on the first bits of their digests;
full digests and the rest of the path then confirm a match, and the most specific rule decides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hexadecimal digits of a digest on which expressions and rules meet.
PREFIX = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str) -> tuple[Column, Column]:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, and from there to the next ``?`` or ``#``.

    Only A to Z of the host are lower-cased.  Both are empty for NULL and for texts without ``://``.
    """
    host, path = (F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit("")) for k in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def _slashes(path: str | Column) -> Column:
    return F.char_length(path) - F.char_length(F.replace(path, F.lit("/"), F.lit("")))


def _labels(host: str) -> Column:
    return F.size(F.split(host, r"\."))


def _up_to_slash(path: str, k: int) -> Column:
    """The path up to its ``k``-th slash, or all up to its last slash if it has fewer."""
    last = F.regexp_extract(path, r"(?s)^(.*/)?", 0)
    return F.when(_slashes(path) > k, F.concat(F.substring_index(path, "/", k), F.lit("/" if k else ""))).otherwise(last)


def apply_rules(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge every ``url``: ``page_id, host, path, rule, verdict``, one row for each input row.

    ``rules`` has ``host, path, verdict``.  A rule fits its host and all subdomains if the URL's path
    starts with the rule's.  Of several the longest wins, then the one with the longer host; if equal rules
    disagree, ``block`` wins over ``allow``.  Without a rule, NULL stands in ``rule`` and the verdict is ``default``.
    Hosts of rules are compared in lower case; NULL in a rule's host or path counts as empty, and an
    empty host only fits URLs without one.

    The expansion goes no deeper than the rules do: their labels and slashes are counted first.
    A busy host only means many rows with one key, which adaptive execution splits.
    """
    host, path = (F.coalesce(c, F.lit("")) for c in ("host", "path"))
    stored = rules.select(F.translate(host, UPPER, LOWER).alias("rule_host"), path.alias("rule_path"), F.col("verdict").alias("rule_verdict"))
    deepest = stored.agg(F.max(_labels("rule_host")), F.max(_slashes("rule_path"))).first()
    labels, slashes = (x or 0 for x in deepest)
    digest = F.sha2(F.concat("rule_host", F.regexp_extract("rule_path", r"(?s)^(.*/)?", 0)), 256)
    stored = stored.select("*", digest.alias("rule_digest"), F.substring(digest, 1, PREFIX).alias("prefix"))

    host, path = host_and_path("url")
    urls = pages.select("page_id", F.monotonically_increasing_id().alias("row"), host.alias("host"), path.alias("path"))
    hosts = F.array("host", *[F.substring_index("host", ".", -k) for k in range(1, labels + 1)])
    paths = F.array(*[_up_to_slash("path", k) for k in range(slashes + 1)])
    hosts = F.filter(hosts, lambda h: (h != "") | (F.col("host") == ""))  # a host may end with a dot
    both = F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))
    expanded = urls.select("*", F.explode(F.array_distinct(both)).alias("expression"))
    expanded = expanded.select("*", F.sha2("expression", 256).alias("digest")).withColumn("prefix", F.substring("digest", 1, PREFIX))

    met = expanded.join(stored, "prefix", "left")
    fits = (F.col("digest") == F.col("rule_digest")) & F.startswith("path", "rule_path")
    rule = F.concat("rule_host", "rule_path")
    found = F.when(fits, F.struct(F.char_length(rule), F.char_length("rule_host"), F.col("rule_verdict").alias("verdict"), rule.alias("rule")))
    best = met.groupBy("row", "page_id", "host", "path").agg(F.max(found).alias("best"))
    return best.select("page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
