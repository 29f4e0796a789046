"""URL filter: allow and block rules for hosts and paths, matched by hashed expressions.

A rule names a host and a path. It fits a URL whose host is the rule's or a subdomain of
it and whose path starts with the rule's. Each URL is expanded into the host-suffix and
path-prefix expressions that a rule could have, which meet the rules in an equi-join on
the first 32 bits of their SHA-256 digests. Full digests confirm a match, and the longest
fitting rule decides. Only Spark expressions are used.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.tables import broadcast_if_small

_HOST_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_PREFIX_HEX_DIGITS = 8


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH, 2)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", verdict: str = "judged",
               default: str = "allow") -> DataFrame:
    """``pages`` with a struct column ``verdict`` of (host, path, rule, verdict).

    ``rules`` has string columns host, path and verdict. ``rule`` is the host and path of the
    longest fitting rule, null if none fits; then the verdict is ``default``. Of rules equally
    long, the one with the longer host decides, then ``block`` goes before ``allow``.

    Null URLs and those without ``://`` have an empty host and path. Repeated rows are judged
    alike and kept. A column of ``pages`` already named ``verdict`` is replaced; other columns
    are unchanged, whatever their names.
    """
    known = rules.select(
        F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), "verdict",
        F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("path_length"))
    # Distinct (labels, path length) pairs of the rules; a rule set has few, whatever its size.
    shapes = [(r.labels, r.path_length) for r in known.select("labels", "path_length").distinct().collect()]

    rows = pages.select(F.struct(*(F.col(f"`{c}`") for c in pages.columns if c != verdict)).alias("page"),
                        url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    if not shapes:
        return _with_verdict(rows, F.lit(None).cast("string"), F.lit(None).cast("string"), verdict, default)

    labels = F.split("host", r"\.")
    expressions = [
        F.when((F.size(labels) >= n) & (F.length("path") >= length),
               F.concat(F.array_join(F.slice(labels, F.greatest(F.size(labels) - (n - 1), F.lit(1)), n), "."),
                        F.substring("path", 1, length)))
        for n, length in shapes]
    expanded = (rows.select("host", "path").distinct()
                .select("host", "path", F.explode(F.array_distinct(F.array_compact(F.array(*expressions))))
                        .alias("expression"))
                .withColumn("digest", F.sha2("expression", 256))
                .withColumn("prefix", F.substring("digest", 1, _PREFIX_HEX_DIGITS)))
    hashed = known.select("rule", "host_length", "verdict", F.sha2("rule", 256).alias("rule_digest"),
                          F.substring(F.sha2("rule", 256), 1, _PREFIX_HEX_DIGITS).alias("prefix"))
    precedence = F.struct(F.length("rule"), "host_length", F.col("verdict") == "block")
    decided = (expanded.join(broadcast_if_small(hashed), "prefix")
               .where(F.col("digest") == F.col("rule_digest"))
               .groupBy("host", "path")
               .agg(F.max_by(F.struct("rule", "verdict"), precedence).alias("best")))
    return _with_verdict(rows.join(decided, ["host", "path"], "left"),
                         F.col("best.rule"), F.col("best.verdict"), verdict, default)


def _with_verdict(rows: DataFrame, rule: Column, decision: Column, name: str, default: str) -> DataFrame:
    return rows.select("page.*", F.struct(
        "host", "path", rule.alias("rule"), F.coalesce(decision, F.lit(default)).alias("verdict")).alias(name))
