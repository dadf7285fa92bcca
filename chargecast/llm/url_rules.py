"""Allow and block rules for URLs, matched by hashed host suffixes and path prefixes.

Every address is expanded into the expressions a rule could have for it: each host suffix that
starts at a label, with each path prefix. Expressions meet rules in an equi-join on the first 32
bits of their digests; whole digests then confirm the match, and the longest rule decides. The
expansion makes only suffixes and prefixes of lengths that some rule has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from ..session import broadcast_if_small

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

DEFAULT_VERDICT = "allow"


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What stands between the host and the next ? or #; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path).cast("binary"), 256)


def _prefix(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """Judge the ``url`` of every row of ``pages`` by host and path rules.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule fits its host and all
    subdomains when the URL's path starts with the rule's. The longest rule wins; of two equally
    long ones the one with the longer host, and of two for the same place the blocking one.

    Returns ``pages`` with host, path, rule (host and path of the rule that decided, null if none)
    and verdict; columns of ``pages`` with these names are replaced. Null URLs and those without
    :// have an empty host and path, fit no rule and get ``default``. Rules with a null host or
    verdict are ignored; a null path is an empty one. Repeated rows are judged alike.
    """
    rules = rules.where("host IS NOT NULL AND verdict IS NOT NULL").select(
        F.translate("host", _UPPER, _UPPER.lower()).alias("rule_host"),
        F.coalesce("path", F.lit("")).alias("rule_path"), F.col("verdict").alias("rule_verdict"))
    sizes = rules.agg(F.collect_set(F.size(F.split("rule_host", r"\."))).alias("labels"),
                      F.collect_set(F.length("rule_path")).alias("lengths")).first()
    rules = broadcast_if_small(rules.withColumn("digest", _digest(F.col("rule_host"), F.col("rule_path")))
                               .withColumn("prefix", _prefix(F.col("digest"))))

    pages = pages.drop("host", "path", "rule", "verdict").withColumn("host", url_host(F.col("url"))).withColumn(
        "path", url_path(F.col("url")))
    labels = F.array(*[F.lit(n) for n in sorted(sizes["labels"])]).cast("array<int>")
    lengths = F.array(*[F.lit(n) for n in sorted(sizes["lengths"])]).cast("array<int>")
    # Addresses that several pages share are judged once.
    best = (
        pages.select("host", "path").where("host != ''").distinct()
        .withColumn("labels", F.explode(F.filter(labels, lambda n: n <= F.size(F.split("host", r"\.")))))
        .withColumn("length", F.explode(F.filter(lengths, lambda n: n <= F.length("path"))))
        .withColumn("found", _digest(F.expr("substring_index(host, '.', -labels)"),
                                     F.expr("substring(path, 1, length)")))
        .withColumn("prefix", _prefix(F.col("found")))
        .join(rules, "prefix").where("found = digest")
        .groupBy("host", "path").agg(F.max(F.struct(
            (F.length("rule_host") + F.length("rule_path")).alias("size"), F.length("rule_host").alias("host_size"),
            (F.col("rule_verdict") == "block").alias("blocks"), F.concat("rule_host", "rule_path").alias("rule"),
            F.col("rule_verdict").alias("verdict"))).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
    # Rows without a host match nothing, so they are spread by their other columns instead of all
    # meeting in one task. A key of its own also has both sides shuffled for the join, so that adaptive
    # execution may split the rows of popular addresses.
    address = F.xxhash64("host", "path")
    spread = F.xxhash64(*[f.name for f in pages.schema if isinstance(f.dataType, AtomicType)])
    pages = pages.withColumn("_address", F.when(F.col("host") == "", spread).otherwise(address))
    best = best.withColumn("_address", address)
    return pages.join(best, ["_address", "host", "path"], "left").drop("_address").withColumn(
        "verdict", F.coalesce("verdict", F.lit(default)))
