"""URL filter: allow and block rules on hosts and paths, matched through a blocked Bloom filter.

A rule is a canonical URL ``host/path``: it covers the host with all its
subdomains, and every path that starts with its own. Each URL therefore has a
few keys that a rule could be listed under, one for each parent host and each
path length that rules have. The Bloom filter holds the rules' keys in blocks of
256 bits, so a key needs one block; the few keys that pass are joined with the
rules themselves, which removes the false positives.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 4
KEYS_PER_BLOCK = 16
BROADCAST_BLOCKS = 1 << 20


def host(url: str | Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    return F.translate(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")


def path(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    return F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _masks(key: Column) -> list[Column]:
    """The bits of a key in its block: one in each of the block's 64-bit words."""
    return [F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(F.lit(i), key), F.lit(64)).cast("int"))
            for i in range(WORDS)]


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """A blocked Bloom filter of the column ``key``: one row per block in use, with its words ``w0`` to ``w3``."""
    return (keys.select(_block(F.col("key"), blocks).alias("block"),
                        *[m.alias(f"w{i}") for i, m in enumerate(_masks(F.col("key")))])
            .groupBy("block").agg(*[F.bit_or(f"w{i}").alias(f"w{i}") for i in range(WORDS)]))


def possible(keys: DataFrame, bloom: DataFrame, blocks: int) -> DataFrame:
    """The rows of ``keys`` whose ``key`` the filter may hold: all that it holds, and few others."""
    # 40 bytes a block, so this is 40 MB at most; a larger filter is joined by Spark's own choice.
    bloom = F.broadcast(bloom) if blocks <= BROADCAST_BLOCKS else bloom
    found = keys.withColumn("block", _block(F.col("key"), blocks)).join(bloom, "block")
    for i, mask in enumerate(_masks(F.col("key"))):
        found = found.where(F.col(f"w{i}").bitwiseAND(mask) != 0)
    return found.select(*keys.columns)


def judge(pages: DataFrame, rules: DataFrame, url_col: str = "url", unlisted: str = "allow") -> DataFrame:
    """Judge every URL by the longest rule that fits it.

    ``rules``: ``host`` (lower case), ``path`` and ``verdict``; among equally long
    rules the longer host wins, and of one rule listed twice the greater verdict
    (``block`` over ``allow``). Returns ``pages``
    with ``host``, ``path``, ``rule`` (``host`` and ``path`` of the rule, or null)
    and ``verdict`` after its own columns; ``pages`` must not have these names. URLs
    that no rule fits get ``unlisted``. A missing URL or one without ``://`` has an
    empty host and path.
    """
    rules = rules.select("host", "path", "verdict").na.drop().withColumn("key", F.concat("host", "path"))
    listed = rules.agg(F.count("*"), F.sort_array(F.collect_set(F.length("path")))).first()
    blocks, lengths = max(1, -(-listed[0] // KEYS_PER_BLOCK)), listed[1] or [0]
    judged = pages.withColumns({"host": host(url_col), "path": path(url_col)})
    urls = judged.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.transform(F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length("path")),
                           lambda n: F.substring(F.col("path"), F.lit(1), n))
    keys = (urls.withColumn("parent", F.explode(parents)).withColumn("prefix", F.explode(prefixes))
            .withColumn("key", F.concat("parent", "prefix")))
    hits = possible(keys, bloom_filter(rules, blocks), blocks)
    exact = rules.select(F.col("host").alias("parent"), F.col("path").alias("prefix"), "verdict")
    best = (hits.join(exact, ["parent", "prefix"]).groupBy("host", "path")
            .agg(F.max(F.struct(F.length("key").alias("size"), F.length("parent").alias("of_host"), "verdict",
                                F.col("key").alias("rule"))).alias("best")))
    return (judged.join(best, ["host", "path"], "left")
            .select(*pages.columns, "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(unlisted)).alias("verdict")))
