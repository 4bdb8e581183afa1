"""Fixity audit of archive replicas with Merkle trees over records and offset ranges.

Each record is hashed. Records in the same range of byte offsets share a node,
whose hash covers theirs in order; ranges double and redouble up to one root for
each archive. Equal roots prove two replicas equal. Where they differ, only the
mismatching branches are followed down, so an audit of sound archives looks at
their roots alone.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.llm.frames import save

RANGE_BITS = 20
FANOUT_BITS = 4


def record_hashes(records: DataFrame) -> DataFrame:
    """``archive``, ``slot`` (the byte offset) and ``hash`` of records ``(archive, offset, content)``.

    Missing content has a hash of its own. A record without an archive counts as in the archive ''. Records that
    share an offset stand side by side under one hash. Those without an offset have negative slots by their content,
    and equal ones are counted, so that any number of them takes little room in each slot.
    """
    content = F.coalesce(F.sha2("content", 256), F.lit("missing"))
    by_content = -1 - F.xxhash64(content).bitwiseAND(F.lit((1 << 62) - 1))
    placed = F.col("slot") >= 0
    listed = F.concat(F.collect_list(F.when(placed, F.col("hash"))), F.collect_set(F.when(~placed, F.col("hash"))))
    copies = F.when(placed | (F.count("*") == 1), "").otherwise(F.concat(F.lit(" x"), F.count("*").cast("string")))
    return (records.select(F.coalesce("archive", F.lit("")).alias("archive"),
                           F.coalesce(F.col("offset").cast("long"), by_content).alias("slot"), content.alias("hash"))
            .groupBy("archive", "slot").agg(F.concat(F.array_join(F.sort_array(listed), " "), copies).alias("hash")))


def parents(nodes: DataFrame, bits: int) -> DataFrame:
    """The level above: one node for each range of 2^``bits`` slots, its hash over the nodes in it in order."""
    inside = F.sort_array(F.collect_list(F.struct("slot", "hash")))
    text = F.array_join(F.transform(inside, lambda n: F.concat_ws(":", n["slot"], n["hash"])), ",")
    return nodes.groupBy("archive", F.shiftright("slot", bits).alias("slot")).agg(F.sha2(text, 256).alias("hash"))


def tree(records: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes of each level, from the records up to the archives' roots."""
    out = [save(record_hashes(records), "merkle_records")]
    for level in range(levels):
        above = parents(out[-1], RANGE_BITS if level == 0 else FANOUT_BITS)
        out.append(save(above, "merkle_ranges") if level == 0 else above)
    return out


def _differing(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Nodes that the two replicas do not share: ``archive``, ``slot`` and both hashes."""
    return (ours.withColumnRenamed("hash", "hash_a").join(theirs.withColumnRenamed("hash", "hash_b"),
                                                          ["archive", "slot"], "full")
            .where(~F.col("hash_a").eqNullSafe(F.col("hash_b"))))


def _above(slot: Column, level: int) -> Column:
    return F.shiftright(slot, RANGE_BITS if level == 0 else FANOUT_BITS)


def audit(replica_a: DataFrame, replica_b: DataFrame) -> DataFrame:
    """Find the records in which two replicas of the same archives differ.

    Each replica has one row per record: ``archive`` (its file), ``offset`` in it
    and ``content``. Returns ``archive``, ``offset``, ``problem`` (``changed``,
    ``missing_a`` or ``missing_b``), ``hash_a`` and ``hash_b``; no rows if all is equal. Records
    without an offset are matched by content, and have offset -1.
    """
    last = replica_a.select("offset").union(replica_b.select("offset")).agg(F.max("offset")).first()[0] or 0
    levels = 1 + -(-max(0, int(last).bit_length() - RANGE_BITS) // FANOUT_BITS)
    tree_a, tree_b = tree(replica_a, levels), tree(replica_b, levels)
    differing = _differing(tree_a[-1], tree_b[-1])
    for level in reversed(range(levels)):
        branches = differing.select("archive", F.col("slot").alias("above"))
        inside = [nodes.withColumn("above", _above(F.col("slot"), level)).join(branches, ["archive", "above"], "left_semi")
                  .select("archive", "slot", "hash") for nodes in (tree_a[level], tree_b[level])]
        differing = _differing(*inside)
    problem = F.when(F.col("hash_a").isNull(), "missing_a").when(F.col("hash_b").isNull(), "missing_b")
    return differing.select("archive", F.greatest("slot", F.lit(-1)).alias("offset"), problem.otherwise("changed").alias("problem"),
                            "hash_a", "hash_b")
