"""Data-quality checks on the stored event table."""
from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.functions.timebuckets import micros_since_epoch

DUPLICATE_KEY = ["event_type", "severity", "details", "location"]
SECOND = 1_000_000
# Largest (key, second) group solved with a window; bigger ones are swept.
SMALL_GROUP = 64


# Ids per block when following the id order in parallel.
ID_BLOCK = 1 << 16


def late_events(events: DataFrame, min_late_seconds: int = 3600, block: int = ID_BLOCK) -> DataFrame:
    """Rows whose time is more than ``min_late_seconds`` before the newest time stored under a smaller id.

    The running maximum of event_time in id order is computed without one
    global window: ids are cut into blocks of ``block`` ids; the block maxima
    (a small table) get a running maximum over earlier blocks, and within a
    block a window over at most ``block`` rows gives the maximum of the rows
    before each one. Rows without a time are left out on both sides.
    """
    timed = (events.where(F.col("event_time").isNotNull()).select("id", "event_time")
             .withColumn("_blk", F.floor(F.col("id") / F.lit(block)).cast("bigint")))
    earlier_blocks = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prior = (timed.groupBy("_blk").agg(F.max("event_time").alias("_bmax"))
             .select("_blk", F.max("_bmax").over(earlier_blocks).alias("_before")))
    earlier_rows = Window.partitionBy("_blk").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    newest = F.greatest(F.col("_within"), F.col("_before"))
    return (timed.withColumn("_within", F.max("event_time").over(earlier_rows))
            .join(prior, "_blk", "left")
            .withColumn("newest_before", newest)
            .where(F.col("newest_before") > F.col("event_time") + F.make_dt_interval(secs=F.lit(min_late_seconds)))
            .select("id", "event_time", "newest_before",
                    (F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("newest_before"))
                     / F.lit(1_000_000.0)).alias("late_seconds")))


def duplicate_events(events: DataFrame, within_micros: int = SECOND, small_group: int = SMALL_GROUP) -> DataFrame:
    """(id, original_id) for rows that repeat an earlier-id row within ``within_micros``.

    A repeat has equal type, severity, details and location (nulls equal) and
    a time no later than, and at most ``within_micros`` after, its original's;
    the original is the largest such smaller id.

    Rows are grouped by the four columns and a time bucket of the same width,
    and each row is also copied into the next bucket as a candidate, so every
    possible original of a row lies in the row's own group. A hot key is thus
    spread over as many groups as it has busy seconds. Groups of at most
    ``small_group`` rows (nearly all of them) are solved with a time-range
    window that collects the preceding second's ids; larger groups, a burst of
    identical events within a second, go to a sweep over the group in time
    order that keeps the ids of the last second in a Fenwick tree, so the work
    grows as n log n rather than with the square of the burst.
    """
    timed = (events.where(F.col("event_time").isNotNull())
             .select(*DUPLICATE_KEY, "id", micros_since_epoch(F.col("event_time")).alias("_us")))
    timed = timed.withColumn("_bucket", F.floor(F.col("_us") / F.lit(within_micros)).cast("bigint"))
    own = timed.withColumn("_own", F.lit(True))
    carried = timed.withColumn("_bucket", F.col("_bucket") + 1).withColumn("_own", F.lit(False))
    group = [*DUPLICATE_KEY, "_bucket"]
    both = own.unionByName(carried).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*group)))

    frame = Window.partitionBy(*group).orderBy("_us").rangeBetween(-within_micros, Window.currentRow)
    ids = F.collect_list("id").over(frame)
    small = (both.where(F.col("_n") <= small_group)
             .withColumn("original_id", F.array_max(F.filter(ids, lambda x: x < F.col("id"))))
             .where(F.col("_own") & F.col("original_id").isNotNull()).select("id", "original_id"))

    def sweep(pdf: pd.DataFrame) -> pd.DataFrame:
        return originals_in_group(pdf, within_micros)

    large = (both.where(F.col("_n") > small_group).select(*group, "id", "_us", "_own")
             .groupBy(*group).applyInPandas(sweep, "id long, original_id long"))
    return small.unionByName(large)


def originals_in_group(pdf: pd.DataFrame, within_micros: int) -> pd.DataFrame:
    """Sweep one group in time order; for each own row find the largest smaller id in the last window.

    Rows with equal time are all added before any of them is answered (an
    original may have the same time); rows older than the window are removed
    as time advances. The ids present are kept as ranks in a Fenwick tree, so
    "largest present id below mine" takes two logarithmic steps.
    """
    pdf = pdf.sort_values(["_us", "id"], kind="stable")
    ids = pdf["id"].to_numpy(dtype=np.int64)
    us = pdf["_us"].to_numpy(dtype=np.int64)
    own = pdf["_own"].to_numpy(dtype=bool)
    n = len(ids)
    by_id = np.sort(ids)
    rank = np.searchsorted(by_id, ids)
    tree = [0] * (n + 1)

    def add(i: int, delta: int) -> None:
        i += 1
        while i <= n:
            tree[i] += delta
            i += i & -i

    def present_below(i: int) -> int:
        total = 0
        while i > 0:
            total += tree[i]
            i -= i & -i
        return total

    def kth(k: int) -> int:
        pos, step = 0, 1 << n.bit_length()
        while step:
            nxt = pos + step
            if nxt <= n and tree[nxt] < k:
                pos = nxt
                k -= tree[nxt]
            step >>= 1
        return pos

    out_id, out_orig = [], []
    oldest = start = 0
    while start < n:
        end = start
        while end < n and us[end] == us[start]:
            add(int(rank[end]), 1)
            end += 1
        while us[oldest] < us[start] - within_micros:
            add(int(rank[oldest]), -1)
            oldest += 1
        for k in range(start, end):
            if own[k]:
                below = present_below(int(rank[k]))
                if below:
                    out_id.append(int(ids[k]))
                    out_orig.append(int(by_id[kth(below)]))
        start = end
    return pd.DataFrame({"id": pd.Series(out_id, dtype="int64"),
                         "original_id": pd.Series(out_orig, dtype="int64")})
