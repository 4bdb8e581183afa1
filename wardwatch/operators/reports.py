"""Dashboard reports over the stored event table.

Counts are plain group-bys (partial aggregation absorbs hot keys). "Latest"
reports first find each location's greatest times, which a hash aggregate does
without sorting, and then compare only the few rows at these times. Null group keys are
dropped explicitly: the dashboard never shows a null location or type.
"""
from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardwatch import schemas
from wardwatch.functions.latest import latest_row, latest_value
from wardwatch.functions.mapstyle import popup_label, severity_color
from wardwatch.operators.joins import broadcast_if_small, join_dimension

# Locations whose times are broadcast: with names of 100 characters at most, under 100 MB.
BROADCAST_LOCATIONS = 200_000


def counts_by(events: DataFrame, *keys: str) -> DataFrame:
    """Rows per combination of ``keys`` that occurs with all keys non-null."""
    rows = events.select(*keys)
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def location_counts(events: DataFrame) -> DataFrame:
    return counts_by(events, "location")


def severity_by_location(events: DataFrame) -> DataFrame:
    return counts_by(events, "location", "severity")


def type_counts(events: DataFrame) -> DataFrame:
    return counts_by(events, "event_type")


def type_severity_counts(events: DataFrame) -> DataFrame:
    return counts_by(events, "event_type", "severity")


def daily_severity_counts(events: DataFrame) -> DataFrame:
    """Rows per calendar date of event_time and severity (rows without a time left out)."""
    dated = events.where(F.col("event_time").isNotNull() & F.col("severity").isNotNull()) \
        .select(F.to_date("event_time").alias("event_date"), "severity")
    return dated.groupBy("event_date", "severity").agg(F.count(F.lit(1)).alias("count"))


def location_surges(events: DataFrame) -> DataFrame:
    """Rows per location and day beside those of its seven days before (rows without either left out)."""
    daily = (events.where(F.col("location").isNotNull() & F.col("event_time").isNotNull())
             .groupBy("location", F.to_date("event_time").alias("day")).agg(F.count(F.lit(1)).alias("events")))
    week_before = Window.partitionBy("location").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    return daily.withColumn("prior_week", F.coalesce(F.sum("events").over(week_before), F.lit(0)))


def with_share(counts: DataFrame) -> DataFrame:
    """Add ``share`` = count / total over a small, already aggregated table."""
    total = F.sum("count").over(Window.partitionBy())
    return counts.withColumn("share", (F.col("count") / total).cast("double"))


def type_share(events: DataFrame) -> DataFrame:
    return with_share(type_counts(events))


def event_total(events: DataFrame) -> DataFrame:
    return events.agg(F.count(F.lit(1)).alias("events"))


def most_recent(events: DataFrame) -> DataFrame:
    """The single latest row (greatest time, then id; null times last)."""
    return (events.orderBy(F.col("event_time").desc_nulls_last(), F.col("id").desc())
            .limit(1).select(*schemas.EVENT_COLUMNS))


def newest_first(df: DataFrame, n: int = 100, key: str = "id") -> DataFrame:
    """The ``n`` rows with the largest ``key``, with rank 1 for the largest."""
    top = df.orderBy(F.col(key).desc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col(key).desc())).cast("int")
    return top.select(rank.alias("rank"), *df.columns)


def newest_times(events: DataFrame, *cols: str) -> DataFrame:
    """Per location, the greatest event_time among the rows that have each of ``cols``, as ``<column>_at``."""
    return (events.where(F.col("location").isNotNull()).groupBy("location")
            .agg(*[F.max(F.when(F.col(c).isNotNull(), F.col("event_time"))).alias(f"{c}_at") for c in cols]))


def contenders(events: DataFrame, times: DataFrame, *cols: str) -> DataFrame:
    """The rows that may hold their location's latest value of one of ``cols``, given its ``newest_times``.

    These are the rows at the greatest time, or those without a time where no other row has the column.
    """
    times = times.select(F.col("location").alias("_place"), *[F.col(f"{c}_at").alias(f"_{c}_at") for c in cols])
    newest = [F.col(c).isNotNull() & F.col("event_time").eqNullSafe(F.col(f"_{c}_at")) for c in cols]
    return (events.join(broadcast_if_small(times, BROADCAST_LOCATIONS), F.col("location") == F.col("_place"))
            .where(reduce(Column.__or__, newest)).select(*events.columns))


def latest_per_location(events: DataFrame) -> DataFrame:
    """Per location, each column's latest non-null value (columns may come from different rows)."""
    cols = [c for c in schemas.EVENT_COLUMNS if c != "location"]
    return (contenders(events, newest_times(events, *cols), *cols).groupBy("location")
            .agg(*[latest_value(c).alias(c) for c in cols])
            .select(*schemas.EVENT_COLUMNS))


def latest_row_per_location(events: DataFrame) -> DataFrame:
    """Per location, its single latest row, nulls included."""
    cols = [c for c in schemas.EVENT_COLUMNS if c != "location"]
    return (contenders(events, newest_times(events, "location"), "location").groupBy("location")
            .agg(latest_row(cols).alias("r"))
            .select("r.id", "r.event_type", "r.severity", "r.details", "location", "r.event_time"))


def heat_points(events: DataFrame, cities: DataFrame) -> DataFrame:
    """One point per city that has events; the weight is always 1."""
    seen = events.where(F.col("location").isNotNull()).select("location").distinct()
    return (join_dimension(seen, cities, "location")
            .select("location", "lat", "lon", F.lit(1).cast("int").alias("weight")))


def map_markers(events: DataFrame, cities: DataFrame) -> DataFrame:
    """One marker per mapped city from its latest severity and time, with colour and popup."""
    events = events.select("id", "location", "severity", "event_time")
    rows = contenders(events, newest_times(events, "location", "severity"), "location", "severity")
    latest = rows.groupBy("location").agg(latest_value("severity").alias("severity"), F.max("event_time").alias("event_time"))
    return markers_from_latest(latest, cities)


def markers_from_latest(latest: DataFrame, cities: DataFrame) -> DataFrame:
    """Markers from per-location (severity, event_time)."""
    return (join_dimension(latest, cities, "location")
            .select("location", "lat", "lon", "severity", "event_time",
                    severity_color(F.col("severity")).alias("color"),
                    popup_label(F.col("location"), F.col("severity"), F.col("event_time")).alias("popup")))


def unmapped_locations(events: DataFrame, cities: DataFrame) -> DataFrame:
    """Locations with events but no coordinates, with their row counts."""
    return join_dimension(location_counts(events), cities.select("location"), "location", "left_anti")


def located_severity_counts(events: DataFrame, cities: DataFrame) -> DataFrame:
    """Counts per (mapped city, severity) with the city's coordinates."""
    counts = severity_by_location(events)
    return (join_dimension(counts, cities, "location")
            .select("location", "lat", "lon", "severity", "count"))


def overview(summary: DataFrame, cities: DataFrame) -> DataFrame:
    """Per-location overview: counts, latest severity and time, coordinates and colour."""
    joined = join_dimension(summary, cities, "location", "left")
    color = F.when(F.col("lat").isNotNull(), severity_color(F.col("latest_severity")))
    return joined.select("location", "events", "latest_severity", "latest_event_time", "lat", "lon",
                         color.alias("color"))


def approx_vocabulary_sizes(events: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog estimates of distinct non-null values per categorical column (one pass).

    With a relative standard deviation of 2%, an estimate is within 5% of the
    true count in about 99% of runs; the state is a few kilobytes per column
    whatever the data size, so no distinct values are shuffled.
    """
    cols = ["event_type", "severity", "details", "location"]
    est = events.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in cols])
    pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
    return est.selectExpr(f"stack({len(cols)}, {pairs}) as (column, approx_values)") \
              .select("column", F.col("approx_values").cast("bigint"))


def report_cube(events: DataFrame) -> DataFrame:
    """One row per (location, event_type, severity) combination, nulls included: its row count and greatest time.

    The dashboard's counts and times all follow from this small result, so the event table is counted once per refresh.
    """
    return (events.groupBy("location", "event_type", "severity")
            .agg(F.count(F.lit(1)).alias("count"), F.max("event_time").alias("event_time")))


def counts_from_cube(cube: DataFrame, *keys: str) -> DataFrame:
    rows = cube
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    return rows.groupBy(*keys).agg(F.sum("count").cast("bigint").alias("count"))


def summary_from_cube(cube: DataFrame, events: DataFrame) -> DataFrame:
    """Per location: events, latest non-null severity and latest time. ``events`` are read again for the severity only."""
    located = cube.where(F.col("location").isNotNull()).groupBy("location").agg(
        F.sum("count").cast("bigint").alias("events"), F.max("event_time").alias("latest_event_time"))
    rows = contenders(events.select("id", "location", "severity", "event_time"), newest_times(cube, "severity"), "severity")
    severities = rows.groupBy("location").agg(latest_value("severity").alias("latest_severity"))
    return located.join(severities, "location", "left").select("location", "events", "latest_severity", "latest_event_time")


def latest_from_summary(summary: DataFrame) -> DataFrame:
    """Per location: latest non-null severity and latest time (the map's inputs)."""
    return summary.select("location", F.col("latest_severity").alias("severity"), F.col("latest_event_time").alias("event_time"))


def heat_points_from_cube(cube: DataFrame, cities: DataFrame) -> DataFrame:
    seen = cube.where(F.col("location").isNotNull()).select("location").distinct()
    return (join_dimension(seen, cities, "location")
            .select("location", "lat", "lon", F.lit(1).cast("int").alias("weight")))


# Display order of the dashboard tables: counts by location and by type with
# the largest first (ties by name), grouped and per-location tables by key.
# A leading "-" sorts that column in descending order.
DISPLAY_ORDER = {
    "location_counts": ["-count", "location"],
    "type_counts": ["-count", "event_type"],
    "severity_by_location": ["location", "severity"],
    "map_markers": ["location"],
    "heat_points": ["location"],
    "location_overview": ["location"],
}


def in_display_order(name: str, table: DataFrame) -> DataFrame:
    """Sort a small dashboard table for display (tables not listed are returned as they are)."""
    order = DISPLAY_ORDER.get(name)
    if not order:
        return table
    return table.orderBy(*[F.col(c[1:]).desc() if c.startswith("-") else F.col(c) for c in order])
