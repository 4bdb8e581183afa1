"""Giving stored values their standard spelling."""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.spelling import folded
from wardwatch.schemas import EVENT_COLUMNS

EVENT_TYPES = ("hospital_admission", "emergency_incident", "vaccination")
SEVERITIES = ("low", "medium", "high")


def _one_of(column: str, standard: tuple[str, ...]) -> Column:
    alike = folded(F.col(column))
    return F.coalesce(*[F.when(alike == F.lit(s), F.lit(s)) for s in standard], F.col(column)).alias(column)


def standard_spelling(events: DataFrame, cities: DataFrame) -> DataFrame:
    """Events with standard types, severities and places where theirs differ only by case or padding.

    Adds ``corrected``, and the values as they were in ``original``. Null, empty and unknown values stay, and so do places that
    differ in this way from several cities.
    """
    columns = ("event_type", "severity", "location")
    places = (cities.select("location").distinct().groupBy(folded(F.col("location")).alias("_alike"))
              .agg(F.min("location").alias("_place"), F.count(F.lit(1)).alias("_places")).where(F.col("_places") == 1))
    placed = events.join(places, folded(F.col("location")) == F.col("_alike"), "left")
    out = placed.select("id", _one_of("event_type", EVENT_TYPES), _one_of("severity", SEVERITIES), "details",
                        F.coalesce("_place", "location").alias("location"), "event_time", F.struct(*columns).alias("original"))
    same = F.struct(*columns).eqNullSafe(F.col("original"))
    return out.select(*EVENT_COLUMNS, (~same).alias("corrected"), "original")
