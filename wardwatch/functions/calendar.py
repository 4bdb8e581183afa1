"""Calendar features shared by training and scoring."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CALENDAR_COLUMNS = ("year", "month", "day", "hour")


def with_calendar(df: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Add year, month, day of month and hour of ``time_col`` (all null for a null time)."""
    t = F.col(time_col)
    return df.withColumns({
        "year": F.year(t).cast("int"),
        "month": F.month(t).cast("int"),
        "day": F.dayofmonth(t).cast("int"),
        "hour": F.hour(t).cast("int"),
    })
