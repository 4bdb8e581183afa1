"""Marker colour and popup label of the event map."""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def severity_color(severity: Column) -> Column:
    """red for exactly ``high``, orange for exactly ``medium``, otherwise green."""
    return (F.when(severity == F.lit("high"), "red")
            .when(severity == F.lit("medium"), "orange")
            .otherwise("green"))


def time_label(t: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss``, with ``.ffffff`` only when there are microseconds; NaT for null."""
    whole = F.date_format(t, "yyyy-MM-dd HH:mm:ss")
    micros = F.date_format(t, "SSSSSS")
    return (F.when(t.isNull(), F.lit("NaT"))
            .when(micros == F.lit("000000"), whole)
            .otherwise(F.concat(whole, F.lit("."), micros)))


def popup_label(location: Column, severity: Column, t: Column) -> Column:
    """``Location: L<br>Severity: S<br>Timestamp: T``."""
    return F.concat(F.lit("Location: "), F.coalesce(location, F.lit("None")),
                    F.lit("<br>Severity: "), F.coalesce(severity, F.lit("None")),
                    F.lit("<br>Timestamp: "), time_label(t))
