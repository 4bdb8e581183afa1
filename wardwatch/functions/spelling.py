"""Spellings that differ only by case or padding."""
from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def folded(value: Column) -> Column:
    """The value without outer spaces, tabs and line breaks, and with A to Z in lower case."""
    trimmed = F.regexp_replace(value, r"\A[ \t\r\n]+|[ \t\r\n]+\z", "")
    return F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
