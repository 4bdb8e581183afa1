"""Order-insensitive comparison of a Spark result with a DuckDB result."""
from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ("health_events", "event_messages", "training_events", "prior_predictions", "city_coordinates",
          "scoring_runs")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    pdf = pdf[cols].astype(object).where(pdf[cols].notna(), None)
    out = [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, sql: str, data_dir: str, float_cols: tuple[str, ...] = ()) -> None:
    cols = spark_df.columns
    got = rows_of(spark_df.toPandas(), cols)
    want_pdf = duck(data_dir).execute(sql).df()
    assert list(want_pdf.columns) == cols, (list(want_pdf.columns), cols)
    want = rows_of(want_pdf, cols)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12), (c, g, w)
            else:
                assert a == b, (c, g, w)
