"""Comparing a Spark result with a DuckDB result, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import numpy as np
import pandas as pd

INPUT_TABLES = ["meter_pages", "meters", "grid_chunks", "chunk_index", "factor_changes",
                "redispatch_moves", "access_grants", "merit_ranks", "series_codes"]


def duckdb_result(base_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB over the input tables registered as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    table = con.execute(sql).to_arrow_table()
    return table.to_pandas(date_as_object=True)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return ("ts", int(v.value // 1000))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", int((v - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (np.bool_, bool)):
        return bool(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, tuple) and len(v) == 2 and v[0] == "ts":
        return v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 4):.4f}"))
        else:
            out.append((2, repr(v)))
    return out


def normalized_rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=_sort_key)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _spark_rows(spark_df) -> pd.DataFrame:
    """Collect a Spark result; instants travel as epoch microseconds, whatever the session zone."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import TimestampType

    stamped = [f.name for f in spark_df.schema.fields if isinstance(f.dataType, TimestampType)]
    selected = spark_df.select(*[F.unix_micros(F.col(c)).alias(c) if c in stamped else F.col(c)
                                 for c in spark_df.columns])
    pdf = selected.toPandas()
    for c in stamped:
        pdf[c] = [None if pd.isna(v) else ("ts", int(v)) for v in pdf[c]]
    return pdf


def assert_same_rows(spark_df, duck_df: pd.DataFrame, name: str) -> None:
    """Same columns, same number of rows, and equal rows after sorting (floats within 1e-9)."""
    cols = list(spark_df.columns)
    assert cols == list(duck_df.columns), f"{name}: columns {cols} != {list(duck_df.columns)}"
    left = normalized_rows(_spark_rows(spark_df), cols)
    right = normalized_rows(duck_df, cols)
    assert len(left) == len(right), f"{name}: {len(left)} rows in Spark, {len(right)} in DuckDB"
    for i, (a, b) in enumerate(zip(left, right)):
        if not all(_close(x, y) for x, y in zip(a, b)):
            raise AssertionError(f"{name}: row {i} differs\n spark: {a}\n duckdb: {b}")
