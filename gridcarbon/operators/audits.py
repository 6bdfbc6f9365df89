"""Table audits: duplicate keys, loads and ingest times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcarbon.operators.merge import key_counts


def key_audit(results: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """Rows against distinct keys for each named result; ``duplicates`` should be 0."""
    parts = [key_counts(df, keys).select(F.lit(name).alias("result_name"), "rows", "keys")
             for name, df, keys in results]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("duplicates", F.col("rows") - F.col("keys"))


def ingest_times(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Distinct ingest times of each named table, with the rows of each load."""
    parts = [df.groupBy("ingest_time").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("source"), "ingest_time", "rows")
             for name, df in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
