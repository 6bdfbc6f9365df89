"""Small input tables built by tests and written as a folder of Parquet files.

All values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import SparkSession

from gridcarbon.sources.schemas import TABLES

UTC = dt.timezone.utc


def utc(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)


def ms(t: dt.datetime) -> int:
    return int(t.timestamp() * 1000)


def chunk(code: str, region: str, resolution: str, start: dt.datetime,
          points: list[tuple[dt.datetime, float | None]], ingest: dt.datetime,
          folder: str = "landing/production") -> tuple:
    """One landed grid chunk row."""
    name = f"{folder}/{code}_{region}_{resolution}_{start:%Y%m%dT%H%M%S}_.json"
    series = [[str(ms(t)), None if v is None else str(v)] for t, v in points]
    return (name, '{"version":1}', series, None, ingest)


def node(start: str, end: str, kwh: float | None, cost: float | None, **extra) -> dict:
    out = {"from": start, "to": end, "consumption": kwh, "consumptionUnit": "kWh",
           "cost": cost, "currency": "EUR"}
    out.update(extra)
    return out


def page(meter: str | None, nodes: list[dict] | None, ingest: dt.datetime, name: str,
         raw: str | None = None) -> tuple:
    """One landed meter page row; ``raw`` overrides the payload text."""
    payload = raw if raw is not None else json.dumps(
        {"nodes": nodes, "pageInfo": {"endCursor": "c", "hasNextPage": False}})
    return (name, meter, payload, ingest)


def write_tables(spark: SparkSession, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write each table's rows as ``{folder}/{name}.parquet`` with the input schema."""
    os.makedirs(folder, exist_ok=True)
    for name, schema in TABLES.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite") \
            .parquet(f"{folder}/{name}.parquet")
    return folder


SERIES_CODES = [("1223", "generation", "lignite"), ("4071", "generation", "natural gas"),
                ("4067", "generation", "onshore wind"), ("410", "load", "total load")]

MERIT_RANKS = [("4067", 2), ("1223", 3), ("4071", 5)]

FACTORS = [("1223", "lignite", 1100.0, dt.date(2023, 1, 1), utc(2023, 1, 2)),
           ("4071", "natural gas", 400.0, dt.date(2023, 1, 1), utc(2023, 1, 2)),
           ("4067", "onshore wind", 10.0, dt.date(2023, 1, 1), utc(2023, 1, 2))]


def emissions_example() -> dict[str, list[tuple]]:
    """Three hours of 2024-01-01 UTC: the grid mix, one meter and its cost."""
    h = [utc(2024, 1, 1, i) for i in range(3)]
    ingest = utc(2024, 1, 2)
    mix = {"1223": [100.0, 0.0, None], "4071": [100.0, 50.0, None],
           "4067": [200.0, 150.0, None]}
    chunks = [chunk(code, "DE", "hour", h[0], list(zip(h, values)), ingest)
              for code, values in mix.items()]
    readings = [node("2024-01-01T01:00:00.000+01:00", "2024-01-01T02:00:00.000+01:00", 2.0, 0.60),
                node("2024-01-01T02:00:00.000+01:00", "2024-01-01T03:00:00.000+01:00", 13.0, 3.25),
                node("2024-01-01T03:00:00.000+01:00", "2024-01-01T04:00:00.000+01:00", 1.0, 0.30)]
    return {
        "grid_chunks": chunks,
        "meter_pages": [page("m1", readings, ingest, "landing/consumption/m1/p1.json")],
        "meters": [("m1", "DE", "TenneT", "Europe/Berlin")],
        "factor_changes": FACTORS,
        "series_codes": SERIES_CODES,
        "merit_ranks": MERIT_RANKS,
    }
