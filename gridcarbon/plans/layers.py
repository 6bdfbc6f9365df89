"""The medallion layers, built from a folder of input tables.

Each function declares a DataFrame plan over ``{base_dir}/{table}.parquet``;
nothing runs until an action. Jobs compose these, and Catalyst prunes the
columns and pushes the filters each job does not need.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridcarbon.operators import consumption, factors, production
from gridcarbon.sources.tables import read_table


def bronze_production(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed grid chunks tagged with series code, region, resolution and chunk start."""
    return production.chunks_to_bronze(read_table(spark, base_dir, "grid_chunks"))


def production_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every typed point of every landing (repeats kept)."""
    return production.explode_points(bronze_production(spark, base_dir))


def silver_production(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (code, region, resolution, ts); the latest landing wins."""
    return production.latest_points(production_points(spark, base_dir))


def silver_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver production narrowed to key, production, ingest time and batch id."""
    return production.latest_values(production_points(spark, base_dir))


def generation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver production values of generation codes only.

    The code filter runs on the points before the per-point reduce, so load,
    price and forecast series never reach the shuffle.
    """
    points = production.generation_only(production_points(spark, base_dir),
                                        read_table(spark, base_dir, "series_codes"))
    return production.latest_values(points)


GRID = ["grid_chunks"]
ALL_GRID = ["grid_chunks", "area_chunks"]


def placed_points(spark: SparkSession, base_dir: str, tables: Sequence[str] = GRID) -> DataFrame:
    """Every typed point of every landing in ``tables``, each region under one spelling."""
    landed = [read_table(spark, base_dir, name) for name in tables]
    points = production.explode_points(production.chunks_to_bronze(functools.reduce(DataFrame.unionByName, landed)))
    return production.one_spelling(points)


def placed_generation(spark: SparkSession, base_dir: str, tables: Sequence[str] = GRID) -> DataFrame:
    """Generation values with the factor valid on their date, as the intensities that meters join need them."""
    points = production.generation_only(placed_points(spark, base_dir, tables), read_table(spark, base_dir, "series_codes"))
    return factors.join_as_of(production.latest_values(points), factor_history(spark, base_dir),
                              read_table(spark, base_dir, "factor_changes"))


def bronze_consumption(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed meter pages: file name, meter id, raw JSON payload, ingest time."""
    return consumption.pages_to_bronze(read_table(spark, base_dir, "meter_pages"))


def reading_occurrences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every typed reading of every landed page, repeats and rejects included."""
    return consumption.page_readings(bronze_consumption(spark, base_dir))


def silver_consumption(spark: SparkSession, base_dir: str) -> DataFrame:
    """One reading per (meter, start, end); the first delivery wins."""
    return consumption.bronze_to_silver(bronze_consumption(spark, base_dir))


def silver_consumption_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One reading per (meter, start, end); the latest delivery wins."""
    return consumption.bronze_to_silver_latest(bronze_consumption(spark, base_dir))


def bronze_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed emission factor changes."""
    return factors.changes_to_bronze(read_table(spark, base_dir, "factor_changes"))


def factor_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type-2 history of emission factors."""
    return factors.scd2_history(bronze_factors(spark, base_dir))


def generation_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Generation points with the factor valid on their UTC date and their emissions."""
    return factors.join_as_of(generation(spark, base_dir), factor_history(spark, base_dir),
                              read_table(spark, base_dir, "factor_changes"))
