"""Jobs that load and refine: landing -> bronze -> silver, factor history, merges, rejects."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcarbon.operators import consumption, factors, merge, production
from gridcarbon.plans import layers
from gridcarbon.sources.tables import read_table

# Loads before this instant form the existing silver table in the merge jobs;
# loads at or after it are the later load merged into it.
MERGE_CUTOFF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)

_POINT_COLUMNS = ["filter_code", "region", "resolution", "ts", "production", "ingest_time"]


def production_landing_to_bronze(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed grid chunk files as bronze rows, tagged from the file name (one row per file)."""
    return layers.bronze_production(spark, base_dir).select(*production.BRONZE_COLUMNS)


def production_bronze_to_silver(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver production: one row per point, the latest landing wins."""
    return layers.silver_production(spark, base_dir)


def meter_landing_to_bronze(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed meter pages as bronze rows; payloads kept byte for byte."""
    return layers.bronze_consumption(spark, base_dir)


def consumption_bronze_to_silver(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver consumption: typed readings, first delivery of each interval wins."""
    return layers.silver_consumption(spark, base_dir)


def consumption_silver_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver consumption where the latest delivery of each interval wins."""
    return layers.silver_consumption_latest(spark, base_dir)


def factor_changes_to_bronze(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hand-entered factor changes as typed bronze rows."""
    return layers.bronze_factors(spark, base_dir)


def factor_history_scd2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type-2 history of emission factors per generation code."""
    return layers.factor_history(spark, base_dir)


def active_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current factor per generation code."""
    return factors.active_factors(layers.factor_history(spark, base_dir))


def malformed_pages_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed pages that yield no reading, with the reason."""
    return consumption.quarantine_pages(layers.bronze_consumption(spark, base_dir))


def rejected_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reading occurrences that cannot enter silver or the time-frame join, with the reason."""
    return consumption.rejected_readings(layers.reading_occurrences(spark, base_dir))


def rescued_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages with node fields outside the reading schema, and which fields."""
    return consumption.rescued_fields(layers.bronze_consumption(spark, base_dir))


def _split_loads(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    points = layers.production_points(spark, base_dir)
    cutoff = F.lit(MERGE_CUTOFF).cast("timestamp")
    return (points.where(F.col("ingest_time") < cutoff),
            points.where(F.col("ingest_time") >= cutoff))


def production_update_if_newer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Existing points updated from a later load only where it is strictly newer."""
    early, late = _split_loads(spark, base_dir)
    target = production.latest_values(early).select(*_POINT_COLUMNS)
    source = production.latest_values(late).select(*_POINT_COLUMNS)
    return merge.update_if_newer(target, source, production.POINT_KEY, "ingest_time") \
        .select(*_POINT_COLUMNS)


def production_insert_if_absent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Existing points kept; points of a later load added only for new keys."""
    early, late = _split_loads(spark, base_dir)
    target = production.latest_values(early).select(*_POINT_COLUMNS)
    source = late.select(*_POINT_COLUMNS)
    order = [F.col("ingest_time"), F.col("production").isNull(), -F.col("production")]
    return merge.insert_if_absent(target, source, production.POINT_KEY, order) \
        .select(*_POINT_COLUMNS)


def production_upsert_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """A later load merged into existing points: latest version wins, existing row wins ties."""
    early, late = _split_loads(spark, base_dir)
    target = production.latest_values(early).select(*_POINT_COLUMNS)
    source = production.latest_values(late).select(*_POINT_COLUMNS)
    return merge.upsert_latest(target, source, production.POINT_KEY, "ingest_time") \
        .select(*_POINT_COLUMNS)


def label_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver production labelled with the kind and name of its series code."""
    labelled = production.label_series(layers.silver_values(spark, base_dir),
                                       read_table(spark, base_dir, "series_codes"))
    return labelled.select("filter_code", "region", "resolution", "ts", "production",
                           "kind", "label")


def snap_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production times rounded to the nearest 360 seconds."""
    return production.snap_timestamps(layers.silver_values(spark, base_dir), 360) \
        .select("filter_code", "region", "resolution", "ts", "snapped_ts", "production")
