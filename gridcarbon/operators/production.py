"""Grid production: landed chunks -> bronze -> typed points -> silver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcarbon.codes import KIND_GENERATION
from gridcarbon.functions.energy import norm_key
from gridcarbon.functions.names import chunk_name_parts
from gridcarbon.functions.timefns import epoch_millis_text, snap_to_grid
from gridcarbon.operators.merge import one_per_key
from gridcarbon.sources.tables import bounded_broadcast

SERIES_KEY = ["filter_code", "region", "resolution"]
POINT_KEY = SERIES_KEY + ["ts"]

BRONZE_COLUMNS = ["file_name", "filter_code", "region", "resolution", "chunk_start",
                  "meta_data", "series", "_rescued_data", "ingest_time"]

SILVER_COLUMNS = ["filter_code", "region", "resolution", "ts", "production",
                  "chunk_start", "meta_data", "_rescued_data", "ingest_time", "batch_id"]


def stamp_ingest_time(df: DataFrame, at=None) -> DataFrame:
    """Set ``ingest_time`` to the load's time (``at``, or the current timestamp).

    All rows of one load share it; it is the version later merges compare.
    Passing ``at`` makes a load repeatable.
    """
    stamp = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn("ingest_time", stamp)


def chunks_to_bronze(landed: DataFrame) -> DataFrame:
    """Tag landed chunk files with series code, region, resolution and chunk start.

    One row per landed file; the series stays packed. Text is kept exactly.
    """
    parts = chunk_name_parts(F.col("file_name"))
    return landed.select(
        "file_name",
        parts["filter_code"].alias("filter_code"),
        parts["region"].alias("region"),
        parts["resolution"].alias("resolution"),
        parts["chunk_start"].alias("chunk_start"),
        "meta_data", "series", "_rescued_data", "ingest_time",
    )


def explode_points(bronze: DataFrame) -> DataFrame:
    """One typed row per ``[epoch_ms, value]`` pair of every landing.

    ``ts`` is whole epoch milliseconds (UTC); ``production`` is the value as a
    double, null when null or not a number. Null or empty series give no
    rows; pairs without a readable time are dropped.
    """
    pairs = bronze.select(
        "filter_code", "region", "resolution", "chunk_start", "meta_data",
        "_rescued_data", "ingest_time", F.explode("series").alias("pair"))
    value = F.get(F.col("pair"), 1).try_cast("double")
    return (pairs.select(
                "filter_code", "region", "resolution",
                epoch_millis_text(F.get(F.col("pair"), 0)).alias("ts"),
                F.when(~F.isnan(value), value).alias("production"),
                "chunk_start", "meta_data", "_rescued_data", "ingest_time")
            .where(F.col("ts").isNotNull()))


def latest_points(points: DataFrame, batch_id: int = -1) -> DataFrame:
    """One row per point: the latest landing wins, even with a null value.

    Ties on ``ingest_time`` keep the larger production (non-null first).
    """
    order = ["ingest_time", "production"]
    return (one_per_key(points, POINT_KEY, order, keep="max")
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .select(*SILVER_COLUMNS))


def latest_values(points: DataFrame, batch_id: int = -1) -> DataFrame:
    """Like ``latest_points`` but keeps only the key, production and ingest time.

    The winner is the same; reports use this narrow form so the landing
    metadata never travels through the shuffle.
    """
    narrow = points.select(*POINT_KEY, "production", "ingest_time")
    order = ["ingest_time", "production"]
    return (one_per_key(narrow, POINT_KEY, order, keep="max")
            .withColumn("batch_id", F.lit(batch_id).cast("bigint")))


def one_spelling(rows: DataFrame) -> DataFrame:
    """Rows with regions trimmed and lower-cased.

    Points must be brought to one spelling before the latest landing is picked: a zone may be
    revised under another spelling than it first landed under.
    """
    return rows.withColumn("region", norm_key(F.col("region")))


def bronze_to_silver(bronze: DataFrame, batch_id: int = -1) -> DataFrame:
    """Silver production from bronze rows: unpack, type and keep the latest landing."""
    return latest_points(explode_points(bronze), batch_id)


def snap_timestamps(silver: DataFrame, seconds: int = 360) -> DataFrame:
    """Add ``snapped_ts``: ``ts`` rounded to the nearest multiple of ``seconds``."""
    return silver.withColumn("snapped_ts", snap_to_grid(F.col("ts"), seconds))


def label_series(silver: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``kind`` and ``label`` of each row's series code (exact text match)."""
    return silver.join(bounded_broadcast(codes.select("filter_code", "kind", "label")),
                       "filter_code", "left")


def generation_only(silver: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows whose series code is of kind generation."""
    gen = codes.where(F.col("kind") == KIND_GENERATION).select("filter_code")
    return silver.join(bounded_broadcast(gen), "filter_code", "left_semi")
