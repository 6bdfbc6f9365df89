"""Reading the input tables of a folder with their fixed schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcarbon.session import new_run_dir
from gridcarbon.sources.schemas import TABLES


# Landed tables whose rows carry large payloads that every job parses.
PAYLOAD_TABLES = {"meter_pages", "grid_chunks", "area_chunks", "meter_responses"}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch scan of ``{base_dir}/{name}.parquet`` with the table's fixed schema.

    The explicit schema keeps the scan from inferring anything; Catalyst still
    prunes columns and pushes filters into the Parquet reader. Payload tables
    are spread over more tasks than their scan has.
    """
    schema = TABLES[name]
    df = spark.read.schema(schema).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    return spread_payloads(df, of_files=True) if name in PAYLOAD_TABLES else df


def table_at(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet table at ``path``, or no rows before its first load."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_factor_file(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Hand-maintained emission factors from CSV (with a header) or JSON lines.

    Columns: powerplant_id, powerplant_name, g_per_kwh, effective_date, ingest_time; read with
    the fixed schema, so a mistyped value becomes null instead of changing the column type.
    """
    reader = spark.read.schema(TABLES["factor_changes"]).option("mode", "PERMISSIVE")
    if fmt == "csv":
        return reader.option("header", "true").csv(path)
    if fmt == "json":
        return reader.json(path)
    raise ValueError(f"unsupported factor file format {fmt!r}; use 'csv' or 'json'")


# At most this many tasks per scan split when a thin scan is spread to all cores.
SPREAD_PER_SPLIT = 64
# At least this many tasks per scan split. Landed JSON is about twelve times as large unpacked,
# so a split of 128 MB is 1.5 GB of text, and its readings take more than that.
TASKS_PER_SPLIT = 4
# Packed bytes for one task, as far as there may be so many tasks.
TASK_BYTES = 4 << 20
# Up to so many tasks, a shuffle doesn't sort its rows or hold them in memory (spark.shuffle.sort.bypassMergeThreshold).
UNSORTED_TASKS = 200
# What tells landed files apart.
LANDING_KEY = ("file_name", "ingest_time", "fetched_at")


def spread_payloads(df: DataFrame, of_files: bool = False) -> DataFrame:
    """Deal landed rows out to more tasks than the scan has, before their payloads are parsed.

    Tasks that scan and parse at once would hold large batches of payloads beside all readings
    in them. The packed text is also far smaller to move than the readings. Splits grow with the
    table until they are full, so the number of tasks follows its size too, if ``df`` is a plain
    scan of files (``of_files``) and not, say, a micro-batch. A table of few row groups still
    occupies all cores (at most ``SPREAD_PER_SPLIT`` tasks per split, so a small table isn't cut
    into thousands). Rows go by the hash of their file, which takes no sorting first, unlike
    dealing in turn.
    """
    splits = max(1, df.rdd.getNumPartitions())
    cores = df.sparkSession.sparkContext.defaultParallelism
    by_size = min(stored_bytes(df) // TASK_BYTES, UNSORTED_TASKS) if of_files and splits > 1 else 0
    tasks = max(TASKS_PER_SPLIT * splits, min(cores, SPREAD_PER_SPLIT * splits), by_size)
    return df.repartition(tasks, *[c for c in LANDING_KEY if c in df.columns])


def stored_bytes(scan: DataFrame) -> int:
    """Size of the files of a plain scan, of which no column is read for it."""
    files = scan.select("_metadata.file_path", "_metadata.file_size").distinct()
    return files.agg(F.sum("file_size")).first()[0] or 0


def bounded_broadcast(df: DataFrame, max_rows: int = 100_000,
                      proof: DataFrame | None = None) -> DataFrame:
    """Broadcast ``df`` only when a count proves it small; else leave the join to Spark.

    Meant for dimension tables (code lists, ranks, factor versions). The count
    runs on the small side only, or on ``proof``: a table whose row count
    bounds that of ``df`` and is cheaper to count (for example the raw rows a
    derived dimension is built from). Above the bound the join falls back to
    a shuffle join, where adaptive execution handles skewed keys.
    """
    counted = df if proof is None else proof
    if counted.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that it can be counted and joined without computing it again."""
    folder = new_run_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
