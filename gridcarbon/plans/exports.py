"""Exports for data consumers: each gets the emissions of the meters granted to it, and nothing else."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcarbon.operators.access import rows_by_consumer
from gridcarbon.plans.emissions import household_emissions_average
from gridcarbon.session import new_run_dir, shared_dir
from gridcarbon.sources.sinks import write_partitions
from gridcarbon.sources.tables import read_table, table_at

_KEY = "key string"


def alias_key(spark: SparkSession, path: str) -> DataFrame:
    """The secret key stored at ``path``, one row; made on first use and never changed, so that aliases stay."""
    if table_at(spark, path, _KEY).isEmpty():
        spark.createDataFrame([(secrets.token_hex(32),)], _KEY).coalesce(1).write.mode("ignore").parquet(path)
    return table_at(spark, path, _KEY)


def write_exports(rows: DataFrame, path: str) -> None:
    """Write each consumer's rows to a folder of its own, named by a hash; the folders of others stay as they are."""
    write_partitions(rows.withColumn("folder", F.sha2(F.col("consumer").cast("binary"), 256)).hint("rebalance", "folder"), path, "folder")


def consumer_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly emissions of the meters granted to each consumer, under aliases; written consumer by consumer."""
    key = alias_key(spark, f"{shared_dir(spark)}/export-key")
    rows = rows_by_consumer(household_emissions_average(spark, base_dir), read_table(spark, base_dir, "access_grants"), key.scalar())
    folder = new_run_dir(spark, "exports")
    write_exports(rows, folder)
    return table_at(spark, folder, rows.schema)
