"""Per-consumer access: row filtering by grants, aggregation and small-group suppression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcarbon.codes import HOME_TZ
from gridcarbon.functions.energy import norm_key
from gridcarbon.functions.timefns import local_date
from gridcarbon.operators.attribution import MAX_BROADCAST_METERS
from gridcarbon.sources.tables import bounded_broadcast


def granted_meters(grants: DataFrame, consumer: str) -> DataFrame:
    """Distinct meters granted to ``consumer`` (name trimmed, case ignored)."""
    return (grants.where(norm_key(F.col("consumer")) == consumer.strip().lower())
            .select("meter_id").distinct())


def granted_only(rows: DataFrame, grants: DataFrame, consumer: str) -> DataFrame:
    """The rows (pages or readings) of the meters granted to ``consumer``."""
    return rows.join(granted_meters(grants, consumer), "meter_id", "left_semi").select(*rows.columns)


def masked_readings(readings: DataFrame, grants: DataFrame, consumer: str,
                    salt: str) -> DataFrame:
    """Readings of the meters granted to ``consumer``, with meter ids replaced by salted hashes.

    The same salt gives the same pseudonym for a meter, so a consumer can
    follow one home over time without learning its id.
    """
    allowed = granted_only(readings, grants, consumer)
    pseudonym = F.sha2(F.concat(F.lit(salt), F.col("meter_id")), 256)
    return allowed.withColumn("meter_id", pseudonym)


def restricted_daily_consumption(readings: DataFrame, meters: DataFrame, grants: DataFrame,
                                 consumer: str, min_group: int = 3,
                                 tz: str = HOME_TZ) -> DataFrame:
    """Daily consumption per control zone for one consumer, without meter ids.

    Only readings of granted meters are seen (a semi join on the grants).
    Groups built from fewer than ``min_group`` distinct meters are withheld
    entirely, so no single home can be singled out.
    """
    allowed = granted_only(readings, grants, consumer)
    zones = meters.select("meter_id", norm_key(F.col("zone")).alias("zone"))
    placed = allowed.join(bounded_broadcast(zones, MAX_BROADCAST_METERS), "meter_id", "left")
    return (placed.groupBy("zone", local_date(F.col("start_ts"), tz).alias("day"))
            .agg(F.count_distinct("meter_id").alias("meters"),
                 F.sum("consumption").alias("consumption"))
            .where(F.col("meters") >= min_group))


def rows_by_consumer(rows: DataFrame, grants: DataFrame, key: Column) -> DataFrame:
    """The rows of every consumer's granted meters, with an ``alias`` in place of the meter id.

    A meter keeps its alias for one consumer and has another one for each other consumer, so two
    consumers can't match their rows. Without the secret ``key`` no alias can be computed from a meter id.
    """
    granted = grants.select(norm_key(F.col("consumer")).alias("consumer"), "meter_id").distinct()
    inner = F.sha2(F.concat(key, F.to_json(F.struct("consumer", "meter_id"))), 256)
    return (rows.join(granted, "meter_id").withColumn("alias", F.sha2(F.concat(key, inner), 256))
            .select("consumer", "alias", *[x for x in rows.columns if x != "meter_id"]))
