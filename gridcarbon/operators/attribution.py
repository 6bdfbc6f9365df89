"""Linking consumption to grid time frames and attributing emissions to meters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcarbon.codes import HOME_TZ
from gridcarbon.functions.energy import norm_key
from gridcarbon.functions.timefns import floor_to_grid, local_parts, seconds_between
from gridcarbon.sources.tables import bounded_broadcast

# Meter registries larger than this (about 50 MB of ids and zones) are joined
# with a shuffle instead of broadcast.
MAX_BROADCAST_METERS = 500_000

# Rows of a table by place and slot that may be broadcast: about 60 MB, or eleven regions for ten years of hours.
MAX_BROADCAST_SLOTS = 1_000_000


def slot_shares(readings: DataFrame, slot_seconds: int = 3600, keep: Sequence[str] = ()) -> DataFrame:
    """One row for every grid slot that a reading overlaps, with the ``share`` of the reading in it.

    Readings with a non-positive length are left out. The explode is narrow: a
    reading yields as many rows as slots it touches. ``keep`` columns come along.
    """
    start, end = F.col("start_ts"), F.col("end_ts")
    step = F.expr(f"INTERVAL {slot_seconds} SECONDS")
    last = F.timestamp_micros(F.unix_micros(end) - 1)
    slots = readings.where(end > start).select(
        "meter_id", start.alias("s"), end.alias("e"), *keep,
        F.explode(F.sequence(floor_to_grid(start, slot_seconds),
                             floor_to_grid(last, slot_seconds), step)).alias("slot_ts"))
    overlap = seconds_between(F.greatest(F.col("s"), F.col("slot_ts")),
                              F.least(F.col("e"), F.col("slot_ts") + step))
    return slots.withColumn("share", overlap / seconds_between(F.col("s"), F.col("e"))).drop("s", "e")


def split_parts(readings: DataFrame, energy: str = "consumption", slot_seconds: int = 3600,
                keep: Sequence[str] = ()) -> DataFrame:
    """Each reading's share of energy in every grid slot it overlaps; readings with null energy are left out."""
    shares = slot_shares(readings.where(F.col(energy).isNotNull()), slot_seconds, [energy, *keep])
    return shares.select("meter_id", "slot_ts", (F.col(energy) * F.col("share")).alias("kwh"), *keep)


def split_to_slots(readings: DataFrame, energy: str = "consumption",
                   slot_seconds: int = 3600) -> DataFrame:
    """Energy per (meter_id, slot_ts), split from readings in proportion to overlap.

    Per meter the sum of ``kwh`` equals the energy of the included readings;
    the sum is combined map-side before its shuffle.
    """
    return (split_parts(readings, energy, slot_seconds)
            .groupBy("meter_id", "slot_ts").agg(F.sum("kwh").alias("kwh")))


def meter_places(meters: DataFrame) -> DataFrame:
    """Matching keys of each registered meter: region and control zone, trimmed and lower-cased."""
    return meters.select("meter_id", norm_key(F.col("region")).alias("region_key"),
                         norm_key(F.col("zone")).alias("zone_key"))


def attach_places(slots: DataFrame, meters: DataFrame) -> DataFrame:
    """Add ``region_key`` and ``zone_key`` of each slot's meter (null when unregistered)."""
    return slots.join(bounded_broadcast(meter_places(meters), MAX_BROADCAST_METERS),
                      "meter_id", "left")


def attach_intensity(slots: DataFrame, intensity: DataFrame, place: str,
                     columns: Sequence[str], resolution: str = "hour") -> DataFrame:
    """Add intensity columns of the slot's place (``region_key`` or ``zone_key``) and time.

    Intensity rows of the given resolution are matched on the trimmed,
    lower-cased region and the slot start. While regions and hours are few enough, the
    intensities are broadcast and the slots of all meters stay where they are. The rows
    are counted first, so pass a stored table.
    """
    right = bounded_broadcast(intensity.where(F.col("resolution") == resolution)
                              .select(norm_key(F.col("region")).alias("__place"), F.col("ts").alias("__ts"),
                                      *columns), MAX_BROADCAST_SLOTS)
    cond = (slots[place] == right["__place"]) & (slots["slot_ts"] == right["__ts"])
    return slots.join(right, cond, "left").drop("__place", "__ts")


def monthly_attribution(slots: DataFrame, models: dict[str, str], tz: str = HOME_TZ,
                        energy_out: str = "kwh", carry: Sequence[str] = ()) -> DataFrame:
    """Per meter and local month: energy, grams per model and unattributed energy.

    ``models`` maps an intensity column to the output prefix. For each model,
    ``{prefix}emissions`` sums ``kwh * intensity`` over slots with an
    intensity; ``{prefix}unattributed`` sums the other slots' energy.
    ``carry`` names columns that depend on the meter only (such as its zone);
    they are kept as grouping columns, which saves joining the registry again.
    """
    parts = local_parts(F.col("slot_ts"), tz)
    kwh = F.col("kwh")
    aggs: list[Column] = [F.sum(kwh).alias(energy_out)]
    for col, prefix in models.items():
        has = F.col(col).isNotNull()
        aggs.append(F.sum(F.when(has, kwh * F.col(col))).alias(f"{prefix}emissions"))
        aggs.append(F.coalesce(F.sum(F.when(~has, kwh)), F.lit(0.0))
                    .alias(f"{prefix}unattributed"))
    return (slots.withColumn("year", parts["year"]).withColumn("month", parts["month"])
            .groupBy("meter_id", *carry, "year", "month").agg(*aggs))

