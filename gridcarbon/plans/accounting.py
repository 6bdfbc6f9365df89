"""Reports that settle accounts: quarter-hour emissions, tariffs against the market, redispatch, and revised months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcarbon.codes import HOME_TZ
from gridcarbon.functions.timefns import floor_to_grid, known_at_closing, local_month_start, local_parts, seconds_between, utc_date
from gridcarbon.operators import attribution, factors, intensity, production
from gridcarbon.plans import layers
from gridcarbon.sources.tables import read_table, stored

QUARTER_HOUR = 900

# Code and region of the hourly market price, and the countries where it applies.
MARKETS = [("4169", "de-lu", ["de", "lu"]), ("4170", "at", ["at"])]


def _monthly(slots: DataFrame, *totals: Column) -> DataFrame:
    """``totals`` for each meter and local month of the slot's start."""
    parts = local_parts(F.col("slot_ts"), HOME_TZ)
    return slots.groupBy("meter_id", parts["year"].alias("year"), parts["month"].alias("month")).agg(*totals)


def _placed(spark: SparkSession, base_dir: str, slots: DataFrame) -> DataFrame:
    return attribution.attach_places(slots, read_table(spark, base_dir, "meters"))


def quarter_hour_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly emissions of quarter-hourly meters, from the mix of each quarter hour where their region publishes it.

    Other quarter hours take the mix of their hour; energy without either is unattributed.
    """
    readings = layers.silver_consumption(spark, base_dir)
    short = readings.where(seconds_between(F.col("start_ts"), F.col("end_ts")) <= QUARTER_HOUR)
    slots = _placed(spark, base_dir, attribution.split_parts(short, slot_seconds=QUARTER_HOUR))
    mix = stored(
        intensity.average_intensity(layers.placed_generation(spark, base_dir, layers.ALL_GRID)).where("intensity is not null"), "slots")
    slots = attribution.attach_intensity(slots, mix.withColumnRenamed("intensity", "quarter_g"), "region_key", ["quarter_g"], "quarterhour")
    slots = slots.withColumnsRenamed({"slot_ts": "quarter_ts"}).withColumn("slot_ts", floor_to_grid(F.col("quarter_ts"), 3600))
    slots = attribution.attach_intensity(slots, mix.withColumnRenamed("intensity", "hour_g"), "region_key", ["hour_g"])
    by_quarter, by_hour = F.col("quarter_g").isNotNull(), F.col("quarter_g").isNull() & F.col("hour_g").isNotNull()
    part = lambda where: F.coalesce(F.sum(F.when(where, F.col("kwh"))), F.lit(0.0))
    return _monthly(slots, F.sum("kwh").alias("kwh"), part(by_quarter).alias("quarterhour_kwh"), part(by_hour).alias("hour_kwh"),
                    part(~by_quarter & ~by_hour).alias("unattributed_kwh"),
                    F.sum(F.col("kwh") * F.coalesce("quarter_g", "hour_g")).alias("emissions_g"))


def market_price_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each meter paid per month, beside the wholesale value of the same energy. Hours without a price are left out."""
    places = F.lit(None).cast("array<string>")
    for code, region, countries in MARKETS:
        places = F.when((F.col("filter_code") == code) & (F.col("region") == region), F.array(*map(F.lit, countries))).otherwise(places)
    points = layers.placed_points(spark, base_dir, layers.ALL_GRID).where(F.col("resolution") == "hour").where(places.isNotNull())
    prices = stored(production.latest_values(points).select(
        F.explode(places).alias("region"), "resolution", "ts", F.col("production").alias("price")), "slots")

    readings = layers.silver_consumption(spark, base_dir).where("cost is not null and currency = 'EUR'")
    slots = attribution.slot_shares(readings.where("consumption is not null"), keep=["consumption", "cost"])
    priced = attribution.attach_intensity(_placed(spark, base_dir, slots), prices, "region_key", ["price"]).where("price is not null")
    kwh = F.col("consumption") * F.col("share")
    return _monthly(priced, F.sum(kwh).alias("kwh"), F.sum(F.col("cost") * F.col("share")).alias("paid_eur"),
                    (F.sum(kwh * F.col("price")) / 1000).alias("market_eur"))


def redispatch_emissions_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much redispatch moved generation up and down in each control zone and month, and the emissions that this caused.

    A source can't fall below zero, so only the part of an adjustment that took effect counts.
    """
    moves = intensity.redispatch_totals(read_table(spark, base_dir, "redispatch_moves")).withColumnsRenamed(
        {"__region": "region", "__delta": "delta"})
    points = layers.placed_generation(spark, base_dir, layers.ALL_GRID).where("production is not null")
    moved = points.join(moves, production.POINT_KEY).withColumn(
        "moved", F.greatest(F.col("production") + F.col("delta"), F.lit(0.0)) - F.greatest("production", F.lit(0.0)))
    up, down = F.greatest("moved", F.lit(0.0)), F.greatest(-F.col("moved"), F.lit(0.0))
    date = utc_date(F.col("ts"))
    return moved.groupBy(F.col("region").alias("zone"), "resolution", F.year(date).alias("year"), F.month(date).alias("month")).agg(
        F.sum(up).alias("up_mwh"), F.sum(down).alias("down_mwh"), F.sum(F.col("moved") * F.col("g_per_kwh")).alias("emissions_kg"))


def month_close_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each meter's monthly energy and emissions as first reported at month closing, beside the final figures.

    Every row counts in the closings of those months that were still open when it arrived, so
    all closings come from one pass: points and factors are reduced once for what is known now
    and once for what was known when their own month closed.
    """
    month = local_month_start(F.col("ts"), HOME_TZ)
    points = production.generation_only(layers.placed_points(spark, base_dir), read_table(spark, base_dir, "series_codes"))
    points = points.where(F.col("resolution") == "hour")
    final = stored(intensity.average_intensity(layers.placed_generation(spark, base_dir)).withColumnRenamed("intensity", "final_g"), "slots")

    early = production.latest_values(points.where(known_at_closing(F.col("ingest_time"), month, HOME_TZ))).withColumn("closing", month)
    changes = layers.bronze_factors(spark, base_dir)
    closed = stored(
        intensity.average_intensity(factors.join_known(early, changes, HOME_TZ)).withColumnRenamed("intensity", "closing_g"), "slots")

    readings = layers.silver_consumption(spark, base_dir)
    slots = _placed(spark, base_dir, attribution.split_parts(readings, keep=["ingest_time"]))
    slots = attribution.attach_intensity(slots, final, "region_key", ["final_g"])
    slots = attribution.attach_intensity(slots, closed, "region_key", ["closing_g"])
    kwh = F.col("kwh")
    slot_month = local_month_start(F.col("slot_ts"), HOME_TZ)
    in_time = F.when(known_at_closing(F.col("ingest_time"), slot_month, HOME_TZ), kwh)
    return _monthly(slots, F.sum(in_time).alias("closing_kwh"), F.sum(in_time * F.col("closing_g")).alias("closing_g"),
                    F.sum(kwh).alias("final_kwh"), F.sum(kwh * F.col("final_g")).alias("final_g"))
