"""Jobs that attach emission factors, model grid intensity and attribute emissions to meters.

Grid production is reduced to one intensity per (region, resolution, slot)
*before* it meets the meters, so the large consumption side joins a table
whose size depends on regions and time only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcarbon.codes import EV_CHARGER_KW, HOME_TZ
from gridcarbon.functions.energy import ev_kw
from gridcarbon.functions.names import utc_text
from gridcarbon.functions.timefns import local_parts
from gridcarbon.operators import attribution, factors, intensity, reports
from gridcarbon.plans import layers
from gridcarbon.sources.tables import read_table, stored


def emissions_per_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production points joined to the active factor of their code, with emissions."""
    joined = factors.join_active(layers.silver_values(spark, base_dir),
                                 layers.factor_history(spark, base_dir),
                                 read_table(spark, base_dir, "factor_changes"))
    return joined.select("filter_code", "region", "resolution", "ts", "production",
                         "ingest_time", "g_per_kwh", "emission_per_source")


def emissions_per_source_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production points joined to the factor valid on their UTC date, with emissions."""
    joined = factors.join_as_of(layers.silver_values(spark, base_dir),
                                layers.factor_history(spark, base_dir),
                                read_table(spark, base_dir, "factor_changes"))
    return joined.select("filter_code", "region", "resolution", "ts", "production",
                         "g_per_kwh", "valid_from", "emission_per_source")


def emission_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Emissions per source with production and a readable UTC time, for plotting."""
    rows = emissions_per_source(spark, base_dir)
    return rows.select("filter_code", "region", "resolution", "ts",
                       utc_text(F.col("ts"), "yyyy-MM-dd HH:mm:ss").alias("time_text"),
                       "production", "emission_per_source")


def daily_emissions_per_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily production and emissions per source, region and resolution."""
    rows = emissions_per_source_as_of(spark, base_dir)
    return reports.daily_emissions_per_source(rows).select(
        "region", "resolution", "filter_code", "day", "production", "emissions_kg")


def average_intensity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production-weighted mean factor of running sources per slot."""
    return intensity.average_intensity(layers.generation_as_of(spark, base_dir))


def merit_order_intensity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Factor of the last-dispatched running source per slot."""
    return intensity.merit_order_intensity(layers.generation_as_of(spark, base_dir),
                                           read_table(spark, base_dir, "merit_ranks"))


def worst_emitter_intensity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest factor among running sources per slot."""
    return intensity.worst_emitter_intensity(layers.generation_as_of(spark, base_dir))


def local_intensity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average model after redispatch adjustments, per control zone and slot."""
    return intensity.local_intensity(layers.generation_as_of(spark, base_dir),
                                     read_table(spark, base_dir, "redispatch_moves"))


def intensity_models_compare(spark: SparkSession, base_dir: str) -> DataFrame:
    """All four intensity models side by side per slot, from one aggregate."""
    return intensity.all_models(layers.generation_as_of(spark, base_dir),
                                read_table(spark, base_dir, "merit_ranks"),
                                read_table(spark, base_dir, "redispatch_moves"))


def readings_to_slots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Meter energy split across the hourly UTC slots each reading overlaps."""
    return attribution.split_to_slots(layers.silver_consumption(spark, base_dir))


def _with_all_models(spark: SparkSession, base_dir: str, slots: DataFrame) -> DataFrame:
    """Attach all four intensities to slot shares: country models by the meter's region,
    the local model by its control zone.

    The four models come from one aggregate over the production pipeline,
    referenced by both joins, so production is read and reduced once.
    """
    models = stored(intensity.all_models(layers.placed_generation(spark, base_dir),
                                                     read_table(spark, base_dir, "merit_ranks"),
                                                     read_table(spark, base_dir, "redispatch_moves")), "intensity")
    slots = attribution.attach_intensity(slots, models, "region_key",
                                         ["avg_g", "merit_g", "worst_g"])
    return attribution.attach_intensity(slots, models, "zone_key", ["local_g"])


def slot_parts(spark: SparkSession, base_dir: str, energy: str = "consumption",
                readings: DataFrame | None = None) -> DataFrame:
    """Slot shares of the meters' readings with the meters' places attached.

    Attribution sums per meter and month in the end, so the shares are not
    summed per slot first: that saves a shuffle of all slot rows.
    """
    if readings is None:
        readings = layers.silver_consumption(spark, base_dir)
    return attribution.attach_places(attribution.split_parts(readings, energy),
                                     read_table(spark, base_dir, "meters"))


def _household(spark: SparkSession, base_dir: str, model: str) -> DataFrame:
    rows = layers.placed_generation(spark, base_dir)
    if model == "local":
        table = intensity.local_intensity(rows, read_table(spark, base_dir, "redispatch_moves"))
    elif model == "merit_order":
        table = intensity.merit_order_intensity(rows, read_table(spark, base_dir, "merit_ranks"))
    else:
        table = {"average": intensity.average_intensity,
                 "worst_emitter": intensity.worst_emitter_intensity}[model](rows)
    place = "zone_key" if model == "local" else "region_key"
    with_i = attribution.attach_intensity(slot_parts(spark, base_dir), stored(table, "intensity"), place, ["intensity"])
    monthly = attribution.monthly_attribution(with_i, {"intensity": ""})
    return monthly.select("meter_id", "year", "month", "kwh",
                          F.col("emissions").alias("emissions_g"),
                          F.col("unattributed").alias("unattributed_kwh"))


def household_emissions_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly energy and caused emissions per meter under the average grid mix."""
    return _household(spark, base_dir, "average")


def household_emissions_merit_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly energy and caused emissions per meter under the merit-order model."""
    return _household(spark, base_dir, "merit_order")


def household_emissions_worst_emitter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly energy and caused emissions per meter under the worst-emitter model."""
    return _household(spark, base_dir, "worst_emitter")


def household_emissions_local(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly energy and caused emissions per meter under the redispatch-aware local model."""
    return _household(spark, base_dir, "local")


def fleet_emissions_by_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly energy and emissions per control zone under all four models at once.

    Slots meet two intensity tables (country models and zone-local model)
    once, then one aggregate per meter and month (carrying the meter's zone)
    and one per zone and month.
    """
    slots = _with_all_models(spark, base_dir, slot_parts(spark, base_dir))
    monthly = attribution.monthly_attribution(
        slots, {"avg_g": "avg_", "merit_g": "merit_", "worst_g": "worst_", "local_g": "local_"},
        carry=["zone_key"])
    return (monthly.withColumnRenamed("zone_key", "zone").groupBy("zone", "year", "month")
            .agg(F.count_distinct("meter_id").alias("meters"), F.sum("kwh").alias("kwh"),
                 F.sum("avg_emissions").alias("avg_g"), F.sum("merit_emissions").alias("merit_g"),
                 F.sum("worst_emissions").alias("worst_g"),
                 F.sum("local_emissions").alias("local_g")))


def ev_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings during which an electric vehicle charged, with its energy as ``ev_kwh``."""
    readings = layers.silver_consumption(spark, base_dir)
    hours = (F.unix_micros("end_ts") - F.unix_micros("start_ts")) / F.lit(3.6e9)
    return readings.withColumn("ev_kwh", ev_kw(F.col("power"), EV_CHARGER_KW) * hours) \
        .where(F.col("ev_kwh") > 0)


def ev_slot_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slot shares of the energy that electric vehicles charged, with the meters' places."""
    return slot_parts(spark, base_dir, energy="ev_kwh", readings=ev_readings(spark, base_dir))


def ev_emissions_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly EV charging energy per meter and the emissions it caused (average model)."""
    slots = ev_slot_parts(spark, base_dir)
    mix = stored(intensity.average_intensity(layers.placed_generation(spark, base_dir)), "intensity")
    slots = attribution.attach_intensity(slots, mix, "region_key", ["intensity"])
    monthly = attribution.monthly_attribution(slots, {"intensity": ""}, energy_out="ev_kwh")
    return (monthly.where(F.col("ev_kwh") > 0)
            .select("meter_id", "year", "month", "ev_kwh",
                    F.col("emissions").alias("ev_emissions_g"),
                    F.col("unattributed").alias("unattributed_ev_kwh")))


def household_emissions_yearly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly energy and caused emissions per meter under all four models at once.

    The local year is that of each hourly slot in Europe/Berlin; each model's
    grams sum ``kwh * intensity`` over slots that have an intensity.
    """
    slots = _with_all_models(spark, base_dir, slot_parts(spark, base_dir))
    year = local_parts(F.col("slot_ts"), HOME_TZ)["year"]
    kwh = F.col("kwh")
    grams = [F.sum(F.when(F.col(c).isNotNull(), kwh * F.col(c))).alias(c)
             for c in ["avg_g", "merit_g", "worst_g", "local_g"]]
    return (slots.groupBy("meter_id", year.alias("year"))
            .agg(F.sum(kwh).alias("kwh"), *grams,
                 F.coalesce(F.sum(F.when(F.col("avg_g").isNull(), kwh)), F.lit(0.0))
                 .alias("unattributed_kwh")))


def intensity_hourly_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typical grid intensity by local hour of day per region and resolution.

    Mean of the average-model intensity over the slots of each local hour
    (Europe/Berlin), with the number of slots that had one, so a household
    can see when its consumption is cleanest.
    """
    avg = average_intensity(spark, base_dir)
    hour = local_parts(F.col("ts"), HOME_TZ)["hour"]
    return (avg.groupBy("region", "resolution", hour.alias("hour"))
            .agg(F.avg("intensity").alias("avg_g"), F.min("intensity").alias("min_g"),
                 F.max("intensity").alias("max_g"), F.count("intensity").alias("slots")))
