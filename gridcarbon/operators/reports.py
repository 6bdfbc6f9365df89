"""Rollups and reports over silver consumption and silver production.

All are grouped aggregates: Spark computes partial aggregates per task and
shuffles only one row per group and task, which also tames a meter that
holds a large share of the readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcarbon.codes import EV_CHARGER_KW, HOME_TZ
from gridcarbon.functions.energy import ev_kw, household_kw
from gridcarbon.functions.timefns import (hours_between, local_date, local_month_start,
                                          local_parts, utc_date, utc_wall_clock)
from gridcarbon.operators.ordered import interval_gaps

# ---------------------------------------------------------------- consumption


def _exact_sum(c: str) -> Column:
    return F.sum(F.col(c).cast("decimal(18,4)"))


def monthly_cost(readings: DataFrame) -> DataFrame:
    """Per month of year (years pooled): cost, consumption and average price, rounded.

    Sums are exact on values taken to 4 decimals, then rounded half up to 2;
    ``avg_cost`` is the ratio of the rounded totals rounded half up to 3,
    null when the rounded consumption is 0.
    """
    agg = readings.groupBy("month").agg(
        F.round(_exact_sum("cost"), 2).cast("decimal(20,2)").alias("total_cost"),
        F.round(_exact_sum("consumption"), 2).cast("decimal(20,2)").alias("consumption"))
    ratio = F.when(F.col("consumption") != 0,
                   F.round(F.col("total_cost") / F.col("consumption"), 3))
    return agg.select("month", "total_cost", "consumption",
                      ratio.cast("decimal(20,3)").alias("avg_cost"))


def monthly_totals(readings: DataFrame) -> DataFrame:
    """Unrounded consumption and cost per month of year (years pooled)."""
    return readings.groupBy("month").agg(F.sum("consumption").alias("consumption"),
                                         F.sum("cost").alias("cost"))


def total_cost(readings: DataFrame) -> DataFrame:
    """Grand totals of cost and consumption, and the number of readings."""
    return readings.agg(F.sum("cost").alias("total_cost"),
                        F.sum("consumption").alias("consumption"),
                        F.count(F.lit(1)).alias("readings"))


def consumption_by_period(readings: DataFrame, grain: str = "month",
                          tz: str = HOME_TZ) -> DataFrame:
    """Consumption, cost and reading count per meter and local calendar period.

    ``grain`` is 'month' or 'year'; ``period_start`` is the first local day
    of the period, so years are never pooled.
    """
    if grain == "month":
        period = local_month_start(F.col("start_ts"), tz)
    elif grain == "year":
        period = F.trunc(local_date(F.col("start_ts"), tz), "year")
    else:
        raise ValueError(f"unknown grain {grain!r}; use 'month' or 'year'")
    return readings.groupBy("meter_id", period.alias("period_start")).agg(
        F.sum("consumption").alias("consumption"), F.sum("cost").alias("cost"),
        F.count(F.lit(1)).alias("readings"))


def consumption_by_year(readings: DataFrame, tz: str = HOME_TZ) -> DataFrame:
    """Consumption, cost and reading count per meter and local calendar year."""
    year = local_parts(F.col("start_ts"), tz)["year"]
    return readings.groupBy("meter_id", year.alias("year")).agg(
        F.sum("consumption").alias("consumption"), F.sum("cost").alias("cost"),
        F.count(F.lit(1)).alias("readings"))


def month_slice(readings: DataFrame, year: int, month: int, tz: str = HOME_TZ) -> DataFrame:
    """Readings of one local calendar month with local day and hour of day."""
    parts = local_parts(F.col("start_ts"), tz)
    return (readings.where((parts["year"] == year) & (parts["month"] == month))
            .select("meter_id", "start_ts", "end_ts", "consumption", "cost",
                    parts["day"].alias("day"), parts["hour"].alias("hour")))


def ev_household_split(readings: DataFrame, charger_kw: float = EV_CHARGER_KW) -> DataFrame:
    """Split mean power into EV charging and household load, with what neither covers."""
    p = F.col("power")
    hours = hours_between(F.col("start_ts"), F.col("end_ts"))
    return (readings
            .select("meter_id", "start_ts", "end_ts", "power",
                    ev_kw(p, charger_kw).alias("ev_kw"),
                    household_kw(p, charger_kw).alias("household_kw"),
                    hours.alias("__h"))
            .withColumn("unassigned_kw", p - F.col("ev_kw") - F.col("household_kw"))
            .withColumn("ev_kwh", F.col("ev_kw") * F.col("__h"))
            .withColumn("household_kwh", F.col("household_kw") * F.col("__h"))
            .drop("__h"))


def _local_month(tz: str) -> tuple[Column, Column]:
    parts = local_parts(F.col("start_ts"), tz)
    return parts["year"].alias("year"), parts["month"].alias("month")


def meter_peak_power_monthly(readings: DataFrame, tz: str = HOME_TZ,
                             threshold_kw: float = EV_CHARGER_KW) -> DataFrame:
    """Peak mean power per meter and local month, when it first happened, and hours above a threshold."""
    p = F.col("power")
    hours = hours_between(F.col("start_ts"), F.col("end_ts"))
    # Largest power first; among equal peaks the earliest start (negated micros).
    peak = F.max(F.struct(p.alias("kw"), (-F.unix_micros("start_ts")).alias("neg_us")))
    agg = (readings.where(p.isNotNull())
           .groupBy("meter_id", *_local_month(tz))
           .agg(peak.alias("pk"),
                F.coalesce(F.sum(F.when(p > threshold_kw, hours)), F.lit(0.0))
                 .alias("hours_above_11kw")))
    return agg.select("meter_id", "year", "month", F.col("pk.kw").alias("peak_kw"),
                      F.timestamp_micros(-F.col("pk.neg_us")).alias("peak_start"),
                      "hours_above_11kw")


def power_percentile(readings: DataFrame, pct: float = 0.95, tz: str = HOME_TZ,
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate percentile of mean power per meter and local month.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    n / accuracy), so a meter with a huge history needs no sort of its rows.
    """
    p = F.col("power")
    return (readings.where(p.isNotNull())
            .groupBy("meter_id", *_local_month(tz))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.percentile_approx(p, pct, accuracy).alias("p95_kw"),
                 F.max(p).alias("max_kw")))


def hourly_load_profile(readings: DataFrame, tz: str = HOME_TZ) -> DataFrame:
    """Mean power per meter and local hour of day."""
    p = F.col("power")
    hour = local_parts(F.col("start_ts"), tz)["hour"]
    return (readings.where(p.isNotNull())
            .groupBy("meter_id", hour.alias("hour"))
            .agg(F.avg(p).alias("avg_kw"), F.count(F.lit(1)).alias("readings")))


def ingest_lag_report(readings: DataFrame, tz: str = HOME_TZ,
                      late_hours: float = 48.0) -> DataFrame:
    """Delay from reading end to first landing, per meter and local month."""
    lag = hours_between(F.col("end_ts"), F.col("ingest_time"))
    return (readings.withColumn("__lag", lag)
            .groupBy("meter_id", *_local_month(tz))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(F.col("__lag") > late_hours, 1)).alias("late_readings"),
                 F.max("__lag").alias("max_lag_hours"),
                 F.min("__lag").alias("min_lag_hours")))


def cost_per_kwh_monthly(readings: DataFrame, tz: str = HOME_TZ) -> DataFrame:
    """Average price per kWh per meter and local month, with the share of priced readings."""
    priced = F.col("consumption").isNotNull() & F.col("cost").isNotNull()
    agg = (readings.groupBy("meter_id", *_local_month(tz))
           .agg(F.sum(F.when(priced, F.col("consumption"))).alias("consumption"),
                F.sum(F.when(priced, F.col("cost"))).alias("cost"),
                F.count(F.when(priced, 1)).alias("__priced"),
                F.count(F.lit(1)).alias("__all"))
           .where(F.col("__priced") > 0))
    return agg.select("meter_id", "year", "month", "consumption", "cost",
                      F.when(F.col("consumption") != 0,
                             F.col("cost") / F.col("consumption")).alias("price"),
                      (F.col("__priced") / F.col("__all")).alias("priced_share"))


def reading_gaps(readings: DataFrame) -> DataFrame:
    """Holes in each meter's series of readings, with their length in hours."""
    valid = readings.where(F.col("end_ts") > F.col("start_ts"))
    gaps = interval_gaps(valid, "meter_id", "start_ts", "end_ts",
                         F.date_trunc("day", F.col("start_ts")))
    return gaps.withColumn("gap_hours", hours_between(F.col("gap_start"), F.col("gap_end")))


def resume_points(readings: DataFrame) -> DataFrame:
    """Latest loaded reading end per meter, so the next fetch asks only for newer data."""
    return readings.groupBy("meter_id").agg(
        F.max("end_ts").alias("resume_from"), F.count(F.lit(1)).alias("readings"),
        F.max("ingest_time").alias("last_ingest"))


def stale_first_versions(readings: DataFrame) -> DataFrame:
    """Readings whose first-delivered consumption or cost differs from the latest delivery.

    First and latest delivery of every key come from one aggregate (one
    shuffle): the earliest (ingest time, file name) and the latest.
    """
    keys = ["meter_id", "start_ts", "end_ts"]
    keyed = readings.where(F.col("meter_id").isNotNull() & F.col("start_ts").isNotNull()
                           & F.col("end_ts").isNotNull())
    version = F.struct("ingest_time", "file_name", "consumption", "unit", "cost", "currency")
    both = keyed.groupBy(*keys).agg(F.min(version).alias("f"), F.max(version).alias("la"))
    differs = (~F.col("f.consumption").eqNullSafe(F.col("la.consumption"))
               | ~F.col("f.cost").eqNullSafe(F.col("la.cost")))
    return (both.where(differs)
            .select(*keys, F.col("f.consumption").alias("first_consumption"),
                    F.col("la.consumption").alias("latest_consumption"),
                    F.col("f.cost").alias("first_cost"), F.col("la.cost").alias("latest_cost"),
                    (F.col("f.cost").isNull() & F.col("la.cost").isNotNull())
                    .alias("cost_filled_later")))


def redelivery_report(pages: DataFrame, readings: DataFrame) -> DataFrame:
    """Per meter: pages, reading deliveries, distinct readings, re-deliveries and revisions."""
    keyed = readings.where(F.col("meter_id").isNotNull() & F.col("start_ts").isNotNull()
                           & F.col("end_ts").isNotNull())
    values = F.struct("consumption", "cost", "unit", "currency")
    per_key = keyed.groupBy("meter_id", "start_ts", "end_ts").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct(values).alias("versions"))
    per_meter = per_key.groupBy("meter_id").agg(
        F.sum("n").alias("deliveries"), F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("versions") > 1, 1)).alias("revised"))
    page_counts = (pages.where(F.col("meter_id").isNotNull())
                   .groupBy("meter_id").agg(F.count(F.lit(1)).alias("pages")))
    out = page_counts.join(per_meter, "meter_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("meter_id", "pages",
                      F.coalesce("deliveries", zero).alias("deliveries"),
                      F.coalesce("readings", zero).alias("readings"),
                      (F.coalesce("deliveries", zero) - F.coalesce("readings", zero))
                      .alias("redelivered"),
                      F.coalesce("revised", zero).alias("revised"))


# ----------------------------------------------------------------- production


def production_by_calendar(production: DataFrame, grain: str,
                           by_source: bool = False) -> DataFrame:
    """Sum of production per region, resolution (and source) and UTC day, month or year.

    Regions and resolutions are never summed together, because they overlap.
    """
    ts = F.col("ts")
    cal = {"year": [F.year(ts).alias("year")],
           "month": [F.year(ts).alias("year"), F.month(ts).alias("month")],
           "day": [F.year(ts).alias("year"), F.month(ts).alias("month"),
                   F.dayofmonth(ts).alias("day")]}[grain]
    local = production.withColumn("ts", utc_wall_clock(ts))
    keys = ["region", "resolution"] + (["filter_code"] if by_source else [])
    aggs = [F.sum("production").alias("production")]
    if by_source:
        aggs.append(F.count(F.lit(1)).alias("points"))
    return local.groupBy(*keys, *cal).agg(*aggs)


def generation_mix_daily(production: DataFrame) -> DataFrame:
    """Daily share of each source in the generation of its region and resolution.

    The day total is a window over the few sources of one (region,
    resolution, day), so no second aggregate is joined back.
    """
    running = production.where(F.col("production") > 0)
    per_source = running.groupBy("region", "resolution", utc_date(F.col("ts")).alias("day"),
                                 "filter_code").agg(F.sum("production").alias("production"))
    day = Window.partitionBy("region", "resolution", "day")
    return per_source.withColumn("share", F.col("production") / F.sum("production").over(day))


def daily_emissions_per_source(rows: DataFrame) -> DataFrame:
    """Daily production and emissions (kg) per region, resolution and source."""
    return rows.groupBy("region", "resolution", "filter_code",
                        utc_date(F.col("ts")).alias("day")).agg(
        F.sum("production").alias("production"),
        F.sum("emission_per_source").alias("emissions_kg"))


def load_history(silver: DataFrame) -> DataFrame:
    """Per load (batch, ingest time): rows contributed, event-time span and sources."""
    return silver.groupBy("batch_id", "ingest_time").agg(
        F.count(F.lit(1)).alias("rows"), F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"), F.count_distinct("filter_code").alias("sources"))


def revised_production_points(points: DataFrame) -> DataFrame:
    """Per series: distinct points, landings, points revised between landings and points filled later."""
    series = ["filter_code", "region", "resolution"]
    first = F.min(F.struct("ingest_time", "production"))
    last = F.max(F.struct("ingest_time", "production"))
    per_point = points.groupBy(*series, "ts").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.struct("production")).alias("versions"),
        first.alias("first"), last.alias("last"))
    filled = F.col("first.production").isNull() & F.col("last.production").isNotNull()
    return per_point.groupBy(*series).agg(
        F.count(F.lit(1)).alias("points"), F.sum("n").alias("landings"),
        F.count(F.when(F.col("versions") > 1, 1)).alias("revised"),
        F.count(F.when(filled, 1)).alias("filled"))
