"""Reporting jobs over silver consumption and silver production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcarbon.codes import HOME_TZ
from gridcarbon.functions.timefns import local_date
from gridcarbon.operators import access, attribution, consumption, reports
from gridcarbon.plans import layers
from gridcarbon.sources.tables import read_table

# ---------------------------------------------------------------- consumption


def monthly_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost, consumption and average price per month of year, rounded."""
    return reports.monthly_cost(layers.silver_consumption(spark, base_dir))


def monthly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unrounded consumption and cost per month of year."""
    return reports.monthly_totals(layers.silver_consumption(spark, base_dir))


def total_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grand total cost, consumption and readings."""
    return reports.total_cost(layers.silver_consumption(spark, base_dir))


def consumption_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consumption and cost per meter and local calendar month, years apart."""
    return reports.consumption_by_period(layers.silver_consumption(spark, base_dir),
                                         "month", HOME_TZ)


def consumption_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consumption and cost per meter and local calendar year."""
    return reports.consumption_by_year(layers.silver_consumption(spark, base_dir), HOME_TZ)


def month_slice(spark: SparkSession, base_dir: str, year: int = 2024,
                month: int = 1) -> DataFrame:
    """Readings of one local month with local day and hour (default January 2024)."""
    return reports.month_slice(layers.silver_consumption(spark, base_dir), year, month, HOME_TZ)


def ev_household_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean power split into EV charging, household load and the unassigned rest."""
    return reports.ev_household_split(layers.silver_consumption(spark, base_dir))


def meter_peak_power_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Peak mean power per meter and month, when it happened, and hours above 11 kW."""
    return reports.meter_peak_power_monthly(layers.silver_consumption(spark, base_dir))


def power_percentile_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 95th percentile of mean power per meter and month."""
    return reports.power_percentile(layers.silver_consumption(spark, base_dir), 0.95)


def hourly_load_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean power per meter and local hour of day."""
    return reports.hourly_load_profile(layers.silver_consumption(spark, base_dir))


def ingest_lag_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay from reading end to first landing, per meter and month."""
    return reports.ingest_lag_report(layers.silver_consumption(spark, base_dir))


def cost_per_kwh_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average price per kWh per meter and month."""
    return reports.cost_per_kwh_monthly(layers.silver_consumption(spark, base_dir))


def reading_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holes in each meter's reading series."""
    return reports.reading_gaps(layers.silver_consumption(spark, base_dir))


def resume_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest loaded reading end per meter."""
    return reports.resume_points(layers.silver_consumption(spark, base_dir))


def stale_first_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings kept from a first delivery although a later delivery differs."""
    return reports.stale_first_versions(layers.reading_occurrences(spark, base_dir))


def redelivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per meter: how often readings were re-delivered and how many changed."""
    return reports.redelivery_report(layers.bronze_consumption(spark, base_dir),
                                     layers.reading_occurrences(spark, base_dir))


def restricted_view(spark: SparkSession, base_dir: str, consumer: str = "grid-analytics",
                    min_group: int = 3) -> DataFrame:
    """Daily consumption per zone for one data consumer, without meter ids or small groups.

    Pages of other meters are left out before their payloads are parsed.
    """
    grants = read_table(spark, base_dir, "access_grants")
    pages = access.granted_only(layers.bronze_consumption(spark, base_dir), grants, consumer)
    return access.restricted_daily_consumption(
        consumption.bronze_to_silver(pages), read_table(spark, base_dir, "meters"), grants, consumer,
        min_group)


def distinct_meters_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct meters reporting per control zone and local day."""
    readings = layers.silver_consumption(spark, base_dir)
    placed = attribution.attach_places(readings, read_table(spark, base_dir, "meters")) \
        .withColumnRenamed("zone_key", "zone")
    return (placed.groupBy("zone", local_date(F.col("start_ts"), HOME_TZ).alias("day"))
            .agg(F.approx_count_distinct("meter_id", 0.01).alias("meters_approx"),
                 F.count(F.lit(1)).alias("readings")))


# ----------------------------------------------------------------- production


def daily_production(spark: SparkSession, base_dir: str) -> DataFrame:
    """Generation per region, resolution and UTC day, in chronological order."""
    out = reports.production_by_calendar(layers.generation(spark, base_dir), "day")
    return out.orderBy("region", "resolution", "year", "month", "day")


def monthly_production(spark: SparkSession, base_dir: str) -> DataFrame:
    """Generation per region, resolution and UTC calendar month."""
    return reports.production_by_calendar(layers.generation(spark, base_dir), "month")


def yearly_production(spark: SparkSession, base_dir: str) -> DataFrame:
    """Generation per region, resolution, source and UTC calendar year."""
    return reports.production_by_calendar(layers.generation(spark, base_dir), "year",
                                          by_source=True)


def generation_mix_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily share of each generation source per region and resolution."""
    return reports.generation_mix_daily(layers.generation(spark, base_dir))


def load_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and event-time span contributed by each load of silver production."""
    return reports.load_history(layers.silver_values(spark, base_dir))


def revised_production_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per series: points changed between landings and points filled in later."""
    return reports.revised_production_points(layers.production_points(spark, base_dir))
