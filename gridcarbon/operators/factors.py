"""Emission factors: bronze changes -> type-2 history -> joins onto production."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcarbon.codes import OPEN_END
from gridcarbon.functions.timefns import known_at_closing, utc_date
from gridcarbon.operators.merge import one_per_key
from gridcarbon.sources.tables import bounded_broadcast


# Factor versions are hand-entered: a few per generation code and year.
MAX_BROADCAST_VERSIONS = 200_000


def changes_to_bronze(changes: DataFrame) -> DataFrame:
    """Typed factor changes; the code is trimmed, everything else kept as entered."""
    return changes.select(F.regexp_replace("powerplant_id", r"^\s+|\s+$", "").alias("powerplant_id"), "powerplant_name",
                          F.col("g_per_kwh").cast("double").alias("g_per_kwh"),
                          "effective_date", "ingest_time")


def open_validity(changes: DataFrame, on=None) -> DataFrame:
    """Mark newly entered factor rows valid from ``on`` (default today) to the open end, active.

    For factor lists that carry no effective date of their own.
    """
    start = F.current_date() if on is None else F.lit(on).cast("date")
    return (changes.withColumn("valid_from", start)
            .withColumn("valid_to", F.lit(OPEN_END).cast("date"))
            .withColumn("is_active", F.lit(True)))


def scd2_history(bronze: DataFrame, batch_id: int = -1) -> DataFrame:
    """Type-2 history: one version per change, half-open validity, one active version per code.

    Entries without a factor are ignored. Per code and day the latest entry
    counts (the later entry corrects an earlier one). A day whose factor equals
    the previous counted factor opens no version. ``valid_to`` is the next
    version's ``valid_from`` or the open end; only the last version is active.
    """
    counted = one_per_key(
        bronze.where(F.col("g_per_kwh").isNotNull()).select(
            F.regexp_replace("powerplant_id", r"^\s+|\s+$", "").alias("powerplant_id"), "effective_date",
            "ingest_time", "g_per_kwh", "powerplant_name"),
        ["powerplant_id", "effective_date"],
        ["ingest_time", "g_per_kwh", "powerplant_name"], keep="max")
    by_date = Window.partitionBy("powerplant_id").orderBy("effective_date")
    opened = (counted.withColumn("prev_g", F.lag("g_per_kwh").over(by_date))
              .where(F.col("prev_g").isNull() | (F.col("prev_g") != F.col("g_per_kwh"))))
    next_from = F.lead("effective_date").over(by_date)
    return (opened
            .withColumn("next_from", next_from)
            .select("powerplant_id", "powerplant_name", "g_per_kwh", "ingest_time",
                    F.col("effective_date").alias("valid_from"),
                    F.coalesce(F.col("next_from"), F.lit(OPEN_END).cast("date")).alias("valid_to"),
                    F.col("next_from").isNull().alias("is_active"),
                    F.lit(batch_id).cast("bigint").alias("batch_id")))


def active_factors(history: DataFrame) -> DataFrame:
    """Current factor per code."""
    return history.where(F.col("is_active")).select(
        "powerplant_id", "powerplant_name", "g_per_kwh", "valid_from")


def join_active(production: DataFrame, history: DataFrame,
                proof: DataFrame | None = None) -> DataFrame:
    """Inner join of production to the active factor of its code, with emissions.

    ``emission_per_source = g_per_kwh * production`` (kg when production is
    MWh). Codes without an active factor drop out; each production row
    appears at most once because there is one active version per code.
    ``proof`` (the factor changes the history was built from) bounds the
    number of versions for the broadcast check.
    """
    active = history.where(F.col("is_active")).select(
        F.col("powerplant_id").alias("__code"), "g_per_kwh")
    joined = production.join(bounded_broadcast(active, MAX_BROADCAST_VERSIONS, proof),
                             F.trim(production["filter_code"]) == F.col("__code"), "inner")
    return joined.drop("__code").withColumn(
        "emission_per_source", F.col("g_per_kwh") * F.col("production"))


def join_as_of(production: DataFrame, history: DataFrame,
               proof: DataFrame | None = None) -> DataFrame:
    """Left join of production to the factor version valid on the UTC date of ``ts``.

    The version is the one with ``valid_from <= date < valid_to``; validity
    ranges never overlap, so each row gets at most one. ``proof`` bounds the
    number of versions for the broadcast check, as in ``join_active``.
    """
    versions = history.select(F.col("powerplant_id").alias("__code"), "g_per_kwh",
                              "valid_from", F.col("valid_to").alias("__to"))
    d = utc_date(production["ts"])
    cond = ((F.trim(production["filter_code"]) == F.col("__code"))
            & (F.col("valid_from") <= d) & (d < F.col("__to")))
    joined = production.join(bounded_broadcast(versions, MAX_BROADCAST_VERSIONS, proof), cond,
                             "left")
    return joined.drop("__code", "__to").withColumn(
        "emission_per_source", F.col("g_per_kwh") * F.col("production"))


def join_known(production: DataFrame, changes: DataFrame, tz: str) -> DataFrame:
    """Left join of production to the factor that applied on the UTC date of ``ts``, as far as known at its closing.

    ``closing`` is the first day of the month that a row is reported in; of ``changes``
    (bronze rows) only those count that had been entered when that month was closed.
    Each code and date is looked up once, in the few changes of that code.
    """
    rows = production.withColumns({"__code": F.trim("filter_code"), "__date": utc_date(F.col("ts"))})
    entered = changes.where(F.col("g_per_kwh").isNotNull()).select(
        F.col("powerplant_id").alias("__code"), "effective_date", F.col("ingest_time").alias("__entered"), "g_per_kwh")
    dates = ["__code", "__date", "closing"]
    known = rows.select(*dates).distinct().join(bounded_broadcast(entered, MAX_BROADCAST_VERSIONS), "__code").where(
        (F.col("effective_date") <= F.col("__date")) & known_at_closing(F.col("__entered"), F.col("closing"), tz))
    latest = known.groupBy(*dates).agg(F.max(F.struct("effective_date", "__entered", "g_per_kwh")).alias("__last"))
    return rows.join(latest, dates, "left").withColumn("g_per_kwh", F.col("__last.g_per_kwh")).drop("__code", "__date", "__last")
