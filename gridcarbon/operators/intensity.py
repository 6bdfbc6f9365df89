"""Grid carbon intensity per (region, resolution, slot) under four attribution models.

Input rows are production points of generation sources with the factor valid
at their time (``join_as_of``): region, resolution, ts, filter_code,
production, g_per_kwh. A source is *running* when its production is above 0.
Every model is a single grouped aggregate on the slot key, so Spark combines
partial results map-side before the one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcarbon.functions.energy import norm_key
from gridcarbon.sources.tables import bounded_broadcast

SLOT_KEY = ["region", "resolution", "ts"]

# The dispatch order is one rank per generation type.
MAX_BROADCAST_RANKS = 10_000


def _running_with_factor(p: Column) -> Column:
    return (p > 0) & F.col("g_per_kwh").isNotNull()


def _average_parts(p: Column, prefix: str) -> list[Column]:
    ok = _running_with_factor(p)
    return [F.sum(F.when(ok, p * F.col("g_per_kwh"))).alias(f"{prefix}_num"),
            F.sum(F.when(ok, p)).alias(f"{prefix}_den"),
            F.max(F.when(ok, F.col("g_per_kwh"))).alias(f"{prefix}_top")]


def _average_value(prefix: str) -> Column:
    # Rounding must not lift a mean above the highest factor in it.
    mean = F.try_divide(F.col(f"{prefix}_num"), F.col(f"{prefix}_den"))
    return F.when(mean.isNotNull(), F.least(mean, F.col(f"{prefix}_top")))


def average_intensity(rows: DataFrame) -> DataFrame:
    """Production-weighted mean factor of running sources with a factor.

    ``covered_share`` is the running production that has a factor over all
    running production (null when nothing runs).
    """
    p = F.col("production")
    agg = rows.groupBy(*SLOT_KEY).agg(*_average_parts(p, "avg"),
                                      F.sum(F.when(p > 0, p)).alias("running"))
    return agg.select(*SLOT_KEY, _average_value("avg").alias("intensity"),
                      F.try_divide(F.coalesce(F.col("avg_den"), F.lit(0.0)),
                                   F.col("running")).alias("covered_share"))


def worst_emitter_intensity(rows: DataFrame) -> DataFrame:
    """Highest factor among running sources."""
    p = F.col("production")
    return rows.groupBy(*SLOT_KEY).agg(
        F.max(F.when(_running_with_factor(p), F.col("g_per_kwh"))).alias("intensity"))


def _merit_pick(p: Column) -> Column:
    # Smallest (-rank, -factor, code): highest rank, then higher factor, then smaller code.
    eligible = _running_with_factor(p) & F.col("merit_rank").isNotNull()
    return F.min(F.when(eligible, F.struct(
        (-F.col("merit_rank")).alias("r"), (-F.col("g_per_kwh")).alias("g"),
        F.col("filter_code").alias("code"))))


def with_ranks(rows: DataFrame, ranks: DataFrame) -> DataFrame:
    """Attach each source's merit rank (higher is dispatched later)."""
    return rows.join(bounded_broadcast(ranks.select("filter_code", "merit_rank"),
                                       MAX_BROADCAST_RANKS), "filter_code", "left")


def merit_order_intensity(rows: DataFrame, ranks: DataFrame) -> DataFrame:
    """Factor of the last-dispatched running source, and its code."""
    agg = with_ranks(rows, ranks).groupBy(*SLOT_KEY).agg(
        _merit_pick(F.col("production")).alias("m"))
    return agg.select(*SLOT_KEY, (-F.col("m.g")).alias("intensity"),
                      F.col("m.code").alias("marginal_code"))


def redispatch_totals(moves: DataFrame) -> DataFrame:
    """Signed adjustments summed per (code, region, resolution, ts); null deltas count 0.

    Regions are matched trimmed and case-insensitively, so spellings merge.
    """
    return (moves.groupBy("filter_code", norm_key(F.col("region")).alias("__region"),
                          "resolution", "ts")
                 .agg(F.sum(F.coalesce(F.col("delta"), F.lit(0.0))).alias("__delta")))


def with_redispatch(rows: DataFrame, moves: DataFrame) -> DataFrame:
    """Add ``adjusted``: production plus summed redispatch, floored at 0 (null stays null)."""
    totals = redispatch_totals(moves)
    cond = ((rows["filter_code"] == totals["filter_code"])
            & (norm_key(rows["region"]) == totals["__region"])
            & (rows["resolution"] == totals["resolution"])
            & (rows["ts"] == totals["ts"]))
    joined = rows.join(totals, cond, "left").select(rows["*"], totals["__delta"])
    p = F.col("production")
    return joined.withColumn(
        "adjusted",
        F.when(p.isNotNull(), F.greatest(p + F.coalesce(F.col("__delta"), F.lit(0.0)),
                                          F.lit(0.0)))).drop("__delta")


def local_intensity(rows: DataFrame, moves: DataFrame) -> DataFrame:
    """Average model on redispatch-adjusted production, per control zone and slot."""
    adj = with_redispatch(rows, moves)
    agg = adj.groupBy(*SLOT_KEY).agg(*_average_parts(F.col("adjusted"), "loc"))
    return agg.select(*SLOT_KEY, _average_value("loc").alias("intensity"))


def country_models(rows: DataFrame, ranks: DataFrame) -> DataFrame:
    """Average, merit-order and worst-emitter intensity per slot from one aggregate."""
    p = F.col("production")
    agg = with_ranks(rows, ranks).groupBy(*SLOT_KEY).agg(
        *_average_parts(p, "avg"),
        _merit_pick(p).alias("m"),
        F.max(F.when(_running_with_factor(p), F.col("g_per_kwh"))).alias("worst_g"))
    return agg.select(*SLOT_KEY, _average_value("avg").alias("avg_g"),
                      (-F.col("m.g")).alias("merit_g"), "worst_g")


def all_models(rows: DataFrame, ranks: DataFrame, moves: DataFrame) -> DataFrame:
    """All four models side by side in one aggregate: avg_g, merit_g, worst_g, local_g."""
    prepared = with_redispatch(with_ranks(rows, ranks), moves)
    p = F.col("production")
    agg = prepared.groupBy(*SLOT_KEY).agg(
        *_average_parts(p, "avg"),
        _merit_pick(p).alias("m"),
        F.max(F.when(_running_with_factor(p), F.col("g_per_kwh"))).alias("worst_g"),
        *_average_parts(F.col("adjusted"), "loc"))
    return agg.select(*SLOT_KEY, _average_value("avg").alias("avg_g"),
                      (-F.col("m.g")).alias("merit_g"), "worst_g",
                      _average_value("loc").alias("local_g"))
