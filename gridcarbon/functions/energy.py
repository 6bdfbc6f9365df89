"""Column expressions for power, load split and text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridcarbon.functions.timefns import seconds_between


def mean_power_kw(kwh: Column, start: Column, end: Column) -> Column:
    """Mean kW over ``[start, end)``: kWh * 3600 / seconds; null for a non-positive length."""
    secs = seconds_between(start, end)
    return F.when(secs > 0, kwh * F.lit(3600.0) / secs)


def ev_kw(power: Column, charger_kw: float) -> Column:
    """EV charging power: the charger's power while total power exceeds it, else 0."""
    return F.when(power.isNull(), F.lit(None).cast("double")) \
        .when(power > F.lit(charger_kw), F.lit(charger_kw)).otherwise(F.lit(0.0))


def household_kw(power: Column, charger_kw: float) -> Column:
    """Household power: total power modulo the charger's power (floor modulo)."""
    k = F.lit(charger_kw)
    return power - k * F.floor(power / k)


def norm_key(text: Column) -> Column:
    """Region or zone text for matching: trimmed and lower-cased."""
    return F.lower(F.trim(text))
