"""Landed data with old files, impossible times, unusual spellings and broken pages."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

from pyspark.sql import functions as F

from gridcarbon.functions.timefns import epoch_millis_text, parse_offset_time, utc_wall_clock
from gridcarbon.operators import attribution, intensity, production


def test_times_out_of_range_become_null(spark):
    rows = spark.createDataFrame([("99999999999999999",), ("-99999999999999999",), ("x",), ("1000",)], "t string")
    got = [r.t for r in rows.select(F.unix_millis(epoch_millis_text(F.col("t"))).alias("t")).collect()]
    assert got == [None, None, None, 1000]


def test_offset_times_with_any_fraction(spark):
    texts = ["2024-03-04T01:00:00+01:00", "2024-03-04T01:00:00.000+01:00", "2024-03-04T01:00:00.000000+01:00",
             "2024-03-04T01:00+01:00", "2024-03-04T00:00:00Z", "2024-03-04T01:00:00", "2024-13-04T01:00:00Z", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i")
    got = [r.t for r in rows.select(utc_wall_clock(parse_offset_time(F.col("t"))).alias("t")).collect()]
    assert got == [dt.datetime(2024, 3, 4)] * 5 + [None] * 3


def test_two_spellings_of_a_zone_count_energy_once(spark):
    at = dt.datetime(2024, 1, 1)
    made = spark.createDataFrame(
        [(z, "hour", at, "a", 1.0, 100.0) for z in ("TransnetBW", "TransNetBW ")],
        "region string, resolution string, ts timestamp, filter_code string, production double, g_per_kwh double")
    slots = spark.createDataFrame([("m", at, 16.0, "transnetbw")], "meter_id string, slot_ts timestamp, kwh double, zone_key string")
    table = intensity.average_intensity(production.one_spelling(made))
    rows = attribution.attach_intensity(slots, table, "zone_key", ["intensity"]).collect()
    assert [(r.kwh, r.intensity) for r in rows] == [(16.0, 100.0)]


def test_average_never_exceeds_the_highest_factor(spark):
    made = spark.createDataFrame(
        [("DE", "hour", dt.datetime(2024, 1, 1, h), "a", 0.1 + h / 7, 820.1) for h in range(24)],
        "region string, resolution string, ts timestamp, filter_code string, production double, g_per_kwh double")
    assert intensity.average_intensity(made).where("intensity > 820.1").count() == 0
