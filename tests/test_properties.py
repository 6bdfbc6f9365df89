"""Operators against brute-force versions on generated rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridcarbon.operators import attribution, ordered

BASE = dt.datetime(2024, 3, 30, 20, 0)


def intervals(seed: int, meters: int = 3, n: int = 40) -> list[tuple]:
    """Random intervals per meter on whole minutes, with overlaps, gaps and odd rows."""
    rnd = random.Random(seed)
    rows = []
    for m in range(meters):
        for _ in range(n):
            start = BASE + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 3, 15))
            length = dt.timedelta(minutes=rnd.choice([0, 15, 30, 60, 60, 90, 240, 1500]))
            kwh = rnd.choice([None, 0.0, rnd.uniform(0, 5)])
            rows.append((f"m{m}", start, start + length, kwh))
    return rows


def brute_gaps(rows):
    out = set()
    by_meter = {}
    for m, s, e, _ in rows:
        if e > s:
            by_meter.setdefault(m, []).append((s, e))
    for m, items in by_meter.items():
        latest = None
        for s, e in sorted(items):
            if latest is not None and s > latest:
                out.add((m, latest, s))
            latest = e if latest is None else max(latest, e)
    return out


@pytest.mark.parametrize("seed", range(4))
def test_interval_gaps_match_brute_force(spark, seed):
    rows = intervals(seed)
    df = spark.createDataFrame(rows, "meter_id string, start_ts timestamp, end_ts timestamp, "
                                     "kwh double")
    valid = df.where("end_ts > start_ts")
    got = ordered.interval_gaps(valid, "meter_id", "start_ts", "end_ts",
                                F.date_trunc("day", "start_ts")).collect()
    assert {(r["meter_id"], r["gap_start"], r["gap_end"]) for r in got} == brute_gaps(rows)


@pytest.mark.parametrize("seed", range(3))
def test_running_sum_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = [(rnd.choice(["a", "b", None]), BASE + dt.timedelta(hours=rnd.randrange(0, 200)),
             f"f{i:03d}", rnd.randrange(0, 10)) for i in range(120)]
    df = spark.createDataFrame(rows, "k string, t timestamp, name string, v long")
    got = {r["name"]: r["total"] for r in ordered.running_sum(
        df, "k", F.date_trunc("day", "t"), ["t", "name"], "v", "total").collect()}
    want = {}
    for k in {r[0] for r in rows}:
        acc = 0
        for _, _, name, v in sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2])):
            acc += v
            want[name] = acc
    assert got == want


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 5000), st.integers(1, 600),
                          st.floats(0, 50, allow_nan=False)), min_size=1, max_size=25))
def test_split_to_slots_conserves_energy(spark, readings):
    rows = [("m", BASE + dt.timedelta(minutes=s), BASE + dt.timedelta(minutes=s + n), kwh)
            for s, n, kwh in readings]
    df = spark.createDataFrame(rows, "meter_id string, start_ts timestamp, end_ts timestamp, "
                                     "consumption double")
    slots = attribution.split_to_slots(df).collect()
    assert sum(r["kwh"] for r in slots) == pytest.approx(sum(r[3] for r in rows), abs=1e-6)
    assert all(r["slot_ts"].minute == 0 and r["slot_ts"].second == 0 for r in slots)
    # Every slot overlaps at least one reading.
    for r in slots:
        end = r["slot_ts"] + dt.timedelta(hours=1)
        assert any(s < end and e > r["slot_ts"] for _, s, e, _ in rows)


@pytest.mark.parametrize("n", [7, 50, 99, 100, 300, 2500])
def test_power_percentile_meets_rank_rule(spark, n):
    rnd = random.Random(n)
    powers = [round(rnd.uniform(0, 30), 3) for _ in range(n)]
    rows = [("m", dt.datetime(2024, 5, 1) + dt.timedelta(minutes=15 * i), p)
            for i, p in enumerate(powers)]
    df = spark.createDataFrame(rows, "meter_id string, start_ts timestamp, power double")
    from gridcarbon.operators import reports
    [row] = reports.power_percentile(df, 0.95).collect()
    ordered = sorted(powers)
    assert row["readings"] == n and row["max_kw"] == ordered[-1]
    if n < 100:
        assert row["p95_kw"] == ordered[math.ceil(0.95 * n) - 1]
    else:
        ranks = [i + 1 for i, v in enumerate(ordered) if v == row["p95_kw"]]
        assert any(0.94 * n <= r <= 0.96 * n for r in ranks)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distinct_meters_close_to_exact(spark, folder):
    import os
    from gridcarbon.functions.energy import norm_key
    from gridcarbon.functions.timefns import local_date
    from gridcarbon.plans import layers, reporting
    from gridcarbon.sources.tables import read_table
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} folder")
    approx = {(r["zone"], r["day"]): r["meters_approx"]
              for r in reporting.distinct_meters_approx(spark, base).collect()}
    zones = read_table(spark, base, "meters").select("meter_id",
                                                     norm_key(F.col("zone")).alias("zone"))
    exact = {(r["zone"], r["day"]): r["n"] for r in
             layers.silver_consumption(spark, base).join(zones, "meter_id", "left")
             .groupBy("zone", local_date(F.col("start_ts"), "Europe/Berlin").alias("day"))
             .agg(F.count_distinct("meter_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= max(1, 0.05 * n), key
