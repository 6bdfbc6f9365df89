"""Worked examples with hand-computed results, on tables the tests build."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

from builders import FACTORS, SERIES_CODES, chunk, emissions_example, node, page, utc, \
    write_tables
from gridcarbon.plans import emissions, ingest, reporting


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("example")), emissions_example())


def by_ts(rows, field="intensity"):
    return {r["ts"].hour: r[field] for r in rows}


def test_average_intensity(spark, example_dir):
    rows = emissions.average_intensity(spark, example_dir).collect()
    got = by_ts(rows)
    assert got[0] == pytest.approx(380.0)
    assert got[1] == pytest.approx(107.5)
    assert got[2] is None
    shares = by_ts(rows, "covered_share")
    assert shares[0] == pytest.approx(1.0) and shares[2] is None


def test_merit_order_and_worst_emitter(spark, example_dir):
    merit = by_ts(emissions.merit_order_intensity(spark, example_dir).collect())
    worst = by_ts(emissions.worst_emitter_intensity(spark, example_dir).collect())
    assert merit == {0: 400.0, 1: 400.0, 2: None}
    assert worst == {0: 1100.0, 1: 400.0, 2: None}


def test_emissions_join_adds_no_rows(spark, example_dir):
    # Three sources times three hours; a fan-out would give more.
    assert emissions.emissions_per_source(spark, example_dir).count() == 9


@pytest.mark.parametrize("job, grams", [
    (emissions.household_emissions_average, 2157.5),
    (emissions.household_emissions_merit_order, 6000.0),
    (emissions.household_emissions_worst_emitter, 7400.0),
])
def test_household_emissions(spark, example_dir, job, grams):
    [row] = job(spark, example_dir).collect()
    assert (row["meter_id"], row["year"], row["month"]) == ("m1", 2024, 1)
    assert row["kwh"] == pytest.approx(16.0)
    assert row["emissions_g"] == pytest.approx(grams)
    assert row["unattributed_kwh"] == pytest.approx(1.0)


def test_local_intensity_with_redispatch(spark, tmp_path):
    tables = emissions_example()
    h0 = utc(2024, 1, 1, 0)
    tables["grid_chunks"] = [chunk(code, "TenneT", "hour", h0, [(h0, v)], utc(2024, 1, 2))
                             for code, v in [("1223", 100.0), ("4071", 100.0), ("4067", 200.0)]]
    tables["redispatch_moves"] = [("4067", "tennet ", "hour", h0, -60.0),
                                  ("4067", "TenneT", "hour", h0, -40.0),
                                  ("4071", "TENNET", "hour", h0, 100.0),
                                  ("4071", "TenneT", "hour", h0, None)]
    base = write_tables(spark, str(tmp_path), tables)
    [row] = emissions.local_intensity(spark, base).collect()
    assert row["intensity"] == pytest.approx(477.5)
    [hh] = emissions.household_emissions_local(spark, base).collect()
    assert hh["emissions_g"] == pytest.approx(2 * 477.5)


def test_monthly_cost_rounding(spark, example_dir):
    [row] = reporting.monthly_cost(spark, example_dir).collect()
    assert str(row["total_cost"]) == "4.15"
    assert str(row["consumption"]) == "16.00"
    assert str(row["avg_cost"]) == "0.259"


def test_daily_production_sums_generation(spark, example_dir):
    [row] = reporting.daily_production(spark, example_dir).collect()
    assert row["production"] == pytest.approx(600.0)


def test_reading_split_across_slots(spark, tmp_path):
    tables = emissions_example()
    tables["meter_pages"] = [page("m1", [node("2024-01-01T01:30:00.000+01:00",
                                              "2024-01-01T02:30:00.000+01:00", 4.0, 1.0)],
                                  utc(2024, 1, 2), "p.json")]
    base = write_tables(spark, str(tmp_path), tables)
    slots = {r["slot_ts"].hour: r["kwh"] for r in
             emissions.readings_to_slots(spark, base).collect()}
    assert slots == {0: pytest.approx(2.0), 1: pytest.approx(2.0)}
    [row] = emissions.household_emissions_average(spark, base).collect()
    assert row["emissions_g"] == pytest.approx(2 * 380 + 2 * 107.5)


def test_ev_household_split(spark, tmp_path):
    # Hourly readings whose mean power is the kWh value; one reading of 3 kWh in 15 minutes.
    powers = [2.0, 11.0, 13.0, 22.0, 25.0, None]
    nodes = [node(f"2024-01-01T{i:02d}:00:00.000+00:00", f"2024-01-01T{i + 1:02d}:00:00.000+00:00",
                  p, None) for i, p in enumerate(powers)]
    nodes.append(node("2024-01-01T10:00:00.000+00:00", "2024-01-01T10:15:00.000+00:00", 3.0, None))
    base = write_tables(spark, str(tmp_path), {"meter_pages": [page("m1", nodes, utc(2024, 1, 2),
                                                                    "p.json")]})
    rows = {r["start_ts"].hour: r for r in reporting.ev_household_split(spark, base).collect()}
    expect = {0: (0, 2, 0), 1: (0, 0, 11), 2: (11, 2, 0), 3: (11, 0, 11), 4: (11, 3, 11)}
    for hour, (ev, house, rest) in expect.items():
        r = rows[hour]
        assert (r["ev_kw"], r["household_kw"], r["unassigned_kw"]) == \
            (pytest.approx(ev), pytest.approx(house), pytest.approx(rest))
    assert rows[5]["ev_kw"] is None and rows[5]["household_kw"] is None
    quarter = rows[10]
    assert quarter["power"] == pytest.approx(12.0)
    assert quarter["ev_kwh"] == pytest.approx(2.75)
    assert quarter["household_kwh"] == pytest.approx(0.25)


def test_factor_history_and_as_of(spark, tmp_path):
    # Hand-entered factors, made up for the test: an unchanged restatement and a
    # same-day correction (the later entry wins).
    changes = [(" 4071 ", "natural gas", 400.0, dt.date(2024, 1, 1), utc(2024, 1, 1)),
               ("4071", "natural gas", 400.0, dt.date(2024, 1, 10), utc(2024, 1, 10)),
               ("4071", "natural gas", 390.0, dt.date(2024, 1, 15), utc(2024, 1, 15, 8)),
               ("4071", "Natural Gas", 380.0, dt.date(2024, 1, 15), utc(2024, 1, 15, 9)),
               ("4071", "natural gas", None, dt.date(2024, 2, 1), utc(2024, 2, 1)),
               ("4071", "natural gas", 400.0, dt.date(2024, 1, 1), utc(2024, 1, 1))]
    day = [utc(2024, 1, 15, 0), utc(2023, 12, 31, 0)]
    tables = {"factor_changes": changes, "series_codes": SERIES_CODES,
              "grid_chunks": [chunk("4071", "DE", "hour", day[0], [(day[0], 10.0)], utc(2024, 2, 1)),
                              chunk("4071", "DE", "hour", day[1], [(day[1], 10.0)], utc(2024, 2, 1))]}
    base = write_tables(spark, str(tmp_path), tables)
    hist = sorted(ingest.factor_history_scd2(spark, base).collect(), key=lambda r: r["valid_from"])
    assert [(r["g_per_kwh"], r["valid_from"], r["valid_to"], r["is_active"]) for r in hist] == [
        (400.0, dt.date(2024, 1, 1), dt.date(2024, 1, 15), False),
        (380.0, dt.date(2024, 1, 15), dt.date(9999, 1, 1), True)]
    assert hist[1]["powerplant_name"] == "Natural Gas"
    as_of = {r["ts"].date(): r["g_per_kwh"] for r in
             emissions.emissions_per_source_as_of(spark, base).collect()}
    assert as_of == {dt.date(2024, 1, 15): 380.0, dt.date(2023, 12, 31): None}


MERGE_CASES = [
    # case: target (value, version), source rows [(value, version)], update, insert, upsert
    ("newer", (10.0, 1), [(12.0, 2)], (12.0, 2), (10.0, 1), (12.0, 2)),
    ("older", (10.0, 2), [(12.0, 1)], (10.0, 2), (10.0, 2), (10.0, 2)),
    ("tie", (10.0, 1), [(12.0, 1)], (10.0, 1), (10.0, 1), (10.0, 1)),
    ("newer null", (10.0, 1), [(None, 2)], (None, 2), (10.0, 1), (None, 2)),
    ("new key twice", None, [(5.0, 1), (6.0, 2)], None, (5.0, 1), (6.0, 2)),
]


@pytest.mark.parametrize("case", MERGE_CASES, ids=[c[0] for c in MERGE_CASES])
def test_merge_operators(spark, case):
    from pyspark.sql import functions as F

    from gridcarbon.operators import merge
    _, target, source, update, insert, upsert = case
    schema = "k int, value double, v int"
    t = spark.createDataFrame([(1, *target)] if target else [], schema)
    s = spark.createDataFrame([(1, *r) for r in source], schema)

    def only(df):
        rows = df.collect()
        assert len(rows) <= 1
        return (rows[0]["value"], rows[0]["v"]) if rows else None

    latest_source = merge.one_per_key(s, ["k"], [F.col("v")], keep="max")
    assert only(merge.update_if_newer(t, latest_source, ["k"], "v")) == update
    assert only(merge.insert_if_absent(t, s, ["k"], [F.col("v")])) == insert
    assert only(merge.upsert_latest(t, s, ["k"], "v")) == upsert


@pytest.fixture(scope="module")
def merge_dir(spark, tmp_path_factory):
    # Loads before 2024-07-01 form the target; a later load revises one point,
    # nulls another and adds a new point twice.
    t = [utc(2024, 1, 1, i) for i in range(4)]
    rows = [chunk("1223", "DE", "hour", t[0], [(t[0], 10.0), (t[1], 10.0), (t[2], 10.0)],
                  utc(2024, 6, 1)),
            chunk("1223", "DE", "hour", t[0], [(t[0], 12.0), (t[1], None)], utc(2024, 7, 2)),
            chunk("1223", "DE", "hour", t[0], [(t[3], 5.0)], utc(2024, 7, 1)),
            chunk("1223", "DE", "hour", t[0], [(t[3], 6.0)], utc(2024, 7, 2))]
    return write_tables(spark, str(tmp_path_factory.mktemp("merge")), {"grid_chunks": rows})


@pytest.mark.parametrize("job, want", [
    (ingest.production_update_if_newer, {0: 12.0, 1: None, 2: 10.0}),
    (ingest.production_insert_if_absent, {0: 10.0, 1: 10.0, 2: 10.0, 3: 5.0}),
    (ingest.production_upsert_latest, {0: 12.0, 1: None, 2: 10.0, 3: 6.0}),
])
def test_merge_jobs(spark, merge_dir, job, want):
    assert {r["ts"].hour: r["production"] for r in job(spark, merge_dir).collect()} == want


def test_upsert_twice_changes_nothing(spark, merge_dir):
    from gridcarbon.operators import merge, production
    from gridcarbon.plans import layers
    points = layers.production_points(spark, merge_dir)
    cutoff = utc(2024, 7, 1)
    cols = ["filter_code", "region", "resolution", "ts", "production", "ingest_time"]
    target = production.latest_points(points.where(points.ingest_time < cutoff)).select(*cols)
    source = production.latest_points(points.where(points.ingest_time >= cutoff)).select(*cols)
    once = merge.upsert_latest(target, source, production.POINT_KEY, "ingest_time")
    twice = merge.upsert_latest(once, source, production.POINT_KEY, "ingest_time")
    assert sorted(once.collect()) == sorted(twice.collect())


def test_edge_cases_of_points_and_times(spark, tmp_path):
    t = utc(2024, 1, 1, 0, 15)
    rows = [chunk("1223", "DE", "hour", t, [(t, 1.0)], utc(2024, 1, 2)),
            ("x/1224_DE_hour_2024-01-01T00%3A00%3A00_.json", None, None, None, utc(2024, 1, 2)),
            ("x/y/1225_DE_hour_2024-01-01T00:00:00_.json", None, [], None, utc(2024, 1, 2)),
            ("1226_DE_hour_20240101T000000_.json", None, [["bad", "1"], ["1704067200000", "-"]],
             None, utc(2024, 1, 2))]
    base = write_tables(spark, str(tmp_path), {"grid_chunks": rows})
    bronze = {r["filter_code"]: r for r in
              ingest.production_landing_to_bronze(spark, base).collect()}
    assert all(r["chunk_start"] is not None for r in bronze.values())
    assert bronze["1224"]["chunk_start"] == dt.datetime(2024, 1, 1)
    snapped = ingest.snap_timestamps(spark, base).collect()
    by_code = {r["filter_code"]: r for r in snapped}
    assert set(by_code) == {"1223", "1226"}
    assert by_code["1223"]["ts"] == dt.datetime(2024, 1, 1, 0, 15)
    assert by_code["1223"]["snapped_ts"] == dt.datetime(2024, 1, 1, 0, 18)
    assert by_code["1226"]["production"] is None


def test_local_calendar_and_daylight_saving(spark, tmp_path):
    def hourly(day: dt.date):
        start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc) \
            - dt.timedelta(hours=3)
        return [node((start + dt.timedelta(hours=i)).strftime("%Y-%m-%dT%H:%M:%S.000+00:00"),
                     (start + dt.timedelta(hours=i + 1)).strftime("%Y-%m-%dT%H:%M:%S.000+00:00"),
                     1.0, 0.1) for i in range(30)]
    nodes = hourly(dt.date(2024, 3, 31)) + hourly(dt.date(2024, 10, 27))
    nodes.append(node("2024-01-31T23:00:00Z", "2024-02-01T00:00:00Z", 1.0, 0.1))
    nodes.append(node("2023-01-15T10:00:00Z", "2023-01-15T11:00:00Z", 1.0, 0.1))
    nodes.append(node("2024-01-10T10:00:00Z", "2024-01-10T11:00:00Z", 1.0, 0.1))
    base = write_tables(spark, str(tmp_path), {"meter_pages": [page("m1", nodes, utc(2025, 1, 1),
                                                                    "p.json")]})
    silver = ingest.consumption_bronze_to_silver(spark, base)
    per_day = {(r["month"], r["day"]): r["n"] for r in
               silver.groupBy("month", "day").count().withColumnRenamed("count", "n").collect()}
    assert per_day[(3, 31)] == 23 and per_day[(10, 27)] == 25
    feb = silver.where("start_ts = timestamp'2024-01-31 23:00:00'").first()
    assert (feb["month"], feb["day"]) == (2, 1)
    periods = {r["period_start"] for r in reporting.consumption_by_period(spark, base).collect()}
    assert {dt.date(2024, 2, 1), dt.date(2024, 1, 1), dt.date(2023, 1, 1)} <= periods
    january = [r for r in reporting.monthly_cost(spark, base).collect() if r["month"] == 1]
    assert len(january) == 1 and str(january[0]["consumption"]) == "2.00"


def test_null_and_empty_pages_give_no_readings(spark, tmp_path):
    ingest_at = utc(2024, 1, 2)
    good = [node("2024-01-01T00:00:00Z", "2024-01-01T01:00:00Z", 1.0, 0.2, unitPrice=0.2)]
    # Made-up malformed payloads: truncated text, a JSON array, null nodes, no pages.
    pages = [page("m1", good, ingest_at, "a.json"),
             page("m1", None, ingest_at, "b.json", raw='{"nodes":[{"from":"2024-01-0'),
             page("m1", None, ingest_at, "c.json", raw='[{"nodes":[]}]'),
             page("m1", None, ingest_at, "d.json", raw='{"nodes":null,"pageInfo":null}'),
             page("m1", [], ingest_at, "e.json"),
             ("f.json", "m1", None, ingest_at),
             page(None, good, ingest_at, "g.json")]
    base = write_tables(spark, str(tmp_path), {"meter_pages": pages})
    assert ingest.consumption_bronze_to_silver(spark, base).count() == 1
    reasons = {r["file_name"]: r["reason"] for r in
               ingest.malformed_pages_quarantine(spark, base).collect()}
    assert reasons == {"b.json": "malformed_json", "c.json": "malformed_json",
                       "d.json": "no_nodes", "e.json": "empty_page", "f.json": "null_payload"}
    rejected = {r["file_name"]: r["reason"] for r in ingest.rejected_readings(spark, base).collect()}
    assert rejected == {"g.json": "null_meter"}
    rescued = ingest.rescued_fields(spark, base).collect()
    assert sorted((r["file_name"], r["unknown_fields"]) for r in rescued) == [
        ("a.json", ["unitPrice"]), ("g.json", ["unitPrice"])]


def test_restricted_view_hides_small_groups(spark, tmp_path):
    readings = [node("2024-01-01T10:00:00Z", "2024-01-01T11:00:00Z", 1.0, 0.2)]
    pages = [page(m, readings, utc(2024, 1, 2), f"{m}.json") for m in ["a", "b", "c", "d", "e"]]
    meters = [("a", "DE", "TenneT", None), ("b", "DE", " tennet", None),
              ("c", "DE", "TENNET", None), ("d", "DE", "Amprion", None),
              ("e", "DE", "Amprion", None)]
    grants = [("grid-analytics", m) for m in "abcde"] + [(" Grid-Analytics", "a"),
                                                        ("billing", "e")]
    base = write_tables(spark, str(tmp_path), {"meter_pages": pages, "meters": meters,
                                               "access_grants": grants})
    rows = reporting.restricted_view(spark, base).collect()
    assert [Row(zone=r["zone"], meters=r["meters"]) for r in rows] == [Row(zone="tennet", meters=3)]
    assert "meter_id" not in reporting.restricted_view(spark, base).columns


def test_factor_codes_unknown_to_production_are_kept_apart(spark, tmp_path):
    tables = emissions_example()
    tables["factor_changes"] = FACTORS + [("9999", "unknown", 500.0, dt.date(2023, 1, 1),
                                           utc(2023, 1, 2))]
    base = write_tables(spark, str(tmp_path), tables)
    assert {r["powerplant_id"] for r in ingest.active_factors(spark, base).collect()} == \
        {"1223", "4071", "4067", "9999"}
    assert emissions.emissions_per_source(spark, base).count() == 9


def test_masked_readings_hide_ids(spark, tmp_path):
    from gridcarbon.operators import access
    from gridcarbon.plans import layers
    readings = [node("2024-01-01T10:00:00Z", "2024-01-01T11:00:00Z", 1.0, 0.2)]
    pages = [page(m, readings, utc(2024, 1, 2), f"{m}.json") for m in ["a", "b"]]
    base = write_tables(spark, str(tmp_path), {"meter_pages": pages,
                                               "access_grants": [("billing", "a")]})
    grants = spark.read.parquet(f"{base}/access_grants.parquet")
    masked = access.masked_readings(layers.silver_consumption(spark, base), grants, "Billing",
                                    "made-up-salt").collect()
    assert len(masked) == 1 and masked[0]["meter_id"] not in ("a", "b")
    assert len(masked[0]["meter_id"]) == 64


def test_stamp_and_open_validity(spark):
    from gridcarbon.operators import factors, production
    df = spark.createDataFrame([("4071", "gas", 400.0)], "powerplant_id string, "
                               "powerplant_name string, g_per_kwh double")
    [row] = factors.open_validity(production.stamp_ingest_time(df, utc(2024, 5, 1)),
                                  dt.date(2024, 5, 1)).collect()
    assert row["ingest_time"] == dt.datetime(2024, 5, 1)
    assert (row["valid_from"], row["valid_to"], row["is_active"]) == \
        (dt.date(2024, 5, 1), dt.date(9999, 1, 1), True)


def test_results_do_not_depend_on_the_session_time_zone(spark, example_dir):
    before = {name: sorted(job(spark, example_dir).collect()) for name, job in [
        ("silver", ingest.consumption_bronze_to_silver),
        ("household", emissions.household_emissions_average),
        ("timeline", emissions.emission_timeline),
        ("daily", reporting.daily_production)]}
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        for name, job in [("silver", ingest.consumption_bronze_to_silver),
                          ("household", emissions.household_emissions_average),
                          ("timeline", emissions.emission_timeline),
                          ("daily", reporting.daily_production)]:
            after = sorted(job(spark, example_dir).collect())
            # Instants come back rendered in the session zone; compare the calendar columns.
            strip = [tuple(v for v in r if not isinstance(v, dt.datetime)) for r in after]
            assert strip == [tuple(v for v in r if not isinstance(v, dt.datetime))
                             for r in before[name]], name
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)


def test_yearly_household_emissions_all_models(spark, example_dir):
    [row] = emissions.household_emissions_yearly(spark, example_dir).collect()
    assert (row["meter_id"], row["year"]) == ("m1", 2024)
    assert row["kwh"] == pytest.approx(16.0)
    assert row["avg_g"] == pytest.approx(2157.5)
    assert row["merit_g"] == pytest.approx(6000.0)
    assert row["worst_g"] == pytest.approx(7400.0)
    # The example grid only publishes the country, so the zone-local model has nothing.
    assert row["local_g"] is None
    assert row["unattributed_kwh"] == pytest.approx(1.0)
    profile = {r["hour"]: r["avg_g"] for r in
               emissions.intensity_hourly_profile(spark, example_dir).collect()}
    assert profile[1] == pytest.approx(380.0) and profile[2] == pytest.approx(107.5)
