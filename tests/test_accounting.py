"""Accounts and charging plans on small tables with known results. All readings are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from builders import FACTORS, SERIES_CODES, UTC, chunk, node, page, utc, write_tables
from pyspark.sql import functions as F

from gridcarbon.operators.ordered import joined_intervals
from gridcarbon.plans import accounting, emissions, exports

DAY = utc(2024, 1, 10)
HOURS = [DAY + dt.timedelta(hours=i) for i in range(24)]
SOON = utc(2024, 1, 12)


def reading(start: dt.datetime, minutes: int, kwh: float, cost: float | None = None) -> dict:
    text = [f"{t:%Y-%m-%dT%H:%M:%S}.000+00:00" for t in (start, start + dt.timedelta(minutes=minutes))]
    return node(*text, kwh, cost)


def tables(spark, tmp_path, **rows) -> str:
    base = {"factor_changes": FACTORS, "series_codes": SERIES_CODES, "meters": [("m1", " de", "TransnetBW", None), ("m2", "AT", None, None)]}
    return write_tables(spark, str(tmp_path), base | rows)


def mix(region: str, resolution: str, grams: dict[dt.datetime, float], ingest=SOON) -> list[tuple]:
    """Chunks of gas (400 g) and wind (10 g) that give each slot the wanted intensity."""
    share = {t: (g - 10) / 390 for t, g in grams.items()}
    return [chunk("4071", region, resolution, DAY, list(share.items()), ingest),
            chunk("4067", region, resolution, DAY, [(t, 1 - x) for t, x in share.items()], ingest)]


def only(df) -> dict:
    rows = df.collect()
    assert len(rows) == 1
    return rows[0].asDict()


def test_latest_landing_wins_under_any_spelling(spark, tmp_path):
    folder = tables(spark, tmp_path, grid_chunks=[
        chunk("1223", "TransNetBW", "hour", DAY, [(DAY, 100.0)], SOON), chunk("4067", "TransnetBW", "hour", DAY, [(DAY, 100.0)], SOON),
        chunk("1223", " TRANSNETBW", "hour", DAY, [(DAY, 0.0)], utc(2024, 1, 13))],
        meter_pages=[page("m1", [reading(DAY, 60, 2.0)], SOON, "p")])
    assert only(emissions.household_emissions_local(spark, folder))["emissions_g"] == pytest.approx(20.0)


def test_quarter_hours_fall_back_to_hours(spark, tmp_path):
    folder = tables(spark, tmp_path, grid_chunks=mix("DE", "hour", {HOURS[0]: 100.0, HOURS[1]: 400.0}),
                    area_chunks=mix("de ", "quarterhour", {DAY: 300.0}),
                    meter_pages=[page("m1", [reading(DAY, 15, 1.0), reading(HOURS[1], 15, 2.0), reading(HOURS[2], 10, 4.0),
                                             reading(HOURS[1], 60, 50.0)], SOON, "p")])
    assert only(accounting.quarter_hour_attribution(spark, folder)) == {
        "meter_id": "m1", "year": 2024, "month": 1, "kwh": 7.0, "quarterhour_kwh": 1.0, "hour_kwh": 2.0, "unattributed_kwh": 4.0,
        "emissions_g": pytest.approx(1100.0)}


def test_market_value_of_paid_energy(spark, tmp_path):
    prices = [chunk("4169", "DE-LU", "hour", DAY, [(HOURS[0], 70.0), (HOURS[1], -20.0)], SOON),
              chunk("4169", "de-lu ", "hour", DAY, [(HOURS[0], 80.0)], utc(2024, 1, 13)), chunk("4170", "AT", "hour", DAY, [(HOURS[0], 500.0)], SOON)]
    folder = tables(spark, tmp_path, area_chunks=prices, meter_pages=[page("m1", [
        reading(HOURS[0], 60, 2.0, 0.5), reading(HOURS[1], 120, 2.0, 0.6), reading(HOURS[0], 30, 9.0)], SOON, "p")])
    found = only(accounting.market_price_benchmark(spark, folder))
    assert (found["kwh"], found["paid_eur"], found["market_eur"]) == pytest.approx((3.0, 0.8, 0.16 - 0.02))


def test_redispatch_counts_what_took_effect(spark, tmp_path):
    slot = ("hour", DAY)
    folder = tables(spark, tmp_path, grid_chunks=[
        chunk("4071", "Amprion", "hour", DAY, [(DAY, 50.0), (HOURS[1], None)], SOON), chunk("4067", "amprion", "hour", DAY, [(DAY, 100.0)], SOON)],
        redispatch_moves=[("4071", "AMPRION", *slot, 60.0), ("4071", "Amprion ", *slot, 40.0), ("4067", "Amprion", *slot, -170.0),
                          ("4067", "Amprion", *slot, None), ("4071", "Amprion", "hour", HOURS[1], 5.0), ("1223", "Amprion", *slot, 9.0)])
    assert only(accounting.redispatch_emissions_effect(spark, folder)) == {
        "zone": "amprion", "resolution": "hour", "year": 2024, "month": 1, "up_mwh": 100.0, "down_mwh": 100.0, "emissions_kg": 39_000.0}


def test_closing_knows_only_what_had_arrived(spark, tmp_path):
    closing = dt.datetime(2024, 2, 29, 23, tzinfo=UTC)  # the end of February in Berlin
    late, in_time = closing, closing - dt.timedelta(seconds=1)
    folder = tables(spark, tmp_path, grid_chunks=[
        chunk("4071", "DE", "hour", DAY, [(HOURS[0], 1.0), (HOURS[1], 1.0)], in_time), chunk("4067", "DE", "hour", DAY, [(HOURS[0], 1.0)], in_time),
        chunk("4071", "de", "hour", DAY, [(HOURS[0], 0.0)], late)],
        factor_changes=[*FACTORS, ("4071", "gas", 500.0, dt.date(2024, 1, 1), in_time), ("4071", "gas", 600.0, dt.date(2024, 1, 5), late)],
        meter_pages=[page("m1", [reading(HOURS[0], 60, 2.0)], in_time, "p1"), page("m1", [reading(HOURS[1], 60, 3.0)], late, "p2"),
                     page("m2", [reading(HOURS[0], 60, 1.0)], late, "p3")])
    found = {x.meter_id: tuple(x)[3:] for x in accounting.month_close_revisions(spark, folder).collect()}
    assert found == {"m1": pytest.approx((2.0, 2 * 255.0, 5.0, 2 * 10.0 + 3 * 600.0)), "m2": (None, None, 1.0, None)}


def test_joined_intervals_equal_a_plain_walk(spark):
    chance = random.Random(4)
    rows = [(f"m{i % 3}", DAY + dt.timedelta(minutes=15 * (a := chance.randrange(900))), DAY + dt.timedelta(minutes=15 * (a + chance.choice([1, 1, 2, 4, 120]))))
            for i in range(150)]
    rows += rows[:5]
    expected, latest, opened = [], {}, {}
    for key, start, end in sorted(rows):
        if key not in latest or start > latest[key]:
            opened[key] = start
        latest[key] = max(latest.get(key, end), end)
        expected.append(tuple(x if isinstance(x, str) else x.replace(tzinfo=None) for x in (key, start, end, opened[key])))
    df = spark.createDataFrame(rows, "meter_id string, s timestamp, e timestamp")
    found = joined_intervals(df, "meter_id", "s", "e", F.to_date("s"), "opened").select("meter_id", "s", "e", "opened")
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_consumers_get_their_meters_under_aliases(spark, tmp_path):
    pages = [page(m, [reading(DAY, 60, kwh)], SOON, m) for m, kwh in (("m1", 1.0), ("m2", 2.0), ("m3", 3.0))]
    run = lambda grants: exports.consumer_exports(spark, tables(spark, tmp_path, meter_pages=pages, access_grants=grants)).collect()
    before = run([("Acme ", "m1"), ("acme", "m1"), ("acme", "m2"), (" ", "m1"), ("bolt", "M3")])
    assert sorted((r.consumer, r.kwh) for r in before) == [("", 1.0), ("acme", 1.0), ("acme", 2.0)]
    assert len({r.alias for r in before}) == 3 and not {"m1", "m2"} & {x for r in before for x in r}
    # Aliases stay in later runs, and a new grant changes no other row.
    after = run([("acme", "m1"), ("acme", "m2"), ("", "m1"), ("bolt", "m3")])
    assert set(before) < set(after) and [r.kwh for r in set(after) - set(before)] == [3.0]
