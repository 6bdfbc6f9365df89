"""Plan shape: no Cartesian products, no Python evaluation, pruned scans, one parse per payload."""

from __future__ import annotations

import pytest

from gridcarbon.plans.catalog import JOBS


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["consumption_bronze_to_silver", "malformed_pages_quarantine"])
def test_payload_parsed_once(spark, small_dir, name):
    plan = physical_plan(JOBS[name](spark, small_dir))
    assert plan.count("from_json(") == 1


def test_slots_of_meters_are_not_shuffled_for_their_intensity(spark, small_dir):
    plan = physical_plan(JOBS["household_emissions_average"](spark, small_dir))
    assert "hashpartitioning(region_key" not in plan and "hashpartitioning(slot_ts" not in plan
    assert "SortMergeJoin" not in plan


def test_pages_without_a_grant_are_not_parsed(spark, small_dir):
    plan = physical_plan(JOBS["restricted_view"](spark, small_dir))
    assert "LeftSemi" in plan[plan.index("from_json("):]


def test_dimensions_are_broadcast(spark, small_dir):
    plan = physical_plan(JOBS["household_emissions_average"](spark, small_dir))
    assert "BroadcastHashJoin" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    df = JOBS["monthly_production"](spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "grid_chunks.parquet" in line]
    assert scans and all("meta_data" not in line.split("ReadSchema")[-1] for line in scans)


def test_thin_landing_scan_is_spread_to_the_cores(spark, small_dir):
    from gridcarbon.sources.tables import SPREAD_PER_SPLIT, read_table
    cores = spark.sparkContext.defaultParallelism
    pages = read_table(spark, small_dir, "meter_pages")
    assert pages.rdd.getNumPartitions() == min(cores, SPREAD_PER_SPLIT)
    # Dimension tables are read as they are.
    assert read_table(spark, small_dir, "meters").rdd.getNumPartitions() == 1


def test_payloads_are_parsed_apart_from_a_wide_scan(spark, tmp_path):
    from gridcarbon.plans.layers import silver_consumption
    from gridcarbon.sources.tables import TASKS_PER_SPLIT, read_table
    files = 3 * spark.sparkContext.defaultParallelism
    path = str(tmp_path / "meter_pages.parquet")
    # Made-up pages, one a file.
    (spark.range(files).selectExpr("concat('f', id) file_name", "'m' id", "'{\"nodes\":[]}' consumption", "timestamp_seconds(id) ingest_time")
     .repartition(files).write.parquet(path))
    splits = spark.read.parquet(path).rdd.getNumPartitions()
    assert splits >= spark.sparkContext.defaultParallelism
    pages = read_table(spark, str(tmp_path), "meter_pages")
    assert pages.rdd.getNumPartitions() == TASKS_PER_SPLIT * splits
    plan = physical_plan(silver_consumption(spark, str(tmp_path)))
    below = plan[plan.index("from_json("):]
    assert "Exchange hashpartitioning(file_name" in below and "RoundRobin" not in below


def test_tasks_that_parse_payloads_follow_the_size_of_the_table(spark, tmp_path, monkeypatch):
    from gridcarbon.sources import tables
    files = 3 * spark.sparkContext.defaultParallelism
    path = tmp_path / "meter_pages.parquet"
    # Made-up pages, one a file.
    (spark.range(files).selectExpr("concat('f', id) file_name", "'m' id", "'{\"nodes\":[]}' consumption", "timestamp_seconds(id) ingest_time")
     .repartition(files).write.parquet(str(path)))
    stored = sum(f.stat().st_size for f in path.glob("part-*.parquet"))
    assert tables.read_table(spark, str(tmp_path), "meter_pages").rdd.getNumPartitions() < 150
    monkeypatch.setattr(tables, "TASK_BYTES", stored // 150)
    assert tables.read_table(spark, str(tmp_path), "meter_pages").rdd.getNumPartitions() == stored // (stored // 150)
    monkeypatch.setattr(tables, "TASK_BYTES", 1)
    assert tables.read_table(spark, str(tmp_path), "meter_pages").rdd.getNumPartitions() == tables.UNSORTED_TASKS


def test_bounded_broadcast_falls_back_above_its_bound(spark):
    from gridcarbon.sources.tables import bounded_broadcast
    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    original = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        under = big.join(bounded_broadcast(small, max_rows=10), "k")
        over = big.join(bounded_broadcast(small, max_rows=5), "k")
        assert "BroadcastHashJoin" in physical_plan(under)
        assert "BroadcastHashJoin" not in physical_plan(over)
        # A cheaper table whose row count bounds the side can stand in as the proof.
        proved = big.join(bounded_broadcast(small, max_rows=5, proof=small.limit(3)), "k")
        assert "BroadcastHashJoin" in physical_plan(proved)
        assert under.count() == over.count() == 10
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", original)


@pytest.mark.parametrize("name", ["consumption_bronze_to_silver", "production_bronze_to_silver"])
def test_dedupe_combines_before_the_shuffle(spark, small_dir, name):
    plan = physical_plan(JOBS[name](spark, small_dir))
    # Repeated deliveries of a key are reduced in each task before any row is shuffled.
    assert "partial_min(" in plan or "partial_max(" in plan
