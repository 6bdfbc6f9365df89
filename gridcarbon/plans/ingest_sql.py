"""Reference SQL (DuckDB) for the load and refine jobs in ``ingest``."""

from gridcarbon.plans.common_sql import (BRONZE_PRODUCTION, FACTOR_HISTORY, PRODUCTION_POINTS,
                                         READINGS, SILVER_CONSUMPTION,
                                         SILVER_CONSUMPTION_LATEST, SILVER_PRODUCTION)

PRODUCTION_LANDING_TO_BRONZE = "WITH" + BRONZE_PRODUCTION + """
SELECT file_name, filter_code, region, resolution, chunk_start, meta_data, series,
       _rescued_data, ingest_time
FROM bronze_production"""

PRODUCTION_BRONZE_TO_SILVER = "WITH" + SILVER_PRODUCTION + """
SELECT * FROM silver_production"""

METER_LANDING_TO_BRONZE = """
SELECT file_name, id AS meter_id, consumption, ingest_time FROM meter_pages"""

CONSUMPTION_BRONZE_TO_SILVER = "WITH" + SILVER_CONSUMPTION + """
SELECT * FROM silver_consumption"""

CONSUMPTION_SILVER_LATEST = "WITH" + SILVER_CONSUMPTION_LATEST + """
SELECT * FROM silver_consumption_latest"""

FACTOR_CHANGES_TO_BRONZE = """
SELECT trim(powerplant_id) AS powerplant_id, powerplant_name, g_per_kwh, effective_date,
       ingest_time
FROM factor_changes"""

FACTOR_HISTORY_SCD2 = "WITH" + FACTOR_HISTORY + """
SELECT * FROM factor_history"""

ACTIVE_FACTORS = "WITH" + FACTOR_HISTORY + """
SELECT powerplant_id, powerplant_name, g_per_kwh, valid_from FROM factor_history
WHERE is_active"""

MALFORMED_PAGES_QUARANTINE = """
SELECT DISTINCT file_name, ingest_time, id AS meter_id, reason, consumption AS raw
FROM (
  SELECT *, CASE
      WHEN consumption IS NULL THEN 'null_payload'
      WHEN NOT json_valid(consumption) OR json_type(consumption) <> 'OBJECT' THEN 'malformed_json'
      WHEN json_type(consumption, '$.nodes') IS NULL
           OR json_type(consumption, '$.nodes') = 'NULL' THEN 'no_nodes'
      WHEN json_type(consumption, '$.nodes') = 'ARRAY'
           AND json_array_length(consumption, '$.nodes') = 0 THEN 'empty_page'
    END AS reason
  FROM meter_pages)
WHERE reason IS NOT NULL"""

REJECTED_READINGS = "WITH" + READINGS + """
SELECT file_name, ingest_time, meter_id, start_ts, end_ts, consumption, reason
FROM (
  SELECT *, CASE
      WHEN meter_id IS NULL THEN 'null_meter'
      WHEN start_ts IS NULL THEN 'null_start'
      WHEN end_ts IS NULL THEN 'null_end'
      WHEN end_ts <= start_ts THEN 'non_positive_length'
    END AS reason
  FROM readings)
WHERE reason IS NOT NULL"""

RESCUED_FIELDS = "WITH" + READINGS + """,
distinct_pages AS (
  SELECT DISTINCT * FROM pages
),
node_keys AS (
  SELECT file_name, ingest_time, meter_id, node_no,
         list_filter(json_keys(n), lambda k: k NOT IN ('from', 'to', 'consumption',
                                                  'consumptionUnit', 'cost', 'currency')) AS unknown
  FROM (SELECT file_name, ingest_time, meter_id,
               unnest(nodes) AS n, generate_subscripts(nodes, 1) AS node_no
        FROM distinct_pages)
)
SELECT file_name, ingest_time, meter_id,
       list_sort(list_distinct(flatten(list(unknown)))) AS unknown_fields,
       count(*) FILTER (WHERE len(unknown) > 0) AS nodes_with_unknown
FROM node_keys
GROUP BY file_name, ingest_time, meter_id
HAVING count(*) FILTER (WHERE len(unknown) > 0) > 0"""

_SPLIT = """,
early AS (
  SELECT * FROM production_points WHERE ingest_time < TIMESTAMPTZ '2024-07-01 00:00:00+00'
),
late AS (
  SELECT * FROM production_points WHERE ingest_time >= TIMESTAMPTZ '2024-07-01 00:00:00+00'
),
target AS (
  SELECT filter_code, region, resolution, ts, production, ingest_time FROM early
  QUALIFY row_number() OVER (PARTITION BY filter_code, region, resolution, ts
                             ORDER BY ingest_time DESC, production DESC NULLS LAST) = 1
),
source_latest AS (
  SELECT filter_code, region, resolution, ts, production, ingest_time FROM late
  QUALIFY row_number() OVER (PARTITION BY filter_code, region, resolution, ts
                             ORDER BY ingest_time DESC, production DESC NULLS LAST) = 1
)"""

PRODUCTION_UPDATE_IF_NEWER = "WITH" + PRODUCTION_POINTS + _SPLIT + """
SELECT t.filter_code, t.region, t.resolution, t.ts,
       CASE WHEN s.ingest_time > t.ingest_time THEN s.production ELSE t.production END
         AS production,
       CASE WHEN s.ingest_time > t.ingest_time THEN s.ingest_time ELSE t.ingest_time END
         AS ingest_time
FROM target t
LEFT JOIN source_latest s USING (filter_code, region, resolution, ts)"""

PRODUCTION_INSERT_IF_ABSENT = "WITH" + PRODUCTION_POINTS + _SPLIT + """,
source_earliest AS (
  SELECT filter_code, region, resolution, ts, production, ingest_time FROM late
  QUALIFY row_number() OVER (PARTITION BY filter_code, region, resolution, ts
                             ORDER BY ingest_time, production DESC NULLS LAST) = 1
)
SELECT * FROM target
UNION ALL
SELECT * FROM source_earliest s
WHERE NOT EXISTS (SELECT 1 FROM target t
                  WHERE t.filter_code = s.filter_code AND t.region = s.region
                    AND t.resolution = s.resolution AND t.ts = s.ts)"""

PRODUCTION_UPSERT_LATEST = "WITH" + PRODUCTION_POINTS + _SPLIT + """
SELECT coalesce(t.filter_code, s.filter_code) AS filter_code,
       coalesce(t.region, s.region) AS region,
       coalesce(t.resolution, s.resolution) AS resolution,
       coalesce(t.ts, s.ts) AS ts,
       CASE WHEN t.ts IS NULL OR s.ingest_time > t.ingest_time THEN s.production
            ELSE t.production END AS production,
       CASE WHEN t.ts IS NULL OR s.ingest_time > t.ingest_time THEN s.ingest_time
            ELSE t.ingest_time END AS ingest_time
FROM target t
FULL JOIN source_latest s USING (filter_code, region, resolution, ts)"""

LABEL_SERIES = "WITH" + SILVER_PRODUCTION + """
SELECT p.filter_code, p.region, p.resolution, p.ts, p.production, c.kind, c.label
FROM silver_production p LEFT JOIN series_codes c ON p.filter_code = c.filter_code"""

SNAP_TIMESTAMPS = "WITH" + SILVER_PRODUCTION + """
SELECT filter_code, region, resolution, ts,
       timezone('UTC', make_timestamp(CAST(floor((epoch_us(ts) + 180000000) / 360000000)
                                           AS BIGINT) * 360000000)) AS snapped_ts,
       production
FROM silver_production"""
