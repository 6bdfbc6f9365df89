"""Reference SQL (DuckDB) for the feed bookkeeping and audit jobs in ``bookkeeping``."""

from gridcarbon.plans.common_sql import (BRONZE_PRODUCTION, FACTOR_HISTORY, SILVER_CONSUMPTION,
                                         SILVER_PRODUCTION)

_CHUNKS = """
chunks AS (
  SELECT filter_code, region, resolution, timezone('UTC', make_timestamp(ms * 1000)) AS chunk_start,
         min(fetched_at) AS first_seen
  FROM (SELECT filter_code, region, resolution, fetched_at, unnest(timestamps) AS ms
        FROM chunk_index)
  WHERE ms IS NOT NULL
  GROUP BY ALL
)"""

EXPLODE_CHUNK_INDEX = "WITH" + _CHUNKS + """
SELECT * FROM chunks"""

LATEST_CHUNKS = "WITH" + _CHUNKS + """
SELECT * FROM chunks
QUALIFY row_number() OVER (PARTITION BY filter_code, region, resolution
                           ORDER BY chunk_start DESC) <= 130"""

NAME_CHUNKS = "WITH" + _CHUNKS + """
SELECT filter_code, region, resolution, chunk_start,
       concat_ws('_', filter_code, region, resolution,
                 strftime(timezone('UTC', chunk_start), '%Y%m%dT%H%M%S'), '.json') AS landing_name,
       '/chart_data/' || filter_code || '/' || region || '/'
         || concat_ws('_', filter_code, region, resolution,
                      CAST(epoch_ms(chunk_start) AS VARCHAR)) || '.json' AS request_path
FROM chunks"""

MISSING_CHUNKS = "WITH" + _CHUNKS + "," + BRONZE_PRODUCTION + """,
ranked AS (
  SELECT c.*, row_number() OVER (PARTITION BY filter_code, region, resolution
                                 ORDER BY chunk_start DESC) AS rn,
         EXISTS (SELECT 1 FROM bronze_production b
                 WHERE b.filter_code = c.filter_code AND b.region = c.region
                   AND b.resolution = c.resolution AND b.chunk_start = c.chunk_start) AS landed
  FROM chunks c
)
SELECT filter_code, region, resolution, chunk_start,
       CASE WHEN NOT landed THEN 'missing' ELSE 'refresh' END AS reason
FROM ranked WHERE NOT landed OR rn <= 1"""

INVALID_CODES = "WITH" + BRONZE_PRODUCTION + """,
allowed_regions AS (
  SELECT lower(unnest(['DE', 'AT', 'LU', 'DE-LU', 'DE-AT-LU', '50Hertz', 'Amprion', 'TenneT',
                       'TransnetBW', 'APG', 'Creos'])) AS r
),
allowed_resolutions AS (
  SELECT unnest(['quarterhour', 'hour', 'day', 'week', 'month', 'year']) AS r
),
inputs AS (
  SELECT 'grid_chunks' AS source, file_name AS name, filter_code, region, resolution
  FROM bronze_production
  UNION ALL
  SELECT 'chunk_index', NULL, filter_code, region, resolution FROM chunk_index
),
flagged AS (
  SELECT *,
         coalesce(lower(trim(region)) NOT IN (SELECT r FROM allowed_regions), TRUE) AS bad_region,
         coalesce(lower(trim(resolution)) NOT IN (SELECT r FROM allowed_resolutions), TRUE)
           AS bad_resolution
  FROM inputs
)
SELECT * FROM flagged WHERE bad_region OR bad_resolution"""

PAGE_AUDIT = """
WITH pages AS (
  SELECT DISTINCT id AS meter_id, file_name, ingest_time, consumption,
         CAST(json_array_length(consumption, '$.nodes') AS BIGINT) AS readings,
         json_extract_string(consumption, '$.nodes[0].from') AS first_from,
         json_extract_string(consumption, '$.pageInfo.endCursor') AS end_cursor,
         CAST(json_extract(consumption, '$.pageInfo.hasNextPage') AS BOOLEAN) AS has_next_page
  FROM meter_pages
  WHERE json_valid(consumption) AND json_type(consumption) = 'OBJECT'
    AND json_type(consumption, '$.nodes') = 'ARRAY'
)
SELECT meter_id, file_name, ingest_time, readings,
       CAST(sum(readings) OVER (PARTITION BY meter_id ORDER BY ingest_time, file_name
                                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS running_total,
       first_from, end_cursor, has_next_page
FROM pages"""

KEY_AUDIT = "WITH" + SILVER_PRODUCTION + "," + SILVER_CONSUMPTION.lstrip() + "," \
    + FACTOR_HISTORY + """,
emissions_per_source AS (
  SELECT p.* FROM silver_production p
  JOIN factor_history h ON trim(p.filter_code) = h.powerplant_id AND h.is_active
)
SELECT result_name, rows, keys, rows - keys AS duplicates FROM (
  SELECT 'silver_production' AS result_name, count(*) AS rows,
         count(DISTINCT (filter_code, region, resolution, ts)) AS keys
  FROM silver_production
  UNION ALL
  SELECT 'silver_consumption', count(*), count(DISTINCT (meter_id, start_ts, end_ts))
  FROM silver_consumption
  UNION ALL
  SELECT 'emissions_per_source', count(*), count(DISTINCT (filter_code, ts, region, resolution))
  FROM emissions_per_source
  UNION ALL
  SELECT 'factor_history', count(*), count(DISTINCT (powerplant_id, valid_from))
  FROM factor_history)"""

INGEST_TIMES = """
SELECT 'grid_chunks' AS source, ingest_time, count(*) AS rows FROM grid_chunks GROUP BY ALL
UNION ALL
SELECT 'meter_pages', ingest_time, count(*) FROM meter_pages GROUP BY ALL
UNION ALL
SELECT 'factor_changes', ingest_time, count(*) FROM factor_changes GROUP BY ALL"""
