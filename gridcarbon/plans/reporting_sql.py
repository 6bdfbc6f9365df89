"""Reference SQL (DuckDB) for the reporting jobs in ``reporting``."""

from gridcarbon.plans.common_sql import (GENERATION, READINGS, SILVER_CONSUMPTION,
                                         SILVER_CONSUMPTION_LATEST, SILVER_PRODUCTION,
                                         PRODUCTION_POINTS)

_BERLIN = "timezone('Europe/Berlin', start_ts)"

MONTHLY_COST = "WITH" + SILVER_CONSUMPTION + """,
sums AS (
  SELECT month,
         round(sum(CAST(cost AS DECIMAL(18,4))), 2) AS total_cost,
         round(sum(CAST(consumption AS DECIMAL(18,4))), 2) AS consumption
  FROM silver_consumption GROUP BY month
)
SELECT month, CAST(total_cost AS DECIMAL(20,2)) AS total_cost,
       CAST(consumption AS DECIMAL(20,2)) AS consumption,
       CAST(CASE WHEN consumption <> 0
                 THEN round(CAST(total_cost AS DECIMAL(38,10)) / consumption, 3) END
            AS DECIMAL(20,3)) AS avg_cost
FROM sums"""

MONTHLY_TOTALS = "WITH" + SILVER_CONSUMPTION + """
SELECT month, sum(consumption) AS consumption, sum(cost) AS cost
FROM silver_consumption GROUP BY month"""

TOTAL_COST = "WITH" + SILVER_CONSUMPTION + """
SELECT sum(cost) AS total_cost, sum(consumption) AS consumption, count(*) AS readings
FROM silver_consumption"""

CONSUMPTION_BY_PERIOD = "WITH" + SILVER_CONSUMPTION + f"""
SELECT meter_id, CAST(date_trunc('month', {_BERLIN}) AS DATE) AS period_start,
       sum(consumption) AS consumption, sum(cost) AS cost, count(*) AS readings
FROM silver_consumption GROUP BY ALL"""

CONSUMPTION_BY_YEAR = "WITH" + SILVER_CONSUMPTION + f"""
SELECT meter_id, year({_BERLIN})::INT AS year,
       sum(consumption) AS consumption, sum(cost) AS cost, count(*) AS readings
FROM silver_consumption GROUP BY ALL"""

MONTH_SLICE = "WITH" + SILVER_CONSUMPTION + f"""
SELECT meter_id, start_ts, end_ts, consumption, cost,
       day({_BERLIN})::INT AS day, hour({_BERLIN})::INT AS hour
FROM silver_consumption
WHERE year({_BERLIN}) = 2024 AND month({_BERLIN}) = 1"""

EV_HOUSEHOLD_SPLIT = "WITH" + SILVER_CONSUMPTION + """,
split AS (
  SELECT meter_id, start_ts, end_ts, power,
         CASE WHEN power IS NULL THEN NULL WHEN power > 11 THEN 11.0::DOUBLE ELSE 0.0::DOUBLE END
           AS ev_kw,
         power - 11.0 * floor(power / 11.0) AS household_kw,
         (epoch(end_ts) - epoch(start_ts)) / 3600.0 AS hours
  FROM silver_consumption
)
SELECT meter_id, start_ts, end_ts, power, ev_kw, household_kw,
       power - ev_kw - household_kw AS unassigned_kw,
       ev_kw * hours AS ev_kwh, household_kw * hours AS household_kwh
FROM split"""

METER_PEAK_POWER_MONTHLY = "WITH" + SILVER_CONSUMPTION + f""",
m AS (
  SELECT *, year({_BERLIN})::INT AS y, month({_BERLIN})::INT AS mo
  FROM silver_consumption WHERE power IS NOT NULL
)
SELECT meter_id, y AS year, mo AS month, max(power) AS peak_kw,
       min(start_ts) FILTER (WHERE power = peak) AS peak_start,
       coalesce(sum((epoch(end_ts) - epoch(start_ts)) / 3600.0) FILTER (WHERE power > 11), 0)
         AS hours_above_11kw
FROM (SELECT *, max(power) OVER (PARTITION BY meter_id, y, mo) AS peak FROM m)
GROUP BY meter_id, y, mo"""

HOURLY_LOAD_PROFILE = "WITH" + SILVER_CONSUMPTION + f"""
SELECT meter_id, hour({_BERLIN})::INT AS hour, avg(power) AS avg_kw, count(*) AS readings
FROM silver_consumption WHERE power IS NOT NULL GROUP BY ALL"""

INGEST_LAG_REPORT = "WITH" + SILVER_CONSUMPTION + f""",
lagged AS (
  SELECT *, (epoch(ingest_time) - epoch(end_ts)) / 3600.0 AS lag_hours
  FROM silver_consumption
)
SELECT meter_id, year({_BERLIN})::INT AS year, month({_BERLIN})::INT AS month,
       count(*) AS readings, count(*) FILTER (WHERE lag_hours > 48) AS late_readings,
       max(lag_hours) AS max_lag_hours, min(lag_hours) AS min_lag_hours
FROM lagged GROUP BY ALL"""

COST_PER_KWH_MONTHLY = "WITH" + SILVER_CONSUMPTION + f""",
g AS (
  SELECT meter_id, year({_BERLIN})::INT AS year, month({_BERLIN})::INT AS month,
         sum(consumption) FILTER (WHERE consumption IS NOT NULL AND cost IS NOT NULL)
           AS consumption,
         sum(cost) FILTER (WHERE consumption IS NOT NULL AND cost IS NOT NULL) AS cost,
         count(*) FILTER (WHERE consumption IS NOT NULL AND cost IS NOT NULL) AS priced,
         count(*) AS n
  FROM silver_consumption GROUP BY ALL
)
SELECT meter_id, year, month, consumption, cost,
       CASE WHEN consumption <> 0 THEN cost / consumption END AS price,
       priced / n AS priced_share
FROM g WHERE priced > 0"""

READING_GAPS = "WITH" + SILVER_CONSUMPTION + """,
ordered AS (
  SELECT meter_id, start_ts,
         max(end_ts) OVER (PARTITION BY meter_id ORDER BY start_ts, end_ts
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM silver_consumption WHERE end_ts > start_ts
)
SELECT meter_id, prev_end AS gap_start, start_ts AS gap_end,
       (epoch(start_ts) - epoch(prev_end)) / 3600.0 AS gap_hours
FROM ordered WHERE start_ts > prev_end"""

RESUME_POINTS = "WITH" + SILVER_CONSUMPTION + """
SELECT meter_id, max(end_ts) AS resume_from, count(*) AS readings,
       max(ingest_time) AS last_ingest
FROM silver_consumption GROUP BY meter_id"""

STALE_FIRST_VERSIONS = "WITH" + SILVER_CONSUMPTION + SILVER_CONSUMPTION_LATEST.replace(
    READINGS, "") + """
SELECT f.meter_id, f.start_ts, f.end_ts,
       f.consumption AS first_consumption, l.consumption AS latest_consumption,
       f.cost AS first_cost, l.cost AS latest_cost,
       f.cost IS NULL AND l.cost IS NOT NULL AS cost_filled_later
FROM silver_consumption f
JOIN silver_consumption_latest l USING (meter_id, start_ts, end_ts)
WHERE f.consumption IS DISTINCT FROM l.consumption OR f.cost IS DISTINCT FROM l.cost"""

REDELIVERY_REPORT = "WITH" + READINGS + """,
per_key AS (
  SELECT meter_id, start_ts, end_ts, count(*) AS n,
         count(DISTINCT (consumption, cost, unit, currency)) AS versions
  FROM readings
  WHERE meter_id IS NOT NULL AND start_ts IS NOT NULL AND end_ts IS NOT NULL
  GROUP BY ALL
),
per_meter AS (
  SELECT meter_id, sum(n) AS deliveries, count(*) AS readings,
         count(*) FILTER (WHERE versions > 1) AS revised
  FROM per_key GROUP BY meter_id
),
page_counts AS (
  SELECT id AS meter_id, count(*) AS pages FROM meter_pages WHERE id IS NOT NULL GROUP BY id
)
SELECT p.meter_id, p.pages, coalesce(m.deliveries, 0)::BIGINT AS deliveries,
       coalesce(m.readings, 0)::BIGINT AS readings,
       (coalesce(m.deliveries, 0) - coalesce(m.readings, 0))::BIGINT AS redelivered,
       coalesce(m.revised, 0)::BIGINT AS revised
FROM page_counts p LEFT JOIN per_meter m USING (meter_id)"""

RESTRICTED_VIEW = "WITH" + SILVER_CONSUMPTION + f""",
granted AS (
  SELECT DISTINCT meter_id FROM access_grants
  WHERE lower(trim(consumer)) = 'grid-analytics'
)
SELECT lower(trim(m.zone)) AS zone, CAST({_BERLIN} AS DATE) AS day,
       count(DISTINCT s.meter_id) AS meters, sum(s.consumption) AS consumption
FROM silver_consumption s
LEFT JOIN meters m ON s.meter_id = m.meter_id
WHERE s.meter_id IN (SELECT meter_id FROM granted)
GROUP BY ALL
HAVING count(DISTINCT s.meter_id) >= 3"""

DAILY_PRODUCTION = "WITH" + GENERATION + """
SELECT region, resolution, year(timezone('UTC', ts))::INT AS year,
       month(timezone('UTC', ts))::INT AS month, day(timezone('UTC', ts))::INT AS day,
       sum(production) AS production
FROM generation GROUP BY ALL
ORDER BY region, resolution, year, month, day"""

MONTHLY_PRODUCTION = "WITH" + GENERATION + """
SELECT region, resolution, year(timezone('UTC', ts))::INT AS year,
       month(timezone('UTC', ts))::INT AS month, sum(production) AS production
FROM generation GROUP BY ALL"""

YEARLY_PRODUCTION = "WITH" + GENERATION + """
SELECT region, resolution, filter_code, year(timezone('UTC', ts))::INT AS year,
       sum(production) AS production, count(*) AS points
FROM generation GROUP BY ALL"""

GENERATION_MIX_DAILY = "WITH" + GENERATION + """,
per_source AS (
  SELECT region, resolution, CAST(timezone('UTC', ts) AS DATE) AS day, filter_code,
         sum(production) AS production
  FROM generation WHERE production > 0 GROUP BY ALL
)
SELECT region, resolution, day, filter_code, production,
       production / sum(production) OVER (PARTITION BY region, resolution, day) AS share
FROM per_source"""

LOAD_HISTORY = "WITH" + SILVER_PRODUCTION + """
SELECT batch_id, ingest_time, count(*) AS rows, min(ts) AS min_ts, max(ts) AS max_ts,
       count(DISTINCT filter_code) AS sources
FROM silver_production GROUP BY batch_id, ingest_time"""

REVISED_PRODUCTION_POINTS = "WITH" + PRODUCTION_POINTS + """,
per_point AS (
  SELECT filter_code, region, resolution, ts, count(*) AS n,
         count(DISTINCT [production]) AS versions,
         first(production ORDER BY ingest_time, production NULLS FIRST) IS NULL
           AND first(production ORDER BY ingest_time DESC, production DESC NULLS LAST)
               IS NOT NULL AS filled
  FROM production_points GROUP BY ALL
)
SELECT filter_code, region, resolution, count(*) AS points, CAST(sum(n) AS BIGINT) AS landings,
       count(*) FILTER (WHERE versions > 1) AS revised, count(*) FILTER (WHERE filled) AS filled
FROM per_point GROUP BY ALL"""
