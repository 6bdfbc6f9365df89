"""DuckDB CTEs shared by the reference SQL of the jobs.

The reference SQL states what a job returns, over the input tables
registered as views under their names; tests compare each Spark job with
it. These fragments build the layers (bronze, silver, history) the way the
jobs' descriptions define them.
"""

BRONZE_PRODUCTION = """
bronze_production AS (
  SELECT file_name,
         parts[1] AS filter_code, parts[2] AS region, parts[3] AS resolution,
         timezone('UTC', coalesce(try_strptime(parts[4], '%Y%m%dT%H%M%S'),
                                  try_strptime(parts[4], '%Y-%m-%dT%H:%M:%S'))) AS chunk_start,
         meta_data, series, _rescued_data, ingest_time
  FROM (SELECT *, string_split(url_decode(regexp_extract(file_name, '[^/]*$')), '_') AS parts
        FROM grid_chunks)
)"""

PRODUCTION_POINTS = BRONZE_PRODUCTION + """,
production_points AS (
  SELECT filter_code, region, resolution,
         timezone('UTC', make_timestamp(try_cast(pair[1] AS BIGINT) * 1000)) AS ts,
         CASE WHEN isnan(try_cast(pair[2] AS DOUBLE)) THEN NULL
              ELSE try_cast(pair[2] AS DOUBLE) END AS production,
         chunk_start, meta_data, _rescued_data, ingest_time
  FROM (SELECT *, unnest(series) AS pair FROM bronze_production)
  WHERE try_cast(pair[1] AS BIGINT) IS NOT NULL
)"""

SILVER_PRODUCTION = PRODUCTION_POINTS + """,
silver_production AS (
  SELECT filter_code, region, resolution, ts, production, chunk_start, meta_data,
         _rescued_data, ingest_time, -1::BIGINT AS batch_id
  FROM production_points
  QUALIFY row_number() OVER (
    PARTITION BY filter_code, region, resolution, ts
    ORDER BY ingest_time DESC, production DESC NULLS LAST, chunk_start DESC NULLS LAST,
             meta_data DESC NULLS LAST, _rescued_data DESC NULLS LAST) = 1
)"""

GENERATION = SILVER_PRODUCTION + """,
generation AS (
  SELECT * FROM silver_production
  WHERE filter_code IN (SELECT filter_code FROM series_codes WHERE kind = 'generation')
)"""

READINGS = """
pages AS (
  SELECT file_name, id AS meter_id, ingest_time,
         CASE WHEN json_valid(consumption) AND json_type(consumption) = 'OBJECT'
                   AND json_type(consumption, '$.nodes') = 'ARRAY'
              THEN from_json(json_extract(consumption, '$.nodes'), '["JSON"]') END AS nodes
  FROM meter_pages
),
readings AS (
  SELECT file_name, meter_id, ingest_time,
         try_cast(n->>'from' AS TIMESTAMPTZ) AS start_ts,
         try_cast(n->>'to' AS TIMESTAMPTZ) AS end_ts,
         try_cast(n->>'consumption' AS DOUBLE) AS consumption,
         n->>'consumptionUnit' AS unit,
         try_cast(n->>'cost' AS DOUBLE) AS cost,
         n->>'currency' AS currency
  FROM (SELECT file_name, meter_id, ingest_time, unnest(nodes) AS n FROM pages)
)"""


def _silver_consumption(name: str, direction: str) -> str:
    nulls = "NULLS FIRST" if direction == "ASC" else "NULLS LAST"
    return f""",
{name} AS (
  SELECT meter_id, start_ts, end_ts, consumption, unit, cost, currency, ingest_time,
         year(timezone('Europe/Berlin', start_ts))::INT AS year,
         month(timezone('Europe/Berlin', start_ts))::INT AS month,
         day(timezone('Europe/Berlin', start_ts))::INT AS day,
         CASE WHEN consumption IS NOT NULL AND epoch(end_ts) > epoch(start_ts)
              THEN consumption * 3600.0 / (epoch(end_ts) - epoch(start_ts)) END AS power,
         -1::BIGINT AS batch_id
  FROM readings
  WHERE meter_id IS NOT NULL AND start_ts IS NOT NULL AND end_ts IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY meter_id, start_ts, end_ts
    ORDER BY ingest_time {direction}, file_name {direction}, consumption {direction} {nulls},
             unit {direction} {nulls}, cost {direction} {nulls}, currency {direction} {nulls}) = 1
)"""


SILVER_CONSUMPTION = READINGS + _silver_consumption("silver_consumption", "ASC")

SILVER_CONSUMPTION_LATEST = READINGS + _silver_consumption("silver_consumption_latest", "DESC")

FACTOR_HISTORY = """
factor_counted AS (
  SELECT trim(powerplant_id) AS powerplant_id, effective_date, ingest_time, g_per_kwh,
         powerplant_name
  FROM factor_changes
  WHERE g_per_kwh IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trim(powerplant_id), effective_date
                             ORDER BY ingest_time DESC, g_per_kwh DESC,
                                      powerplant_name DESC NULLS LAST) = 1
),
factor_versions AS (
  SELECT * FROM (
    SELECT *, lag(g_per_kwh) OVER (PARTITION BY powerplant_id ORDER BY effective_date) AS prev
    FROM factor_counted)
  WHERE prev IS NULL OR prev <> g_per_kwh
),
factor_history AS (
  SELECT powerplant_id, powerplant_name, g_per_kwh, ingest_time,
         effective_date AS valid_from,
         coalesce(lead(effective_date) OVER w, DATE '9999-01-01') AS valid_to,
         lead(effective_date) OVER w IS NULL AS is_active,
         -1::BIGINT AS batch_id
  FROM factor_versions
  WINDOW w AS (PARTITION BY powerplant_id ORDER BY effective_date)
)"""

GENERATION_AS_OF = GENERATION + "," + FACTOR_HISTORY + """,
generation_as_of AS (
  SELECT g.filter_code, g.region, g.resolution, g.ts, g.production, h.g_per_kwh, h.valid_from,
         h.g_per_kwh * g.production AS emission_per_source
  FROM generation g
  LEFT JOIN factor_history h
    ON trim(g.filter_code) = h.powerplant_id
   AND h.valid_from <= CAST(timezone('UTC', g.ts) AS DATE)
   AND CAST(timezone('UTC', g.ts) AS DATE) < h.valid_to
)"""

AVERAGE_INTENSITY = GENERATION_AS_OF + """,
average_intensity AS (
  SELECT region, resolution, ts,
         sum(CASE WHEN production > 0 AND g_per_kwh IS NOT NULL THEN production * g_per_kwh END)
           / sum(CASE WHEN production > 0 AND g_per_kwh IS NOT NULL THEN production END)
           AS intensity,
         coalesce(sum(CASE WHEN production > 0 AND g_per_kwh IS NOT NULL THEN production END), 0)
           / sum(CASE WHEN production > 0 THEN production END) AS covered_share
  FROM generation_as_of
  GROUP BY region, resolution, ts
)"""

MERIT_ORDER_INTENSITY = """,
merit_candidates AS (
  SELECT a.region, a.resolution, a.ts, a.filter_code, a.g_per_kwh, r.merit_rank
  FROM generation_as_of a JOIN merit_ranks r ON a.filter_code = r.filter_code
  WHERE a.production > 0 AND a.g_per_kwh IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY a.region, a.resolution, a.ts
                             ORDER BY r.merit_rank DESC, a.g_per_kwh DESC, a.filter_code) = 1
),
merit_order_intensity AS (
  SELECT s.region, s.resolution, s.ts, m.g_per_kwh AS intensity, m.filter_code AS marginal_code
  FROM (SELECT DISTINCT region, resolution, ts FROM generation_as_of) s
  LEFT JOIN merit_candidates m USING (region, resolution, ts)
)"""

WORST_EMITTER_INTENSITY = """,
worst_emitter_intensity AS (
  SELECT region, resolution, ts,
         max(CASE WHEN production > 0 AND g_per_kwh IS NOT NULL THEN g_per_kwh END) AS intensity
  FROM generation_as_of
  GROUP BY region, resolution, ts
)"""

LOCAL_INTENSITY = """,
redispatch AS (
  SELECT filter_code, lower(trim(region)) AS region_key, resolution, ts,
         sum(coalesce(delta, 0)) AS delta
  FROM redispatch_moves
  GROUP BY ALL
),
adjusted AS (
  SELECT a.*, CASE WHEN a.production IS NULL THEN NULL
                   ELSE greatest(a.production + coalesce(r.delta, 0), 0) END AS p2
  FROM generation_as_of a
  LEFT JOIN redispatch r
    ON a.filter_code = r.filter_code AND lower(trim(a.region)) = r.region_key
   AND a.resolution = r.resolution AND a.ts = r.ts
),
local_intensity AS (
  SELECT region, resolution, ts,
         sum(CASE WHEN p2 > 0 AND g_per_kwh IS NOT NULL THEN p2 * g_per_kwh END)
           / sum(CASE WHEN p2 > 0 AND g_per_kwh IS NOT NULL THEN p2 END) AS intensity
  FROM adjusted
  GROUP BY region, resolution, ts
)"""

READING_SLOTS = """,
slot_parts AS (
  SELECT meter_id, start_ts, end_ts, consumption,
         unnest(generate_series(time_bucket(INTERVAL 1 HOUR, start_ts),
                                time_bucket(INTERVAL 1 HOUR, end_ts - INTERVAL 1 MICROSECOND),
                                INTERVAL 1 HOUR)) AS slot_ts
  FROM silver_consumption
  WHERE consumption IS NOT NULL AND end_ts > start_ts
),
readings_to_slots AS (
  SELECT meter_id, slot_ts,
         sum(consumption * (epoch(least(end_ts, slot_ts + INTERVAL 1 HOUR))
                            - epoch(greatest(start_ts, slot_ts)))
             / (epoch(end_ts) - epoch(start_ts))) AS kwh
  FROM slot_parts
  GROUP BY meter_id, slot_ts
)"""


def household(intensity_cte: str, place: str) -> str:
    """Monthly household emissions over ``readings_to_slots`` and an intensity CTE.

    ``place`` is the meters column whose trimmed, lower-cased text matches the
    intensity region ('region' or 'zone').
    """
    return f""",
household_slots AS (
  SELECT s.meter_id, s.slot_ts, s.kwh, i.intensity
  FROM readings_to_slots s
  LEFT JOIN meters m ON s.meter_id = m.meter_id
  LEFT JOIN (SELECT lower(trim(region)) AS place, ts, intensity FROM {intensity_cte}
             WHERE resolution = 'hour') i
    ON lower(trim(m.{place})) = i.place AND s.slot_ts = i.ts
)
SELECT meter_id,
       year(timezone('Europe/Berlin', slot_ts))::INT AS year,
       month(timezone('Europe/Berlin', slot_ts))::INT AS month,
       sum(kwh) AS kwh,
       sum(CASE WHEN intensity IS NOT NULL THEN kwh * intensity END) AS emissions_g,
       coalesce(sum(CASE WHEN intensity IS NULL THEN kwh END), 0) AS unattributed_kwh
FROM household_slots
GROUP BY ALL"""
