"""Reference SQL (DuckDB) for the factor, intensity and attribution jobs in ``emissions``."""

from gridcarbon.plans.common_sql import (AVERAGE_INTENSITY, FACTOR_HISTORY, LOCAL_INTENSITY,
                                         MERIT_ORDER_INTENSITY, READING_SLOTS,
                                         SILVER_CONSUMPTION, SILVER_PRODUCTION,
                                         WORST_EMITTER_INTENSITY, household)

_EMISSIONS_PER_SOURCE = "WITH" + SILVER_PRODUCTION + "," + FACTOR_HISTORY + """,
emissions_per_source AS (
  SELECT p.filter_code, p.region, p.resolution, p.ts, p.production, p.ingest_time,
         h.g_per_kwh, h.g_per_kwh * p.production AS emission_per_source
  FROM silver_production p
  JOIN factor_history h ON trim(p.filter_code) = h.powerplant_id AND h.is_active
)"""

EMISSIONS_PER_SOURCE = _EMISSIONS_PER_SOURCE + """
SELECT * FROM emissions_per_source"""

EMISSION_TIMELINE = _EMISSIONS_PER_SOURCE + """
SELECT filter_code, region, resolution, ts,
       strftime(timezone('UTC', ts), '%Y-%m-%d %H:%M:%S') AS time_text,
       production, emission_per_source
FROM emissions_per_source"""

_AS_OF_ALL = "WITH" + SILVER_PRODUCTION + "," + FACTOR_HISTORY + """,
as_of_all AS (
  SELECT p.filter_code, p.region, p.resolution, p.ts, p.production, h.g_per_kwh, h.valid_from,
         h.g_per_kwh * p.production AS emission_per_source
  FROM silver_production p
  LEFT JOIN factor_history h
    ON trim(p.filter_code) = h.powerplant_id
   AND h.valid_from <= CAST(timezone('UTC', p.ts) AS DATE)
   AND CAST(timezone('UTC', p.ts) AS DATE) < h.valid_to
)"""

EMISSIONS_PER_SOURCE_AS_OF = _AS_OF_ALL + """
SELECT * FROM as_of_all"""

DAILY_EMISSIONS_PER_SOURCE = _AS_OF_ALL + """
SELECT region, resolution, filter_code, CAST(timezone('UTC', ts) AS DATE) AS day,
       sum(production) AS production, sum(emission_per_source) AS emissions_kg
FROM as_of_all GROUP BY ALL"""

AVERAGE_INTENSITY_SQL = "WITH" + AVERAGE_INTENSITY + """
SELECT * FROM average_intensity"""

MERIT_ORDER_INTENSITY_SQL = "WITH" + AVERAGE_INTENSITY + MERIT_ORDER_INTENSITY + """
SELECT * FROM merit_order_intensity"""

WORST_EMITTER_INTENSITY_SQL = "WITH" + AVERAGE_INTENSITY + WORST_EMITTER_INTENSITY + """
SELECT * FROM worst_emitter_intensity"""

LOCAL_INTENSITY_SQL = "WITH" + AVERAGE_INTENSITY + LOCAL_INTENSITY + """
SELECT * FROM local_intensity"""

_ALL_INTENSITIES = ("WITH" + AVERAGE_INTENSITY + MERIT_ORDER_INTENSITY + WORST_EMITTER_INTENSITY
                    + LOCAL_INTENSITY)

INTENSITY_MODELS_COMPARE = _ALL_INTENSITIES + """
SELECT a.region, a.resolution, a.ts, a.intensity AS avg_g, m.intensity AS merit_g,
       w.intensity AS worst_g, l.intensity AS local_g
FROM average_intensity a
JOIN merit_order_intensity m USING (region, resolution, ts)
JOIN worst_emitter_intensity w USING (region, resolution, ts)
JOIN local_intensity l USING (region, resolution, ts)"""

_SLOTS = "WITH" + SILVER_CONSUMPTION + READING_SLOTS

READINGS_TO_SLOTS = _SLOTS + """
SELECT * FROM readings_to_slots"""

# Meters join intensities of regions under one spelling, whichever the latest landing of a point has.
_PLACED_INTENSITIES = _ALL_INTENSITIES.replace("parts[2] AS region", "lower(trim(parts[2])) AS region")

_WITH_SLOTS_AND_INTENSITIES = _PLACED_INTENSITIES + "," + SILVER_CONSUMPTION.lstrip() + READING_SLOTS

HOUSEHOLD_EMISSIONS_AVERAGE = _WITH_SLOTS_AND_INTENSITIES + household("average_intensity",
                                                                      "region")

HOUSEHOLD_EMISSIONS_MERIT_ORDER = _WITH_SLOTS_AND_INTENSITIES + household(
    "merit_order_intensity", "region")

HOUSEHOLD_EMISSIONS_WORST_EMITTER = _WITH_SLOTS_AND_INTENSITIES + household(
    "worst_emitter_intensity", "region")

HOUSEHOLD_EMISSIONS_LOCAL = _WITH_SLOTS_AND_INTENSITIES + household("local_intensity", "zone")


def _as_cte(name: str, select_sql: str) -> str:
    body = select_sql.split("household_slots AS (", 1)[1]
    slots, final = body.split("\n)\nSELECT", 1)
    return (f",\n{name}_slots AS ({slots}\n),\n{name} AS (SELECT"
            + final.replace("FROM household_slots", f"FROM {name}_slots") + "\n)")


FLEET_EMISSIONS_BY_ZONE = (
    _WITH_SLOTS_AND_INTENSITIES
    + _as_cte("h_avg", household("average_intensity", "region"))
    + _as_cte("h_merit", household("merit_order_intensity", "region"))
    + _as_cte("h_worst", household("worst_emitter_intensity", "region"))
    + _as_cte("h_local", household("local_intensity", "zone"))
    + """
SELECT lower(trim(m.zone)) AS zone, a.year, a.month, count(DISTINCT a.meter_id) AS meters,
       sum(a.kwh) AS kwh, sum(a.emissions_g) AS avg_g, sum(b.emissions_g) AS merit_g,
       sum(c.emissions_g) AS worst_g, sum(d.emissions_g) AS local_g
FROM h_avg a
JOIN h_merit b USING (meter_id, year, month)
JOIN h_worst c USING (meter_id, year, month)
JOIN h_local d USING (meter_id, year, month)
LEFT JOIN meters m ON a.meter_id = m.meter_id
GROUP BY ALL""")

EV_EMISSIONS_MONTHLY = "WITH" + AVERAGE_INTENSITY + "," + SILVER_CONSUMPTION.lstrip() + """,
ev AS (
  SELECT meter_id, start_ts, end_ts,
         CASE WHEN power > 11 THEN 11.0 ELSE 0.0 END
           * (epoch(end_ts) - epoch(start_ts)) / 3600.0 AS ev_kwh
  FROM silver_consumption WHERE power IS NOT NULL
),
ev_parts AS (
  SELECT meter_id, start_ts, end_ts, ev_kwh,
         unnest(generate_series(time_bucket(INTERVAL 1 HOUR, start_ts),
                                time_bucket(INTERVAL 1 HOUR, end_ts - INTERVAL 1 MICROSECOND),
                                INTERVAL 1 HOUR)) AS slot_ts
  FROM ev WHERE ev_kwh > 0 AND end_ts > start_ts
),
ev_slots AS (
  SELECT meter_id, slot_ts,
         sum(ev_kwh * (epoch(least(end_ts, slot_ts + INTERVAL 1 HOUR))
                       - epoch(greatest(start_ts, slot_ts)))
             / (epoch(end_ts) - epoch(start_ts))) AS kwh
  FROM ev_parts GROUP BY ALL
),
attributed AS (
  SELECT s.meter_id, s.slot_ts, s.kwh, i.intensity
  FROM ev_slots s
  LEFT JOIN meters m ON s.meter_id = m.meter_id
  LEFT JOIN (SELECT lower(trim(region)) AS place, ts, intensity FROM average_intensity
             WHERE resolution = 'hour') i
    ON lower(trim(m.region)) = i.place AND s.slot_ts = i.ts
)
SELECT meter_id, year(timezone('Europe/Berlin', slot_ts))::INT AS year,
       month(timezone('Europe/Berlin', slot_ts))::INT AS month,
       sum(kwh) AS ev_kwh,
       sum(CASE WHEN intensity IS NOT NULL THEN kwh * intensity END) AS ev_emissions_g,
       coalesce(sum(CASE WHEN intensity IS NULL THEN kwh END), 0) AS unattributed_ev_kwh
FROM attributed GROUP BY ALL
HAVING sum(kwh) > 0"""

HOUSEHOLD_EMISSIONS_YEARLY = _WITH_SLOTS_AND_INTENSITIES + """,
yearly_slots AS (
  SELECT s.meter_id, s.slot_ts, s.kwh, c.avg_g, c.merit_g, c.worst_g, l.intensity AS local_g
  FROM readings_to_slots s
  LEFT JOIN meters m ON s.meter_id = m.meter_id
  LEFT JOIN (SELECT lower(trim(a.region)) AS place, a.ts, a.intensity AS avg_g,
                    mo.intensity AS merit_g, w.intensity AS worst_g
             FROM average_intensity a
             JOIN merit_order_intensity mo USING (region, resolution, ts)
             JOIN worst_emitter_intensity w USING (region, resolution, ts)
             WHERE a.resolution = 'hour') c
    ON lower(trim(m.region)) = c.place AND s.slot_ts = c.ts
  LEFT JOIN (SELECT lower(trim(region)) AS place, ts, intensity FROM local_intensity
             WHERE resolution = 'hour') l
    ON lower(trim(m.zone)) = l.place AND s.slot_ts = l.ts
)
SELECT meter_id, year(timezone('Europe/Berlin', slot_ts))::INT AS year, sum(kwh) AS kwh,
       sum(kwh * avg_g) AS avg_g, sum(kwh * merit_g) AS merit_g, sum(kwh * worst_g) AS worst_g,
       sum(kwh * local_g) AS local_g,
       coalesce(sum(CASE WHEN avg_g IS NULL THEN kwh END), 0) AS unattributed_kwh
FROM yearly_slots GROUP BY ALL"""

INTENSITY_HOURLY_PROFILE = "WITH" + AVERAGE_INTENSITY + """
SELECT region, resolution, hour(timezone('Europe/Berlin', ts))::INT AS hour,
       avg(intensity) AS avg_g, min(intensity) AS min_g, max(intensity) AS max_g,
       count(intensity) AS slots
FROM average_intensity GROUP BY ALL"""
