"""Reference SQL for the core tables, written for DuckDB over views named like the input tables.

These statements restate what the Spark jobs compute in plain set-based SQL
(cross joins and all), so tests can compare the distributed plans against an
independent formulation on small inputs. They are not used by the jobs.
"""

from __future__ import annotations

# Great-circle distance on a sphere of radius 6,371,008.8 m, as a SQL macro body.
_R = "6371008.8"


def _haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (f"pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
         f"* pow(sin(radians({lon2} - {lon1}) / 2), 2)")
    # CASE rather than least/greatest: those skip nulls, and a null coordinate must give a null distance.
    return f"(2 * {_R} * asin(sqrt(CASE WHEN ({a}) > 1.0 THEN 1.0 WHEN ({a}) < 0.0 THEN 0.0 ELSE ({a}) END)))"


DEDUP_EXACT = """
SELECT DISTINCT id, datetime, latitude, longitude, device_os FROM pings
"""

LARGE_DRIFT_KEYS = f"""
SELECT id, datetime FROM ({DEDUP_EXACT}) d
GROUP BY id, datetime
HAVING max(latitude) - min(latitude) >= 0.01 OR max(longitude) - min(longitude) >= 0.01
"""

MASTER_PINGS = f"""
WITH d AS ({DEDUP_EXACT}),
k AS (
  SELECT id, datetime,
         max(latitude) - min(latitude) AS dlat, max(longitude) - min(longitude) AS dlon,
         avg(latitude) AS latitude, avg(longitude) AS longitude, any_value(device_os) AS device_os
  FROM d GROUP BY id, datetime
)
SELECT id, datetime, latitude, longitude, device_os FROM k
WHERE id IS NULL OR datetime IS NULL OR NOT (coalesce(dlat >= 0.01, false) OR coalesce(dlon >= 0.01, false))
"""

PING_TRANSITIONS = f"""
WITH m AS ({MASTER_PINGS}),
p AS (
  SELECT id, datetime, latitude, longitude,
         lag(datetime) OVER w AS prev_datetime,
         lag(latitude) OVER w AS prev_latitude,
         lag(longitude) OVER w AS prev_longitude
  FROM m WINDOW w AS (PARTITION BY id ORDER BY datetime NULLS FIRST)
),
s AS (
  SELECT id, datetime, prev_datetime,
         {_haversine('prev_latitude', 'prev_longitude', 'latitude', 'longitude')} AS distance_meters,
         CAST(trunc((epoch_us(datetime) - epoch_us(prev_datetime)) / 1000000.0) AS BIGINT) AS time_diff_seconds
  FROM p
)
SELECT id, datetime, prev_datetime, distance_meters, time_diff_seconds,
       (distance_meters / 1000.0) / (time_diff_seconds / 3600.0) AS implied_speed_kmh
FROM s WHERE prev_datetime IS NOT NULL AND time_diff_seconds > 0
"""

FINAL_PINGS = f"""
WITH m AS ({MASTER_PINGS}),
t AS ({PING_TRANSITIONS})
SELECT m.* FROM m
WHERE NOT EXISTS (
  SELECT 1 FROM t
  WHERE t.id IS NOT DISTINCT FROM m.id AND t.datetime = m.datetime AND t.implied_speed_kmh > 110
)
"""

GRID_DENSITY = f"""
SELECT round(latitude, 3) AS grid_lat, round(longitude, 3) AS grid_long,
       count(*) AS point_count, count(DISTINCT id) AS unique_devices
FROM ({MASTER_PINGS}) m GROUP BY 1, 2
"""

EXPOSURE_PROXIMITY = f"""
WITH f AS ({FINAL_PINGS}),
pairs AS (
  SELECT b.uuid AS billboard_id, b.name AS billboard_name, f.id AS device_id, f.datetime,
         {_haversine('f.latitude', 'f.longitude', 'b.latitude', 'b.longitude')} AS distance_meters
  FROM billboards b CROSS JOIN f
  WHERE b.latitude IS NOT NULL AND b.longitude IS NOT NULL
    AND f.latitude IS NOT NULL AND f.longitude IS NOT NULL
)
SELECT billboard_id, billboard_name, device_id, datetime, distance_meters,
       distance_meters <= 50 AS within_50m, distance_meters <= 100 AS within_100m
FROM pairs WHERE distance_meters <= 100
"""


def _summary(radius: int) -> str:
    return f"""
WITH p AS ({EXPOSURE_PROXIMITY})
SELECT billboard_id, billboard_name, count(*) AS impressions, count(DISTINCT device_id) AS reach,
       CASE WHEN count(DISTINCT device_id) = 0 THEN NULL
            ELSE CAST(floor((200 * count(*) + count(DISTINCT device_id)) / (2.0 * count(DISTINCT device_id)))
                      AS DOUBLE) / 100 END AS frequency
FROM p WHERE distance_meters <= {radius}
GROUP BY billboard_id, billboard_name
"""


EXPOSURE_SUMMARY_100M = _summary(100)
EXPOSURE_SUMMARY_50M = _summary(50)

OPPORTUNITY_GAP = f"""
WITH g AS ({GRID_DENSITY}),
b AS (SELECT latitude, longitude FROM billboards WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
n AS (
  SELECT g.grid_lat, g.grid_long, min({_haversine('g.grid_lat', 'g.grid_long', 'b.latitude', 'b.longitude')}) AS d
  FROM g CROSS JOIN b WHERE g.grid_lat IS NOT NULL AND g.grid_long IS NOT NULL
  GROUP BY 1, 2
)
SELECT g.grid_lat, g.grid_long, g.point_count, g.unique_devices,
       n.d AS distance_to_nearest_billboard, coalesce(n.d > 500, false) AS is_opportunity_gap
FROM g LEFT JOIN n ON g.grid_lat IS NOT DISTINCT FROM n.grid_lat AND g.grid_long IS NOT DISTINCT FROM n.grid_long
WHERE EXISTS (SELECT 1 FROM billboards)
"""

HOURLY_ACTIVITY = f"""
SELECT CAST(hour(datetime) AS INTEGER) AS hour_of_day, count(*) AS total_records, count(DISTINCT id) AS unique_devices
FROM ({MASTER_PINGS}) m GROUP BY 1
"""

OS_DISTRIBUTION = """
SELECT device_os, count(*) AS total_record FROM pings GROUP BY device_os
"""

RECORDS_PER_DEVICE = f"""
SELECT id, count(*) AS record_count FROM ({MASTER_PINGS}) m GROUP BY id
"""

PING_BATCH_COUNTS = """
SELECT b.batch_id, b.provider, b.file_name, b.declared_rows,
       coalesce(c.n, 0) AS loaded_rows, coalesce(c.n, 0) = b.declared_rows AS count_matches
FROM ping_batches b LEFT JOIN (SELECT batch_id, count(*) AS n FROM pings GROUP BY batch_id) c USING (batch_id)
"""

ALL = {
    "dedup_exact": DEDUP_EXACT,
    "large_drift_keys": LARGE_DRIFT_KEYS,
    "reconcile_pings": MASTER_PINGS,
    "ping_transitions": PING_TRANSITIONS,
    "drop_speed_anomalies": FINAL_PINGS,
    "grid_density": GRID_DENSITY,
    "exposure_proximity": EXPOSURE_PROXIMITY,
    "exposure_summary_100m": EXPOSURE_SUMMARY_100M,
    "exposure_summary_50m": EXPOSURE_SUMMARY_50M,
    "opportunity_gap": OPPORTUNITY_GAP,
    "hourly_activity": HOURLY_ACTIVITY,
    "os_distribution": OS_DISTRIBUTION,
    "records_per_device": RECORDS_PER_DEVICE,
    "ingest_pings": PING_BATCH_COUNTS,
}
