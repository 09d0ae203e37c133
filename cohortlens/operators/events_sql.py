"""Reference SQL (DuckDB dialect) for the event jobs, over views named after the tables.

Each statement states what its job returns; the tests compare the Spark job with it.
"""

ACTIVE_APP_EVENTS = """
SELECT event_id, app_id, is_installed, is_active FROM app_events WHERE is_active = 1
"""

COMPLETE_EVENTS = """
SELECT DISTINCT event_id, device_id, "timestamp", longitude, latitude
FROM device_events
WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL AND longitude IS NOT NULL
  AND latitude IS NOT NULL AND event_id IN (SELECT event_id FROM app_events)
"""

DEVICE_EVENT_HISTORY = """
WITH d AS (SELECT device_id FROM device_events WHERE device_id IS NOT NULL ORDER BY event_id LIMIT 1),
ev AS (SELECT DISTINCT event_id, "timestamp", longitude, latitude FROM device_events
       WHERE device_id = (SELECT device_id FROM d))
SELECT ev.event_id, ev."timestamp", ev.longitude, ev.latitude,
       coalesce(list_sort(list(DISTINCT a.app_id) FILTER (WHERE a.app_id IS NOT NULL)), []::VARCHAR[]) AS apps,
       coalesce(list_sort(list(DISTINCT a.app_id) FILTER (WHERE a.is_active = 1)), []::VARCHAR[]) AS active_apps
FROM ev LEFT JOIN app_events a USING (event_id)
GROUP BY ev.event_id, ev."timestamp", ev.longitude, ev.latitude
"""

APP_EVENT_DEVICES = """
SELECT a.event_id, a.app_id, a.is_installed, a.is_active, e.device_id
FROM app_events a LEFT JOIN (SELECT DISTINCT event_id, device_id FROM device_events) e USING (event_id)
"""

ORPHAN_APP_EVENTS = """
SELECT event_id, count(*) AS "rows", count(DISTINCT app_id) AS apps
FROM app_events WHERE event_id NOT IN (SELECT event_id FROM device_events)
GROUP BY event_id
"""

DEDUP_DEVICE_EVENTS = """
SELECT DISTINCT event_id, device_id, "timestamp", longitude, latitude FROM device_events
WHERE "timestamp" >= TIMESTAMP '2025-09-01 00:00:00' AND "timestamp" < TIMESTAMP '2025-09-08 00:00:00'
"""

HOURLY_EVENT_VOLUME = """
SELECT date_trunc('hour', "timestamp") AS window_start, count(DISTINCT event_id) AS events,
       count(DISTINCT device_id) AS devices
FROM device_events GROUP BY 1
"""
