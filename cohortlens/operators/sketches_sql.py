"""Exact values (DuckDB dialect) that the approximate aggregates estimate."""

APP_REACH_EXACT = """
SELECT a.app_id, count(DISTINCT e.device_id) AS est_devices
FROM app_events a LEFT JOIN device_events e USING (event_id)
GROUP BY a.app_id
"""

APP_ROWS_EXACT = "SELECT app_id, count(*) AS est_rows FROM app_events GROUP BY app_id"

EVENTS_PER_DEVICE_EXACT = """
SELECT device_id, count(DISTINCT event_id) AS n FROM device_events
WHERE device_id IS NOT NULL GROUP BY device_id
"""
