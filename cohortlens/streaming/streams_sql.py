"""Reference SQL (DuckDB dialect) for the streams: what the final tables hold after the whole stream."""

from cohortlens.operators.activity_sql import EVENT_STATS_CTE
from cohortlens.operators.events_sql import HOURLY_EVENT_VOLUME
from cohortlens.operators.localize_sql import LOCALIZE_EVENTS

STREAM_LOCALIZE_EVENTS = LOCALIZE_EVENTS

STREAM_DEVICE_ACTIVITY = "WITH " + EVENT_STATS_CTE + " SELECT * FROM hours"

STREAM_HOURLY_VOLUME = HOURLY_EVENT_VOLUME

STREAM_DEVICE_APPS_UPSERT = """
WITH e AS (SELECT DISTINCT event_id, device_id, "timestamp" FROM device_events WHERE device_id IS NOT NULL)
SELECT e.device_id, a.app_id, count(DISTINCT a.event_id) AS events,
       count(DISTINCT a.event_id) FILTER (WHERE a.is_active = 1) AS active_events,
       min(e."timestamp") AS first_seen
FROM app_events a JOIN e USING (event_id)
GROUP BY 1, 2
"""

STREAM_APP_EVENTS_INGEST = """
SELECT event_id, app_id, CAST(is_installed AS BOOLEAN) AS is_installed, CAST(is_active AS BOOLEAN) AS is_active
FROM app_events
WHERE coalesce(is_installed IN (0, 1), true) AND coalesce(is_active IN (0, 1), true)
"""
