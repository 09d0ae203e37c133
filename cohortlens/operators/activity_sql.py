"""Reference SQL (DuckDB dialect) for the activity jobs."""

from cohortlens.operators.phones_sql import LISTED_CTE

_HOUR_LIST = "[" + ", ".join(f'count(*) FILTER (WHERE hour("timestamp") = {h})' for h in range(24)) + "]"

EVENT_STATS_CTE = """
ev AS (SELECT DISTINCT event_id, device_id, "timestamp", longitude, latitude FROM device_events
       WHERE device_id IS NOT NULL),
hours AS (SELECT device_id, count(*) AS counts, avg(longitude) AS mean_longitude,
                 avg(latitude) AS mean_latitude, """ + _HOUR_LIST + """ AS hours
          FROM ev GROUP BY device_id)
"""

DEVICE_ACTIVITY = "WITH " + EVENT_STATS_CTE + "," + LISTED_CTE + """
SELECT l.device_id, coalesce(h.counts, -1) AS counts, coalesce(h.mean_longitude, -1) AS mean_longitude,
       coalesce(h.mean_latitude, -1) AS mean_latitude,
       coalesce(h.hours, list_transform(range(24), lambda x: CAST(-1 AS BIGINT))) AS hours
FROM listed l LEFT JOIN hours h USING (device_id)
"""

HOUR_VECTOR = "WITH " + EVENT_STATS_CTE + " SELECT device_id, hours FROM hours"
