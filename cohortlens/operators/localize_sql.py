"""Reference SQL (DuckDB dialect) for event localization."""

from cohortlens.operators.spatial_sql import POINT_ZONES_CTE

ZONED_EVENTS_CTE = POINT_ZONES_CTE + """,
ev AS (SELECT DISTINCT event_id, device_id, "timestamp", longitude, latitude FROM device_events),
ez AS (SELECT ev.*, z.zone AS own FROM ev LEFT JOIN point_zone z ON ev.longitude = z.lon AND ev.latitude = z.lat),
home AS (SELECT device_id, arg_min(own, event_id) AS home FROM ez
         WHERE own IS NOT NULL AND device_id IS NOT NULL GROUP BY device_id),
zoned AS (SELECT ez.*, coalesce(own, home, 'None') AS timezone FROM ez LEFT JOIN home USING (device_id))
"""

LOCALIZED_CTE = ZONED_EVENTS_CTE + """,
localized AS (
  SELECT z.event_id, z.device_id, z."timestamp", z.longitude, z.latitude, z.timezone,
         CAST(((hour(z."timestamp") + CASE WHEN z.timezone = 'None' THEN 0 ELSE o."offset" END) % 24 + 24) % 24
              AS INTEGER) AS local_hour
  FROM zoned z LEFT JOIN timezone_offsets o ON o.zone = z.timezone)
"""

LOCALIZE_EVENTS = "WITH " + LOCALIZED_CTE + " SELECT * FROM localized"

DEVICE_HOME_ZONE = "WITH " + ZONED_EVENTS_CTE + """
SELECT device_id, arg_min(own, event_id) FILTER (WHERE own IS NOT NULL) AS home_zone,
       count(own) AS located_events, CAST(count(DISTINCT own) AS INTEGER) AS zones
FROM ez WHERE device_id IS NOT NULL GROUP BY device_id
"""

LOCALIZE_EVENTS_IANA = "WITH " + ZONED_EVENTS_CTE + """
SELECT event_id, device_id, timezone,
       CASE WHEN timezone = 'None' THEN "timestamp"
            ELSE timezone(timezone, timezone('Asia/Shanghai', "timestamp")) END AS local_time,
       CAST(hour(CASE WHEN timezone = 'None' THEN "timestamp"
            ELSE timezone(timezone, timezone('Asia/Shanghai', "timestamp")) END) AS INTEGER) AS local_hour
FROM zoned
"""

DEVICE_LOCAL_HOURS = "WITH " + LOCALIZED_CTE + """
SELECT device_id, 'local_hour:' || local_hour AS feature, CAST(count(*) AS DOUBLE) AS value
FROM localized WHERE device_id IS NOT NULL GROUP BY device_id, local_hour
"""
