"""Reference SQL (DuckDB dialect) for the label jobs."""

CLEAN_LABEL_CATEGORIES = """
SELECT label_id, regexp_replace(category, '[,"]', '', 'g') AS category FROM label_categories
"""

LABEL_APP_EVENTS = """
SELECT a.event_id, a.app_id, a.is_installed, a.is_active, l.label_id
FROM app_events a
LEFT JOIN (SELECT DISTINCT app_id, label_id FROM app_labels WHERE label_id IS NOT NULL) l USING (app_id)
"""

EVENT_LABEL_PRESENCE = """
SELECT DISTINCT a.event_id, l.label_id
FROM app_events a JOIN app_labels l USING (app_id)
WHERE a.is_active = 1 AND l.label_id IS NOT NULL
"""

DEVICE_LABEL_ACTIVITY = """
WITH p AS (SELECT DISTINCT a.event_id, l.label_id FROM app_events a JOIN app_labels l USING (app_id)
           WHERE a.is_active = 1 AND l.label_id IS NOT NULL),
e AS (SELECT DISTINCT event_id, device_id FROM device_events WHERE device_id IS NOT NULL)
SELECT e.device_id, p.label_id, count(*) AS events FROM p JOIN e USING (event_id) GROUP BY 1, 2
"""

APP_LABEL_SETS = """
SELECT app_id,
       coalesce(list_sort(list(DISTINCT 'label_id:' || label_id) FILTER (WHERE label_id IS NOT NULL)),
                []::VARCHAR[]) AS labels
FROM app_labels GROUP BY app_id
"""

EVENT_APP_SETS = """
SELECT event_id, list_sort(list(DISTINCT 'app_id:' || app_id)) AS apps FROM app_events GROUP BY event_id
"""

EVENT_LABEL_SETS = """
SELECT a.event_id,
       coalesce(list_sort(list(DISTINCT 'label_id:' || l.label_id) FILTER (WHERE l.label_id IS NOT NULL)),
                []::VARCHAR[]) AS labels
FROM app_events a LEFT JOIN app_labels l USING (app_id)
GROUP BY a.event_id
"""
