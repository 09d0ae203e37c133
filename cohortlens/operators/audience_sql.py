"""Reference SQL (DuckDB dialect) for app audiences."""

from cohortlens.schemas import CLASS_COLUMNS, CLASSES

_MEANS = ", ".join(f"avg({c}) AS {c}" for c in CLASS_COLUMNS)
_CASES = " ".join(f"WHEN '{g}' THEN m.{c}" for g, c in zip(CLASSES, CLASS_COLUMNS))
_GROUPS = ", ".join(f"('{g}')" for g in CLASSES)

APP_AUDIENCE = f"""
WITH pair AS (SELECT DISTINCT a.app_id, e.device_id FROM app_events a JOIN device_events e USING (event_id)
              WHERE e.device_id IS NOT NULL),
     mean AS (SELECT device_id, {_MEANS} FROM (SELECT DISTINCT * FROM model_predictions) GROUP BY device_id),
     counted AS (
        SELECT p.app_id, g.name, (t."group" = g.name)::INT AS own,
               CASE WHEN t.device_id IS NOT NULL THEN (t."group" = g.name)::DOUBLE ELSE CASE g.name {_CASES} END END AS x
        FROM pair p LEFT JOIN gender_age_train t USING (device_id) LEFT JOIN mean m USING (device_id)
             CROSS JOIN (VALUES {_GROUPS}) g(name)
        WHERE t.device_id IS NOT NULL OR m.device_id IS NOT NULL)
SELECT app_id, name AS "group", coalesce(sum(own), 0)::BIGINT AS labelled_devices, sum(x) AS expected_devices,
       sum(x) / nullif(sum(sum(x)) OVER (PARTITION BY app_id), 0) AS share
FROM counted GROUP BY app_id, name"""
