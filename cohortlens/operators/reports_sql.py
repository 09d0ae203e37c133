"""Reference SQL (DuckDB dialect) for the report jobs."""

from cohortlens.operators.localize_sql import ZONED_EVENTS_CTE
from cohortlens.operators.phones_sql import FIRST_PHONES_CTE, LISTED_CTE
from cohortlens.operators.tokens_sql import DEVICE_APPS_CTE
from cohortlens.schemas import CLASS_COLUMNS

APP_REACH = """
WITH ev AS (SELECT DISTINCT event_id, device_id FROM device_events),
per_app AS (SELECT a.app_id, count(DISTINCT a.event_id) AS events,
                   count(DISTINCT a.event_id) FILTER (WHERE a.is_active = 1) AS active_events,
                   count(DISTINCT e.device_id) AS devices
            FROM app_events a LEFT JOIN ev e USING (event_id) GROUP BY a.app_id)
SELECT app_id, events, active_events, devices, active_events / events AS active_share FROM per_app
"""

LABEL_REACH = "WITH " + DEVICE_APPS_CTE + """,
tr AS (SELECT DISTINCT device_id, gender FROM gender_age_train),
agg AS (SELECT d.label_id, count(*) AS devices, count(t.gender) AS train_devices,
               count(*) FILTER (WHERE t.gender = 'M') AS m
        FROM dev_labels d LEFT JOIN tr t USING (device_id) GROUP BY d.label_id),
cat AS (SELECT label_id, any_value(regexp_replace(category, '[,"]', '', 'g')) AS category
        FROM label_categories GROUP BY label_id)
SELECT a.label_id, c.category, a.devices, a.train_devices,
       CASE WHEN a.train_devices > 0 THEN a.m / a.train_devices END AS male_share
FROM agg a LEFT JOIN cat c USING (label_id)
"""

BRAND_GROUP_MIX = "WITH " + FIRST_PHONES_CTE + """,
tr AS (SELECT DISTINCT device_id, "group" FROM gender_age_train),
j AS (SELECT coalesce(f.phone_brand, 'nan') AS phone_brand, t."group" FROM tr t LEFT JOIN first_phones f USING (device_id)),
cells AS (SELECT phone_brand, "group", count(*) AS devices FROM j GROUP BY 1, 2)
SELECT phone_brand, "group", devices, devices / sum(devices) OVER (PARTITION BY phone_brand) AS share_in_brand
FROM cells
"""

DEVICE_COVERAGE = "WITH " + ZONED_EVENTS_CTE + "," + LISTED_CTE + """,
ph AS (SELECT device_id, count(*) AS phone_rows FROM phone_brand_device_model GROUP BY device_id),
per_dev AS (SELECT device_id, count(*) AS events, count(own) AS located_events,
                   count(*) FILTER (WHERE event_id IN (SELECT event_id FROM app_events)) AS app_events
            FROM ez WHERE device_id IS NOT NULL GROUP BY device_id)
SELECT l.device_id, l.is_train, ph.phone_rows IS NOT NULL AS has_phone,
       coalesce(ph.phone_rows, 0) AS phone_rows, coalesce(p.events, 0) AS events,
       coalesce(p.located_events, 0) AS located_events, coalesce(p.app_events, 0) AS app_events
FROM listed l LEFT JOIN ph USING (device_id) LEFT JOIN per_dev p USING (device_id)
"""


def _profile_sql(table: str, columns: list[str]) -> str:
    parts = [f"SELECT '{table}' AS table_name, 'rows' AS \"check\", count(*) AS count FROM {table}",
             f"SELECT '{table}', 'repeated_rows', (SELECT count(*) FROM {table}) - "
             f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))"]
    parts += [f"SELECT '{table}', 'null_{c}', count(*) FILTER (WHERE \"{c}\" IS NULL) FROM {table}"
              for c in columns]
    return "\nUNION ALL ".join(parts)


_TABLE_COLUMNS = {
    "device_events": ["event_id", "device_id", "timestamp", "longitude", "latitude"],
    "app_events": ["event_id", "app_id", "is_installed", "is_active"],
    "app_labels": ["app_id", "label_id"],
    "label_categories": ["label_id", "category"],
    "phone_brand_device_model": ["device_id", "phone_brand", "device_model"],
    "gender_age_train": ["device_id", "gender", "age", "group"],
    "gender_age_test": ["device_id"],
}

DATA_QUALITY_REPORT = "\nUNION ALL ".join(_profile_sql(t, c) for t, c in _TABLE_COLUMNS.items()) + """
UNION ALL SELECT 'device_events', 'devices_unlisted', count(DISTINCT device_id) FROM device_events
  WHERE device_id IS NOT NULL AND device_id NOT IN (SELECT device_id FROM gender_age_train)
    AND device_id NOT IN (SELECT device_id FROM gender_age_test)
UNION ALL SELECT 'app_events', 'orphan_events', count(DISTINCT event_id) FROM app_events
  WHERE event_id NOT IN (SELECT event_id FROM device_events)
UNION ALL SELECT 'app_events', 'unlabelled_apps', count(DISTINCT app_id) FROM app_events
  WHERE app_id NOT IN (SELECT app_id FROM app_labels WHERE label_id IS NOT NULL)
UNION ALL SELECT 'app_labels', 'unknown_labels', count(DISTINCT label_id) FROM app_labels
  WHERE label_id IS NOT NULL AND label_id NOT IN (SELECT label_id FROM label_categories)
UNION ALL SELECT 'phone_brand_device_model', 'repeated_devices', count(*) FROM
  (SELECT device_id FROM phone_brand_device_model GROUP BY device_id HAVING count(*) > 1)
UNION ALL SELECT 'gender_age_test', 'no_phone', count(DISTINCT device_id) FROM gender_age_test
  WHERE device_id NOT IN (SELECT device_id FROM phone_brand_device_model)
"""

_SUM = " + ".join(CLASS_COLUMNS)
_OUT = " OR ".join(f"{c} < 0 OR {c} > 1" for c in CLASS_COLUMNS)

VALIDATE_SUBMISSIONS = f"""
WITH runs AS (SELECT run_name, count(*) AS "rows",
                     count(*) FILTER (WHERE ({_SUM}) < 1 - 1e-6 OR ({_SUM}) > 1 + 1e-6) AS bad_sum,
                     count(*) FILTER (WHERE {_OUT}) AS out_of_range
              FROM model_predictions GROUP BY run_name),
per_dev AS (SELECT run_name, device_id, count(*) AS n FROM model_predictions GROUP BY 1, 2),
devs AS (SELECT run_name,
                count(*) FILTER (WHERE n > 1) AS repeated_devices,
                count(*) FILTER (WHERE device_id NOT IN (SELECT device_id FROM gender_age_test)
                                   AND device_id NOT IN (SELECT device_id FROM gender_age_train)) AS unknown_devices,
                count(*) FILTER (WHERE device_id IN (SELECT device_id FROM gender_age_test)) AS covered
         FROM per_dev GROUP BY run_name),
nt AS (SELECT count(DISTINCT device_id) AS ntest FROM gender_age_test)
SELECT r.run_name, r."rows", d.repeated_devices, nt.ntest - d.covered AS missing_test, d.unknown_devices,
       r.bad_sum, r.out_of_range,
       (d.repeated_devices = 0 AND nt.ntest - d.covered = 0 AND r.bad_sum = 0 AND r.out_of_range = 0) AS valid
FROM runs r JOIN devs d USING (run_name), nt
"""

DEVICE_PROFILE = "WITH " + ZONED_EVENTS_CTE + "," + FIRST_PHONES_CTE + "," + LISTED_CTE + """,
evs AS (SELECT device_id, arg_min(own, event_id) FILTER (WHERE own IS NOT NULL) AS home_zone,
               count(*) AS events FROM ez WHERE device_id IS NOT NULL GROUP BY device_id),
pairs AS (SELECT e.device_id, e.event_id, a.app_id, a.is_active FROM ez e JOIN app_events a USING (event_id)
          WHERE e.device_id IS NOT NULL),
apps AS (SELECT device_id, count(DISTINCT app_id) AS apps FROM pairs GROUP BY device_id),
per_label AS (SELECT p.device_id, l.label_id, count(DISTINCT p.event_id) AS n
              FROM pairs p JOIN app_labels l USING (app_id)
              WHERE p.is_active = 1 AND l.label_id IS NOT NULL GROUP BY 1, 2),
top AS (SELECT device_id, label_id AS top_label FROM (
          SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY n DESC, label_id) AS rn FROM per_label)
        WHERE rn = 1)
SELECT l.device_id, f.phone_brand, f.device_model, e.home_zone, coalesce(e.events, 0) AS events,
       coalesce(a.apps, 0) AS apps, t.top_label
FROM listed l LEFT JOIN first_phones f USING (device_id) LEFT JOIN evs e USING (device_id)
LEFT JOIN apps a USING (device_id) LEFT JOIN top t USING (device_id)
"""
