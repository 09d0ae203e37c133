"""Reference SQL (DuckDB dialect) for the token jobs."""

from cohortlens.operators.localize_sql import LOCALIZED_CTE
from cohortlens.operators.phones_sql import FIRST_PHONES_CTE, LISTED_CTE

DEVICE_APPS_CTE = """
complete AS (SELECT DISTINCT event_id, device_id FROM device_events
             WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL AND longitude IS NOT NULL
               AND latitude IS NOT NULL),
dev_apps AS (SELECT DISTINCT c.device_id, a.app_id FROM complete c JOIN app_events a USING (event_id)),
dev_labels AS (SELECT DISTINCT d.device_id, l.label_id FROM dev_apps d JOIN app_labels l USING (app_id)
               WHERE l.label_id IS NOT NULL)
"""

DEVICE_APPS = "WITH " + DEVICE_APPS_CTE + " SELECT * FROM dev_apps"

DEVICE_LABELS = "WITH " + DEVICE_APPS_CTE + " SELECT * FROM dev_labels"

TOKENS_CTE = FIRST_PHONES_CTE + "," + LISTED_CTE + "," + DEVICE_APPS_CTE + """,
tokens AS (
  SELECT DISTINCT device_id, feature, 1.0::DOUBLE AS value FROM (
    SELECT l.device_id, 'phone_brand:' || coalesce(f.phone_brand, 'nan') AS feature
    FROM listed l LEFT JOIN first_phones f USING (device_id)
    UNION ALL
    SELECT l.device_id, 'device_model:' || coalesce(f.device_model, 'nan')
    FROM listed l LEFT JOIN first_phones f USING (device_id)
    UNION ALL SELECT device_id, 'app_id:' || app_id FROM dev_apps
    UNION ALL SELECT device_id, 'label_id:' || label_id FROM dev_labels))
"""

TOKEN_FEATURES = "WITH " + TOKENS_CTE + " SELECT * FROM tokens"

PRUNE_FEATURES = "WITH " + TOKENS_CTE + """
SELECT device_id, feature, value FROM tokens
WHERE feature IN (SELECT feature FROM tokens JOIN gender_age_train USING (device_id))
  AND feature IN (SELECT feature FROM tokens JOIN gender_age_test USING (device_id))
"""

FEATURE_VOCABULARY = "WITH " + TOKENS_CTE + """
SELECT feature, CAST(row_number() OVER (ORDER BY feature) - 1 AS INTEGER) AS idx, devices
FROM (SELECT feature, count(DISTINCT device_id) AS devices FROM tokens GROUP BY feature)
"""

SPARSE_DEVICE_VECTORS = "WITH " + TOKENS_CTE + "," + LOCALIZED_CTE + """,
hour_tokens AS (SELECT device_id, 'local_hour:' || local_hour AS feature, CAST(count(*) AS DOUBLE) AS value
                FROM localized WHERE device_id IS NOT NULL GROUP BY device_id, local_hour),
all_rows AS (SELECT * FROM tokens UNION ALL SELECT * FROM hour_tokens),
vocab AS (SELECT feature, CAST(row_number() OVER (ORDER BY feature) - 1 AS INTEGER) AS idx
          FROM (SELECT DISTINCT feature FROM all_rows))
SELECT r.device_id, v.idx, sum(r.value) AS value FROM all_rows r JOIN vocab v USING (feature)
GROUP BY r.device_id, v.idx
"""

FEATURE_SHIFT = "WITH " + TOKENS_CTE + """,
sizes AS (SELECT (SELECT count(DISTINCT device_id) FROM gender_age_train) AS n,
                 (SELECT count(DISTINCT device_id) FROM gender_age_test) AS m),
counts AS (
    SELECT feature,
           count(DISTINCT device_id) FILTER (WHERE device_id IN (SELECT device_id FROM gender_age_train)) AS a,
           count(DISTINCT device_id) FILTER (WHERE device_id IN (SELECT device_id FROM gender_age_test)) AS b
    FROM tokens GROUP BY feature),
shares AS (SELECT *, (a + b) / (n + m) AS p FROM counts, sizes WHERE a + b > 0)
SELECT feature, a AS train_devices, b AS test_devices,
       CASE WHEN n > 0 AND m > 0 AND a + b < n + m
            THEN (a / n - b / m) / sqrt(p * (1 - p) * (1 / n + 1 / m)) END AS z
FROM shares
"""
