"""Reference SQL (DuckDB dialect) for the dense feature job."""

from cohortlens.operators.activity_sql import EVENT_STATS_CTE
from cohortlens.operators.phones_sql import FIRST_PHONES_CTE, LISTED_CTE

WIDE_FEATURES = "WITH " + FIRST_PHONES_CTE + "," + LISTED_CTE + "," + EVENT_STATS_CTE + """,
brand_codes AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code
                FROM (SELECT DISTINCT phone_brand AS v FROM first_phones WHERE phone_brand IS NOT NULL)),
model_codes AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code
                FROM (SELECT DISTINCT device_model AS v FROM first_phones WHERE device_model IS NOT NULL)),
group_codes AS (SELECT g, CAST(row_number() OVER (ORDER BY g) - 1 AS INTEGER) AS code
                FROM (SELECT DISTINCT "group" AS g FROM gender_age_train)),
presence AS (SELECT DISTINCT a.event_id, l.label_id FROM app_events a JOIN app_labels l USING (app_id)
             WHERE a.is_active = 1 AND l.label_id IS NOT NULL),
per_label AS (SELECT e.device_id, p.label_id, count(*) AS n
              FROM presence p JOIN (SELECT DISTINCT event_id, device_id FROM device_events
                                    WHERE device_id IS NOT NULL) e USING (event_id)
              GROUP BY 1, 2),
maps AS (SELECT device_id, map_from_entries(list(struct_pack(k := label_id, v := n))) AS label_events
         FROM per_label GROUP BY device_id)
SELECT l.device_id, l.is_train,
       CASE WHEN l.is_train THEN gc.code END AS group_code,
       coalesce(bc.code, -1) AS phone_brand, coalesce(mc.code, -1) AS device_model,
       coalesce(h.counts, -1) AS counts, coalesce(h.mean_longitude, -1) AS mean_longitude,
       coalesce(h.mean_latitude, -1) AS mean_latitude,
       coalesce(h.hours, list_transform(range(24), lambda x: CAST(-1 AS BIGINT))) AS hours,
       coalesce(m.label_events, MAP {}::MAP(INTEGER, BIGINT)) AS label_events
FROM listed l
LEFT JOIN gender_age_train t USING (device_id)
LEFT JOIN group_codes gc ON gc.g = t."group"
LEFT JOIN first_phones f USING (device_id)
LEFT JOIN brand_codes bc ON bc.v = f.phone_brand
LEFT JOIN model_codes mc ON mc.v = f.device_model
LEFT JOIN hours h USING (device_id)
LEFT JOIN maps m USING (device_id)
"""
