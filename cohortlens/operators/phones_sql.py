"""Reference SQL (DuckDB dialect) for the phone jobs. Stored order is the scan order."""

FIRST_PHONES_CTE = """
ordered_phones AS (SELECT *, row_number() OVER () AS _ord FROM phone_brand_device_model),
first_phones AS (
  SELECT device_id, phone_brand, device_model FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY _ord) AS _rn FROM ordered_phones)
  WHERE _rn = 1)
"""

FIRST_PHONE_PER_DEVICE = "WITH " + FIRST_PHONES_CTE + " SELECT * FROM first_phones"

PHONE_DICTIONARIES = "WITH " + FIRST_PHONES_CTE + """
SELECT 'phone_brand' AS kind, v AS value, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT phone_brand AS v FROM first_phones WHERE phone_brand IS NOT NULL)
UNION ALL
SELECT 'device_model', v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER)
FROM (SELECT DISTINCT device_model AS v FROM first_phones WHERE device_model IS NOT NULL)
"""

LISTED_CTE = """
listed AS (SELECT device_id, bool_or(is_train) AS is_train FROM (
  SELECT device_id, true AS is_train FROM gender_age_train
  UNION ALL SELECT device_id, false FROM gender_age_test) GROUP BY device_id)
"""

PHONE_CROSS_TOKENS = "WITH " + FIRST_PHONES_CTE + "," + LISTED_CTE + """
SELECT l.device_id,
       'phone_brand:' || coalesce(f.phone_brand, 'nan') AS brand_token,
       'device_model:' || coalesce(f.device_model, 'nan') AS model_token,
       'concated:' || coalesce(f.phone_brand || f.device_model, 'nan') AS cross_token
FROM listed l LEFT JOIN first_phones f USING (device_id)
"""
