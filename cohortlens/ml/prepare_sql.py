"""Reference SQL (DuckDB dialect) for the learning-preparation jobs."""

from cohortlens.operators.tokens_sql import TOKENS_CTE
from cohortlens.schemas import CLASSES

_CLASS_LIST = "[" + ", ".join(f"'{c}'" for c in CLASSES) + "]"

POPULATION = """
SELECT device_id, true AS is_train, gender, age, "group" FROM gender_age_train
UNION ALL
SELECT device_id, false, NULL, NULL, NULL FROM gender_age_test
"""

TRAINING_TARGETS = f"""
SELECT device_id, CAST(list_position({_CLASS_LIST}, "group") - 1 AS INTEGER) AS class_index,
       list_transform(range(12), lambda j: CASE WHEN j = list_position({_CLASS_LIST}, "group") - 1
                                           THEN 1.0 ELSE 0.0 END::DOUBLE) AS one_hot,
       CASE gender WHEN 'M' THEN 1.0 WHEN 'F' THEN 0.0 END::DOUBLE AS gender_flag,
       CASE WHEN age > 0 THEN ln(age) END AS log_age
FROM gender_age_train
"""

CLASS_PRIOR_LOSS = f"""
WITH classes AS (SELECT unnest({_CLASS_LIST}) AS "group", unnest(range(12)) AS i),
counts AS (SELECT "group", count(DISTINCT device_id) AS devices FROM gender_age_train GROUP BY 1),
j AS (SELECT c."group", c.i, coalesce(n.devices, 0) AS devices FROM classes c LEFT JOIN counts n USING ("group")),
s AS (SELECT *, devices / sum(devices) OVER () AS share FROM j)
SELECT "group", devices, share,
       sum(CASE WHEN share > 0 THEN -share * ln(share) ELSE 0 END) OVER () AS prior_log_loss
FROM s ORDER BY i
"""

_UNIT_HASH = "(('0x' || substr(md5('{seed}:' || device_id), 1, 8))::UBIGINT::DOUBLE / 4294967296.0)"

HOLDOUT_SPLIT = f"""
SELECT DISTINCT device_id, {_UNIT_HASH.format(seed=10)} < 0.1 AS is_validation FROM gender_age_train
"""

STRATIFIED_FOLDS = f"""
SELECT device_id, CAST((row_number() OVER (ORDER BY "group", h, device_id) - 1) % 10 AS INTEGER) AS fold
FROM (SELECT DISTINCT device_id, "group", {_UNIT_HASH.format(seed=1024)} AS h FROM gender_age_train)
"""

ANOVA_CTE = TOKENS_CTE + """,
lab AS (SELECT DISTINCT device_id, "group" AS label FROM gender_age_train),
sizes AS (SELECT label, count(*) AS n_c FROM lab GROUP BY label),
tot AS (SELECT sum(n_c) AS n, count(*) AS k FROM sizes),
pc AS (SELECT t.feature, l.label, sum(t.value) AS s_c, sum(t.value * t.value) AS q_c
       FROM tokens t JOIN lab l USING (device_id) GROUP BY 1, 2),
pf AS (SELECT pc.feature, sum(s_c * s_c / n_c) AS between_, sum(s_c) AS s, sum(q_c) AS q
       FROM pc JOIN sizes USING (label) GROUP BY pc.feature),
vocab AS (SELECT DISTINCT feature FROM tokens),
sc AS (SELECT v.feature, coalesce(between_, 0) - coalesce(s, 0) * coalesce(s, 0) / tot.n AS ssb,
              coalesce(q, 0) - coalesce(between_, 0) AS ssw, tot.n, tot.k
       FROM vocab v LEFT JOIN pf USING (feature), tot),
scores AS (SELECT feature, CASE WHEN ssb = 0 AND ssw = 0 THEN NULL
                                WHEN ssw = 0 THEN 'Infinity'::DOUBLE
                                ELSE (ssb / (k - 1)) / (ssw / (n - k)) END AS f FROM sc)
"""

ANOVA_SCORES = "WITH " + ANOVA_CTE + " SELECT * FROM scores"

SELECT_TOP_FEATURES = "WITH " + ANOVA_CTE + """,
filled AS (SELECT feature, f, coalesce(f, -1.7976931348623157e308) AS v FROM scores),
thr AS (SELECT quantile_cont(v, 0.77) AS t, CAST(floor(count(*) * 23 / 100) AS BIGINT) AS keep FROM filled),
above AS (SELECT feature, f FROM filled, thr WHERE v > t),
ties AS (SELECT feature, f FROM (
           SELECT feature, f, row_number() OVER (ORDER BY feature) AS r FROM filled, thr WHERE v = t), thr
         WHERE r <= keep - (SELECT count(*) FROM above)),
kept AS (SELECT * FROM above UNION ALL SELECT * FROM ties)
SELECT feature, f, CAST(row_number() OVER (ORDER BY feature) - 1 AS INTEGER) AS idx FROM kept
"""
