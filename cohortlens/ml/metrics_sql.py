"""Reference SQL (DuckDB dialect) for prediction log loss."""

from cohortlens.schemas import CLASS_COLUMNS, CLASSES

_CLIP = [f"least(greatest({c}, 1e-15), 1 - 1e-15)" for c in CLASS_COLUMNS]
_PICK = "CASE t.\"group\" " + " ".join(f"WHEN '{g}' THEN {c}" for g, c in zip(CLASSES, _CLIP)) + " END"

PREDICTION_LOG_LOSS = f"""
WITH p AS (SELECT DISTINCT * FROM model_predictions),
t AS (SELECT DISTINCT device_id, "group" FROM gender_age_train),
s AS (SELECT p.run_name, CASE WHEN t."group" IS NOT NULL
                              THEN -ln(({_PICK}) / ({' + '.join(_CLIP)})) END AS loss
      FROM p LEFT JOIN t USING (device_id))
SELECT run_name, count(loss) AS devices, avg(loss) AS log_loss FROM s GROUP BY run_name
"""
