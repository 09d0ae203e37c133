"""Reference SQL (DuckDB dialect) for blending stored prediction runs."""

from cohortlens.schemas import CLASS_COLUMNS

BLEND_PREDICTIONS = """
SELECT device_id, count(DISTINCT run_name) AS runs, """ + ", ".join(f"avg({c}) AS {c}" for c in CLASS_COLUMNS) + """
FROM (SELECT DISTINCT * FROM model_predictions) GROUP BY device_id
"""
