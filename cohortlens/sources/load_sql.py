"""Reference SQL (DuckDB dialect) for the validated loads."""

_WIDTHS = {"device_id": 40, "phone_brand": 40, "device_model": 40, "app_id": 40,
           "category": 80, "gender": 1, "group": 10}
_COLUMNS = {
    "phone_brand_device_model": ["device_id", "phone_brand", "device_model"],
    "device_events": ["event_id", "device_id", "timestamp", "longitude", "latitude"],
    "app_events": ["event_id", "app_id", "is_installed", "is_active"],
    "app_labels": ["app_id", "label_id"],
    "label_categories": ["label_id", "category"],
    "gender_age_train": ["device_id", "gender", "age", "group"],
    "gender_age_test": ["device_id"],
}


def _checks(column: str) -> list[tuple[str, str]]:
    q = f'"{column}"'
    if column in _WIDTHS:
        return [("too_long", f"{q} IS NOT NULL AND length({q}) > {_WIDTHS[column]}")]
    if column in ("is_installed", "is_active"):
        return [("bad_flag", f"{q} IS NOT NULL AND {q} NOT IN (0, 1)")]
    if column in ("label_id", "age"):
        return [("out_of_range", f"{q} IS NOT NULL AND ({q}::BIGINT < -2147483648 OR {q}::BIGINT > 2147483647)")]
    return []


def _bad_row(table: str) -> str:
    conds = [c for col in _COLUMNS[table] for _, c in _checks(col)]
    return " OR ".join(f"({c})" for c in conds) or "false"


LOAD_RAW_TABLES = "WITH r AS (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, count(*) FILTER (WHERE {_bad_row(t)}) AS bad_rows FROM {t}"
    for t in _COLUMNS) + ") SELECT table_name, rows, bad_rows, (SELECT sum(bad_rows) = 0 FROM r) AS written FROM r"

LOAD_WITH_QUARANTINE = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{col}' AS column_name, '{reason}' AS reason, CAST(\"{col}\" AS VARCHAR) AS bad_value "
    f"FROM {t} WHERE {cond}"
    for t, cols in _COLUMNS.items() for col in cols for reason, cond in _checks(col))
