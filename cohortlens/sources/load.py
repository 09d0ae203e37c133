"""Validated loads of the raw tables into a typed store.

Every raw column has a declared type: text with a width in characters, a 0/1 flag or a
32-bit integer. ``load_tables`` validates all tables before writing any and refuses the
whole load on one bad value; ``load_with_quarantine`` writes good rows to typed tables and
bad rows, with the reason, to a quarantine table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.schemas import FLAG_COLUMNS, INT32_COLUMNS, TABLES, TEXT_WIDTHS
from cohortlens.sources.tables import read_table

RAW_TABLES = ["phone_brand_device_model", "device_events", "app_events", "app_labels",
              "label_categories", "gender_age_train", "gender_age_test"]

_INT32 = (-(2 ** 31), 2 ** 31 - 1)


def _problem(column: str) -> Column | None:
    """A struct ``(column_name, reason, bad_value)`` when the value is bad, else null."""
    c = F.col(column)
    if column in TEXT_WIDTHS:
        bad, reason = F.char_length(c) > F.lit(TEXT_WIDTHS[column]), "too_long"
    elif column in FLAG_COLUMNS:
        bad, reason = ~c.isin(0, 1), "bad_flag"
    elif column in INT32_COLUMNS:
        v = c.cast("long")
        bad, reason = (v < F.lit(_INT32[0])) | (v > F.lit(_INT32[1])), "out_of_range"
    else:
        return None
    return F.when(c.isNotNull() & bad, F.struct(F.lit(column).alias("column_name"),
                                                 F.lit(reason).alias("reason"),
                                                 c.cast("string").alias("bad_value")))


def problems(df: DataFrame) -> Column:
    """Array of the bad values of one row (empty for a good row)."""
    checks = [p for p in (_problem(c) for c in df.columns) if p is not None]
    if not checks:
        return F.array().cast("array<struct<column_name:string,reason:string,bad_value:string>>")
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def typed(df: DataFrame) -> DataFrame:
    """The typed form of a raw table: flags become booleans, other columns keep their type."""
    return df.select(*[(F.col(c) == 1).alias(c) if c in FLAG_COLUMNS else F.col(c) for c in df.columns])


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A raw table read with a schema that is wide enough to see out-of-range integers."""
    schema = T.StructType([T.StructField(f.name, T.LongType() if f.name in INT32_COLUMNS else f.dataType)
                           for f in TABLES[name].fields])
    return spark.read.schema(schema).parquet(f"{base.rstrip('/')}/{name}.parquet")


def validation_report(spark: SparkSession, base: str, tables: list[str] = RAW_TABLES) -> DataFrame:
    """``(table_name, rows, bad_rows, first_bad_column)``: one scan and one aggregate per table."""
    parts = []
    for name in tables:
        df = read_raw(spark, base, name)
        p = problems(df)
        parts.append(df.select(p.alias("_p")).agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.size("_p") > 0).alias("bad_rows"),
            F.min(F.get(F.col("_p"), 0)["column_name"]).alias("first_bad_column")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class LoadRefused(ValueError):
    """A raw table holds a bad value; nothing was written."""


def load_tables(spark: SparkSession, base: str, dest: str, strict: bool = True,
                tables: list[str] = RAW_TABLES) -> DataFrame:
    """Validate every table, then replace each typed table under ``dest`` only if all pass.

    Returns ``(table_name, rows, bad_rows, written)``. With ``strict`` a bad value raises
    ``LoadRefused`` naming the table and column; otherwise nothing is written and every
    ``written`` is false. The report has one row per table, so collecting it is bounded.
    """
    report = validation_report(spark, base, tables).collect()
    bad = [r for r in report if r.bad_rows > 0]
    if bad and strict:
        r = bad[0]
        raise LoadRefused(f"{r.table_name}.{r.first_bad_column}: {r.bad_rows} bad rows; nothing written")
    ok = not bad
    if ok:
        for name in tables:
            typed(read_raw(spark, base, name).select(
                *[F.col(c).cast("int") if c in INT32_COLUMNS else F.col(c) for c in TABLES[name].names]
            )).write.mode("overwrite").parquet(os.path.join(dest, name))
    rows = [(r.table_name, r.rows, r.bad_rows, ok) for r in report]
    return spark.createDataFrame(rows, "table_name string, rows bigint, bad_rows bigint, written boolean")


QUARANTINE_COLUMNS = ["table_name", "column_name", "reason", "bad_value"]


def split_good_bad(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Good rows (typed) and quarantine rows of one raw table.

    A row has one quarantine row per bad value, each with the whole row as JSON in ``raw_row``.
    """
    marked = df.withColumn("_p", problems(df))
    good = typed(marked.where(F.size("_p") == 0).drop("_p").select(
        *[F.col(c).cast("int") if c in INT32_COLUMNS else F.col(c) for c in df.columns]))
    bad = marked.where(F.size("_p") > 0).select(
        F.explode("_p").alias("q"), F.to_json(F.struct(*df.columns)).alias("raw_row")).select(
        F.lit(name).alias("table_name"), "q.column_name", "q.reason", "q.bad_value", "raw_row")
    return good, bad


def load_with_quarantine(spark: SparkSession, base: str, dest: str,
                         tables: list[str] = RAW_TABLES) -> DataFrame:
    """Write good rows to ``dest/<table>`` and bad ones, whole, to ``dest/_quarantine``.

    Every write replaces its target, so a rerun after a stop never appends. Returns the
    bad values of the quarantine as written.
    """
    quarantine = None
    for name in tables:
        good, bad = split_good_bad(read_raw(spark, base, name), name)
        good.write.mode("overwrite").parquet(os.path.join(dest, name))
        quarantine = bad if quarantine is None else quarantine.unionByName(bad)
    qpath = os.path.join(dest, "_quarantine")
    quarantine.write.mode("overwrite").parquet(qpath)
    return spark.read.parquet(qpath).select(*QUARANTINE_COLUMNS)
