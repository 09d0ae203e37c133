"""Ids in a compact form for shuffles.

An id column holds signed 64-bit numbers written as text. As numbers they take less than half the room. A text
that is not such a number (``007``, say) stays as it is, in a second column next to the number's.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _text(column: str) -> str:
    return f"_{column}_text"


def packed_keys(*columns: str) -> list[str]:
    """The columns that packed ids take, to group or join by."""
    return [name for c in columns for name in (c, _text(c))]


def pack_ids(df: DataFrame, *columns: str) -> DataFrame:
    """Replace text ids by numbers; equal ids stay equal, and different ones different."""
    packed = {}
    for c in columns:
        number = F.col(c).try_cast("bigint")
        exact = F.coalesce(number.cast("string") == F.col(c), F.lit(False))
        packed |= {c: F.when(exact, number), _text(c): F.when(~exact, F.col(c))}
    return df.withColumns(packed)


def same_packed(left: DataFrame, right: DataFrame, column: str) -> Column:
    """Condition to join two frames by a packed id. A missing id equals a missing one."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in packed_keys(column)])


def unpack_ids(df: DataFrame, *columns: str) -> DataFrame:
    """The text ids of :func:`pack_ids` again."""
    return df.withColumns({c: F.coalesce(F.col(c).cast("string"), F.col(_text(c))) for c in columns}).drop(
        *[_text(c) for c in columns])
