"""Learning targets derived from the labelled devices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.schemas import CLASSES


def class_index(group: Column | str) -> Column:
    """0-based position of the group in the sorted class list; null if unknown."""
    g = F.col(group) if isinstance(group, str) else group
    pos = F.array_position(F.array(*[F.lit(c) for c in CLASSES]), g)
    return F.when(pos > 0, pos - 1).cast("int")


def one_hot(index: Column | str, k: int = len(CLASSES)) -> Column:
    i = F.col(index) if isinstance(index, str) else index
    return F.array(*[F.when(i == j, F.lit(1.0)).otherwise(F.lit(0.0)) for j in range(k)])


def gender_flag(gender: Column | str) -> Column:
    """1.0 for M, 0.0 for F, null otherwise."""
    g = F.col(gender) if isinstance(gender, str) else gender
    return F.when(g == "M", F.lit(1.0)).when(g == "F", F.lit(0.0))


def log_age(age: Column | str) -> Column:
    """Natural log of age; null when age is 0 or less."""
    a = F.col(age) if isinstance(age, str) else age
    return F.when(a > 0, F.log(a.cast("double")))
