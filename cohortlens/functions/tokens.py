"""Token expressions: ``namespace:value`` strings used as sparse feature names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def token(namespace: str, value: Column | str) -> Column:
    """``namespace:value``; a missing value gives ``namespace:nan``."""
    v = F.col(value) if isinstance(value, str) else value
    return F.concat(F.lit(namespace + ":"), F.coalesce(v.cast("string"), F.lit("nan")))


def brand_model_cross(brand: Column | str, model: Column | str, sep: str = "") -> Column:
    """Brand and model joined (no separator by default); null when either is null."""
    b = F.col(brand) if isinstance(brand, str) else brand
    m = F.col(model) if isinstance(model, str) else model
    return F.when(b.isNotNull() & m.isNotNull(), F.concat(b, F.lit(sep), m))
