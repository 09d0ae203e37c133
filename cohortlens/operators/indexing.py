"""Dense 0-based ranks over a global sort order, without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import checkpoint_root

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def sorted_index(df: DataFrame, order_cols: list[str], index_col: str = "idx",
                 num_partitions: int | None = None) -> DataFrame:
    """Add ``index_col``: the 0-based position of each row in ascending ``order_cols`` order.

    Rows are range-partitioned and sorted within partitions; each row's position is its
    partition's start offset plus its position inside the partition. The offsets table has
    one row per partition, so broadcasting it is bounded. The ranked data is checkpointed
    so both uses of it see the same partitioning.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    ranged = (ranged.withColumn("_pid", F.shiftright("_mid", _POS_BITS))
              .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1))))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(index_col, (F.col("_off") + F.col("_pos")).cast("int"))
            .drop("_mid", "_pid", "_pos", "_off"))
