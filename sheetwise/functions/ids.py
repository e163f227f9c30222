"""Consecutive surrogate keys without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetwise.session import write_and_read

_PARTITION_SHIFT = 1 << 33  # monotonically_increasing_id puts the partition index above bit 33

def assign_consecutive_ids(df: DataFrame, order: list[Column], id_col: str,
                           start: Column | int = 0) -> DataFrame:
    """Number the rows of ``df`` start+1, start+2, ... in the total order ``order``.

    A global ``row_number()`` would move every row into a single partition. Instead the
    rows are range-partitioned on the order, sorted and written with their places
    (range bounds are sampled, so the layout must be fixed before it is read twice).
    Each row's position is its index in its partition plus the row count of all earlier
    partitions; the table of per-partition counts has one row per partition, so it is
    broadcast safely. ``order`` must be a total order, or ids of ties are arbitrary.
    ``start`` may be a literal or a Column (for example a scalar subquery result joined in).
    """
    spark = df.sparkSession
    start_col = start if isinstance(start, Column) else F.lit(start)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = (df.repartitionByRange(max(n, 1), *order).sortWithinPartitions(*order)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_pos", F.monotonically_increasing_id()
                            - F.col("_pid").cast("long") * F.lit(_PARTITION_SHIFT)))
    positioned = write_and_read(laid_out, "numbered")
    counts = positioned.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    return (
        positioned.join(F.broadcast(offsets), "_pid")
        .withColumn(id_col, (start_col + F.col("_off") + F.col("_pos") + F.lit(1)).cast("bigint"))
        .drop("_pid", "_pos", "_off")
    )


def max_id(df: DataFrame, col: str) -> int:
    """Largest id in ``col``, 0 for an empty table (one scalar reaches the driver)."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0
