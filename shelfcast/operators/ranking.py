"""Row numbers over a whole table without bringing it into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.sources.storage import materialize

_IN_PARTITION = (1 << 33) - 1


def with_row_number(df: DataFrame, *order: str | Column, name: str = "row_number") -> DataFrame:
    """``df`` with the long ``name``: 0, 1, 2, ... in the order given, without gaps.

    Rows are sorted by range and written once, so that the bounds can't move between
    passes; then each partition continues from the rows counted in those before it. Only
    one count for each partition reaches the driver.
    """
    spread = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order))
    numbered = spread.withColumn("_part", F.spark_partition_id()).withColumn(name, F.monotonically_increasing_id().bitwiseAND(_IN_PARTITION))
    starts, total = [], 0
    for part, n in sorted(tuple(r) for r in numbered.groupBy("_part").count().collect()):
        starts.append((part, total))
        total += n
    offsets = df.sparkSession.createDataFrame(starts, "_part int, _start long")
    return numbered.join(F.broadcast(offsets), "_part").withColumn(name, F.col(name) + F.col("_start")).drop("_part", "_start")


def with_number_in_group(df: DataFrame, group: str, *order: str | Column, name: str = "row_number") -> DataFrame:
    """As `with_row_number`, but each value of ``group`` (never null) starts at 0, however many rows it has."""
    numbered = with_row_number(df, group, *order, name=name)
    first = numbered.groupBy(group).agg(F.min(name).alias("_first"))
    return numbered.join(first, group).withColumn(name, F.col(name) - F.col("_first")).drop("_first")


def with_running_sums(df: DataFrame, group: str, order: str, *columns: str) -> DataFrame:
    """``df`` with ``<column>_upto`` for each column: its sum over the rows of ``group`` up to this one by ``order``.

    Values of ``order`` are distinct within a group. Each range of sorted rows adds up its own
    part and goes on from the sums of the ranges before it, so a group may have any number of rows.
    """
    spread = materialize(df.repartitionByRange(group, order)).withColumn("_part", F.spark_partition_id())
    parts = spread.groupBy(group, "_part").agg(*(F.sum(c).alias(f"_{c}") for c in columns))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(group, "_part", *(F.coalesce(F.sum(f"_{c}").over(before), F.lit(0)).alias(f"_{c}") for c in columns))
    inside = Window.partitionBy(group, "_part").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = spread.withColumns({f"{c}_upto": F.sum(c).over(inside) for c in columns})
    total = {f"{c}_upto": F.col(f"{c}_upto") + F.col(f"_{c}") for c in columns}
    return summed.join(starts, [group, "_part"]).withColumns(total).drop("_part", *(f"_{c}" for c in columns))
