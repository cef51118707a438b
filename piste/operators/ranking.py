"""Positions of rows in sorted groups of any size, and counts of the values below given points.

A window function would send a whole group to one task.  Here the rows are sorted over
range partitions, and one small row per group and partition says how many rows of the
group lie in the partitions before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from piste.session import stored


def numbered(df: DataFrame, by: list[str], order: list[str | Column], position: str = "position",
             size: str = "size") -> DataFrame:
    """Add each row's position in its group (from 0) and the group's number of rows.

    ``by`` names the columns of a group (none: the whole table), nulls form a group of
    their own.  Rows that are equal in ``by`` and ``order`` share a task, so ``order``
    should tell most rows apart.  The sorted rows are stored once, which fixes the order
    of equal rows.
    """
    keys = [*map(F.col, by), *order]
    rows = stored(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                  .withColumn("_row", F.monotonically_increasing_id()), "sorted")
    rows = rows.withColumn("_part", F.shiftright("_row", 33))
    group = Window.partitionBy(*by)
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*by, "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    # Read back from files, so that the planner knows its size and broadcasts it only when it is small.
    starts = stored(counts.select(
        *(F.col(c).alias(f"_of_{c}") for c in by), F.col("_part").alias("_at"),
        (F.col("_first") - F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).alias("_start"),
        F.sum("_rows").over(group).alias(size)), "starts")
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in by], F.col("_part") == F.col("_at"))
    return rows.join(starts, same).select(*df.columns, (F.col("_row") - F.col("_start")).alias(position), size)


def in_order(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next``, the next larger ``key``, and for each column ``{column}_before``, its sum over all smaller keys.

    The rows must differ in ``key``, which isn't null.
    """
    rows = stored(rows.repartitionByRange(key).withColumn("_part", F.spark_partition_id()), "sorted")
    parts, within = Window.orderBy("_part"), Window.partitionBy("_part").orderBy(key)
    before = (Window.unboundedPreceding, -1)
    carried = rows.groupBy("_part").agg(F.min(key).alias("_first"), *(F.sum(c).alias(c) for c in columns)).select(
        "_part", F.lead("_first").over(parts).alias("_next"),
        *(F.coalesce(F.sum(c).over(parts.rowsBetween(*before)), F.lit(0)).alias(f"_{c}") for c in columns))
    sums = {f"{c}_before": F.coalesce(F.sum(c).over(within.rowsBetween(*before)), F.lit(0)) for c in columns}
    found = rows.withColumns({"next": F.lead(key).over(within), **sums}).join(carried, "_part")
    return found.select(*(c for c in rows.columns if c != "_part"), F.coalesce("next", "_next").alias("next"),
                        *((F.col(f"{c}_before") + F.col(f"_{c}")).alias(f"{c}_before") for c in columns))


def carried_forward(df: DataFrame, by: list[str], order: str, columns: list[str]) -> DataFrame:
    """Add ``{column}_before``: its last value that isn't null in the earlier rows of the group.

    A group has one row for each value of ``order``; neither that nor ``by`` is null.
    """
    # Finding the ranges reads the rows once more, so they are stored first and worked out once.
    rows = stored(stored(df, "rows").repartitionByRange(*by, order).withColumn("_part", F.spark_partition_id()), "sorted")
    earlier = (Window.unboundedPreceding, -1)
    ends = rows.groupBy(*by, "_part").agg(*(F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order))).alias(c) for c in columns))
    parts = Window.partitionBy(*by).orderBy("_part").rowsBetween(*earlier)
    carried = ends.select(*by, "_part", *(F.last(c, ignorenulls=True).over(parts).alias(f"_{c}") for c in columns))
    # Most groups lie in one partition and have nothing to carry.
    carried = stored(carried.where(" or ".join(f"_{c} is not null" for c in columns)), "carried")
    within = Window.partitionBy("_part", *by).orderBy(order).rowsBetween(*earlier)
    found = rows.withColumns({f"{c}_before": F.last(c, ignorenulls=True).over(within) for c in columns})
    return found.join(carried, [*by, "_part"], "left").select(
        *df.columns, *(F.coalesce(f"{c}_before", f"_{c}").alias(f"{c}_before") for c in columns))


def count_below(values: DataFrame, points: DataFrame) -> DataFrame:
    """``point, below`` for each distinct value of ``points``: how many rows of ``values`` are smaller.

    Both have one column.  Equal values are counted before they are sorted, so a value that a
    large share of the rows has is one row here.
    """
    rows = values.toDF("point").withColumn("n", F.lit(1)).unionByName(points.toDF("point").withColumn("n", F.lit(0)))
    rows = rows.where("point is not null").groupBy("point").agg(F.sum("n").alias("n"))
    return in_order(rows, "point", ["n"]).select("point", F.col("n_before").alias("below"))
