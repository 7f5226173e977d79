"""Gapless positions within groups, where one group may hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A group is numbered in this many parts, so no task sorts more than a part.
SLICES = 1024


def add_positions(rows: DataFrame, group: list[str], tie: list[str], column: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in an order fixed by ``tie``.

    Rows are ranked inside hash slices of their group; the slices' row counts,
    summed up, say where each slice begins.  ``group`` columns hold no nulls.
    """
    sliced = rows.withColumn("_slice", F.pmod(F.xxhash64(*tie), F.lit(SLICES)))
    key = [*group, "_slice"]
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    begins = (sliced.groupBy(*key).agg(F.count("*").alias("_rows"))
              .withColumn("_begin", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows"))
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*tie)) - 1
    return (sliced.withColumn("_rank", rank).join(begins, key)
            .withColumn(column, F.col("_begin") + F.col("_rank")).drop("_slice", "_rank", "_begin"))
