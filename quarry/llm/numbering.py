"""Numbering rows without gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(df: DataFrame, group: str, order: list[str], name: str, parts: int = 64) -> DataFrame:
    """The rows with ``name``: 0, 1, 2, ... within each value of ``group``, without gaps.

    Rows of one group are numbered in ``parts`` independent parts, each
    starting where the counts of the parts before it end, so that a group
    holding a third of all rows is still numbered by many tasks. ``order``
    must identify a row within its group. The rows are read twice.
    """
    split = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    counts = split.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col(group).alias("_group"), F.col("_part").alias("_of"),
                           F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order))
    joined = split.withColumn("_row", within).join(
        starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
    return joined.select(*df.columns, (F.col("_start") + F.col("_row") - 1).alias(name))
