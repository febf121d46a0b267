"""A table of exact mentions that follows changes of the dictionary.

The table is partitioned by a hash of the term, so that a corrected name costs
a search for that name alone and the rewriting of its partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from quarry.operators.mentions import exact_mentions
from quarry.schemas import MENTION
from quarry.sources.tables import stored

PARTS = 256


def part_of(name: str) -> Column:
    """The partition of a term, by the column that holds it."""
    return F.pmod(F.xxhash64(name), F.lit(PARTS)).cast("int")


def write_parts(mentions: DataFrame, path: str) -> None:
    """Write mentions to the table, replacing the partitions they belong to."""
    (mentions.repartition("part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("part").parquet(path))


def store_mentions(mentions: DataFrame, path: str) -> None:
    """A new table of mentions."""
    write_parts(mentions.withColumn("part", part_of("drug_name")), path)


def read_parts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(StructType([*MENTION.fields, StructField("part", IntegerType())])).parquet(path)


def read_mentions(spark: SparkSession, path: str) -> DataFrame:
    """The mentions of the table; repeats are kept."""
    return read_parts(spark, path).where("drug_name IS NOT NULL").select(*MENTION.fieldNames())


def changed_names(old: DataFrame, new: DataFrame) -> DataFrame:
    """The names whose dictionary rows ``(id, name)`` differ, repeats counted."""
    rows = old.select("id", "name", F.lit(-1).alias("n")).unionAll(new.select("id", "name", F.lit(1).alias("n")))
    return rows.where("name IS NOT NULL").groupBy("id", "name").agg(F.sum("n").alias("n")).where("n <> 0").select("name").distinct()


def update_mentions(path: str, old: DataFrame, new: DataFrame, publications: DataFrame) -> None:
    """Bring the table from the dictionary ``old`` to ``new``.

    Only changed names are matched against the titles. Their partitions are
    written anew, with the mentions of other names as they were. The new rows
    are complete before the first partition is replaced, and an update that
    was broken off can be run again.
    """
    spark = publications.sparkSession
    changed = stored(changed_names(old, new).select(F.col("name").alias("changed")), "changed-names")
    parts = [row.part for row in changed.select(part_of("changed").alias("part")).distinct().collect()]
    if not parts:
        return
    # Stored, the few rows are known to be few, and are sent to the titles instead of every title word to them.
    terms = stored(new.join(changed, F.col("name") == F.col("changed"), "left_semi"), "changed-terms")
    matched = exact_mentions(terms, publications).withColumn("part", part_of("drug_name"))
    others = read_parts(spark, path).where(F.col("part").isin(parts) & F.col("drug_name").isNotNull()).join(
        changed, F.col("drug_name") == F.col("changed"), "left_anti")
    # A partition without rows would not be replaced, so each gets one without a name, which readers skip.
    marks = spark.createDataFrame([(part,) for part in parts], "part int").select(
        *[F.lit(None).cast(field.dataType).alias(field.name) for field in MENTION.fields], "part")
    write_parts(matched.unionByName(others).unionByName(marks), path)
