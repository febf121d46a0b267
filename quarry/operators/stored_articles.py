"""A table of publications that keeps up with folders of article files.

Files land in folders, one for each year, say, and a folder may be delivered
anew. Loading it again replaces what the table holds of that folder and
nothing else. A load first writes its rows, then one line for each folder to a
log; readers take each folder from its latest load. So readers see a folder as
it was or as it is, and a load that was broken off leaves no trace. Rows of
earlier loads stay on disk until someone clears them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from quarry.sources import article_files as AF
from quarry.sources.tables import stored

ROWS = StructType([*(StructField(name, StringType()) for name in ("file", "id", "title")), StructField("date", TimestampNTZType()),
                   *(StructField(name, StringType()) for name in ("journal", "load", "folder"))])
LOG = StructType([StructField("folder", StringType()), StructField("load", StringType()), StructField("number", LongType())])


def part_of_path(place: int) -> Column:
    """A part of the column ``path``, counted from its end: -1 is the file's name, -2 its folder's."""
    return F.element_at(F.split("path", "/"), place)


def read_log(spark: SparkSession, table: str) -> DataFrame:
    try:
        return spark.read.schema(LOG).parquet(f"{table}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG)


def load_folders(spark: SparkSession, pattern: str, table: str) -> DataFrame:
    """Load the article files that ``pattern`` names, and replace what ``table`` holds of their folders.

    Returns the files that gave no rows, ``(path, reason)``: refused ones and
    those that can't be read whole. A folder of such files alone ends up
    empty. A pattern that no file matches is an error and changes nothing.
    """
    load = uuid.uuid4().hex
    checked = stored(AF.checked_files(AF.matching_files(spark, pattern)), "parsed-files")
    rows = AF.article_rows(checked, key="path").withColumns({"file": part_of_path(-1), "folder": part_of_path(-2)}).drop("path")
    rows.write.partitionBy("folder").parquet(f"{table}/rows/load={load}")
    number = (read_log(spark, table).agg(F.max("number")).first()[0] or 0) + 1
    folders = checked.select(part_of_path(-2).alias("folder")).distinct()
    folders.select("folder", F.lit(load).alias("load"), F.lit(number).cast("bigint").alias("number")).coalesce(1).write.mode("append").parquet(f"{table}/log")
    return AF.rejected_files(checked).drop("file_id")


def read_articles(spark: SparkSession, table: str) -> DataFrame:
    """``(folder, file, id, title, date, journal)``: one row per record of each folder's latest load, repeats kept."""
    latest = read_log(spark, table).groupBy("folder").agg(F.max(F.struct("number", "load"))["load"].alias("load"))
    rows = spark.read.schema(ROWS).parquet(f"{table}/rows")
    return rows.join(latest, ["folder", "load"]).select("folder", "file", "id", "title", "date", "journal")
