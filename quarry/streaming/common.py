"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch"

#: Files read in one batch: a backlog is worked off in few large batches.
FILES_PER_BATCH = 1000


def file_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A stream of the Parquet files landing under ``path`` (a folder or a glob)."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def run(writer, checkpoint_dir: str, until_done: bool = True) -> StreamingQuery:
    """Start a stream writer with its checkpoint and return its handle.

    With ``until_done`` the stream processes what is there and has ended on
    return; otherwise it runs until the handle's ``stop()``.
    """
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if until_done:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_done:
        query.awaitTermination()
    return query


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch to its own sub-folder, replacing it if the batch is replayed.

    A replayed batch (after a failure between writing and committing) holds
    the same input, so overwriting its folder keeps each input row once.
    """
    df.write.mode("overwrite").parquet(f"{folder}/{BATCH}={batch_id}")


def batches(handler: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps the batch in memory while ``handler`` reads it several times."""
    def each(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            handler(df, batch_id)
        finally:
            df.unpersist()
    return each


def read_batches(spark: SparkSession, folder: str, schema: StructType, keep_batch: bool = False) -> DataFrame:
    """All batches written by :func:`write_batch`, with their number if ``keep_batch``; empty if none ran."""
    try:
        written = spark.read.parquet(folder)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        written = spark.createDataFrame([], StructType([*schema.fields, StructField(BATCH, LongType())]))
    return written if keep_batch else written.drop(BATCH)
