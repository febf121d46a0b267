"""Mentions and landed files, computed as article rows and files arrive.

Matching is stateless per row: a publication's mentions depend only on its
own title and the static dictionary, so any batching gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from quarry import schemas
from quarry.operators import mentions as M
from quarry.sources import article_files as AF
from quarry.sources import publications as P
from quarry.sources.publications import all_text_schema
from quarry.streaming.common import batches, file_stream, read_batches, run, write_batch

ARTICLE_FIELDS = all_text_schema(["id", "title", "date", "journal"])
ARTICLE_FILES = StructType([StructField("file_id", LongType()), StructField("path", StringType()),
                            StructField("body", StringType()), StructField("landed_at", TimestampNTZType())])


def stream_exact_mentions(spark: SparkSession, drugs: DataFrame, source: str, output_dir: str,
                          checkpoint_dir: str, until_done: bool = True) -> StreamingQuery:
    """Exact article mentions appended to a Parquet table as batches of article rows arrive.

    Each micro-batch is matched as a table against the static dictionary and
    written to its own folder; the checkpoint lets a restarted job resume
    where it stopped, and a replayed batch overwrites its own folder.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        articles = P.tag(P.publications_from_fields(batch), schemas.PUBMED)
        write_batch(M.exact_mentions(drugs, articles), output_dir, batch_id)

    return run(file_stream(spark, source, ARTICLE_FIELDS).writeStream.foreachBatch(batches(handle)),
               checkpoint_dir, until_done)


def stream_fuzzy_mentions(spark: SparkSession, drugs: DataFrame, source: str, output_dir: str,
                          checkpoint_dir: str, threshold: float = 0.8, until_done: bool = True) -> StreamingQuery:
    """Fuzzy article mentions, each micro-batch matched as a table and written idempotently."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        articles = P.tag(P.publications_from_fields(batch), schemas.PUBMED)
        found = M.fuzzy_mentions(drugs, articles, threshold)
        write_batch(found, output_dir, batch_id)

    return run(file_stream(spark, source, ARTICLE_FIELDS).writeStream.foreachBatch(batches(handle)),
               checkpoint_dir, until_done)


def stream_article_files_ingest(spark: SparkSession, source: str, output_dir: str, checkpoint_dir: str,
                                until_done: bool = True) -> StreamingQuery:
    """Landed files parsed as they arrive: rows to ``publications``, unreadable files to ``quarantine``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = AF.checked_files(batch)
        write_batch(AF.article_rows(checked), f"{output_dir}/publications", batch_id)
        write_batch(AF.rejected_files(checked), f"{output_dir}/quarantine", batch_id)

    return run(file_stream(spark, source, ARTICLE_FILES).writeStream.foreachBatch(batches(handle)),
               checkpoint_dir, until_done)


def written_mentions(spark: SparkSession, output_dir: str) -> DataFrame:
    """The mentions that a stream has written so far."""
    return read_batches(spark, output_dir, schemas.MENTION)


def written_publications(spark: SparkSession, output_dir: str) -> DataFrame:
    """The publications that the file stream has written so far."""
    return read_batches(spark, f"{output_dir}/publications", schemas.FILE_PUBLICATION)
