"""Streaming jobs over a folder of tables: each table file is watched as a stream source.

Each run gets new output and checkpoint folders under the shared folder and
processes everything available before returning the output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans.mentions import read_drugs_csv
from quarry.plans.sales import read_products_csv
from quarry.session import new_run_dir
from quarry.sources.tables import stream_path
from quarry.streaming import mentions as SM
from quarry.streaming import sales as SS


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = new_run_dir(spark, name)
    return f"{root}/output", f"{root}/checkpoint"


def stream_exact_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact mentions of the article rows, computed as a stream against the static dictionary."""
    out, checkpoint = _dirs(spark, "stream-exact")
    SM.stream_exact_mentions(spark, read_drugs_csv(spark, tables_dir), stream_path(tables_dir, "articles"), out, checkpoint)
    return SM.written_mentions(spark, out)


def stream_fuzzy_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fuzzy mentions (threshold 0.8) of the article rows, computed as a stream."""
    out, checkpoint = _dirs(spark, "stream-fuzzy")
    SM.stream_fuzzy_mentions(spark, read_drugs_csv(spark, tables_dir), stream_path(tables_dir, "articles"), out, checkpoint)
    return SM.written_mentions(spark, out)


def stream_article_files_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed article files parsed as a stream, unreadable ones quarantined."""
    out, checkpoint = _dirs(spark, "stream-files")
    SM.stream_article_files_ingest(spark, stream_path(tables_dir, "article_files"), out, checkpoint)
    return SM.written_publications(spark, out)


def stream_revenue_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per sale time maintained as a stream of sales lines arrives."""
    out, checkpoint = _dirs(spark, "stream-revenue")
    SS.stream_revenue_per_date(spark, read_products_csv(spark, tables_dir), stream_path(tables_dir, "transactions"), out, checkpoint)
    return SS.current_revenue(spark, out)


def stream_distinct_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales lines without repeats, as a stream of export files keeps them."""
    out, checkpoint = _dirs(spark, "stream-distinct")
    SS.stream_distinct_sales(spark, stream_path(tables_dir, "transactions"), out, checkpoint)
    return SS.distinct_lines(spark, out)


def stream_validate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales lines validated as a stream: valid lines passed on, failing ones quarantined."""
    out, checkpoint = _dirs(spark, "stream-validate")
    SS.stream_validate_transactions(spark, stream_path(tables_dir, "transactions"), out, checkpoint)
    return SS.written_lines(spark, out)
