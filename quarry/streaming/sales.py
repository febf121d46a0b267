"""Sales lines processed as they arrive: validation with a quarantine, and revenue per sale time.

Revenue per sale time is a streaming aggregation without a watermark: a line
that arrives months after its sale still updates its time's total. Each
micro-batch emits only the totals it changed (update mode) and writes those and
no others; readers take each time's latest. State holds one running total per
distinct sale time; for very many times, configure the RocksDB state store
provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, DecimalType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from quarry.operators import sales as S
from quarry.operators import validation as V
from quarry.schemas import TRANSACTION, VALIDATED_TRANSACTION
from quarry.sources.sales import transactions_from_fields
from quarry.streaming.common import BATCH, batches, file_stream, read_batches, run, write_batch

RAW_TRANSACTIONS = StructType([
    StructField("date", StringType()), StructField("order_id", LongType()), StructField("client_id", LongType()),
    StructField("prod_id", LongType()), StructField("prod_price", StringType()), StructField("prod_qty", LongType()),
    StructField("source_file", StringType()),
])
DISTINCT_LINE = StructType([*TRANSACTION.fields, StructField("source_file", StringType()), StructField("digest", BinaryType()), StructField("part", IntegerType())])

#: Partitions of the table of distinct lines; a line's follows from its export file.
PARTS = 64

REVENUE = StructType([StructField("date", TimestampNTZType()), StructField("ventes", DecimalType(38, 2))])


def stream_validate_transactions(spark: SparkSession, source: str, output_dir: str, checkpoint_dir: str,
                                 until_done: bool = True) -> StreamingQuery:
    """Valid lines to ``valid``, failing lines with their failed fields to ``quarantine``; both in batches."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = V.validate(batch)
        write_batch(checked.where(F.col("valid")), f"{output_dir}/valid", batch_id)
        write_batch(V.failed_rows(checked), f"{output_dir}/quarantine", batch_id)

    return run(file_stream(spark, source, RAW_TRANSACTIONS).writeStream.foreachBatch(batches(handle)),
               checkpoint_dir, until_done)


def written_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """All lines that the validation stream has written so far, valid and failing."""
    return (read_batches(spark, f"{output_dir}/valid", VALIDATED_TRANSACTION)
            .unionByName(read_batches(spark, f"{output_dir}/quarantine", VALIDATED_TRANSACTION)))


def stream_revenue_per_date(spark: SparkSession, products: DataFrame, source: str, output_dir: str,
                            checkpoint_dir: str, until_done: bool = True) -> StreamingQuery:
    """Revenue per sale time over arriving lines and a static product dimension, late lines included."""
    lines = transactions_from_fields(file_stream(spark, source, RAW_TRANSACTIONS))
    totals = S.revenue_per_date(S.sales_with_products(lines, products))

    def handle(changed: DataFrame, batch_id: int) -> None:
        write_batch(changed.select("date", F.col("ventes").cast("decimal(38,2)")), output_dir, batch_id)

    return run(totals.writeStream.outputMode("update").foreachBatch(handle), checkpoint_dir, until_done)


def current_revenue(spark: SparkSession, output_dir: str) -> DataFrame:
    """The latest total of every sale time."""
    latest = F.max(F.struct(BATCH, "ventes"))["ventes"]
    return read_batches(spark, output_dir, REVENUE, keep_batch=True).groupBy("date").agg(latest.alias("ventes"))


def new_lines(marked: DataFrame, known: DataFrame) -> DataFrame:
    """The rows of ``marked`` (part, digest, line) that are not in ``known`` (part, digest), each once.

    Lines move once, to their partition, and meet the known ones there, which come without their fields.
    """
    both = marked.unionByName(known.select("part", "digest"), allowMissingColumns=True).repartition("part")
    return both.groupBy("part", "digest").agg(F.first("line").alias("line"), F.bool_or(F.col("line").isNull()).alias("known")).where("NOT known")


def stream_distinct_sales(spark: SparkSession, source: str, output_dir: str, checkpoint_dir: str, until_done: bool = True) -> StreamingQuery:
    """Typed sales lines appended to a table in which each raw line stands once, however late it comes again.

    A repeat has the same export file, so a new batch is compared with the
    written lines of the partitions its files belong to, by a digest of all
    raw columns. No state is kept beside the table. A replayed batch overwrites
    its own folder and is compared with earlier batches only.
    """
    raw = [F.coalesce(F.to_json(F.struct(F.col(field.name))), F.lit("")) for field in RAW_TRANSACTIONS.fields]
    digest = F.unhex(F.sha2(F.concat_ws(",", *raw), 256))

    def handle(batch: DataFrame, batch_id: int) -> None:
        marked = batch.select(F.pmod(F.xxhash64("source_file"), F.lit(PARTS)).cast("int").alias("part"), digest.alias("digest"), F.struct(*RAW_TRANSACTIONS.names).alias("line"))
        parts = [row.part for row in marked.select("part").distinct().collect()]
        known = read_batches(spark, output_dir, DISTINCT_LINE, keep_batch=True).where((F.col(BATCH) < batch_id) & F.col("part").isin(parts))
        lines = transactions_from_fields(new_lines(marked, known).select("line.*", "digest", "part"), keep=["source_file", "digest", "part"])
        lines.write.mode("overwrite").partitionBy("part").parquet(f"{output_dir}/{BATCH}={batch_id}")

    return run(file_stream(spark, source, RAW_TRANSACTIONS).writeStream.foreachBatch(handle), checkpoint_dir, until_done)


def distinct_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """The lines of the table, without repeats."""
    return read_batches(spark, output_dir, DISTINCT_LINE).drop("digest", "part")
