"""Sales lines and the product dimension: raw fields to typed tables, and CSV in and out.

Raw sales lines carry ``date, order_id, client_id, prod_id, prod_price,
prod_qty, source_file``; the typed table renames them to canonical names,
parses the sale time and reads the price as ``DECIMAL(18,2)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import LABEL, parse_dates
from quarry.functions.values import plain_price
from quarry.schemas import PRODUCT, TRANSACTION

# Sale-time formats. Two-digit-year dates NN/NN/NN are ambiguous; the default
# reads them year first (28/08/23 is 2028-08-23), as earlier typed copies of
# the fact table read them. ``dd/MM/yy`` matches the export file names.
YEAR_FIRST = "yy/MM/dd"
DAY_FIRST = "dd/MM/yy"
FULL_TIMESTAMP = "yyyy-MM-dd HH:mm:ss"


def sale_time_formats(two_digit_year: str = YEAR_FIRST) -> tuple[str, ...]:
    if two_digit_year not in (YEAR_FIRST, DAY_FIRST):
        raise ValueError(f"two_digit_year must be {YEAR_FIRST!r} or {DAY_FIRST!r}")
    return (two_digit_year, FULL_TIMESTAMP)


def rename_transactions(raw: DataFrame) -> DataFrame:
    """Canonical names, values untouched: ``prod_*`` become ``product_*``, date moves last."""
    return raw.select(
        F.col("order_id"), F.col("client_id"),
        F.col("prod_id").alias("product_id"), F.col("prod_price").alias("product_price"),
        F.col("prod_qty").alias("product_quantity"), F.col("date"),
    )


def transactions_from_fields(raw: DataFrame, two_digit_year: str = YEAR_FIRST,
                             keep: Sequence[str] = ()) -> DataFrame:
    """Typed sales lines: canonical names, plain-decimal prices, parsed sale times.

    A price that is not a plain decimal number with at most two decimals
    (``12,50``, ``N/A``, ``€19.90``) is null, as is a sale time in no known
    format. Repeated lines are kept. ``keep`` names raw columns to carry along.
    """
    return raw.select(
        F.col("order_id").cast("bigint").alias("order_id"), F.col("client_id").cast("bigint").alias("client_id"),
        F.col("prod_id").cast("bigint").alias("product_id"),
        plain_price(F.col("prod_price").cast("string")).alias("product_price"),
        F.col("prod_qty").cast("bigint").alias("product_quantity"),
        parse_dates(F.col("date").cast("string"), sale_time_formats(two_digit_year)).alias("date"),
        *[F.col(name) for name in keep],
    )


def products_from_fields(raw: DataFrame) -> DataFrame:
    """The product dimension typed; text keeps its case, accents and spaces."""
    return raw.select(
        F.col("product_id").cast("bigint").alias("product_id"),
        F.col("product_type").cast("string").alias("product_type"),
        F.col("product_name").cast("string").alias("product_name"),
    )


def write_transactions_csv(transactions: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV with a header, no index column, sale times as ``yyyy-MM-dd HH:mm:ss``, nulls as empty fields."""
    (transactions.select(*TRANSACTION.fieldNames()).write.mode(mode)
     .option("header", True).option("timestampNTZFormat", LABEL).option("nullValue", "")
     .csv(path))


def read_transactions_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read canonical transaction CSV (as written by :func:`write_transactions_csv`), binding by header name.

    Columns may stand in any order, in each path its own; others are ignored
    and a missing one is an error. Text that is no value of its field is null.
    """
    frames = []
    for path in [paths] if isinstance(paths, str) else paths:
        raw = spark.read.option("header", True).option("escape", '"').csv(path)
        frames.append(raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in TRANSACTION.fields]))
    return reduce(DataFrame.unionAll, frames)


def read_raw_transactions_csv(spark: SparkSession, paths: str | Sequence[str],
                              two_digit_year: str = YEAR_FIRST) -> DataFrame:
    """Read raw sales-line CSV exports (``date,order_id,client_id,prod_id,prod_price,prod_qty``) typed."""
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .csv(list(paths) if not isinstance(paths, str) else paths))
    return transactions_from_fields(raw, two_digit_year)


def read_products_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read a product dimension CSV (``product_id,product_type,product_name``) typed."""
    raw = spark.read.option("header", True).csv(list(paths) if not isinstance(paths, str) else paths)
    return products_from_fields(raw).select(*PRODUCT.fieldNames())
