"""Profiling, validation and augmentation jobs over a folder holding ``transactions`` and ``products``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import profile as PR
from quarry.operators import validation as V
from quarry.plans.sales import read_products_csv, read_transactions_csv
from quarry.session import new_run_dir
from quarry.sources import sales as src
from quarry.sources import sinks
from quarry.sources.tables import read_table, stored

AUGMENT_ROWS = 20
AUGMENT_SEED = 0


def profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact column profile of the typed transactions."""
    return PR.profile(read_transactions_csv(spark, tables_dir))


def profile_table_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-pass column profile of the typed transactions, approximate quartiles and distinct counts."""
    return PR.profile(read_transactions_csv(spark, tables_dir), approx=True)


def sales_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact profiles of the typed transactions and the typed products, one row per table and column."""
    transactions = PR.profile(read_transactions_csv(spark, tables_dir)).select(
        F.lit("transactions").alias("table"), "*")
    products = PR.profile(read_products_csv(spark, tables_dir)).select(F.lit("products").alias("table"), "*")
    return transactions.unionByName(products)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "transactions")


def validate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line typed, with its failed fields and validity; failing lines also go to a quarantine."""
    checked = V.validate(_raw(spark, tables_dir))
    sinks.write_quarantine(V.failed_rows(checked), f"{new_run_dir(spark, 'transactions')}/quarantine")
    return checked


def rows_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each typed line rendered as one line of text."""
    return V.rows_to_text(read_transactions_csv(spark, tables_dir))


def augment_transactions(spark: SparkSession, tables_dir: str, n: int = AUGMENT_ROWS,
                         seed: int = AUGMENT_SEED) -> DataFrame:
    """``n`` generated lines modelled on the valid lines."""
    return V.augment(V.valid_rows(V.validate(_raw(spark, tables_dir))), n, seed)


def append_transactions(spark: SparkSession, tables_dir: str, n: int = AUGMENT_ROWS,
                        seed: int = AUGMENT_SEED) -> DataFrame:
    """Valid lines plus generated lines, written as CSV and read back."""
    valid = stored(V.valid_rows(V.validate(_raw(spark, tables_dir))), "valid-lines")
    combined = V.append(valid, V.augment(valid, n, seed))
    path = f"{new_run_dir(spark, 'augmented')}/transactions"
    src.write_transactions_csv(combined, path)
    return src.read_transactions_csv(spark, path)


def augment_transactions_job(spark: SparkSession, tables_dir: str, n: int = AUGMENT_ROWS,
                             seed: int = AUGMENT_SEED) -> DataFrame:
    """Validate, generate, check the generated lines, append and save as CSV; returns the saved rows.

    Failing input lines go to a quarantine; generated lines that would fail
    validation are refused with an error rather than saved.
    """
    out = new_run_dir(spark, "augment-job")
    checked = stored(V.validate(_raw(spark, tables_dir)), "validated-lines")
    sinks.write_quarantine(V.failed_rows(checked), f"{out}/quarantine")
    valid = V.valid_rows(checked)
    generated = V.augment(valid, n, seed)
    bad = generated.where(F.size(V.failed_fields(generated)) > 0).count()
    if bad:
        raise ValueError(f"{bad} generated lines failed validation")
    src.write_transactions_csv(V.append(valid, generated), f"{out}/transactions")
    return src.read_transactions_csv(spark, f"{out}/transactions")


def write_transactions_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed transactions written as CSV and read back."""
    path = f"{new_run_dir(spark, 'transactions-csv')}/transactions"
    src.write_transactions_csv(read_transactions_csv(spark, tables_dir), path)
    return src.read_transactions_csv(spark, path)
