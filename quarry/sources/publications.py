"""Dictionary and publication rows from their raw CSV fields.

The raw tables hold each CSV field as text, exactly as a CSV reader with an
all-text schema returns it. These readers bind fields by position (the header
names are not trusted), turn empty fields into nulls, keep ids as text and
parse dates: day first for CSV sources.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarry.functions.dates import publication_formats, parse_dates
from quarry.functions.values import empty_to_null
from quarry.schemas import CLINICAL_TRIAL, PUBMED


def _positional(raw: DataFrame, count: int) -> list[str]:
    if len(raw.columns) < count:
        raise ValueError(f"expected at least {count} fields, got {raw.columns}")
    return raw.columns[:count]


def drugs_from_fields(raw: DataFrame) -> DataFrame:
    """Dictionary rows ``(id, name)`` from the fields ``atccode, drug``, by position.

    Values are copied as text (numeric-looking codes stay text; case and outer
    spaces are kept); an empty field becomes null. Repeated rows are kept.
    """
    code, name = _positional(raw, 2)
    return raw.select(empty_to_null(F.col(code).cast("string")).alias("id"),
                      empty_to_null(F.col(name).cast("string")).alias("name"))


def publications_from_fields(raw: DataFrame, dayfirst: bool = True) -> DataFrame:
    """Publication rows ``(id, title, date, journal)`` from four fields, by position.

    Clinical trials call the title field ``scientific_title``; binding by
    position makes it ``title``. Empty fields become null, text is otherwise
    unchanged, and the date is parsed day first (or month first).
    """
    id_, title, date, journal = _positional(raw, 4)
    return raw.select(
        empty_to_null(F.col(id_).cast("string")).alias("id"),
        empty_to_null(F.col(title).cast("string")).alias("title"),
        parse_dates(F.col(date).cast("string"), publication_formats(dayfirst)).alias("date"),
        empty_to_null(F.col(journal).cast("string")).alias("journal"),
    )


def tag(publications: DataFrame, source_type: str) -> DataFrame:
    """Prefix a ``source_type`` column holding a constant tag."""
    return publications.select(F.lit(source_type).alias("source_type"), "id", "title", "date", "journal")


def all_text_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(n, StringType()) for n in names])


def read_csv_fields(spark: SparkSession, paths: str | Sequence[str], names: Sequence[str]) -> DataFrame:
    """Read CSV files with a header into all-text fields named ``names`` by position.

    Quoted fields may hold doubled quotes and newlines. One call reads any
    number of paths as one dataset.
    """
    return (spark.read.schema(all_text_schema(names))
            .option("header", True).option("multiLine", True)
            .option("escape", '"').option("mode", "FAILFAST")
            .csv(list(paths) if not isinstance(paths, str) else paths))


def read_drugs_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Dictionary CSV files ``atccode,drug`` as ``(id, name)``."""
    return drugs_from_fields(read_csv_fields(spark, paths, ["atccode", "drug"]))


def read_trials_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Clinical-trial CSV files ``id,scientific_title,date,journal`` as publications, day first."""
    return publications_from_fields(read_csv_fields(spark, paths, ["id", "scientific_title", "date", "journal"]))


def read_pubmed_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Article CSV files ``id,title,date,journal`` as publications, day first."""
    return publications_from_fields(read_csv_fields(spark, paths, ["id", "title", "date", "journal"]))


__all__ = [
    "CLINICAL_TRIAL", "PUBMED", "drugs_from_fields", "publications_from_fields", "tag",
    "read_csv_fields", "read_drugs_csv", "read_trials_csv", "read_pubmed_csv",
]
