"""Writers and their readers: mentions as JSON Lines, rejected inputs as Parquet quarantines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.functions.dates import ISO_MILLIS
from quarry.schemas import MENTION

# JSON Lines of mentions: every key present (null written as null), dates as
# yyyy-MM-ddTHH:mm:ss.SSS, characters outside ASCII as \uXXXX escapes.
MENTION_JSON_OPTIONS = {
    "timestampNTZFormat": ISO_MILLIS,
    "ignoreNullFields": "false",
    "writeNonAsciiCharacterAsCodePoint": "true",
}


def write_mentions_jsonl(mentions: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write mentions as a folder of JSON Lines shards, keys in schema order."""
    mentions.select(*MENTION.fieldNames()).write.mode(mode).options(**MENTION_JSON_OPTIONS).json(path)


def read_mentions_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines mention folder back with the mention schema."""
    return spark.read.schema(MENTION).option("timestampNTZFormat", ISO_MILLIS).json(path)


def write_quarantine(rejected: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rejected rows or files, with their reason, as Parquet."""
    rejected.write.mode(mode).parquet(path)
