"""The corpus pipeline: raw documents to packed training sequences, one written table per stage.

Documents of poor quality go first, then repeated lines, then documents that
are nearly another one, then passages copied from another one; what is left
is packed into sequences. Later stages see only what earlier ones kept, and
all but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import jaccard, lines, packing, quality, substrings
from quarry.sources.tables import read_table, stored


def with_changed_text(changed: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of the documents after a stage that cut texts.

    ``n_chars`` follows the text, and documents that lost all their text,
    being made of copies alone, are left out.
    """
    kept = changed.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return kept.withColumn("n_chars", F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.char_length("text"))).select(*columns)


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good(docs, read_table(spark, tables_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that came before, in the same or another document."""
    return with_changed_text(lines.remove_repeated_lines(docs), docs.columns)


def document_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose sets of 5-word shingles are at least 80 % alike."""
    return jaccard.keep_one_of_each(docs, gram=5, percent=80)


def passage_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds."""
    return with_changed_text(substrings.remove_copied(docs), docs.columns)


def sequence_packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("n-gram Jaccard join", document_dedup),
    ("substring dedup", passage_dedup),
    ("best-fit packing", sequence_packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages applied to the ``documents`` of a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
