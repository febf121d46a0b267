"""Title words as rows, and the dictionary keyed for matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import clean_upper_words, upper_words

PUBLICATION_COLUMNS = ["source_type", "id", "title", "date", "journal"]

#: Bytes of titles in one part. Parquet writes a repeated value once per file while all values of its column take under 1 MB.
PART_BYTES = 600_000


def in_small_parts(publications: DataFrame) -> DataFrame:
    """The publications dealt to parts with few enough titles for each to be written once, however many of its words follow as rows.

    Written as they come, rows that carry a title for each of its words grow with the square of its length.
    """
    size = publications.agg(F.sum(F.octet_length("title"))).first()[0] or 0
    return publications.repartition(size // PART_BYTES + 1)


def split_title_words(publications: DataFrame, clean: bool = False) -> DataFrame:
    """One row per title word occurrence, upper-cased, carrying the whole publication.

    ``clean`` deletes the 32 ASCII punctuation characters before splitting, as
    exact matching does; otherwise punctuation stays attached to words, as
    fuzzy matching sees them. Repeated words and repeated publications repeat
    rows; null and blank titles give none.
    """
    words = clean_upper_words(F.col("title")) if clean else upper_words(F.col("title"))
    return publications.select(F.explode(words).alias("word"), *publications.columns)


def key_drugs_by_name(drugs: DataFrame) -> DataFrame:
    """Each dictionary row keyed by its name exactly as stored (not upper-cased or trimmed)."""
    return drugs.select(F.col("name").alias("word"), "id", "name")


def publication_key() -> "F.Column":
    """A 128-bit digest of the whole ``(id, title, date, journal)`` tuple, nulls equal.

    Ids are not unique, so a publication is its whole tuple. Counting distinct
    digests instead of tuples keeps long titles out of the shuffle; at 128 bits a
    collision among even billions of publications is vanishingly unlikely.
    """
    return F.md5(F.to_json(F.struct("id", "title", "date", "journal")))


def title_vocabulary(publications: DataFrame) -> DataFrame:
    """Per source and upper-cased title word: occurrences and distinct publications holding it.

    Copies of a publication are counted before titles are split, so that words need no list of their publications.
    """
    copies = publications.groupBy("source_type", F.unhex(publication_key()).alias("publication"), "title").agg(F.count(F.lit(1)).alias("copies"))
    titles = copies.select("source_type", "copies", F.array_sort(upper_words(F.col("title"))).alias("words"))
    marked = F.transform("words", lambda word, i: F.struct(word.alias("word"), ((i == 0) | (word != F.get("words", i - 1))).cast("bigint").alias("new")))
    return (titles.select("source_type", "copies", F.explode(marked).alias("at"))
            .groupBy("source_type", F.col("at.word").alias("word"))
            .agg(F.sum("copies").alias("occurrences"), F.sum("at.new").alias("publications")))


def approx_vocabulary_size(words: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per source: exact word occurrences and an estimate of the distinct word count.

    HyperLogLog with relative standard deviation ``rsd``; used to size the
    fuzzy join before running it.
    """
    return (words.groupBy("source_type")
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.approx_count_distinct("word", rsd).alias("words")))
