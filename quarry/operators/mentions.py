"""Mention rows: a dictionary row linked to a publication whose title holds the term.

A mention keeps a snapshot of the publication (id, title, date, journal) and
of the dictionary row. Repeats are kept on purpose: a term twice in a title
gives two mentions, and so do repeated publications or dictionary rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import clean_upper_words, upper_words
from quarry.operators.matching import passing_pairs
from quarry.sources.tables import stored

MENTION_COLUMNS = ["drug_id", "drug_name", "publication_type", "publication_id",
                   "publication_title", "publication_date", "publication_journal"]


def project_mentions(pairs: DataFrame, publication_type: str | Column | None = None) -> DataFrame:
    """Flatten matched (publication word, dictionary row) pairs to the seven mention columns.

    ``pairs`` carries ``drug_id, drug_name`` and the publication's ``id, title,
    date, journal``; the tag is a constant, or the pairs' ``source_type``.
    """
    tag = F.col("source_type") if publication_type is None else (
        F.lit(publication_type) if isinstance(publication_type, str) else publication_type)
    return pairs.select(
        F.col("drug_id"), F.col("drug_name"), tag.alias("publication_type"),
        F.col("id").alias("publication_id"), F.col("title").alias("publication_title"),
        F.col("date").alias("publication_date"), F.col("journal").alias("publication_journal"),
    )


PUBLICATION = ["source_type", "id", "title", "date", "journal"]


def dictionary_rows(drugs: DataFrame) -> DataFrame:
    """Dictionary rows with a name, as ``(drug_id, drug_name)``; repeats stay."""
    return drugs.where(F.col("name").isNotNull()).select(F.col("id").alias("drug_id"), F.col("name").alias("drug_name"))


def word_occurrences(publications: DataFrame) -> DataFrame:
    """One row per title word without punctuation, ``word``, beside the publication's columns."""
    return publications.select(*PUBLICATION, F.explode(clean_upper_words(F.col("title"))).alias("word"))


def exact_mentions(drugs: DataFrame, publications: DataFrame) -> DataFrame:
    """Dictionary rows whose name equals a punctuation-free, upper-cased title word.

    ``publications`` are tagged ``(source_type, id, title, date, journal)``.
    The name is compared exactly as stored, so lower-case, padded or
    multi-word names never match. Publications are read once: their words
    meet the dictionary where they are split, as Spark broadcasts it while it
    is under the broadcast threshold.
    """
    terms = dictionary_rows(drugs)
    return project_mentions(word_occurrences(publications).join(terms, F.col("word") == F.col("drug_name")))


def word_links(rows: DataFrame, links: DataFrame) -> DataFrame:
    """``(at, drug_id, drug_name)``: a title word of row ``at`` that ``links`` (matched_word, drug_id, drug_name) knows.

    Titles stay behind, so that a join too large to broadcast sends a word and a number for each word of a title.
    """
    words = rows.select(F.col("row").alias("at"), F.explode(upper_words(F.col("title"))).alias("word"))
    return words.join(links, F.col("word") == F.col("matched_word")).select("at", "drug_id", "drug_name")


def fuzzy_mentions(drugs: DataFrame, publications: DataFrame, threshold: float) -> DataFrame:
    """Dictionary rows linked to title words (punctuation kept, upper-cased) scoring at least ``threshold``.

    Publications are read once and stored with a row number. Their distinct
    words are matched to the dictionary, every title word is looked up among
    the passing ones, and only then do the rows that matched meet their titles.
    """
    rows = stored(publications.select(*PUBLICATION, F.monotonically_increasing_id().alias("row")), "publications")
    vocabulary = rows.select(F.explode(upper_words(F.col("title"))).alias("word")).distinct()
    links = stored(passing_pairs(drugs, vocabulary, threshold).withColumnRenamed("drug_name", "passing_name")
                   .join(dictionary_rows(drugs), F.col("passing_name") == F.col("drug_name"))
                   .select("matched_word", "drug_id", "drug_name"), "fuzzy-links")
    return project_mentions(rows.join(stored(word_links(rows, links), "linked-rows"), F.col("row") == F.col("at")))


def mention_counts_by_drug(mentions: DataFrame) -> DataFrame:
    """Per dictionary row and publication type: mentions, distinct publications and journals."""
    keyed = mentions.select(
        "drug_id", "drug_name", "publication_type", "publication_journal",
        F.md5(F.to_json(F.struct("publication_id", "publication_title", "publication_date",
                                 "publication_journal"))).alias("publication"))
    return (keyed.groupBy("drug_id", "drug_name", "publication_type")
            .agg(F.count(F.lit(1)).alias("mentions"),
                 F.count_distinct("publication").alias("publications"),
                 F.count_distinct("publication_journal").alias("journals")))


def journal_distinct_drugs(mentions: DataFrame) -> DataFrame:
    """Per journal: distinct dictionary terms mentioned, mentions, and the dense rank by terms.

    The dense rank is computed over the distinct term counts, which cannot
    outnumber the dictionary, and joined back; no window spans all journals.
    """
    per_journal = (mentions.where(F.col("publication_journal").isNotNull())
                   .groupBy(F.col("publication_journal").alias("journal"))
                   .agg(F.count_distinct("drug_name").alias("drugs"), F.count(F.lit(1)).alias("mentions")))
    levels = (per_journal.select("drugs").distinct()
              .withColumn("rank", F.dense_rank().over(Window.orderBy(F.desc("drugs"))).cast("int")))
    return per_journal.join(levels, "drugs").select("journal", "drugs", "mentions", "rank")


def drug_mention_dates(mentions: DataFrame) -> DataFrame:
    """Per dictionary row and publication type: first and last known publication dates."""
    return (mentions.groupBy("drug_id", "drug_name", "publication_type")
            .agg(F.min("publication_date").alias("first_date"), F.max("publication_date").alias("last_date")))



def mention_first_journal(mentions: DataFrame) -> DataFrame:
    """Per dictionary row the publication of its earliest dated mention.

    Of several on that date, the first by type, id, title and journal, nulls
    last. Dictionary rows without a dated mention have no row.
    """
    names = ["publication_date", "publication_type", "publication_id", "publication_title", "publication_journal"]
    order = F.struct(*[part for name in names for part in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))])
    first = mentions.where(F.col("publication_date").isNotNull()).groupBy("drug_id", "drug_name").agg(F.min(order).alias("first"))
    return first.select("drug_id", "drug_name", *[F.col(f"first.{name}").alias(name) for name in (
        "publication_journal", "publication_type", "publication_id", "publication_title", "publication_date")])


def drug_comentions(mentions: DataFrame) -> DataFrame:
    """Pairs of terms named in one title: publications naming both, and each of the two.

    Repeated publications count once. A title's terms are gathered in one row,
    bounded by its length and the dictionary, and paired there.
    """
    publication = F.sha2(F.to_json(F.struct("publication_type", "publication_id", "publication_title", "publication_date",
                                            "publication_journal"), {"ignoreNullFields": "false"}), 256)
    terms = mentions.groupBy(publication.alias("publication")).agg(F.array_sort(F.collect_set("drug_name")).alias("terms"))
    each = terms.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    pairs = terms.where(F.size("terms") > 1).select("terms", F.posexplode("terms").alias("at", "drug_a")).select(
        "drug_a", F.explode(F.expr("slice(terms, at + 2, size(terms))")).alias("drug_b"))
    counted = pairs.groupBy("drug_a", "drug_b").agg(F.count(F.lit(1)).alias("publications"))
    return (counted.join(each.select(F.col("term").alias("drug_a"), F.col("n").alias("publications_a")), "drug_a")
            .join(each.select(F.col("term").alias("drug_b"), F.col("n").alias("publications_b")), "drug_b")
            .select("drug_a", "drug_b", "publications", "publications_a", "publications_b"))


def phrase_mentions(drugs: DataFrame, publications: DataFrame) -> DataFrame:
    """Dictionary rows linked to every place in a title where the name's words stand side by side.

    Titles and names are split alike: ASCII punctuation deleted, upper-cased.
    A name is looked up by its first word; the words that follow it in the
    title, as many as the longest name has, are then compared.
    """
    names = (dictionary_rows(drugs).withColumn("phrase", clean_upper_words(F.col("drug_name"))).where(F.size("phrase") > 0)
             .withColumn("first_word", F.col("phrase")[0]))
    words = publications.select(*PUBLICATION, clean_upper_words(F.col("title")).alias("words"))
    starts = words.select("*", F.posexplode("words").alias("at", "word"))
    found = starts.join(names, F.col("word") == F.col("first_word")).where(
        F.slice("words", F.col("at") + 1, F.size("phrase")) == F.col("phrase"))
    return project_mentions(found)


def snapshot_status(mentions: DataFrame, publications: DataFrame) -> DataFrame:
    """Stored mentions with ``status``: how their publication stands among the current ``publications``.

    ``unchanged`` if one of the same type equals the snapshot, ``changed`` if
    only its id (not null or empty) is still there, else ``withdrawn``. Each
    mention stays one row, however many publications match.
    """
    def digest(*columns: str) -> Column:
        return F.sha2(F.to_json(F.struct(*[F.col(c).alias(str(i)) for i, c in enumerate(columns)]), {"ignoreNullFields": "false"}), 256)

    current = publications.select(digest(*PUBLICATION).alias("same"), F.struct("source_type", "id").alias("named"))
    same = current.select("same").distinct()
    named = current.where("named.id <> ''").select("named").distinct()
    stored_mentions = mentions.select(
        "*", digest("publication_type", "publication_id", "publication_title", "publication_date", "publication_journal").alias("snapshot"),
        F.struct(F.col("publication_type").alias("source_type"), F.col("publication_id").alias("id")).alias("name"))
    status = F.when(F.col("same").isNotNull(), "unchanged").when(F.col("named").isNotNull(), "changed").otherwise("withdrawn")
    return (stored_mentions.join(same, F.col("snapshot") == F.col("same"), "left").join(named, F.col("name") == F.col("named"), "left")
            .select(*MENTION_COLUMNS, status.alias("status")))
