"""The operators applied to a folder of Parquet tables, one function of (spark, tables_dir) per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import alignment, byte_bpe, embeddings, html_text, jaccard, language, lines, packing, phrases, quality, sharding, substrings, url_rules
from quarry.sources.tables import read_table

#: Which hosts and paths are blocked or allowed, whatever their words.
SITE_RULES = [url_rules.Rule("net/", "block"), url_rules.Rule("example.net/en/", "allow"),
              url_rules.Rule("example.com/de/", "block"), url_rules.Rule("org/fr/", "allow")]


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the bytes decoded from them."""
    return byte_bpe.text_digests(read_table(spark, tables_dir, "documents"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, copies of a text together."""
    return sharding.shard_documents(read_table(spark, tables_dir, "documents"))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of all documents and whether each is kept."""
    return quality.judge(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    return language.identify_held_out(read_table(spark, tables_dir, "documents"))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract(read_table(spark, tables_dir, "pages"))


def remove_copied_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document loses as copies from earlier documents, and a digest of the rest."""
    return substrings.copied_word_report(read_table(spark, tables_dir, "documents"))


def link_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents whose sets of 3-word shingles are at least 90 % alike."""
    return jaccard.similar_documents(read_table(spark, tables_dir, "documents"), gram=3, percent=90)


def link_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with one label and a cosine of 0.93 or more."""
    return embeddings.near_duplicates(read_table(spark, tables_dir, "embeddings"))


def remove_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that came before it, and how many those are."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return lines.remove_repeated_lines(documents)


def judge_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the address of every web page is allowed or blocked, and by which rule."""
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"), SITE_RULES)


def align_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies stand for each other in every document."""
    return alignment.link_report(read_table(spark, tables_dir, "documents"))


def mine_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.top_phrases(read_table(spark, tables_dir, "documents"))
