"""What operators send between tasks, as it decides how they grow with their tables."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from quarry.operators import stored_mentions
from quarry.operators.words import title_vocabulary
from quarry.plans import mentions as plans
from quarry.streaming.sales import new_lines


def test_changed_terms_are_stored_before_titles_are_searched(spark, monkeypatch):
    names = "id string, name string"
    old, new = spark.createDataFrame([("1", "ALUXINE")], names), spark.createDataFrame([("1", "DENUTOL")], names)
    publications = spark.createDataFrame([("PUBMED", "7", "Denutol or aluxine", None, None)], "source_type string, id string, title string, date timestamp_ntz, journal string")
    path = f"{tempfile.mkdtemp()}/mentions"
    stored_mentions.store_mentions(stored_mentions.exact_mentions(old, publications), path)
    searched, search = [], stored_mentions.exact_mentions
    monkeypatch.setattr(stored_mentions, "exact_mentions", lambda terms, titles: searched.append(terms) or search(terms, titles))
    stored_mentions.update_mentions(path, old, new, publications)
    assert searched[0].inputFiles()
    assert [row.drug_name for row in stored_mentions.read_mentions(spark, path).collect()] == ["DENUTOL"]


def test_arriving_lines_are_shuffled_once(spark, capsys):
    lines = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (1, "b", "y"), (2, "a", "z")], "part int, digest string, text string").select("part", "digest", F.struct("text").alias("line"))
    new = new_lines(lines, lines.where("digest = 'b'"))
    new.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert sorted(row.line.text for row in new.collect()) == ["x", "z"]


def test_vocabulary_lists_no_publications_by_word(spark, capsys):
    rows = [("PUBMED", "1", "b a B", None, None)] * 2 + [("PUBMED", "2", "b", None, None)]
    found = title_vocabulary(spark.createDataFrame(rows, "source_type string, id string, title string, date timestamp_ntz, journal string"))
    assert sorted((row.word, row.occurrences, row.publications) for row in found.collect()) == [("A", 2, 1), ("B", 5, 2)]
    found.explain()
    assert "distinct" not in capsys.readouterr().out


@pytest.mark.parametrize("split", [plans.split_title_words, plans.split_title_words_clean])
def test_split_words_share_few_titles_in_each_part(spark, split):
    """Parquet writes a title once for all its words only while a file's titles take less than 1 MB."""
    folder = tempfile.mkdtemp()
    fields = [(str(i), f"{i:04} {'x' * 1000}", "01/02/2020", "J") for i in range(2000)]
    for table, title in (("articles", "title"), ("trials", "scientific_title")):
        spark.createDataFrame(fields, f"id string, {title} string, date string, journal string").coalesce(1).write.parquet(f"{folder}/{table}.parquet")
    words = split(spark, folder).select(F.spark_partition_id().alias("part"), "source_type", "title")
    parts = words.groupBy("part").agg(F.count(F.lit(1)).alias("words"), F.sum(F.octet_length("title")).alias("bytes")).collect()
    assert sum(row.words for row in parts) == 8000
    assert max(row.bytes for row in parts) / 2 < 1_000_000  # each title stands beside two words
