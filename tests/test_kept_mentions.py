"""Terms in long texts, and stored mentions that follow the dictionary."""

from __future__ import annotations

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from quarry.functions.text import ASCII_PUNCTUATION
from quarry.operators import corpus
from quarry.operators.mentions import exact_mentions, fuzzy_mentions, word_links
from quarry.operators.stored_mentions import changed_names, read_mentions, store_mentions, update_mentions
from quarry.plans import mentions as PM
from tests.conftest import multiset


def words(text):
    return "".join(c for c in text or "" if c not in ASCII_PUNCTUATION).upper().split()


def test_corpus_mentions_equal_brute_force(spark):
    names = ["ALUXINE", "aluxine", "foo-x sodium", "Foox", " B ", "b b", "STRASSE", "--", None, "", "ALUXINE"]
    texts = ["Aluxine, aluxine and ALU-XINE.", "b b b\nB", "Oral FOOX  Sodium, daily; sodium foox", "straße", None, " \n", "b" * 1000, "none", "b b b\nB"]
    drugs = spark.createDataFrame([(str(i), name) for i, name in enumerate(names)], "id string, name string")
    rows = spark.createDataFrame([("reports", i, "web" if i % 2 else None, text) for i, text in enumerate(texts)], "corpus string, doc_id long, source string, text string")
    expected, documents = Counter(), Counter()
    for i, text in enumerate(texts):
        for name in {name for name in names if words(name)}:
            phrase, text_words = words(name), words(text)
            places = sum(text_words[at:at + len(phrase)] == phrase for at in range(len(text_words)))
            if places:
                expected["web" if i % 2 else None, name] += places
                documents["web" if i % 2 else None, name] += 1
    for at_once in (1000, 3):  # one automaton, and several
        path = f"{tempfile.mkdtemp()}/mentions"
        corpus.write_corpus_mentions(drugs, rows, path, at_once)
        found = corpus.count_by_source(spark.read.schema(corpus.MENTIONS).parquet(path)).collect()
        assert {(row.source, row.drug_name): (row.documents, row.mentions) for row in found} == {key: (documents[key], n) for key, n in expected.items()}
        assert len(found) == len(expected)
    path = f"{tempfile.mkdtemp()}/mentions"
    corpus.write_corpus_mentions(drugs.limit(0), rows, path)
    assert spark.read.schema(corpus.MENTIONS).parquet(path).count() == 0


def test_stored_mentions_follow_the_dictionary(spark, sf0001):
    old, publications = PM.read_drugs_csv(spark, sf0001), PM.read_multi_path(spark, sf0001)
    used = [row.drug_name for row in exact_mentions(old, publications).groupBy("drug_name").count().orderBy("drug_name").collect()]
    gone, doubled = used[0], used[1]
    new = old.where(~F.col("name").eqNullSafe(gone)).unionAll(old.where(F.col("name") == doubled)).unionAll(
        spark.createDataFrame([("X01", "PLACEBO")], "id string, name string"))
    assert {row.name for row in changed_names(old, new).collect()} == {gone, doubled, "PLACEBO"}
    path = f"{tempfile.mkdtemp()}/mentions"
    store_mentions(exact_mentions(old, publications), path)
    before, after = multiset(exact_mentions(old, publications)), multiset(exact_mentions(new, publications))
    assert before != after
    for first, second, expected in ((old, new, after), (old, new, after), (new, new, after), (new, old, before)):
        update_mentions(path, first, second, publications)
        assert multiset(read_mentions(spark, path)) == expected


def test_fuzzy_titles_are_not_shuffled_by_word(spark, sf0001):
    """Without broadcasts, only words and row numbers go through the join on words."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    expected = multiset(PM.fuzzy_trial_mentions(spark, sf0001))
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        rows = PM.trials(spark, sf0001).withColumn("row", F.monotonically_increasing_id())
        links = spark.createDataFrame([("A", "1", "A")], "matched_word string, drug_id string, drug_name string")
        plan = word_links(rows, links)._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        sent = [part.split("\n")[1] for part in plan.split("\n\n") if ") Exchange" in part.split("\n")[0]]
        assert len(sent) == 2 and not any("title" in columns for columns in sent)
        assert multiset(fuzzy_mentions(PM.read_drugs_csv(spark, sf0001), PM.trials(spark, sf0001), 0.8)) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
