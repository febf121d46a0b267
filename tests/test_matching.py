"""Exact and fuzzy matching: similarity vectors, brute-force equality, multiplicities."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from quarry.operators import mentions as M
from quarry.operators import words as W
from quarry.plans import mentions as PM
from tests.conftest import multiset

VECTORS = [
    ("FOO", "FOO", 1.0), ("FOO", "BAR", 0.0), ("FOO", "FO", 0.8), ("FOO", "(FOO)", 0.75), ("foo", "FOO", 0.0),
    ("DIPHENHYDRAMINE", "DIPHENHYDRAMINE,", 30 / 31), ("ETHANOL", "METHANOL", 14 / 15), ("A-B", "A-B", 1.0),
    ("A-B", "X-Y", 0.0), ("TIDE", "DIET", 0.25), ("DIET", "TIDE", 0.5),
]
PUBS = "source_type string, id string, title string, date timestamp_ntz, journal string"
DRUGS = "id string, name string"


def test_raising_threshold_never_adds_rows(spark, sf0001):
    counts = [PM.fuzzy_mentions(spark, sf0001, t).count() for t in (0.7, 0.8, 0.9, 1.0)]
    assert counts == sorted(counts, reverse=True)


def publications(spark):
    when = dt.datetime(2020, 1, 1)
    return spark.createDataFrame([
        ("PUBMED", "1", "Foo and foo, (FOO) again", when, "J"),
        ("PUBMED", "1", "Foo and foo, (FOO) again", when, "J"),  # a repeated publication row
        ("CLINICAL_TRIAL", "123", "Foo Bar", when, None),
        ("PUBMED", None, None, None, None),
        ("PUBMED", "2", "  ", None, "K"),
        ("PUBMED", "3", "FO™ so-called", None, "K"),
    ], PUBS)


def test_exact_mentions_keep_every_repeat(spark):
    drugs = spark.createDataFrame([("ABC", "FOO"), ("ABC", "FOO"), ("X1", "foo"), ("X2", None),
                                   ("X3", "SOCALLED")], DRUGS)
    got = M.exact_mentions(drugs, publications(spark))
    # Publication 1: three FOO words x two copies x two dictionary rows; trial 123: one word x two rows.
    counts = {(r.publication_id, r.drug_id): r["count"] for r in got.groupBy("publication_id", "drug_id").count()
              .collect()}
    assert counts == {("1", "ABC"): 12, ("123", "ABC"): 2, ("3", "X3"): 1}


def test_exact_mentions_equal_the_direct_join(spark, sf001, odd):
    for folder in (sf001, odd):
        pubs = PM.read_multi_path(spark, folder)
        drugs = PM.read_drugs_csv(spark, folder)
        words = W.split_title_words(pubs, clean=True)
        terms = drugs.where("name is not null").select(F.col("id").alias("drug_id"), F.col("name").alias("drug_name"))
        direct = M.project_mentions(words.join(terms, F.col("word") == F.col("drug_name")))
        assert multiset(PM.exact_mentions(spark, folder)) == multiset(direct)


def test_fuzzy_mentions_include_exact_words_without_punctuation(spark, sf001):
    exact = PM.exact_mentions(spark, sf001)
    fuzzy = PM.fuzzy_mentions(spark, sf001)
    assert exact.select("drug_name").distinct().join(fuzzy.select("drug_name").distinct(), "drug_name",
                                                     "left_anti").count() == 0


def test_threshold_sweep_is_monotone(spark, sf0001):
    rows = sorted(PM.fuzzy_threshold_sweep(spark, sf0001).collect(), key=lambda r: r.threshold)
    assert [r.threshold for r in rows] == [0.8, 0.85, 0.9, 0.95, 1.0]
    assert [r.mentions for r in rows] == sorted((r.mentions for r in rows), reverse=True)
    assert rows[0].mentions == PM.fuzzy_trial_mentions(spark, sf0001).count() + \
        PM.fuzzy_pubmed_mentions(spark, sf0001).count()


def test_vocabulary_counts(spark, sf0001):
    vocab = PM.title_vocabulary(spark, sf0001)
    words = PM.split_title_words(spark, sf0001)
    assert vocab.agg(F.sum("occurrences")).first()[0] == words.count()
    approx = {r.source_type: r for r in PM.approx_vocabulary_size(spark, sf0001).collect()}
    exact = {r.source_type: r.n for r in vocab.groupBy("source_type").agg(F.count("*").alias("n")).collect()}
    for source, n in exact.items():
        assert abs(approx[source].words - n) <= 0.05 * n


def test_cogroup_free_journal_ranks(spark, sf001):
    ranks = PM.journal_distinct_drugs(spark, sf001).collect()
    top = max(r.drugs for r in ranks)
    assert {r.rank for r in ranks if r.drugs == top} == {1}


MENTIONS = ("drug_id string, drug_name string, publication_type string, publication_id string, publication_title string, "
            "publication_date timestamp_ntz, publication_journal string")


def test_first_journal_and_comentions_on_built_rows(spark):
    early, late = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    both = ("PUBMED", "1", "A B", early, None)
    rows = [("1", "A", *both), ("1", "A", *both), ("2", "B", *both), ("1", "A", "PUBMED", "2", "A", early, "J"),
            ("1", "A", "CLINICAL_TRIAL", None, "A", late, "K"), ("3", "C", "PUBMED", "4", "C", None, "J"), (None, "A", *both)]
    mentions = spark.createDataFrame(rows, MENTIONS)
    first = {(r.drug_id, r.drug_name): (r.publication_id, r.publication_journal) for r in M.mention_first_journal(mentions).collect()}
    assert first == {("1", "A"): ("1", None), ("2", "B"): ("1", None), (None, "A"): ("1", None)}
    assert [tuple(r) for r in M.drug_comentions(mentions).collect()] == [("A", "B", 1, 3, 1)]


def test_counts_and_dates_on_built_rows(spark):
    rows = [("1", "A", "PUBMED", "1", "A a", dt.datetime(2020, 1, 1), "J")] * 2 + [
        ("1", "A", "PUBMED", "2", "A", None, None), ("1", "A", "PUBMED", "3", "A", dt.datetime(2019, 1, 1), "J")]
    mentions = spark.createDataFrame(rows, MENTIONS)
    assert [tuple(r) for r in M.mention_counts_by_drug(mentions).collect()] == [("1", "A", "PUBMED", 4, 3, 1)]
    assert [tuple(r)[3:] for r in M.drug_mention_dates(mentions).collect()] == [(dt.datetime(2019, 1, 1), dt.datetime(2020, 1, 1))]


def test_fuzzy_only_pairs_differ_from_the_name(spark, sf0001):
    pairs = PM.fuzzy_only_mentions(spark, sf0001).collect()
    assert pairs and all(r.word != r.drug_name and r.score >= 0.8 for r in pairs)
    linked = PM.fuzzy_trial_mentions(spark, sf0001).count() + PM.fuzzy_pubmed_mentions(spark, sf0001).count()
    same = PM.fuzzy_threshold_sweep(spark, sf0001, (1.0,)).first().mentions
    assert sum(r.occurrences for r in pairs) == linked - same


def test_jobs_write_what_the_queries_return(spark, sf0001):
    assert multiset(PM.exact_mentions_job(spark, sf0001)) == multiset(PM.exact_mentions(spark, sf0001))
    assert multiset(PM.fuzzy_mentions_job(spark, sf0001)) == multiset(PM.fuzzy_mentions(spark, sf0001))


def test_phrases_on_built_rows(spark):
    drugs = spark.createDataFrame([("1", "foo-x sodium"), ("2", " Bar "), ("3", "--"), ("4", None), ("5", "ha ha")], "id string, name string")
    titles = ["Oral FOOX  Sodium, daily", "Sodium foox", "bar BAR.", "ha ha ha", None]
    publications = spark.createDataFrame([("PUBMED", str(i), t, None, None) for i, t in enumerate(titles)],
                                         "source_type string, id string, title string, date timestamp_ntz, journal string")
    found = sorted((r.drug_id, r.publication_id) for r in M.phrase_mentions(drugs, publications).collect())
    assert found == [("1", "0"), ("2", "2"), ("2", "2"), ("5", "3"), ("5", "3")]


def test_phrases_include_exact_mentions(spark, odd):
    assert PM.exact_mentions(spark, odd).exceptAll(PM.phrase_mentions(spark, odd)).count() == 0


def test_snapshots_against_current_publications(spark, odd):
    stored = PM.exact_mentions(spark, odd)
    publications = PM.read_multi_path(spark, odd)
    unchanged = M.snapshot_status(stored, publications)
    assert unchanged.where("status <> 'unchanged'").count() == 0 and unchanged.count() == stored.count()
    revised = M.snapshot_status(stored, publications.withColumn("title", F.concat("title", F.lit("!"))))
    with_id = stored.where("publication_id <> ''").count()
    assert {r.status: r["count"] for r in revised.groupBy("status").count().collect()} == {
        "changed": with_id, "withdrawn": stored.count() - with_id}
