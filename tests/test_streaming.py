"""Streaming jobs: batches landing in two rounds, with a stop and restart between them."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from quarry.plans import mentions as PM
from quarry.plans import sales as PS
from quarry.plans import tables as PT
from quarry.sources.sales import transactions_from_fields
from quarry.streaming import mentions as SM
from quarry.streaming import sales as SS
from tests.conftest import multiset


def land(df, landing: str, parts: int, start: int) -> None:
    """Write ``df`` as ``parts`` new files into the landing folder."""
    for i, piece in enumerate(df.randomSplit([1.0] * parts, seed=7)):
        piece.write.parquet(os.path.join(landing, f"part-{start + i:04d}"))


def two_rounds(spark, table, run):
    root = tempfile.mkdtemp(prefix="quarry-stream-")
    landing, out, checkpoint = (os.path.join(root, x) for x in ("landing", "out", "checkpoint"))
    first, second = table.randomSplit([0.5, 0.5], seed=11)
    land(first, landing, 3, 0)
    run(os.path.join(landing, "*"), out, checkpoint)
    land(second, landing, 2, 10)
    run(os.path.join(landing, "*"), out, checkpoint)
    return out


def test_exact_mentions_stream_resumes(spark, sf001):
    drugs = PM.read_drugs_csv(spark, sf001)
    articles = spark.read.parquet(f"{sf001}/articles.parquet")
    got = SM.written_mentions(spark, two_rounds(spark, articles, lambda src, out, ck: SM.stream_exact_mentions(spark, drugs, src, out, ck)))
    assert multiset(got) == multiset(PM.exact_pubmed_mentions(spark, sf001))


def test_fuzzy_mentions_stream_resumes(spark, sf0001):
    drugs = PM.read_drugs_csv(spark, sf0001)
    articles = spark.read.parquet(f"{sf0001}/articles.parquet")
    got = SM.written_mentions(spark, two_rounds(spark, articles, lambda src, out, ck: SM.stream_fuzzy_mentions(spark, drugs, src, out, ck)))
    assert multiset(got) == multiset(PM.fuzzy_pubmed_mentions(spark, sf0001))


def test_article_files_stream_resumes(spark, sf001):
    files = spark.read.parquet(f"{sf001}/article_files.parquet")
    got = SM.written_publications(spark, two_rounds(spark, files, lambda src, out, ck: SM.stream_article_files_ingest(spark, src, out, ck)))
    assert multiset(got) == multiset(PM.read_pubmed_auto(spark, sf001))


def test_revenue_stream_counts_late_lines(spark, sf001):
    products = PS.read_products_csv(spark, sf001)
    lines = spark.read.parquet(f"{sf001}/transactions.parquet")
    # Lines arrive in export-file order, so late lines come after later sales.
    root = tempfile.mkdtemp(prefix="quarry-stream-")
    landing, out, checkpoint = (os.path.join(root, x) for x in ("landing", "out", "checkpoint"))
    ordered = lines.withColumn("export", F.regexp_extract("source_file", r"(\d{4}-\d{2}-\d{2})", 1))
    early = ordered.where(F.col("export") < "2023-01-01").drop("export")
    late = ordered.where(~(F.col("export") < "2023-01-01") | F.col("export").isNull()).drop("export")
    land(early, landing, 2, 0)
    SS.stream_revenue_per_date(spark, products, os.path.join(landing, "*"), out, checkpoint)
    land(late, landing, 2, 10)
    SS.stream_revenue_per_date(spark, products, os.path.join(landing, "*"), out, checkpoint)
    expected = multiset(PS.revenue_per_date(spark, sf001))
    assert multiset(SS.current_revenue(spark, out)) == expected
    before = spark.read.parquet(out).count()
    again = early.where("date IS NOT NULL").limit(1)
    land(again, landing, 1, 20)
    SS.stream_revenue_per_date(spark, products, os.path.join(landing, "*"), out, checkpoint)
    assert spark.read.parquet(out).count() <= before + 1  # a batch writes the totals it changed and no others
    assert len(multiset(SS.current_revenue(spark, out))) == len(expected)


def test_validation_stream_resumes(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/transactions.parquet")
    got = SS.written_lines(spark, two_rounds(spark, lines, lambda src, out, ck: SS.stream_validate_transactions(spark, src, out, ck)))
    expected = PT.validate_transactions(spark, sf001)
    assert multiset(got.select(*expected.columns)) == multiset(expected)


def test_distinct_lines_survive_a_restart_and_a_second_load(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/transactions.parquet")
    root = tempfile.mkdtemp(prefix="quarry-stream-")
    landing, out, checkpoint = (os.path.join(root, x) for x in ("landing", "out", "checkpoint"))
    odd = spark.createDataFrame([(None, None, None, None, "50", None, "a.csv"), (None, None, None, None, "50.0", None, "a.csv"), ("50", None, None, None, None, None, "a.csv"),
                                 (None, None, None, None, "50", None, "b.csv")], lines.schema)
    table = lines.unionAll(odd)
    expected = multiset(transactions_from_fields(table.distinct(), keep=["source_file"]))
    for start, load in ((0, table), (10, table), (20, odd)):
        land(load, landing, 2, start)
        SS.stream_distinct_sales(spark, os.path.join(landing, "*"), out, checkpoint)
        assert multiset(SS.distinct_lines(spark, out)) == expected


def test_a_running_stream_can_be_stopped(spark, sf0001):
    root = tempfile.mkdtemp(prefix="quarry-stream-")
    query = SM.stream_exact_mentions(spark, PM.read_drugs_csv(spark, sf0001), f"{sf0001}/articles.parque[t]", f"{root}/out",
                                     f"{root}/checkpoint", until_done=False)
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    assert not query.isActive
    assert multiset(SM.written_mentions(spark, f"{root}/out")) == multiset(PM.exact_pubmed_mentions(spark, sf0001))
