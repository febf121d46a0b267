"""What jobs that join several steps return, against the tables they read."""

from __future__ import annotations

import pyarrow.parquet as pq

from quarry.plans import mentions, tables
from tests.conftest import multiset


def test_union_keeps_every_record_of_both_sources(spark, sf0001):
    expected = multiset(mentions.read_pubmed_csv(spark, sf0001)) + multiset(mentions.read_pubmed_auto(spark, sf0001).drop("file_id"))
    assert multiset(mentions.union_sources(spark, sf0001)) == sorted(expected, key=repr)


def test_names_are_keys_as_they_stand(spark, sf0001):
    raw = pq.read_table(f"{sf0001}/drugs.parquet").to_pylist()
    found = mentions.key_drugs_by_name(spark, sf0001)
    assert sorted((row[0] for row in found.collect()), key=repr) == sorted((row["drug"] for row in raw), key=repr)


def test_both_sales_tables_are_profiled(spark, sf0001):
    rows = tables.sales_profile_job(spark, sf0001)
    assert multiset(rows.where("table = 'transactions'").drop("table")) == multiset(tables.profile_table(spark, sf0001))
    assert rows.where("table = 'products'").count() == 3


def test_generated_lines_are_added_to_the_valid_ones(spark, sf0001):
    saved = tables.augment_transactions_job(spark, sf0001)
    assert multiset(saved) == multiset(tables.append_transactions(spark, sf0001))
    valid = tables.validate_transactions(spark, sf0001).where("valid").count()
    assert saved.count() == valid + tables.augment_transactions(spark, sf0001).count() > valid
