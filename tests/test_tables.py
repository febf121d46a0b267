"""Profiling, validation, rendering and augmentation of sales lines."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.operators import profile as PR
from quarry.operators import validation as V
from quarry.plans import sales as PS
from quarry.plans import tables as PT

RAW = "date string, order_id bigint, client_id bigint, prod_id bigint, prod_price string, prod_qty bigint, " \
      "source_file string"


def expected_profile(pdf: pd.DataFrame, times: set[str]) -> dict:
    out = {}
    for column in pdf.columns:
        s = pdf[column].dropna()
        if s.dtype == object and column not in times and not isinstance(s.iloc[0] if len(s) else 0, decimal.Decimal):
            counts = s.value_counts()
            top = sorted(counts[counts == counts.max()].index)[0] if len(counts) else None
            out[column] = dict(count=len(s), unique=len(counts), top=top, freq=int(counts.max()) if len(s) else None)
            continue
        if column in times:
            v = s.map(lambda x: (x - pd.Timestamp("1970-01-01")).total_seconds()).astype(float)
        else:
            v = s.astype(float)
        out[column] = dict(count=len(v), mean=v.mean() if len(v) else None, min=v.min() if len(v) else None,
                           max=v.max() if len(v) else None, p25=v.quantile(.25) if len(v) else None,
                           p50=v.quantile(.5) if len(v) else None, p75=v.quantile(.75) if len(v) else None,
                           std=(v.std() if len(v) > 1 else None) if column not in times else None)
    return out


def check(got, expected):
    rows = {r.column: r for r in got.collect()}
    assert set(rows) == set(expected)
    for column, stats in expected.items():
        for key, value in stats.items():
            actual = rows[column][key]
            if value is None or (isinstance(value, float) and math.isnan(value)):
                assert actual is None, (column, key, actual)
            elif isinstance(value, str):
                assert actual == value, (column, key)
            else:
                assert actual == pytest.approx(float(value), rel=1e-9, abs=1e-9), (column, key, actual, value)


def test_profile_matches_pandas_on_built_rows(spark):
    rows = [(1, "a", dt.datetime(2020, 1, 1), decimal.Decimal("1.50")), (2, "b", None, None),
            (2, "b", dt.datetime(2021, 6, 1, 12), decimal.Decimal("-3.00")), (None, "a", dt.datetime(2020, 1, 1), None),
            (7, None, None, decimal.Decimal("10.25"))]
    df = spark.createDataFrame(rows, "n bigint, s string, t timestamp_ntz, p decimal(18,2)")
    df = df.withColumn("empty", F.lit(None).cast("double"))
    pdf = df.toPandas()
    check(PR.profile(df), expected_profile(pdf, {"t"}))


def test_profile_matches_pandas_on_tables(spark, sf001):
    typed = PS.read_transactions_csv(spark, sf001)
    check(PR.profile(typed), expected_profile(typed.toPandas(), {"date"}))
    products = PS.read_products_csv(spark, sf001)
    check(PR.profile(products), expected_profile(products.toPandas(), set()))


def test_approximate_profile_is_close(spark, sf001):
    typed = PS.read_transactions_csv(spark, sf001)
    exact = {r.column: r for r in PR.profile(typed).collect()}
    approx = {r.column: r for r in PR.profile(typed, approx=True).collect()}
    pdf = typed.toPandas()
    for column, row in approx.items():
        assert row["count"] == exact[column]["count"] and row["min"] == exact[column]["min"]
        values = pdf[column].dropna()
        values = (values.map(lambda x: (x - pd.Timestamp("1970-01-01")).total_seconds()) if column == "date"
                  else values).astype(float).sort_values().reset_index(drop=True)
        n = len(values)
        for q, key in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            below = (values < row[key]).sum()
            at_most = (values <= row[key]).sum()
            assert below - 0.01 * n <= (n - 1) * q <= at_most + 0.01 * n


def test_validation_lists_failed_fields_in_order(spark):
    raw = spark.createDataFrame([
        ("28/08/23", 1, 2, 3, "4.50", 0, "f"), ("bad", None, 2, None, "12,50", -1, "f"),
        ("2020-01-01 00:00:00", 1, None, 3, "€1", None, "f")], RAW)
    got = [(r.failed, r.valid, r.date) for r in V.validate(raw).collect()]
    assert got == [([], True, dt.datetime(2028, 8, 23)),
                   (["order_id", "product_id", "product_price", "date"], False, None),
                   (["client_id", "product_price", "product_quantity"], False, dt.datetime(2020, 1, 1))]


def test_rows_to_text(spark):
    raw = spark.createDataFrame([("2020-01-01 10:00:00", 1, 2, 3, "4.5", 6, "f"), (None, 1, None, 3, None, 6, "f")],
                                RAW)
    got = [r.example for r in V.rows_to_text(V.validate(raw)).collect()]
    assert got == ["Order ID: 1, Client ID: 2, Product ID: 3, Product Price: 4.50, Product Quantity: 6, "
                   "Date: 2020-01-01 10:00:00",
                   "Order ID: 1, Client ID: None, Product ID: 3, Product Price: None, Product Quantity: 6, Date: None"]


def test_augmentation_laws_and_determinism(spark, sf001):
    valid = V.valid_rows(V.validate(spark.read.parquet(f"{sf001}/transactions.parquet")))
    generated = V.augment(valid, 50, seed=3)
    rows = generated.collect()
    assert len(rows) == 50
    bounds = valid.agg(F.max("product_price"), F.max("product_quantity"), F.min("date"), F.max("date")).first()
    pairs = {(r.order_id, r.product_id) for r in valid.select("order_id", "product_id").distinct().collect()}
    for r in rows:
        assert None not in tuple(r)
        assert (r.order_id, r.product_id) in pairs
        assert r.client_id > 0 and 0 < r.product_price <= 10 * bounds[0]
        assert r.product_price == r.product_price.quantize(decimal.Decimal("0.01"))
        assert 1 <= r.product_quantity <= bounds[1] and bounds[2] <= r.date <= bounds[3]
    again = V.augment(valid.repartition(5), 50, seed=3).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))
    assert sorted(map(tuple, V.augment(valid, 50, seed=4).collect())) != sorted(map(tuple, rows))


def test_append_keeps_every_row(spark, sf0001):
    appended = PT.append_transactions(spark, sf0001)
    valid = V.valid_rows(V.validate(spark.read.parquet(f"{sf0001}/transactions.parquet")))
    assert appended.count() == valid.count() + PT.AUGMENT_ROWS
    assert valid.exceptAll(appended).count() == 0


def test_few_model_lines_are_found_without_ordering_all(spark, sf001):
    lines = PS.read_transactions_csv(spark, sf001).dropna().select(*V.FIELDS)
    ranked, parts = V.numbered(lines, V.FIELDS, 0)
    places = spark.createDataFrame([(0,), (7,)], "place long")
    every, few = [{row.model: tuple(row) for row in V.models_at(ranked, parts, V.FIELDS, places, few).select("model", *V.FIELDS).collect()} for few in (False, True)]
    assert sorted(every) == list(range(lines.distinct().count()))
    assert {0, 7} <= set(few) and few.items() <= every.items()
    assert len(few) < len(every) / 10
