"""Sales reports on built rows: ties, null times, few times, repeated products, types without sales."""

from __future__ import annotations

import datetime as dt
import decimal

from quarry.operators import sales as S
from quarry.sources import sales as src
from tests.conftest import multiset

RAW = "date string, order_id bigint, client_id bigint, prod_id bigint, prod_price string, prod_qty bigint, " \
      "source_file string"
PRODUCTS = "product_id bigint, product_type string, product_name string"
D = decimal.Decimal


def joined(spark, lines, products):
    typed = src.transactions_from_fields(spark.createDataFrame(lines, RAW))
    return S.sales_with_products(typed, spark.createDataFrame(products, PRODUCTS))


PRODUCT_ROWS = [(1, "MEUBLE", "Table"), (2, "DECO", "Vase"), (2, "MEUBLE", "Vase bis"), (3, "LUMINAIRE", "Lampe"),
                (4, None, "Sans type")]


def line(date, order, client, product, price, qty):
    return (date, order, client, product, price, qty, "exports/x.csv")


def test_top_five_with_other_and_shares(spark):
    lines = [
        line("2020-01-01 10:00:00", 1, 10, 1, "100", 1),
        line("2020-01-01 10:05:00", 2, 10, 1, "50", 1),   # same day, another time
        line("2020-01-02 10:00:00", 3, 11, 1, "80", 1),
        line("2020-01-03 10:00:00", 4, 11, 1, "80", 1),   # tie with the line above
        line("2020-01-04 10:00:00", 5, 12, 1, "60", 1),
        line("2020-01-05 10:00:00", 6, 12, 1, "10", 1),
        line("2020-01-06 10:00:00", 7, 12, 1, "5", 1),
        line("2020-01-07 10:00:00", 8, 12, 9, "999", 1),  # unknown product: dropped
        line("2020-01-08 10:00:00", 9, None, None, "999", 1),
    ]
    per_date = S.revenue_per_date(joined(spark, lines, PRODUCT_ROWS))
    report = {r.date: (r.ventes, r.share) for r in S.with_share(S.top_with_other(per_date)).collect()}
    assert {k: v[0] for k, v in report.items()} == {
        "2020-01-01 10:00:00": D("100.00"), "2020-01-02 10:00:00": D("80.00"), "2020-01-03 10:00:00": D("80.00"),
        "2020-01-04 10:00:00": D("60.00"), "2020-01-01 10:05:00": D("50.00"), "Other": D("15.00")}
    assert sum(v[1] for v in report.values()) == 1.0 or abs(sum(v[1] for v in report.values()) - 1) < 1e-12
    assert report["Other"][1] == 15 / 385


def test_null_time_in_top_makes_other_null(spark):
    lines = [line(None, 1, 10, 1, "500", 1), line("bad", 2, 10, 1, "1", 1)] + [
        line(f"2020-01-0{i} 00:00:00", 10 + i, 10, 1, str(i), 1) for i in range(1, 8)]
    per_date = S.revenue_per_date(joined(spark, lines, PRODUCT_ROWS))
    report = {r.date: r.ventes for r in S.top_with_other(per_date).collect()}
    assert report[None] == D("501.00") and report["Other"] is None
    assert len(report) == 6
    assert S.outside_top(per_date, S.top_revenue(per_date)).count() == 0


def test_null_time_outside_top_is_left_out(spark):
    lines = [line(None, 1, 10, 1, "1", 1)] + [
        line(f"2020-01-0{i} 00:00:00", 10 + i, 10, 1, str(10 * i), 1) for i in range(1, 8)]
    per_date = S.revenue_per_date(joined(spark, lines, PRODUCT_ROWS))
    other = [r.ventes for r in S.top_with_other(per_date).collect() if r.date == "Other"]
    assert other == [D("30.00")]
    outside = S.remainder(S.outside_top(per_date, S.top_revenue(per_date))).first().ventes
    assert outside == D("30.00")


def test_few_times_give_a_null_other(spark):
    lines = [line("2020-01-01 00:00:00", 1, 10, 1, "1", 2), line("2020-01-02 00:00:00", 2, 10, 1, "3", 1)]
    report = S.top_with_other(S.revenue_per_date(joined(spark, lines, PRODUCT_ROWS))).collect()
    assert len(report) == 3 and [r.ventes for r in report if r.date == "Other"] == [None]


def test_repeated_product_ids_repeat_lines_and_pivot(spark):
    lines = [line("2020-01-01 00:00:00", 1, 10, 2, "10", 2), line("2020-01-01 00:00:00", 2, 11, 3, "7", 1),
             line("2020-01-01 00:00:00", 3, None, 4, "5", 1), line("2020-01-01 00:00:00", 4, 12, 1, "N/A", 1)]
    j = joined(spark, lines, PRODUCT_ROWS)
    assert j.count() == 5
    pivot = {r.client_id: (r.ventes_meuble, r.ventes_deco) for r in S.client_revenue_pivot(j).collect()}
    assert pivot == {10: (D("20.00"), D("20.00")), 11: (None, None), None: (None, None), 12: (None, None)}
    types = {r.product_type for r in S.distinct_product_types(spark.createDataFrame(PRODUCT_ROWS, PRODUCTS))
             .collect()}
    assert types == {"MEUBLE", "DECO", "LUMINAIRE", None}


def test_remainder_from_totals_equals_not_in(spark, sf001, odd):
    from quarry.plans import sales as PS
    for folder in (sf001, odd):
        for per in (PS.revenue_per_date(spark, folder), PS.revenue_per_date(spark, folder).where("date is not null")):
            top = S.top_revenue(per)
            assert multiset(S.remainder_from_totals(per, top)) == multiset(S.remainder(S.outside_top(per, top)))


def test_day_truncation_keeps_the_total(spark, sf001):
    from quarry.plans import sales as PS
    from pyspark.sql import functions as F
    per_date = PS.revenue_per_date(spark, sf001).agg(F.sum("ventes")).first()[0]
    per_day = PS.revenue_per_day(spark, sf001).agg(F.sum("ventes")).first()[0]
    assert per_date == per_day


def test_late_lines_survive_impossible_dates_in_file_names(spark):
    # Made-up export names; one holds a date that no calendar has.
    lines = spark.createDataFrame(
        [("export_2025-13-45.csv", dt.datetime(2021, 1, 1), 1), ("export_2021-02-01.csv", dt.datetime(2021, 1, 1), 1)],
        "source_file string, date timestamp_ntz, revenue int")
    got = {r.source_file: (r.export_day, r.lines, r.late_lines) for r in S.late_lines_by_export(lines).collect()}
    assert got == {"export_2025-13-45.csv": (None, 1, 0), "export_2021-02-01.csv": (dt.date(2021, 2, 1), 1, 1)}


def test_reconciliation_on_built_rows(spark):
    fields = "date string, order_id bigint, client_id bigint, prod_id bigint, prod_price string, prod_qty bigint, source_file string"
    good = ("2021-01-01 00:00:00", 1, 1, 7, "2.50", 2, "a")
    raw = spark.createDataFrame([good, good, ("bad", 1, 1, 7, "1", 1, "a"), ("bad", 1, 1, 7, None, 1, "a"),
                                 ("bad", 1, 1, 8, "1", 3, "a"), ("bad", 1, 1, None, None, None, "b")], fields)
    products = spark.createDataFrame([(7, "DECO", "x"), (7, "MEUBLE", "y"), (None, "DECO", "z")],
                                     "product_id bigint, product_type string, product_name string")
    got = S.reconcile(raw, lambda r: src.transactions_from_fields(r, keep=["source_file", "copies"]), products)
    assert {tuple(r)[:4]: None if r.revenue is None else float(r.revenue) for r in got.collect()} == {
        ("a", "reported", 2, 1): 10.0, ("a", "no_date", 1, 0): 1.0, ("a", "no_revenue", 1, 0): None,
        ("a", "no_product", 1, 0): 3.0, ("b", "no_product", 1, 0): None}


def test_reconciliation_adds_up(spark, sf001, odd):
    from quarry.plans import sales as PS
    for folder in (sf001, odd):
        lines = spark.read.parquet(f"{folder}/transactions.parquet")
        got = PS.sales_reconciliation(spark, folder).selectExpr("sum(lines)", "sum(repeats)").first()
        assert tuple(got) == (lines.count(), lines.count() - lines.distinct().count())
