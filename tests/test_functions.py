"""Column functions: word splitting, case, punctuation, dates, prices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarry.functions import dates, text, values


def one_column(spark, items, kind="string"):
    return spark.createDataFrame([(x,) for x in items], f"v {kind}")


def test_words_split_on_unicode_whitespace(spark):
    titles = ["Foo Bar", "  ", None, "a b\tc\nd", "x\x1cy", "one  two ", "term, (term) term-based"]
    got = [r.w for r in one_column(spark, titles).select(text.words(F.col("v")).alias("w")).collect()]
    assert got == [t.split() if t is not None else [] for t in titles]


def test_upper_is_full_unicode(spark):
    got = one_column(spark, ["straße", "ﬁne", "Drosalcaine,", None]).select(text.upper(F.col("v")).alias("u"))
    assert [r.u for r in got.collect()] == ["STRASSE", "FINE", "DROSALCAINE,", None]


def test_strip_punctuation_keeps_other_symbols(spark):
    rows = ["so-called", "(term)™", "“quoted” ®", "a!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~b", None]
    got = [r.s for r in one_column(spark, rows).select(text.strip_punctuation(F.col("v")).alias("s")).collect()]
    assert got == ["socalled", "term™", "“quoted” ®", "ab", None]
    assert len(text.ASCII_PUNCTUATION) == 32


def test_clean_words_delete_punctuation_before_splitting(spark):
    got = one_column(spark, ["The so-called (Drosalcaine), twice: drosalcaine."]).select(
        text.clean_upper_words(F.col("v")).alias("w")).first().w
    assert got == ["THE", "SOCALLED", "DROSALCAINE", "TWICE", "DROSALCAINE"]


def test_publication_dates_day_and_month_first(spark):
    raw = ["1 January 2020", "27 April 2020", "01/03/2020", "2020-01-01", "31/02/2020", "1 january 2020",
           "TBD", "", None, "01/03/20201", " 01/03/2020", "2020-1-1", "March 2021"]
    df = one_column(spark, raw)
    day_first = [r.d for r in df.select(dates.parse_dates(F.col("v"), dates.DAY_FIRST).alias("d")).collect()]
    month_first = [r.d for r in df.select(dates.parse_dates(F.col("v"), dates.MONTH_FIRST).alias("d")).collect()]
    d = dt.datetime
    assert day_first == [d(2020, 1, 1), d(2020, 4, 27), d(2020, 3, 1), d(2020, 1, 1), None, None,
                         None, None, None, None, None, None, None]
    assert month_first[2] == d(2020, 1, 3)
    assert month_first[4] is None


def test_sale_times_two_digit_years(spark):
    df = one_column(spark, ["28/08/23", "01/01/20", "2025-10-15 19:15:00", "2025-02-30 10:00:00", "01-01-2020 ",
                            "25/13/01", None])
    year_first = [r.d for r in df.select(dates.parse_dates(F.col("v"), ("yy/MM/dd", "yyyy-MM-dd HH:mm:ss"))
                                         .alias("d")).collect()]
    day_first = [r.d for r in df.select(dates.parse_dates(F.col("v"), ("dd/MM/yy", "yyyy-MM-dd HH:mm:ss"))
                                        .alias("d")).collect()]
    d = dt.datetime
    assert year_first == [d(2028, 8, 23), d(2001, 1, 20), d(2025, 10, 15, 19, 15), None, None, None, None]
    assert day_first[:2] == [d(2023, 8, 28), d(2020, 1, 1)]


def test_date_rendering(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 2, 3, 4, 5),), (None,)], "t timestamp_ntz")
    got = df.select(dates.iso_millis(F.col("t")).alias("i"), dates.label(F.col("t")).alias("l")).collect()
    assert [tuple(r) for r in got] == [("2020-01-02T03:04:05.000", "2020-01-02 03:04:05"), (None, None)]


def test_prices_are_plain_decimals(spark):
    raw = ["50", "3.56", "12.5", "12,50", "N/A", "€19.90", "9.999", "-", "-4.20", "1 999.99", None]
    got = [r.p for r in one_column(spark, raw).select(values.plain_price(F.col("v")).alias("p")).collect()]
    assert [None if p is None else str(p) for p in got] == [
        "50.00", "3.56", "12.50", None, None, None, None, None, "-4.20", None, None]


def test_null_markers(spark):
    raw = ["", "NA", "N/A", "null", "NULL", "NaN", "nan", "na", " NA", "x", None]
    got = [r.m for r in one_column(spark, raw).select(values.markers_to_null(F.col("v")).alias("m")).collect()]
    assert got == [None] * 7 + ["na", " NA", "x", None]


def test_formats_match_the_whole_text(spark):
    from quarry.functions.values import plain_price

    texts = ["01/03/2020\n", "2020-03-01 10:59:60", "2020-03-01 10:59:59", "12.50\n", "12.50"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    times = [r[0] for r in df.select(dates.parse_dates(F.col("t"), (*dates.DAY_FIRST, *dates.SALE_TIMES))).collect()]
    assert [t is not None for t in times] == [False, False, True, False, False]
    assert [r[0] is not None for r in df.select(plain_price(F.col("t"))).collect()] == [False, False, False, False, True]
