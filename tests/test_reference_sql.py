"""Spark queries against the reference SQL kept beside them, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
import pytest

from quarry.plans import mentions, sales

CASES = {
    "read_drugs_csv": (mentions.read_drugs_csv, mentions.READ_DRUGS_SQL),
    "read_trials_csv": (mentions.read_trials_csv, mentions.READ_TRIALS_SQL),
    "read_pubmed_csv": (mentions.read_pubmed_csv, mentions.READ_PUBMED_SQL),
    "exact_trial_mentions": (mentions.exact_trial_mentions, mentions.EXACT_TRIAL_MENTIONS_SQL),
    "exact_pubmed_mentions": (mentions.exact_pubmed_mentions, mentions.EXACT_PUBMED_MENTIONS_SQL),
    "project_mentions": (mentions.project_mentions, mentions.EXACT_PUBMED_MENTIONS_SQL),
    "union_mentions": (mentions.union_mentions, mentions.UNION_MENTIONS_SQL),
    "unmatchable_drug_names": (mentions.unmatchable_drug_names, mentions.UNMATCHABLE_DRUG_NAMES_SQL),
    "read_transactions_csv": (sales.read_transactions_csv, sales.TYPED_TRANSACTIONS_SQL),
    "read_products_csv": (sales.read_products_csv, sales.READ_PRODUCTS_SQL),
    "rename_transactions": (sales.rename_transactions, sales.RENAME_TRANSACTIONS_SQL),
    "line_revenue": (sales.line_revenue, sales.LINE_REVENUE_SQL),
    "sales_with_products": (sales.sales_with_products, sales.SALES_WITH_PRODUCTS_SQL),
    "revenue_per_date": (sales.revenue_per_date, sales.REVENUE_PER_DATE_SQL),
    "top_revenue_dates": (sales.top_revenue_dates, sales.TOP_REVENUE_DATES_SQL),
    "dates_outside_top": (sales.dates_outside_top, sales.DATES_OUTSIDE_TOP_SQL),
    "revenue_remainder": (sales.revenue_remainder, sales.REVENUE_REMAINDER_SQL),
    "top_dates_with_other": (sales.top_dates_with_other, sales.TOP_DATES_WITH_OTHER_SQL),
    "revenue_share": (sales.revenue_share, sales.REVENUE_SHARE_SQL),
    "daily_sales_report": (sales.daily_sales_report, sales.REVENUE_SHARE_SQL),
    "revenue_per_client_type": (sales.revenue_per_client_type, sales.REVENUE_PER_CLIENT_TYPE_SQL),
    "distinct_product_types": (sales.distinct_product_types, sales.DISTINCT_PRODUCT_TYPES_SQL),
    "client_revenue_pivot": (sales.client_revenue_pivot, sales.CLIENT_REVENUE_PIVOT_SQL),
    "client_sales_report": (sales.client_sales_report, sales.CLIENT_REVENUE_PIVOT_SQL),
    "revenue_per_day": (sales.revenue_per_day, sales.REVENUE_PER_DAY_SQL),
    "top_days_with_other": (sales.top_days_with_other, sales.TOP_DAYS_WITH_OTHER_SQL),
    "sales_views": (sales.sales_views, sales.REVENUE_PER_DATE_SQL),
    "product_revenue_ranking": (sales.product_revenue_ranking, sales.PRODUCT_REVENUE_RANKING_SQL),
    "late_sales_by_export": (sales.late_sales_by_export, sales.LATE_SALES_BY_EXPORT_SQL),
}


def normal(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return str(value.quantize(decimal.Decimal("0.01")))
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def rows(records):
    return sorted((tuple(normal(v) for v in r) for r in records), key=repr)


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for name in ("drugs", "trials", "articles", "transactions", "products"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_dir, name, scale):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} folder")
    query, sql = CASES[name]
    assert rows(query(spark, folder).collect()) == rows(duck(folder, sql))
