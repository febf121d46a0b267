"""Sales jobs over a folder holding the ``transactions`` and ``products`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import day_label
from quarry.operators import purchases
from quarry.operators import sales as S
from quarry.sources import sales as src
from quarry.sources.tables import read_table


def read_transactions_csv(spark: SparkSession, tables_dir: str, two_digit_year: str = src.YEAR_FIRST) -> DataFrame:
    """Typed sales lines: canonical names, decimal prices, parsed sale times."""
    return src.transactions_from_fields(read_table(spark, tables_dir, "transactions"),
                                        two_digit_year)


def read_products_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed product dimension."""
    return src.products_from_fields(read_table(spark, tables_dir, "products"))


def rename_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw sales lines under canonical names, values untouched, date last."""
    return src.rename_transactions(read_table(spark, tables_dir, "transactions"))


def line_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed sales lines with their revenue."""
    return S.line_revenue(read_transactions_csv(spark, tables_dir))


def _joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.line_revenue(S.sales_with_products(read_transactions_csv(spark, tables_dir),
                                                read_products_csv(spark, tables_dir)))


def sales_with_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales lines of known products, with the product's type and name."""
    return _joined(spark, tables_dir).drop("revenue")


def revenue_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per raw sale time."""
    return S.revenue_per_date(_joined(spark, tables_dir))


def price_before_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sales line with its product's price at the previous sale; two-digit dates read day first, as the tills write them."""
    return purchases.price_before_sale(read_transactions_csv(spark, tables_dir, src.DAY_FIRST))


def client_buying_spells(spark: SparkSession, tables_dir: str, gap_days: int = 30) -> DataFrame:
    """Each client's spells of buying, separated by pauses of ``gap_days`` days or more; two-digit dates read day first."""
    return purchases.buying_spells(read_transactions_csv(spark, tables_dir, src.DAY_FIRST), gap_days)


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that share an order, and how much more often than by chance."""
    return purchases.bought_together(read_transactions_csv(spark, tables_dir))


def top_revenue_dates(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` sale times with most revenue."""
    return S.top_revenue(revenue_per_date(spark, tables_dir), "date", k)


def dates_outside_top(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per-date revenue rows whose time is NOT IN the top ``k`` times."""
    per_date = revenue_per_date(spark, tables_dir)
    return S.outside_top(per_date, S.top_revenue(per_date, "date", k), "date")


def revenue_remainder(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """One ``Other`` row: revenue outside the top ``k`` times."""
    return S.remainder(dates_outside_top(spark, tables_dir, k), "date")


def top_dates_with_other(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The top ``k`` sale times as text plus the ``Other`` row."""
    return S.top_with_other(revenue_per_date(spark, tables_dir), "date", k)


def revenue_share(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top times and ``Other`` with each row's share of their summed revenue."""
    return S.with_share(top_dates_with_other(spark, tables_dir, k))


def revenue_per_client_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per sale time, client and product type."""
    return S.revenue_per_client_type(_joined(spark, tables_dir))


def distinct_product_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct product types of the dimension."""
    return S.distinct_product_types(read_products_csv(spark, tables_dir))


def client_revenue_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per client with furniture and decoration revenue."""
    return S.client_revenue_pivot(_joined(spark, tables_dir))


def revenue_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per calendar day."""
    return S.revenue_per_day(_joined(spark, tables_dir))


def top_days_with_other(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The top ``k`` days as ``yyyy-MM-dd`` plus an ``Other`` row."""
    return S.top_with_other(revenue_per_day(spark, tables_dir), "day", k, render=day_label)


def late_sales_by_export(spark: SparkSession, tables_dir: str, late_after_days: int = 7) -> DataFrame:
    """Per export file, how many lines (and how much revenue) arrived more than a week after the sale.

    Two-digit sale dates are read day first here: the export files are named
    by export day and their on-time lines carry that same day as dd/MM/yy.
    """
    raw = read_table(spark, tables_dir, "transactions")
    typed = src.transactions_from_fields(raw, src.DAY_FIRST, keep=["source_file"])
    return S.late_lines_by_export(typed, late_after_days)


def sales_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the named sales views and read per-date revenue back through its name."""
    S.register_sales_views(spark, _joined(spark, tables_dir))
    return spark.sql(f"SELECT * FROM {S.VIEW_PER_DAY}")


def daily_sales_report(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top ``k`` sale times plus ``Other`` with shares."""
    return S.daily_report(spark, _joined(spark, tables_dir), k)


def client_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Furniture and decoration revenue side by side, one row per client."""
    return S.client_report(spark, _joined(spark, tables_dir))


def product_revenue_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, buyers and rank of each product sold."""
    return S.product_ranking(_joined(spark, tables_dir))


def sales_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file, how many lines and how much revenue reach the reports, and why the others don't."""
    def type_lines(raw: DataFrame) -> DataFrame:
        return src.transactions_from_fields(raw, keep=["source_file", "copies"])

    return S.reconcile(read_table(spark, tables_dir, "transactions"), type_lines, read_products_csv(spark, tables_dir))


# Reference SQL (DuckDB dialect, over the raw tables registered as views
# ``transactions`` and ``products``), stating what each query returns.

TYPED_TRANSACTIONS_SQL = r"""
SELECT order_id, client_id, prod_id AS product_id,
       CASE WHEN regexp_full_match(prod_price, '-?[0-9]+(\.[0-9]{1,2})?')
            THEN TRY_CAST(prod_price AS DECIMAL(18,2)) END AS product_price,
       prod_qty AS product_quantity,
       CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{2}')
                 THEN try_strptime('20' || date, '%Y/%m/%d')
            WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END AS date
FROM transactions
"""

JOINED_SALES_SQL = f"""
SELECT t.order_id, t.client_id, t.product_id, t.product_price, t.product_quantity, t.date,
       p.product_type, p.product_name,
       CAST(t.product_price * t.product_quantity AS DECIMAL(38,2)) AS revenue
FROM ({TYPED_TRANSACTIONS_SQL}) t JOIN products p ON t.product_id = p.product_id
"""

READ_PRODUCTS_SQL = "SELECT product_id, product_type, product_name FROM products"

RENAME_TRANSACTIONS_SQL = """
SELECT order_id, client_id, prod_id AS product_id, prod_price AS product_price,
       prod_qty AS product_quantity, date FROM transactions
"""

LINE_REVENUE_SQL = f"""
SELECT *, CAST(product_price * product_quantity AS DECIMAL(38,2)) AS revenue FROM ({TYPED_TRANSACTIONS_SQL})
"""

SALES_WITH_PRODUCTS_SQL = f"""
SELECT order_id, client_id, product_id, product_price, product_quantity, date, product_type, product_name
FROM ({JOINED_SALES_SQL})
"""

REVENUE_PER_DATE_SQL = f"""
SELECT date, CAST(SUM(revenue) AS DECIMAL(38,2)) AS ventes FROM ({JOINED_SALES_SQL}) GROUP BY date
"""

TOP_REVENUE_DATES_SQL = f"""
SELECT * FROM ({REVENUE_PER_DATE_SQL}) ORDER BY ventes DESC NULLS LAST, date ASC NULLS LAST LIMIT 5
"""

DATES_OUTSIDE_TOP_SQL = f"""
SELECT * FROM ({REVENUE_PER_DATE_SQL}) WHERE date NOT IN (SELECT date FROM ({TOP_REVENUE_DATES_SQL}))
"""

REVENUE_REMAINDER_SQL = f"""
SELECT 'Other' AS date, CAST(SUM(ventes) AS DECIMAL(38,2)) AS ventes FROM ({DATES_OUTSIDE_TOP_SQL})
"""

TOP_DATES_WITH_OTHER_SQL = f"""
SELECT strftime(date, '%Y-%m-%d %H:%M:%S') AS date, ventes FROM ({TOP_REVENUE_DATES_SQL})
UNION ALL {REVENUE_REMAINDER_SQL}
"""

REVENUE_SHARE_SQL = f"""
SELECT date, ventes,
       CAST(ventes AS DOUBLE) / NULLIF(CAST(SUM(ventes) OVER () AS DOUBLE), 0) AS share
FROM ({TOP_DATES_WITH_OTHER_SQL})
"""

REVENUE_PER_CLIENT_TYPE_SQL = f"""
SELECT date, client_id, product_type, CAST(SUM(revenue) AS DECIMAL(38,2)) AS ventes
FROM ({JOINED_SALES_SQL}) GROUP BY date, client_id, product_type
"""

DISTINCT_PRODUCT_TYPES_SQL = "SELECT DISTINCT product_type FROM products"

CLIENT_REVENUE_PIVOT_SQL = f"""
SELECT client_id,
       CAST(SUM(CASE WHEN product_type = 'MEUBLE' THEN revenue END) AS DECIMAL(38,2)) AS ventes_meuble,
       CAST(SUM(CASE WHEN product_type = 'DECO' THEN revenue END) AS DECIMAL(38,2)) AS ventes_deco
FROM ({JOINED_SALES_SQL}) GROUP BY client_id
"""

REVENUE_PER_DAY_SQL = f"""
SELECT CAST(date AS DATE) AS day, CAST(SUM(revenue) AS DECIMAL(38,2)) AS ventes
FROM ({JOINED_SALES_SQL}) GROUP BY CAST(date AS DATE)
"""

TOP_DAYS_WITH_OTHER_SQL = f"""
WITH per_day AS ({REVENUE_PER_DAY_SQL}),
     top AS (SELECT * FROM per_day ORDER BY ventes DESC NULLS LAST, day ASC NULLS LAST LIMIT 5)
SELECT strftime(day, '%Y-%m-%d') AS day, ventes FROM top
UNION ALL
SELECT 'Other' AS day, CAST(SUM(ventes) AS DECIMAL(38,2)) FROM per_day WHERE day NOT IN (SELECT day FROM top)
"""

LATE_SALES_BY_EXPORT_SQL = r"""
WITH typed AS (
  SELECT source_file,
         CAST(CASE WHEN regexp_full_match(prod_price, '-?[0-9]+(\.[0-9]{1,2})?')
                   THEN TRY_CAST(prod_price AS DECIMAL(18,2)) END * prod_qty AS DECIMAL(38,2)) AS revenue,
         CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{2}')
                   THEN try_strptime(substr(date, 1, 6) || '20' || substr(date, 7, 2), '%d/%m/%Y')
              WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END AS date,
         TRY_CAST(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS export_day
  FROM transactions
), timed AS (SELECT *, date_diff('day', CAST(date AS DATE), export_day) AS delay FROM typed)
SELECT source_file, export_day, COUNT(*) AS lines,
       COUNT(CASE WHEN delay > 7 THEN 1 END) AS late_lines,
       CAST(SUM(CASE WHEN delay > 7 THEN revenue END) AS DECIMAL(38,2)) AS late_revenue,
       CAST(MAX(delay) AS INTEGER) AS max_delay_days
FROM timed GROUP BY source_file, export_day
"""

PRODUCT_REVENUE_RANKING_SQL = f"""
SELECT *, rank() OVER (ORDER BY ventes DESC NULLS LAST) AS rank
FROM (SELECT product_id, product_type, product_name,
             CAST(sum(product_price * product_quantity) AS DECIMAL(38,2)) AS ventes, count(DISTINCT client_id) AS clients
      FROM ({SALES_WITH_PRODUCTS_SQL}) GROUP BY ALL)
"""
