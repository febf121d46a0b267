"""Sales reports: revenue per sale time, the best times plus an ``Other`` row, the client pivot.

Revenue is price times quantity in decimal, so sums are exact and do not
depend on how lines are split between tasks. Lines whose product is unknown
drop out of the inner join with the dimension; a product id listed twice
counts the line once per listing.

Join plan: the product dimension is small and fixed, the lines are the
largest table. Spark broadcasts the dimension when its measured size is under
the broadcast threshold (adaptive execution re-checks at run time) and
otherwise uses a sort-merge join whose skewed partitions adaptive execution
splits. Aggregations combine map-side before the shuffle, so a client or
product holding a large share of the lines costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import label

REVENUE = "decimal(38,2)"
OTHER = "Other"
FURNITURE = "MEUBLE"
DECORATION = "DECO"

# Names under which the reports register their relations for later SQL.
VIEW_PER_DAY = "fct_transaction_per_day"
VIEW_TOP_5 = "fct_transaction_per_day_top_5"
VIEW_PER_CLIENT = "fct_transaction_per_client"


def line_revenue(transactions: DataFrame) -> DataFrame:
    """Each line with ``revenue = product_price * product_quantity``; null if either is null."""
    return transactions.withColumn(
        "revenue", (F.col("product_price") * F.col("product_quantity")).cast(REVENUE))


def sales_with_products(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Lines inner-joined to the product dimension on ``product_id``, with the product's type and name."""
    dimension = products.select("product_id", "product_type", "product_name")
    return transactions.join(dimension, "product_id", "inner").select(
        *transactions.columns, "product_type", "product_name")


def revenue_by(joined: DataFrame, *keys: str | Column) -> DataFrame:
    """Sum of line revenue per key; nulls are a key value; ``ventes`` is null when all revenue is."""
    lines = joined if "revenue" in joined.columns else line_revenue(joined)
    return lines.groupBy(*keys).agg(F.sum("revenue").cast(REVENUE).alias("ventes"))


def revenue_per_date(joined: DataFrame) -> DataFrame:
    """Revenue per raw sale time: two sales minutes apart are two rows."""
    return revenue_by(joined, "date")


def revenue_per_day(joined: DataFrame) -> DataFrame:
    """Revenue per calendar day of the sale time."""
    return revenue_by(joined, F.to_date("date").alias("day"))


def revenue_per_client_type(joined: DataFrame) -> DataFrame:
    """Revenue per sale time, client and product type."""
    return revenue_by(joined, "date", "client_id", "product_type")


def top_revenue(per_key: DataFrame, key: str = "date", k: int = 5) -> DataFrame:
    """The ``k`` rows with most revenue: null revenue lowest, ties to the earlier key, null key last.

    Spark plans this as a distributed top-k (each task keeps its best ``k``).
    """
    return per_key.orderBy(F.col("ventes").desc_nulls_last(), F.col(key).asc_nulls_last()).limit(k)


def outside_top(per_key: DataFrame, top: DataFrame, key: str = "date") -> DataFrame:
    """Rows whose key is NOT IN the top keys, with SQL's three-valued logic.

    A null among the top keys empties the result, and a row with a null key is
    never returned. Spark plans the subquery as a null-aware anti join with the
    ``k`` top rows broadcast.
    """
    spark = per_key.sparkSession
    return spark.sql(f"SELECT * FROM {{per_key}} WHERE `{key}` NOT IN (SELECT `{key}` FROM {{top}})",
                     per_key=per_key, top=top)


def remainder(outside: DataFrame, key: str = "date") -> DataFrame:
    """Exactly one row: ``Other`` and the summed revenue outside the top (null if none)."""
    return outside.agg(F.sum("ventes").cast(REVENUE).alias("ventes")).select(
        F.lit(OTHER).alias(key), "ventes")


def remainder_from_totals(per_key: DataFrame, top: DataFrame, key: str = "date") -> DataFrame:
    """The ``Other`` row of :func:`remainder`, without a second pass over the facts.

    Keys are distinct and the top rows are a subset of ``per_key``, so the
    revenue outside the top is the total over rows with a known key and known
    revenue, minus the same over the top rows; it is null when no such row is
    left, and null when a top key is null (NOT IN against a null is never
    true). Both inputs feed one small aggregation, so the per-key aggregate is
    computed once and its shuffle reused, instead of being pushed under an
    anti join and recomputed.
    """
    known = F.col(key).isNotNull() & F.col("ventes").isNotNull()
    # Conditional columns rather than a filter: a filter would be pushed under the
    # aggregate and make this branch differ from the top branch, defeating reuse.
    everything = per_key.select(
        F.when(known, F.col("ventes")).alias("amount"), F.when(known, F.lit(1)).alias("rows"),
        F.lit(False).alias("null_key"))
    in_top = top.select(
        F.when(known, -F.col("ventes")).alias("amount"), F.when(known, F.lit(-1)).alias("rows"),
        F.col(key).isNull().alias("null_key"))
    totals = everything.unionByName(in_top).agg(
        F.sum("amount").alias("amount"), F.sum("rows").alias("rows"), F.max("null_key").alias("null_key"))
    ventes = (F.when(F.coalesce(F.col("null_key"), F.lit(False)), F.lit(None))
              .when(F.coalesce(F.col("rows"), F.lit(0)) == 0, F.lit(None))
              .otherwise(F.col("amount")))
    return totals.select(F.lit(OTHER).alias(key), ventes.cast(REVENUE).alias("ventes"))


def top_with_other(per_key: DataFrame, key: str = "date", k: int = 5,
                   render: Callable[[Column], Column] = label) -> DataFrame:
    """The top ``k`` rows with the key rendered as text, plus the ``Other`` row.

    ``Other`` sums revenue of keys NOT IN the top keys, with SQL semantics.
    """
    top = top_revenue(per_key, key, k)
    shown = top.select(render(F.col(key)).alias(key), "ventes")
    return shown.unionByName(remainder_from_totals(per_key, top, key))


def with_share(report: DataFrame) -> DataFrame:
    """Each row's share of the rows' summed revenue, as a double; null on a null or zero sum.

    The window spans the whole report, which holds ``k + 1`` rows.
    """
    total = F.sum("ventes").over(Window.partitionBy())
    return report.withColumn("share", F.try_divide(F.col("ventes").cast("double"), total.cast("double")))


def client_revenue_pivot(joined: DataFrame, furniture: str = FURNITURE, decoration: str = DECORATION) -> DataFrame:
    """One row per client: furniture and decoration revenue side by side, over all dates.

    The two types are fixed, so the pivot is two conditional sums in one
    aggregation; no pass over the data is needed to find the pivot values.
    Clients with only other types still appear, with both sums null.
    """
    lines = joined if "revenue" in joined.columns else line_revenue(joined)
    kind = F.col("product_type")
    return lines.groupBy("client_id").agg(
        F.sum(F.when(kind == F.lit(furniture), F.col("revenue"))).cast(REVENUE).alias("ventes_meuble"),
        F.sum(F.when(kind == F.lit(decoration), F.col("revenue"))).cast(REVENUE).alias("ventes_deco"),
    )


def late_lines_by_export(lines: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per export file: its lines, the lines exported more than ``late_after_days`` after their sale, and their revenue.

    ``lines`` are typed sales lines with ``source_file`` kept; the export day
    is the ``yyyy-MM-dd`` in the file name. Lines with an unknown sale time
    are counted but never late, and so are lines of a file whose name holds no
    possible date. One aggregation per file, combined map-side.
    """
    revenue = lines if "revenue" in lines.columns else line_revenue(lines)
    export_day = F.try_to_date(F.regexp_extract("source_file", r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
    delay = F.datediff(F.col("export_day"), F.to_date("date"))
    late = delay > F.lit(int(late_after_days))
    return (revenue.withColumn("export_day", export_day)
            .groupBy("source_file", "export_day")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(late, F.lit(1))).alias("late_lines"),
                 F.sum(F.when(late, F.col("revenue"))).cast(REVENUE).alias("late_revenue"),
                 F.max(delay).cast("int").alias("max_delay_days")))


def distinct_product_types(products: DataFrame) -> DataFrame:
    """The dimension's distinct product types, a null one included; case and spaces count."""
    return products.select("product_type").distinct()


def register_sales_views(spark: SparkSession, joined: DataFrame, k: int = 5) -> dict[str, str]:
    """Register per-date revenue, its top ``k`` and per-client-type revenue as session views."""
    per_date = revenue_per_date(joined)
    per_date.createOrReplaceTempView(VIEW_PER_DAY)
    spark.sql(f"SELECT * FROM {VIEW_PER_DAY} ORDER BY ventes DESC NULLS LAST, date ASC NULLS LAST LIMIT {int(k)}"
              ).createOrReplaceTempView(VIEW_TOP_5)
    revenue_per_client_type(joined).createOrReplaceTempView(VIEW_PER_CLIENT)
    return {"per_day": VIEW_PER_DAY, "top": VIEW_TOP_5, "per_client": VIEW_PER_CLIENT}


def daily_report(spark: SparkSession, joined: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` sale times plus ``Other``, with shares; the relations are also registered as views."""
    register_sales_views(spark, joined, k)
    return with_share(top_with_other(revenue_per_date(joined), "date", k))


def client_report(spark: SparkSession, joined: DataFrame) -> DataFrame:
    """The client pivot; per-client-type revenue is also registered as a view."""
    register_sales_views(spark, joined)
    return client_revenue_pivot(joined)



def product_ranking(joined: DataFrame) -> DataFrame:
    """Revenue, distinct buyers and rank of each product sold; equal revenue shares a rank, unknown revenue comes last.

    The rank spans one row per product, as many as the dimension has.
    """
    lines = joined if "revenue" in joined.columns else line_revenue(joined)
    per_product = lines.groupBy("product_id", "product_type", "product_name").agg(
        F.sum("revenue").cast(REVENUE).alias("ventes"), F.count_distinct("client_id").alias("clients"))
    return per_product.withColumn("rank", F.rank().over(Window.orderBy(F.desc_nulls_last("ventes"))).cast("bigint"))


def reconcile(raw: DataFrame, type_lines: Callable[[DataFrame], DataFrame], products: DataFrame) -> DataFrame:
    """Per export file what becomes of its lines: lines, surplus repeats and revenue of each outcome.

    The outcome is the first that applies: ``no_product`` (unknown in the
    dimension), ``no_revenue`` (price or quantity missing), ``no_date``, else
    ``reported``. ``type_lines`` types raw lines and keeps ``source_file`` and
    ``copies``. Equal raw lines are counted before anything else, so a file
    loaded many times costs little more than once.
    """
    counted = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    known = products.where(F.col("product_id").isNotNull()).select(F.col("product_id").alias("known")).distinct()
    lines = line_revenue(type_lines(counted)).join(known, F.col("product_id") == F.col("known"), "left")
    outcome = (F.when(F.col("known").isNull(), "no_product").when(F.col("revenue").isNull(), "no_revenue")
               .when(F.col("date").isNull(), "no_date").otherwise("reported"))
    return lines.groupBy("source_file", outcome.alias("outcome")).agg(
        F.sum("copies").alias("lines"), F.sum(F.col("copies") - 1).alias("repeats"),
        F.sum(F.col("revenue") * F.col("copies")).cast(REVENUE).alias("revenue"))
