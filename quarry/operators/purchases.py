"""Sales lines in their order: earlier prices, spells of regular buying, products bought together.

One client or product may hold a large share of all lines. Lines are therefore
added up by time first, so that what one task sees of a client or product
grows with the length of time covered, not with the number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.sales import REVENUE, line_revenue
from quarry.sources.tables import stored


def price_before_sale(lines: DataFrame) -> DataFrame:
    """Every line with the time and price of its product's previous sale, ``previous_date`` and ``previous_price``.

    That is the latest time strictly before the line's own at which the product
    has a known price; of several prices then, the lowest. Both are null if
    there is none, or if the line has no product or time. Repeats are kept.

    Each product's times are split by month. Within a month a line looks back at
    the times before it; the first ones take the last price of earlier months.
    """
    point = F.when(F.col("price").isNotNull(), F.struct("date", "price"))
    times = (lines.where("product_id IS NOT NULL AND date IS NOT NULL").groupBy("product_id", "date").agg(F.min("product_price").alias("price"))
             .select("product_id", "date", F.trunc("date", "month").alias("month"), point.alias("point")))
    earlier = Window.partitionBy("product_id", "month").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    months_before = Window.partitionBy("product_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = times.groupBy("product_id", "month").agg(F.max("point").alias("last")).select(
        F.col("product_id").alias("_product"), F.col("month").alias("_month"), F.last("last", ignorenulls=True).over(months_before).alias("carried"))
    previous = times.withColumn("before", F.last("point", ignorenulls=True).over(earlier)).join(
        months, (F.col("product_id") == F.col("_product")) & (F.col("month") == F.col("_month"))).select(
        F.col("product_id").alias("_product"), F.col("date").alias("_date"), F.coalesce("before", "carried").alias("_previous"))
    return lines.join(previous, (F.col("product_id") == F.col("_product")) & (F.col("date") == F.col("_date")), "left").select(
        *lines.columns, F.col("_previous.date").alias("previous_date"), F.col("_previous.price").alias("previous_price"))


def buying_spells(lines: DataFrame, gap_days: int = 30) -> DataFrame:
    """``(client_id, first_date, last_date, orders, ventes)`` of each client's runs of sales less than ``gap_days`` apart.

    Lines without client or time are left out. ``orders`` counts distinct order
    numbers; ``ventes`` is null if no line has both price and quantity.

    Times in one stretch of ``gap_days`` days always belong to one spell, so a
    client's lines are first added up by stretch, and only stretches are put in order.
    """
    stretch = F.floor(F.datediff("date", F.lit("1970-01-01")) / gap_days)
    known = line_revenue(lines.where("client_id IS NOT NULL AND date IS NOT NULL")).select(
        "client_id", "order_id", "date", "revenue", stretch.alias("stretch"))
    stretches = known.groupBy("client_id", "stretch").agg(F.min("date").alias("first"), F.max("date").alias("last"), F.sum("revenue").alias("revenue"))
    in_order = Window.partitionBy("client_id").orderBy("stretch")
    pause = F.col("first") >= F.lag("last").over(in_order) + F.expr(f"INTERVAL '{int(gap_days)}' DAY")
    numbered = stretches.withColumn("pause", F.coalesce(pause, F.lit(False)).cast("int")).withColumn("spell", F.sum("pause").over(in_order))
    spells = numbered.groupBy("client_id", "spell").agg(F.min("first").alias("first_date"), F.max("last").alias("last_date"),
                                                        F.sum("revenue").cast(REVENUE).alias("ventes"))
    orders = (known.where("order_id IS NOT NULL").select("client_id", "stretch", "order_id").distinct()
              .join(numbered.select("client_id", "stretch", "spell"), ["client_id", "stretch"])
              .groupBy("client_id", "spell").agg(F.count_distinct("order_id").alias("orders")))
    return spells.join(orders, ["client_id", "spell"], "left").select(
        "client_id", "first_date", "last_date", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"), "ventes")


def bought_together(lines: DataFrame) -> DataFrame:
    """``(product_a, product_b, orders, orders_a, orders_b, lift)`` of products that share an order, the smaller number first.

    An order is a pair of order and client number. ``lift`` is how many times
    more orders hold both than if products met by chance. An order's products
    are gathered in one row, which the range of products bounds.
    """
    bought = lines.where("order_id IS NOT NULL AND client_id IS NOT NULL AND product_id IS NOT NULL")
    baskets = stored(bought.groupBy("order_id", "client_id").agg(F.array_sort(F.collect_set("product_id")).alias("products")), "baskets")
    each = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    pairs = baskets.where(F.size("products") > 1).select("products", F.posexplode("products").alias("at", "product_a")).select(
        "product_a", F.explode(F.expr("slice(products, at + 2, size(products))")).alias("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    return (counted.join(each.select(F.col("product").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
            .join(each.select(F.col("product").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
            .select("product_a", "product_b", "orders", "orders_a", "orders_b",
                    (F.col("orders").cast("double") * float(baskets.count()) / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))
