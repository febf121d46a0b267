"""Validation, rendering and augmentation of sales lines.

* :func:`validate` coerces raw lines to the six typed fields and lists, per
  line, the fields that failed (are null after coercion).
* :func:`rows_to_text` renders lines as one line of text each, the examples a
  row generator is shown.
* :func:`augment` grows the fact table by ``n`` generated lines modelled on
  its own valid lines. Every draw is a hash of ``(seed, generated row number,
  purpose)``, so the same input, ``n`` and seed give the same rows whatever
  the partitioning, and re-running a lost task gives the same values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.dates import LABEL
from quarry.schemas import PRICE, TRANSACTION
from quarry.sources.sales import YEAR_FIRST, transactions_from_fields
from quarry.sources.tables import stored

FIELDS = TRANSACTION.fieldNames()
#: Up to so many generated lines, their model lines are looked up one by one.
FEW = 1000
EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def failed_fields(typed: DataFrame) -> Column:
    """The fields that are null, in schema order."""
    marks = F.array(*[F.when(F.col(name).isNull(), F.lit(name)) for name in FIELDS])
    return F.filter(marks, lambda m: m.isNotNull())


def validate(raw: DataFrame, two_digit_year: str = YEAR_FIRST) -> DataFrame:
    """Raw sales lines typed as the reader types them, with ``failed`` fields and ``valid``.

    Zero and negative quantities are valid; only missing or unreadable values fail.
    """
    typed = transactions_from_fields(raw, two_digit_year)
    checked = typed.withColumn("failed", failed_fields(typed))
    return checked.withColumn("valid", F.size("failed") == F.lit(0))


def valid_rows(validated: DataFrame) -> DataFrame:
    """The six typed fields of the valid lines."""
    return validated.where(F.col("valid")).select(*FIELDS)


def failed_rows(validated: DataFrame) -> DataFrame:
    """Lines that failed, with their failed fields, for a quarantine."""
    return validated.where(~F.col("valid"))


def rows_to_text(transactions: DataFrame) -> DataFrame:
    """``Order ID: a, Client ID: b, Product ID: c, Product Price: d, Product Quantity: e, Date: f``.

    Integers in plain digits, the price with two decimals, the date as
    ``yyyy-MM-dd HH:mm:ss``, and ``None`` for any missing value.
    """
    def shown(value: Column) -> Column:
        return F.coalesce(value, F.lit("None"))

    price = F.col("product_price").cast(PRICE).cast("string")
    return transactions.select(F.concat(
        F.lit("Order ID: "), shown(F.col("order_id").cast("string")),
        F.lit(", Client ID: "), shown(F.col("client_id").cast("string")),
        F.lit(", Product ID: "), shown(F.col("product_id").cast("string")),
        F.lit(", Product Price: "), shown(price),
        F.lit(", Product Quantity: "), shown(F.col("product_quantity").cast("string")),
        F.lit(", Date: "), shown(F.date_format("date", LABEL)),
    ).alias("example"))


def _draw(seed: int, purpose: str, row: Column) -> Column:
    """A non-negative pseudo-random long from ``(seed, purpose, row)``."""
    return F.abs(F.xxhash64(F.lit(int(seed)), F.lit(purpose), row) % F.lit(2 ** 62))


def numbered(rows: DataFrame, fields: list[str], seed: int) -> tuple[DataFrame, DataFrame]:
    """The distinct rows with ``rank``, a hash that puts them in order, and ``(part, start, end)``: the places in each part of it.

    The hash's highest 16 bits are the part. Parts are counted by hashes, so that whole rows stay where they are.
    """
    rank = F.xxhash64(F.lit(int(seed)), F.lit("model"), *fields)
    ranked = rows.withColumn("rank", rank).withColumn("part", F.shiftright("rank", 48))
    counts = ranked.select("part", "rank", F.xxhash64(F.lit("second"), *fields)).distinct().groupBy("part").agg(F.count(F.lit(1)).alias("rows"))
    end = F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, 0))
    return ranked, stored(counts.select("part", (end - F.col("rows")).alias("start"), end.alias("end")), "model-parts")


def models_at(ranked: DataFrame, parts: DataFrame, ties: list[str], places: DataFrame, few: bool) -> DataFrame:
    """The rows at ``places``, and others, with their place ``model``. Of few places, only the parts that hold them are put in order."""
    if few:
        parts = parts.join(F.broadcast(places), (F.col("place") >= F.col("start")) & (F.col("place") < F.col("end")), "left_semi")
    within = F.row_number().over(Window.partitionBy("part").orderBy("rank", *ties)) - 1
    chosen = ranked.join(F.broadcast(parts.select("part", "start")), "part").distinct()
    return chosen.withColumn("model", F.col("start") + within)


def augment(valid: DataFrame, n: int = 20, seed: int = 0) -> DataFrame:
    """``n`` generated lines modelled on the valid lines ``valid``.

    Each generated line copies the order and product of one model line (so
    the pair occurs in the input), takes the client of another model line
    (or a drawn positive number when that client is not positive), varies
    the price by -50% to +50% within ``(0, 10 x the largest price]``, draws a
    quantity between 1 and the largest quantity, and a time between the
    earliest and latest times. Model lines are drawn by number among the
    distinct valid lines; only their count and four scalar bounds reach the
    driver, and ``n`` may be as large as the table.
    """
    spark = valid.sparkSession
    rows = valid.select(*FIELDS).where(F.size(failed_fields(valid.select(*FIELDS))) == 0)
    bounds = rows.agg(
        F.max("product_price").alias("price"), F.max("product_quantity").alias("quantity"),
        F.min(F.expr(f"timestampdiff(SECOND, {EPOCH}, date)")).alias("first"),
        F.max(F.expr(f"timestampdiff(SECOND, {EPOCH}, date)")).alias("last"),
    ).first()
    if n <= 0 or bounds["price"] is None:
        return spark.createDataFrame([], TRANSACTION)
    ranked, parts = numbered(rows, FIELDS, seed)
    count = parts.agg(F.max("end")).first()[0]
    top_price = bounds["price"] * 10
    top_quantity = max(int(bounds["quantity"]), 1)
    span = int(bounds["last"]) - int(bounds["first"]) + 1

    row = F.col("id")
    picks = spark.range(n).select(
        "id",
        (_draw(seed, "line", row) % F.lit(count)).alias("model"),
        (_draw(seed, "client", row) % F.lit(count)).alias("client_model"),
        _draw(seed, "client_id", row).alias("client_draw"),
        _draw(seed, "price", row).alias("price_draw"),
        _draw(seed, "quantity", row).alias("quantity_draw"),
        _draw(seed, "date", row).alias("date_draw"),
    )
    places = picks.select(F.explode(F.array("model", "client_model")).alias("place"))
    models = stored(models_at(ranked, parts, FIELDS, places, n <= FEW), "models")
    line = models.select("model", "order_id", "product_id", "product_price")
    clients = models.select(F.col("model").alias("client_model"), F.col("client_id").alias("model_client"))
    joined = picks.join(line, "model").join(clients, "client_model")

    factor = F.lit(0.5) + (F.col("price_draw") % F.lit(1001)).cast("double") / F.lit(1000.0)
    varied = F.round(F.abs(F.col("product_price").cast("double")) * factor, 2)
    price = F.least(F.greatest(varied, F.lit(0.01)), F.lit(float(top_price))).cast(PRICE)
    client = F.when(F.col("model_client") > 0, F.col("model_client")).otherwise(
        F.lit(1) + F.col("client_draw") % F.lit(1_000_000))
    quantity = F.lit(1) + F.col("quantity_draw") % F.lit(top_quantity)
    seconds = F.lit(int(bounds["first"])) + F.col("date_draw") % F.lit(span)
    date = F.expr(f"timestampadd(SECOND, 0, {EPOCH})") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
    return joined.select(
        F.col("order_id").cast("bigint"), client.cast("bigint").alias("client_id"),
        F.col("product_id").cast("bigint"), price.alias("product_price"),
        quantity.cast("bigint").alias("product_quantity"), date.cast("timestamp_ntz").alias("date"),
    )


def append(real: DataFrame, generated: DataFrame) -> DataFrame:
    """Real lines followed by generated ones, aligned by column name; nothing deduplicated."""
    return real.select(*FIELDS).unionByName(generated.select(*FIELDS), allowMissingColumns=True)
