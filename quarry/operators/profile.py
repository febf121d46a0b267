"""Column profiles of a table: counts, distinct values and mode for text, moments and quartiles for numbers.

Numbers and timestamps (as seconds since 1970-01-01, zone-less) get count,
mean, min, max and the quartiles at position ``(n - 1) q`` with linear
interpolation; numbers also get the sample standard deviation. Text gets
count, distinct count, the most frequent value (ties to the smallest in
code-point order) and its frequency.

Exact quartiles without one task holding a column: each wanted rank is found
by narrowing a value range with distributed histograms. Distinct values are
counted once and stored. Every round adds up the counts of each open range per
bucket (an aggregation whose result has at most ``buckets`` rows per rank),
keeps the bucket holding the rank, and stops when it holds one distinct value.
Only bucket counts reach the driver. ``profile_approx`` uses ``percentile_approx`` and
HyperLogLog instead, in a single pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    ByteType,
)

from quarry.sources.tables import stored

QUARTILES = (0.25, 0.5, 0.75)
BUCKETS = 1024

PROFILE = StructType([
    StructField("column", StringType()),
    StructField("count", LongType()),
    StructField("unique", LongType()),
    StructField("top", StringType()),
    StructField("freq", LongType()),
    StructField("mean", DoubleType()),
    StructField("std", DoubleType()),
    StructField("min", DoubleType()),
    StructField("p25", DoubleType()),
    StructField("p50", DoubleType()),
    StructField("p75", DoubleType()),
    StructField("max", DoubleType()),
])

_NUMBERS = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType, DecimalType)
_TIMES = (TimestampType, TimestampNTZType, DateType)


def _as_double(df: DataFrame, name: str) -> Column:
    """Numbers as doubles; times as seconds since 1970-01-01 00:00:00, zone-less."""
    if isinstance(df.schema[name].dataType, _TIMES):
        micros = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', "
                        f"CAST(`{name}` AS TIMESTAMP_NTZ))")
        return micros.cast("double") / F.lit(1e6)
    return F.col(name).cast("double")


def _split_columns(df: DataFrame) -> tuple[list[str], list[str], list[str]]:
    numbers, times, texts = [], [], []
    for field in df.schema.fields:
        if isinstance(field.dataType, _NUMBERS):
            numbers.append(field.name)
        elif isinstance(field.dataType, _TIMES):
            times.append(field.name)
        else:
            texts.append(field.name)
    return numbers, times, texts


def _long_numbers(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """``(column, value)`` rows of the numeric and time columns, nulls dropped; ``column`` is its index."""
    pairs = [F.struct(F.lit(i).alias("column"), _as_double(df, n).alias("value")) for i, n in enumerate(names)]
    return df.select(F.explode(F.array(*pairs)).alias("p")).select("p.column", "p.value").where(
        F.col("value").isNotNull())


def _moments(df: DataFrame, names: Sequence[str]) -> list[dict]:
    """Count, mean, sample deviation, min and max of every column in one pass over the wide table."""
    aggregates = []
    for i, name in enumerate(names):
        value = _as_double(df, name)
        aggregates += [F.count(value).alias(f"c{i}"), F.avg(value).alias(f"a{i}"),
                       F.stddev_samp(value).alias(f"s{i}"), F.min(value).alias(f"l{i}"), F.max(value).alias(f"h{i}")]
    row = df.agg(*aggregates).first()
    return [{"column": i, "count": row[f"c{i}"], "mean": row[f"a{i}"], "std": row[f"s{i}"],
             "min": row[f"l{i}"], "max": row[f"h{i}"]} for i in range(len(names))]


def _values_at_ranks(counted: DataFrame, targets: dict[tuple[str, int], tuple[float, float]],
                     buckets: int = BUCKETS) -> dict[tuple[str, int], float]:
    """The k-th smallest value (0-based) of each column, for every ``(column, k)`` target.

    ``counted`` holds ``(column, value, times)``, each distinct value once.
    ``targets`` maps each target to its column's ``(min, max)``. Targets whose
    open ranges coincide share one histogram.
    """
    spark = counted.sparkSession
    state = {key: (lo, hi, 0) for key, (lo, hi) in targets.items()}  # range low, high, values below low
    found = {key: lo for key, (lo, hi, _) in state.items() if lo == hi}
    while len(found) < len(state):
        ranges = sorted({(c, lo, hi) for (c, k), (lo, hi, _) in state.items() if (c, k) not in found})
        table = spark.createDataFrame([(i, c, lo, hi) for i, (c, lo, hi) in enumerate(ranges)],
                                      "range long, column int, lo double, hi double")
        width = (F.col("hi") - F.col("lo")) / F.lit(float(buckets))
        bucket = F.least(F.floor((F.col("value") - F.col("lo")) / width), F.lit(buckets - 1)).cast("int")
        inside = counted.join(F.broadcast(table), "column").where(
            (F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi")))
        histogram: dict[int, list] = {}
        for row in (inside.groupBy("range", bucket.alias("bucket"))
                    .agg(F.sum("times").alias("n"), F.min("value").alias("vmin"), F.max("value").alias("vmax"))
                    .collect()):
            histogram.setdefault(row["range"], []).append(row)
        index = {r: i for i, r in enumerate(ranges)}
        for (c, k), (lo, hi, below) in list(state.items()):
            if (c, k) in found:
                continue
            seen = below
            for row in sorted(histogram[index[(c, lo, hi)]], key=lambda r: r["bucket"]):
                if seen + row["n"] > k:
                    state[(c, k)] = (row["vmin"], row["vmax"], seen)
                    if row["vmin"] == row["vmax"]:
                        found[(c, k)] = row["vmin"]
                    break
                seen += row["n"]
    return found


def _quartiles(counted: DataFrame, moments: list, qs: Sequence[float]) -> dict[str, list[float | None]]:
    targets: dict[tuple[str, int], tuple[float, float]] = {}
    positions: dict[str, list[tuple[int, int, float]]] = {}
    for row in moments:
        n = row["count"]
        if not n:
            continue
        spots = []
        for q in qs:
            pos = (n - 1) * q
            lo_rank, hi_rank = math.floor(pos), math.ceil(pos)
            spots.append((lo_rank, hi_rank, pos - lo_rank))
            for rank in (lo_rank, hi_rank):
                targets[(row["column"], rank)] = (row["min"], row["max"])
        positions[row["column"]] = spots
    values = _values_at_ranks(counted, targets) if targets else {}
    result = {}
    for column, spots in positions.items():
        result[column] = [values[(column, lo)] + (values[(column, hi)] - values[(column, lo)]) * frac
                          for lo, hi, frac in spots]
    return result


def _text_profile(df: DataFrame, texts: Sequence[str], approx: bool) -> DataFrame:
    pairs = [F.struct(F.lit(n).alias("column"), F.col(n).cast("string").alias("value")) for n in texts]
    long = df.select(F.explode(F.array(*pairs)).alias("p")).select("p.column", "p.value")
    counted = long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    unique = (F.approx_count_distinct("value", 0.01) if approx else F.count("value")).alias("unique")
    stats = counted.groupBy("column").agg(
        F.sum("n").cast("bigint").alias("count"), unique,
        F.min_by("value", F.struct((-F.col("n")).alias("n"), F.col("value"))).alias("top"),
        F.max("n").alias("freq"))
    every = df.sparkSession.createDataFrame([(n,) for n in texts], "column string")
    return every.join(stats, "column", "left").select(
        "column", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), F.col("unique").cast("bigint"),
        "top", F.col("freq").cast("bigint"))


def _empty_numbers(names: Sequence[str]) -> list[tuple]:
    return [(n, 0, None, None, None, None, None, None, None, None, None, None) for n in names]


def profile(df: DataFrame, approx: bool = False, quartiles: Sequence[float] = QUARTILES) -> DataFrame:
    """One row per column of ``df`` with the statistics of :data:`PROFILE`.

    ``approx`` trades exact quartiles and distinct counts for one pass:
    quartiles within 1% of the rank, distinct counts within a few percent.
    """
    spark = df.sparkSession
    numbers, times, texts = _split_columns(df)
    rows: list[tuple] = []
    numeric = [*numbers, *times]
    if numeric:
        long = _long_numbers(df, numeric)
        if approx:
            stats = [dict(r.asDict(), column=r["column"]) for r in long.groupBy("column").agg(
                F.count("value").alias("count"), F.avg("value").alias("mean"),
                F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"),
                F.percentile_approx("value", list(quartiles), 10000).alias("qs")).collect()]
            qs = {r["column"]: list(r["qs"]) for r in stats}
        else:
            stats = [r for r in _moments(df, numeric) if r["count"]]
            counted = stored(long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("times")), "value-counts")
            qs = _quartiles(counted, stats, quartiles)
        seen = set()
        for r in stats:
            name = numeric[r["column"]]
            seen.add(name)
            std = r["std"] if name in numbers else None
            rows.append((name, r["count"], None, None, None, r["mean"], std, r["min"],
                         *qs.get(r["column"], [None] * len(quartiles)), r["max"]))
        rows += _empty_numbers([n for n in numeric if n not in seen])
    numeric_rows = spark.createDataFrame(rows, PROFILE)
    if not texts:
        return numeric_rows
    text_rows = _text_profile(df, texts, approx).select(
        "column", "count", "unique", "top", "freq",
        *[F.lit(None).cast("double").alias(c) for c in ("mean", "std", "min", "p25", "p50", "p75", "max")])
    return numeric_rows.unionByName(text_rows)
