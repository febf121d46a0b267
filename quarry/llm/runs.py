"""Comparing the rows of buckets with each other, a bounded number at a time.

Buckets too large for one task are cut in chunks. Every two chunks of a
bucket, and every chunk with itself, are a tile, and tiles arrive at the
comparing function whole, whatever batches carry them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tiled(rows: DataFrame, bucket: Column, key: str, chunk: int) -> DataFrame:
    """The rows of buckets with two or more, once for each tile they take part in.

    Adds ``tile``, ``chunk`` and ``same_chunk``, true if the tile compares a
    chunk with itself. ``key`` tells rows apart.
    """
    counts = rows.groupBy(bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    chunks = F.ceil(F.col("_rows") / chunk).cast("int")
    own = F.pmod(F.xxhash64(key), chunks).cast("int")
    dealt = rows.join(counts, bucket == F.col("_bucket")).select(
        *rows.columns, "_bucket", own.alias("chunk"), F.explode(F.sequence(F.lit(0), chunks - 1)).alias("_other"))
    return dealt.select(*rows.columns, F.xxhash64("_bucket", F.least("chunk", "_other"), F.greatest("chunk", "_other")).alias("tile"),
                        "chunk", (F.col("chunk") == F.col("_other")).alias("same_chunk"))


def whole_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, list[tuple[int, int]]]]:
    """Tables that end where a run of ``key`` (an integer column) ends, and the first and past-last row of each run."""
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        turns = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        cut = int(turns[-1]) if len(turns) else 0
        if waiting and (cut or keys[0] != last):
            waiting.append(batch.slice(0, cut))
            yield with_runs(waiting, key)
            waiting = []
        elif cut:
            yield with_runs([batch.slice(0, cut)], key)
        waiting.append(batch.slice(cut))
        last = keys[-1]
    if waiting:
        yield with_runs(waiting, key)


def with_runs(batches: list[pa.RecordBatch], key: str) -> tuple[pa.Table, list[tuple[int, int]]]:
    table = pa.Table.from_batches(batches).combine_chunks()
    keys = table.column(key).to_numpy()
    edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    return table, list(zip(edges[:-1], edges[1:]))
