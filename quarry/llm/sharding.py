"""Dealing documents to shards of nearly equal bytes, copies of a text staying together.

Karmarkar-Karp differencing: every group of copies starts as a partition of
its own, with all its bytes in one part. The two partitions whose parts
differ most are combined, the largest part of one with the smallest of the
other, until one partition is left. Groups are combined in buckets by
separate tasks; each bucket leaves one partition of as many sums as there
are shards, and these are combined in the same way, level by level.
"""

from __future__ import annotations

import heapq
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.numbering import numbered
from quarry.sources.tables import stored

SHARDS = 40

#: Added to a document's bytes: what a stored record costs besides its text.
RECORD_BYTES = 16

#: Partitions that one task combines.
BUCKET = 20_000


def difference(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Combine partitions (rows of part sums) to one.

    Returns the sums of the combined parts, and for each row the combined
    part that each of its parts went to.
    """
    count, parts = sums.shape
    made = np.empty((2 * count - 1, parts), dtype=np.int64)
    # to[i]: the part of its parent partition that each part of partition i joined
    to = np.tile(np.arange(parts), (2 * count - 1, 1))
    parent = np.full(2 * count - 1, -1)
    made[:count] = sums
    order = np.argsort(made[:count], axis=1, kind="stable")
    heap = [(int(low - high), i) for i, (low, high) in enumerate(zip(sums.min(axis=1), sums.max(axis=1)))]
    heapq.heapify(heap)
    orders = dict(enumerate(order))
    for new in range(count, 2 * count - 1):
        (_, first), (_, second) = heapq.heappop(heap), heapq.heappop(heap)
        up, down = orders.pop(first), orders.pop(second)[::-1]
        to[first, up] = to[second, down] = np.arange(parts)
        parent[first] = parent[second] = new
        made[new] = made[first, up] + made[second, down]
        orders[new] = np.argsort(made[new], kind="stable")
        heapq.heappush(heap, (int(made[new, orders[new][0]] - made[new, orders[new][-1]]), new))
    final = to  # from the last partition down, each row becomes the part of the whole
    for i in range(2 * count - 3, -1, -1):
        final[i] = final[parent[i]][to[i]]
    return made[-1], final[:count]


def combine_level(partitions: DataFrame, shards: int) -> DataFrame:
    """Combine the partitions ``(bucket, id, sums)`` of each bucket: ``(bucket, id, parts, sums)``.

    ``parts`` says where each part of the partition went. One row per bucket,
    with a null ``id``, has the ``sums`` of its combined partition.
    """
    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", kind="stable")
        single = len(rows["sums"].iloc[0]) == 1
        sums = np.zeros((len(rows), shards), dtype=np.int64)
        sums[:, :1 if single else shards] = np.stack(rows["sums"].to_numpy())
        total, parts = difference(sums)
        bucket = rows["bucket"].iloc[0]
        placed = pd.DataFrame({"bucket": bucket, "id": rows["id"], "parts": list(parts[:, :1] if single else parts), "sums": None})
        return pd.concat([placed, pd.DataFrame({"bucket": [bucket], "id": [None], "parts": [None], "sums": [total]})])

    kind = partitions.schema["id"].dataType.simpleString()
    return partitions.groupBy("bucket").applyInPandas(
        combine, f"bucket bigint, id {kind}, parts array<bigint>, sums array<bigint>")


def shard_groups(groups: DataFrame, shards: int = SHARDS, bucket: int = BUCKET) -> DataFrame:
    """``(id, shard)`` of groups ``(id, size)`` that can't be divided, shard sizes as equal as differencing makes them."""
    buckets = ceil(groups.count() / bucket)
    level = stored(combine_level(groups.select(
        F.pmod(F.xxhash64("id"), F.lit(max(1, buckets))).alias("bucket"), "id", F.array("size").alias("sums")), shards), "partitions")
    placed = level.where(F.col("id").isNotNull()).select("id", "bucket", F.col("parts")[0].alias("part"))
    while buckets > 1:
        above = ceil(buckets / bucket)
        level = stored(combine_level(level.where(F.col("id").isNull()).select(
            F.pmod("bucket", F.lit(above)).alias("bucket"), F.col("bucket").alias("id"), "sums"), shards), "partitions")
        moves = level.where(F.col("id").isNotNull()).select(F.col("id").alias("_from"), F.col("bucket").alias("_to"), "parts")
        placed = placed.join(moves, placed["bucket"] == moves["_from"]).select(
            "id", F.col("_to").alias("bucket"), F.get("parts", F.col("part").cast("int")).alias("part"))
        buckets = above
    return placed.select("id", F.col("part").cast("int").alias("shard"))


def shard_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``(doc_id, size, text_crc32, law, shard, slot, grown_shard)`` of every document.

    ``size`` is the text's UTF-8 bytes and RECORD_BYTES; a null text has no
    bytes, and null texts count as copies of each other. ``slot`` numbers the
    documents of a shard from 0 without gaps. The law kept is ``bytes``:
    shard sizes are nearly equal, as far as a group of copies larger than a
    shard allows; so ``grown_shard``, the shard after adding one, is null.
    """
    text = F.coalesce("text", F.lit(""))
    sized = stored(documents.select(
        "doc_id", (F.octet_length(text) + RECORD_BYTES).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.unhex(F.when(F.col("text").isNull(), "").otherwise(F.sha2("text", 256))).alias("copies")), "sizes")
    groups = stored(sized.groupBy(F.col("copies").alias("id")).agg(F.sum("size").alias("size")), "groups")
    shard = shard_groups(groups, shards)
    dealt = sized.join(shard, sized["copies"] == shard["id"]).select("doc_id", "size", "text_crc32", "shard")
    return numbered(stored(dealt, "shards"), "shard", ["doc_id"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
