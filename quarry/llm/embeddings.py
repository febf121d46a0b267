"""Near-duplicate vectors by binary codes of random rotations.

A vector is rotated at random and only the signs are kept, one bit a
dimension. Stored beside the code is how well it represents the vector (the
inner product of the two); divided by it, the inner product of a code with
another vector is an unbiased estimate of the true one, with an error bound
that depends on nothing else. Pairs whose bound stays below the threshold
are dismissed, and the others are computed exactly.

Pairs are formed only where codes agree on one of several bands of bits.
Vectors with different labels never meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected
from quarry.llm.runs import tiled, whole_runs
from quarry.sources.tables import stored

THRESHOLD = 0.93

#: Vectors at a cosine of 0.93 agree on a band with chance 0.28, on one of all with 0.998; at 0.98 they miss all once in a million.
BANDS, BAND_BITS = 20, 10

#: Standard errors between an estimate and its bound: exceeded about once in three million.
CONFIDENCE = 5.0

#: Vectors of one bucket that are compared in one go.
CHUNK = 2048


@lru_cache(maxsize=8)
def rotations(size: int) -> np.ndarray:
    """Random rotations of vectors of ``size``, side by side, enough for all bands."""
    draw = np.random.default_rng(size)
    return np.hstack([np.linalg.qr(draw.standard_normal((size, size)))[0] for _ in range(-(-BANDS * BAND_BITS // size))])


def encode(vectors: DataFrame) -> DataFrame:
    """``(vec_id, label, size, vector, code, fit, bands)`` of the vectors that can link.

    ``vector`` holds the components at length 1, ``code`` the signs of the
    first rotation and ``fit`` the inner product of vector and code.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2).to_pylist()
            by_size: dict[int, list[int]] = {}
            for i, values in enumerate(lists):
                if values and None not in values:
                    by_size.setdefault(len(values), []).append(i)
            for size, at in by_size.items():
                raw = np.array([lists[i] for i in at], dtype=np.float64)
                largest = np.abs(raw).max(axis=1)
                good = np.isfinite(largest) & (largest > 0)
                raw, at = raw[good] / largest[good, None], np.array(at)[good]
                unit = raw / np.linalg.norm(raw, axis=1, keepdims=True)
                rotated = unit @ rotations(size)
                bits = rotated[:, :BANDS * BAND_BITS] > 0
                bands = bits.reshape(len(at), BANDS, BAND_BITS) @ (1 << np.arange(BAND_BITS))
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch.column(0).take(pa.array(at)), "label": batch.column(1).take(pa.array(at)),
                    "size": pa.array(np.full(len(at), size, dtype=np.int32)),
                    "vector": pa.array([x.tobytes() for x in unit], pa.binary()),
                    "code": pa.array([x.tobytes() for x in np.packbits(rotated[:, :size] > 0, axis=1)], pa.binary()),
                    "fit": pa.array(np.abs(rotated[:, :size]).sum(axis=1) / np.sqrt(size)),
                    "bands": pa.array(list(bands.astype(np.int32)), pa.list_(pa.int32()))})

    key, label = (vectors.schema[name].dataType.simpleString() for name in ("vec_id", "label"))
    return vectors.where("label IS NOT NULL AND embedding IS NOT NULL").select("vec_id", "label", "embedding").mapInArrow(
        rows, f"vec_id {key}, label {label}, size int, vector binary, code binary, fit double, bands array<int>")


def near(unit: np.ndarray, code: np.ndarray, fit: np.ndarray, threshold: float) -> np.ndarray:
    """Which vectors reach the threshold with which others, as a square of booleans."""
    size = unit.shape[1]
    rotated = unit @ rotations(size)[:, :size]
    signs = np.unpackbits(code, axis=1, count=size).astype(np.float32) * 2 - 1
    estimate = (signs / (np.sqrt(size) * fit[:, None])).astype(np.float32) @ rotated.T.astype(np.float32)
    error = CONFIDENCE * np.sqrt((1 - np.minimum(fit, 1) ** 2) / max(size - 1, 1)) / fit
    open_pairs = estimate + error[:, None] + 1e-5 >= threshold
    np.fill_diagonal(open_pairs, False)
    linked = np.zeros_like(open_pairs)
    a, b = np.flatnonzero(open_pairs.any(axis=1)), np.flatnonzero(open_pairs.any(axis=0))
    if len(a):
        linked[np.ix_(a, b)] = open_pairs[np.ix_(a, b)] & (unit[a] @ unit[b].T >= threshold)
    return linked | linked.T


def reached_from(linked: np.ndarray) -> np.ndarray:
    """For each vector one it links with, so that these links alone connect what all links connect; itself at a start."""
    before = np.arange(len(linked))
    unseen = np.ones(len(linked), dtype=bool)
    for start in range(len(linked)):
        waiting = [start] if unseen[start] else []
        unseen[start] = False
        while waiting:
            node = waiting.pop()
            found = np.flatnonzero(linked[node] & unseen)
            unseen[found] = False
            before[found] = node
            waiting.extend(found.tolist())
    return before


def links(encoded: DataFrame, threshold: float) -> DataFrame:
    """``(vec_id, links, other)``: counts to be added up per vector, and links that connect what all links connect."""
    key = encoded.schema["vec_id"].dataType.simpleString()
    placed = encoded.select("vec_id", "label", "size", "vector", "code", "fit", "bands", F.posexplode("bands").alias("band", "value"))
    tiles = tiled(placed, F.xxhash64("label", "size", "band", "value"), "vec_id", CHUNK).drop("label", "size", "value")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, runs in whole_runs(batches, "tile"):
            column = {name: table.column(name).to_numpy() for name in ("same_chunk", "chunk", "band", "fit")}
            vectors, codes = table.column("vector").to_pylist(), table.column("code").to_pylist()
            bands = table.column("bands").combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
            ids, others, counts = [], [], []
            for start, end in runs:
                if end - start < 2:
                    continue
                unit = np.frombuffer(b"".join(vectors[start:end])).reshape(end - start, -1)
                code = np.frombuffer(b"".join(codes[start:end]), dtype=np.uint8).reshape(end - start, -1)
                linked = near(unit, code, column["fit"][start:end], threshold)
                if not column["same_chunk"][start]:  # each chunk is compared with itself elsewhere
                    chunk = column["chunk"][start:end]
                    linked &= chunk[:, None] != chunk
                if not linked.any():
                    continue
                before = reached_from(linked)
                for band in range(column["band"][start]):  # pairs that met in an earlier band are counted there
                    value = bands[start:end, band]
                    linked &= value[:, None] != value
                some = np.flatnonzero(linked.any(axis=1) | (before != np.arange(end - start)))
                ids.append(some + start)
                others.append(before[some] + start)
                counts.append(linked[some].sum(axis=1))
            if ids:
                key = table.column("vec_id")
                yield pa.RecordBatch.from_arrays([key.take(pa.array(np.concatenate(ids))).combine_chunks(), pa.array(np.concatenate(counts)),
                                                  key.take(pa.array(np.concatenate(others))).combine_chunks()], names=["vec_id", "links", "other"])

    return tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(compare, f"vec_id {key}, links bigint, other {key}")


def near_duplicates(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` of every vector.

    Vectors link when their labels are equal and their cosine is at least
    ``threshold``. ``component_id`` is the smallest id reachable by links;
    its vector is kept. Vectors that are null or zero, or hold a null or
    non-finite component, and those without a label link with nothing.
    """
    found = stored(links(stored(encode(vectors), "codes"), threshold), "vector-links")
    counts = found.groupBy(F.col("vec_id").alias("_counted")).agg(F.sum("links").alias("links"))
    groups = connected(found.where("vec_id <> other").select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    component = F.coalesce("component", "vec_id")
    return (vectors.select("vec_id").join(counts, F.col("vec_id") == F.col("_counted"), "left").join(groups, F.col("vec_id") == F.col("id"), "left")
            .select("vec_id", F.coalesce("links", F.lit(0).cast("bigint")).alias("n_links"), component.alias("component_id"),
                    (component == F.col("vec_id")).alias("kept")))
