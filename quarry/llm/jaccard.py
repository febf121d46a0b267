"""Documents linked by the Jaccard similarity of their word n-grams.

Copies with equal sets stand in for each other. The rest goes two ways:

1. Families. Each set is sketched by minimum hashes in bands; sets that
   agree on a band belong to one family, and so do sets connected through
   others. A pair exactly at the threshold misses all bands with a chance
   of about one in a million, a closer pair with less. Documents that only
   share a passage practically never meet in a band.
2. A heavy-light join within each family. For small sets, all subsets that
   lack one member are listed: two sets that differ in one member share
   one. For large sets, the inverted lists of their rarest members are
   scanned: similar sets share one of these. The boundary between small and
   large is where listing subsets would cost more than scanning lists.
   Documents already connected are not compared again.

A family too large for one task is cut in chunks, and every two chunks are
joined by a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected
from quarry.llm.groups import Groups
from quarry.llm.words import LOWER_CASE, WORD_BASE, Words, hash_ranges, mix, slices
from quarry.sources.tables import stored

#: Bands of minimum hashes. Sets exactly at the threshold agree on one with chance 1/2 or more.
BANDS = 20

#: Members of all sets that one task takes at once, about 8 bytes each.
CHUNK_MEMBERS = 2_000_000


def gram_sets(texts: pa.Array, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct n-grams of each text, sorted, and where each text's begin and the last one's end.

    Letters A-Z count as lower case. A text of fewer words has one n-gram of
    all its words; one without words has none.
    """
    words = Words(texts, LOWER_CASE)
    count = np.diff(words.first)
    grams = np.where(count > 0, np.maximum(1, count - gram + 1), 0)
    text = np.repeat(np.arange(len(count)), grams)
    start = np.arange(len(text)) - np.repeat(np.cumsum(grams) - grams, grams) + words.first[text]
    hashes = hash_ranges(words.hashes(), start, np.minimum(start + gram, words.first[text + 1]), WORD_BASE)
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(count) + 1))


def sketches(documents: DataFrame, gram: int, percent: int) -> DataFrame:
    """``(doc_id, n_shingles, same, bands)``: set size, a digest of the set, and a hash of each band."""
    each = max(1, int(log(0.5) / log(min(percent, 99) / 100)))  # minimum hashes in a band
    factors = mix(np.arange(1, BANDS * each + 1, dtype=np.uint64)) | np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, 1):
                members, first = gram_sets(rows.column(1), gram)
                sizes = np.diff(first)
                some = np.flatnonzero(sizes)
                same = np.zeros((len(sizes), 2), dtype=np.uint64)
                bands = np.zeros((len(some), BANDS), dtype=np.uint64)
                if len(some):
                    for i, values in enumerate((members, mix(members))):
                        same[some, i] = hash_ranges(values, first[some], first[some + 1], WORD_BASE)
                    for i, factor in enumerate(factors):
                        smallest = np.minimum.reduceat(members * factor, first[some])
                        bands[:, i // each] = mix(bands[:, i // each] ^ smallest) + np.uint64(i)
                listed = np.where(sizes > 0, BANDS, 0)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows.column(0), "n_shingles": pa.array(sizes),
                    "same": pa.array([x.tobytes() for x in same], pa.binary()),
                    "bands": pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(listed)]).astype(np.int32)),
                                                      pa.array(bands.ravel().view(np.int64)))})

    return documents.select("doc_id", "text").mapInArrow(
        sketch, f"doc_id {id_type(documents)}, n_shingles bigint, same binary, bands array<bigint>")


def id_type(documents: DataFrame) -> str:
    return documents.schema["doc_id"].dataType.simpleString()


def similar(shared: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * shared >= percent * (a + b - shared)


def join_sets(members: np.ndarray, first: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links between sets that connect all sets connected by similar pairs.

    ``members[first[i]:first[i + 1]]`` is set i. Each link is a similar pair.
    """
    sizes = np.diff(first)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, member, often = np.unique(members, return_inverse=True, return_counts=True)
    rank = np.empty(len(often), dtype=np.int64)
    rank[np.argsort(often, kind="stable")] = np.arange(len(often))
    often = np.sort(often)  # by rank
    member = rank[member]
    order = np.lexsort((member, owner))
    member = member[order]  # each set's members, rarest first
    probed = sizes + 1 - -(-percent * sizes // 100)
    position = np.arange(len(member)) - first[owner]
    prefix = position < probed[owner]
    groups = Groups(len(sizes))

    def verify(a: int, others: np.ndarray) -> np.ndarray:
        """Which of the others are similar to set a."""
        inside[member[first[a]:first[a + 1]]] = True
        lengths = sizes[others]
        at = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(first[others], lengths)
        shared = np.add.reduceat(inside[member[at]].astype(np.int64), np.cumsum(lengths) - lengths)
        inside[member[first[a]:first[a + 1]]] = False
        return similar(shared, sizes[a], lengths, percent)

    inside = np.zeros(len(often), dtype=bool)
    light = light_limit(sizes, often[member], prefix, owner, percent)
    subsets: dict[tuple[int, int], int] = {}
    hashed = mix(member.astype(np.uint64) + np.uint64(1))
    small = np.flatnonzero((sizes > 0) & (sizes <= light))
    # by size, so that a set stands for itself before larger ones look for it
    for a in small[np.argsort(sizes[small], kind="stable")].tolist():
        total = hashed[first[a]:first[a + 1]].sum(dtype=np.uint64)
        kept = [(int(sizes[a]), int(total)), *((int(sizes[a]) - 1, int(x)) for x in total - hashed[first[a]:first[a + 1]])]
        for subset in kept:
            b = subsets.setdefault(subset, a)
            if groups.label[a] != groups.label[b] and verify(a, np.array([b]))[0]:
                groups.merge(a, b)
                yield a, b

    # inverted lists of prefix members that two sets have, filled from small sets to large
    listed = prefix & (often[member] > 1)
    lists: dict[int, list[int]] = {}
    for a in np.argsort(sizes, kind="stable").tolist():
        own = member[first[a]:first[a] + probed[a]][listed[first[a]:first[a] + probed[a]]].tolist()
        found = [lists[x] for x in own if x in lists]
        if found and sizes[a] > light:
            others, times = np.unique(np.concatenate(found), return_counts=True)
            near = (100 * sizes[others] >= percent * sizes[a]) & (groups.label[others] != groups.label[a])
            others = others[near][np.argsort(-times[near], kind="stable")]
            yield from groups.connect(a, others, verify)
        for x in own:
            lists.setdefault(x, []).append(a)


def light_limit(sizes: np.ndarray, often: np.ndarray, prefix: np.ndarray, owner: np.ndarray, percent: int) -> int:
    """The largest size of small sets.

    Subsets that lack one member find every similar pair only while similar
    sets differ in at most one member. Below that, sets of each size go the
    cheaper way: as many subsets as members and one, or as many list entries
    as their rarest members have.
    """
    differing_in_two = 2 * percent // (100 - percent)  # the smallest sets that can be similar and differ in two members
    scans = np.bincount(sizes[owner[prefix]], weights=often[prefix], minlength=differing_in_two)
    subsets = np.bincount(sizes, minlength=differing_in_two)[:differing_in_two] * np.arange(1, differing_in_two + 1)
    saved = np.cumsum(scans[:differing_in_two] - subsets)
    return int(saved.argmax()) if saved.max() > 0 else 0


def family_links(documents: DataFrame, families: DataFrame, gram: int, percent: int) -> DataFrame:
    """``(a, b)``: links within ``families`` (id, family, size), enough to connect all that similar pairs connect."""
    kind = id_type(documents)
    totals = families.groupBy(F.col("family").alias("_family")).agg(F.ceil(F.sum("size") / CHUNK_MEMBERS).cast("int").alias("chunks"))
    chunk = F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int")
    dealt = families.join(totals, F.col("family") == F.col("_family")).select("id", "family", "chunks", chunk.alias("chunk"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, 1):
                members, first = gram_sets(rows.column(1), gram)
                sets = [members[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays([rows.column(0), *rows.columns[2:], pa.array(sets, pa.binary())],
                                                 names=["id", "family", "chunks", "chunk", "members"])

    sets = documents.select("doc_id", "text").join(dealt, F.col("doc_id") == F.col("id")).select(
        "doc_id", "text", "family", "chunks", "chunk").mapInArrow(
        read, f"id {kind}, family {kind}, chunks int, chunk int, members binary")
    other = F.explode(F.sequence(F.lit(0), F.greatest(F.col("chunks") - 1, F.lit(0))))
    tiles = sets.select("*", other.alias("other")).select(
        "family", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"), "id", "members")
    keys = ["family", "low", "high"]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in tiles_of(batches):
            members = np.frombuffer(b"".join(sets), dtype=np.uint64)
            first = np.concatenate([[0], np.cumsum([len(x) // 8 for x in sets])]).astype(np.int64)
            links = list(join_sets(members, first, percent))
            if links:
                yield pa.RecordBatch.from_arrays([pa.array([ids[x[i]] for x in links]) for i in (0, 1)], names=["a", "b"])

    return tiles.repartition(*keys).sortWithinPartitions(*keys, "id").mapInArrow(join, f"a {kind}, b {kind}")


def tiles_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes]]]:
    """Ids and sets of each tile from rows (family, low, high, id, members) sorted by tile."""
    current, ids, sets = None, [], []
    for batch in batches:
        for *tile, key, members in zip(*(column.to_pylist() for column in batch.columns)):
            if tile != current:
                if len(ids) > 1:
                    yield ids, sets
                current, ids, sets = tile, [], []
            ids.append(key)
            sets.append(members)
    if len(ids) > 1:
        yield ids, sets


def similar_documents(documents: DataFrame, gram: int = 3, percent: int = 90) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` of every document.

    Two documents link when their intersection is at least ``percent`` % of
    their union; ``component_id`` is the smallest id reachable by links. A
    document without words has no n-grams and links with nothing.
    """
    documents = documents.select("doc_id", "text")
    sketched = stored(sketches(documents, gram, percent), "sketches")
    filled = sketched.where("n_shingles > 0")
    copies = filled.groupBy("same").agg(F.min("doc_id").alias("id"))
    chosen = stored(filled.join(copies.select("id"), F.col("doc_id") == F.col("id"), "left_semi").select(
        F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), F.posexplode("bands").alias("band", "value")), "bands")
    lowest = chosen.groupBy(F.col("band").alias("_band"), F.col("value").alias("_value")).agg(F.min("id").alias("b"), F.max("id").alias("most"))
    meetings = chosen.join(lowest.where("b < most"), (F.col("band") == F.col("_band")) & (F.col("value") == F.col("_value")))
    families = connected(meetings.select(F.col("id").alias("a"), "b"))
    members = chosen.where("band = 0").select("id", "size").join(families, "id").select("id", F.col("component").alias("family"), "size")
    joined = connected(stored(family_links(documents, members, gram, percent), "similar-pairs")).withColumnRenamed("id", "_linked")
    classes = copies.join(joined, F.col("id") == F.col("_linked"), "left").select(
        F.col("same").alias("_same"), F.coalesce("component", "id").alias("component"))
    return sketched.join(classes, (F.col("same") == F.col("_same")) & (F.col("n_shingles") > 0), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def keep_one_of_each(documents: DataFrame, gram: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those connected to one with a smaller id."""
    repeats = similar_documents(documents.select("doc_id", "text"), gram, percent).where("component_id < doc_id").select(
        F.col("doc_id").alias("_repeat"))
    return documents.join(repeats, documents["doc_id"] == repeats["_repeat"], "left_anti")
