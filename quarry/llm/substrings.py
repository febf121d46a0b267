"""Removal of passages that an earlier document already holds, by hashes of windows.

A word is cut out if it lies in a window of ``window`` words that a document
with a smaller id also holds. Longer passages are runs of such windows.

To look up few windows, documents are compared in blocks. Each window of 50 words has an
anchor, its 10-word sequence with the smallest hash; consecutive windows
with one anchor form a block. Equal text has equal anchors, so a
window can only be found in blocks with the same anchor:

* of a block that an earlier document holds as a whole, all windows are copied;
* where the anchor is known but the block isn't, a passage may begin or end
  within it, and its windows are looked up one by one;
* everything else, the bulk of a corpus, needs no second look.

Hashes of 128 bits stand for the text, so nothing is compared in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import WORD_BASE, Words, hash_ranges, slices
from quarry.sources.tables import stored

WINDOW = 50
ANCHOR = 10


def windows_of(words: Words, window: int) -> np.ndarray:
    """First words of all windows that lie within one text."""
    starts = np.arange(len(words.starts))
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    return starts[starts + window <= words.first[text + 1]]


def blocks(documents: DataFrame, window: int, anchor: int) -> DataFrame:
    """``(doc_id, start, windows, anchor, block)``: runs of windows with one anchor, by first word and number."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, 1):
                words = Words(rows.column(1))
                starts = windows_of(words, window)
                if not len(starts):
                    continue
                hashes = words.hashes()
                places = np.arange(len(hashes) - anchor + 1)
                anchors = hash_ranges(hashes, places, places + anchor, WORD_BASE)
                near = np.lib.stride_tricks.sliding_window_view(anchors, window - anchor + 1)
                chosen = starts + near[starts].argmin(axis=1) if len(starts) < len(near) else starts + near.argmin(axis=1)
                new = np.flatnonzero(np.concatenate([[True], (np.diff(chosen) != 0) | (np.diff(starts) != 1)]))
                last = np.concatenate([new[1:], [len(starts)]]) - 1
                text = np.searchsorted(words.first, starts[new], side="right") - 1
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows.column(0).take(pa.array(text)), "start": pa.array((starts[new] - words.first[text]).astype(np.int32)),
                    "windows": pa.array((last - new + 1).astype(np.int32)), "anchor": pa.array(anchors[chosen[new]].view(np.int64)),
                    "block": pa.array(hash_ranges(hashes, starts[new], starts[last] + window, WORD_BASE).view(np.int64))})

    return documents.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {id_type(documents)}, start int, windows int, anchor bigint, block bigint")


def window_hashes(documents: DataFrame, edges: DataFrame, window: int) -> DataFrame:
    """``(doc_id, start, anchor, value)``: each window of the blocks ``edges`` of each document."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, 1):
                words = Words(rows.column(1))
                hashes = words.hashes()
                found = rows.column(2)
                text = np.repeat(np.arange(rows.num_rows), pc.list_value_length(found).to_numpy(zero_copy_only=False))
                block = found.flatten()
                count = block.field("windows").to_numpy()
                within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                start = np.repeat(block.field("start").to_numpy(), count) + within
                at = start + np.repeat(words.first[text], count)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows.column(0).take(pa.array(np.repeat(text, count))), "start": pa.array(start.astype(np.int32)),
                    "anchor": pa.array(np.repeat(block.field("anchor").to_numpy(), count)),
                    "value": pa.array(hash_ranges(hashes, at, at + window, WORD_BASE).view(np.int64))})

    listed = edges.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list(F.struct("start", "windows", "anchor")).alias("blocks"))
    return documents.join(listed, F.col("doc_id") == F.col("_doc")).select("doc_id", "text", "blocks").mapInArrow(
        cut, f"doc_id {id_type(documents)}, start int, anchor bigint, value bigint")


def id_type(documents: DataFrame) -> str:
    return documents.schema["doc_id"].dataType.simpleString()


def with_first(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """The rows with the smallest ``doc_id`` that has the same keys."""
    first = rows.groupBy(*[F.col(key).alias(f"_{key}") for key in keys]).agg(F.min("doc_id").alias(name))
    return rows.join(first, [F.col(key) == F.col(f"_{key}") for key in keys]).drop(*[f"_{key}" for key in keys])


def copied_windows(documents: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """``(doc_id, start, windows)``: runs of windows that also start in a document with a smaller id."""
    cut = stored(blocks(documents, window, anchor), "blocks")
    shared = cut.groupBy(F.col("anchor").alias("_anchor")).agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
    known = stored(cut.join(shared.where("earliest < latest"), F.col("anchor") == F.col("_anchor")).drop("_anchor", "latest"), "known-blocks")
    placed = stored(with_first(known, ["anchor", "block"], "holder"), "placed-blocks")
    whole = placed.where("holder < doc_id").select("doc_id", "start", "windows")
    variants = placed.where("holder = doc_id")
    divided = variants.where("earliest < doc_id").select(F.col("anchor").alias("_anchor")).distinct()
    edges = variants.join(divided, F.col("anchor") == F.col("_anchor"), "left_semi")
    single = stored(window_hashes(documents, edges, window), "windows")
    matched = with_first(single, ["anchor", "value"], "holder").where("holder < doc_id")
    return whole.union(matched.select("doc_id", "start", F.lit(1).alias("windows")))


def remove_copied(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without the words that ``copied_windows`` covers, with ``n_words`` and ``n_removed``.

    All columns stay, but for others of these two names; ``text`` loses the copied words and the white space
    after them. Null and empty texts, and those shorter than a window, stay
    as they are. Windows are judged on the input, so of several copies of a
    passage the one with the smallest id remains. Passages repeated within
    one document alone remain.
    """
    runs = copied_windows(documents.select("doc_id", "text"), window).groupBy(F.col("doc_id").alias("_doc")).agg(
        F.collect_list(F.struct("start", "windows")).alias("_runs"))
    columns = [c for c in documents.columns if c not in ("n_words", "n_removed")]
    at = columns.index("text")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, at):
                words = Words(rows.column(at))
                texts, removed = rows.column(at).to_pylist(), np.zeros(rows.num_rows, dtype=np.int64)
                for i, runs in enumerate(rows.column(len(columns)).to_pylist()):
                    if runs:
                        first, last = words.first[i], words.first[i + 1]
                        change = np.zeros(last - first + 1, dtype=np.int64)
                        np.add.at(change, [run["start"] for run in runs], 1)
                        np.add.at(change, [run["start"] + run["windows"] + window - 1 for run in runs], -1)
                        gone = np.cumsum(change[:-1]) > 0
                        removed[i] = gone.sum()
                        texts[i] = without(words, first, last, words.offsets[i + 1], gone)
                counts = {"n_words": pa.array(np.diff(words.first)), "n_removed": pa.array(removed)}
                arrays = [pa.array(texts, pa.string()) if k == at else rows.column(k) for k in range(len(columns))]
                yield pa.RecordBatch.from_arrays([*arrays, *counts.values()], names=[*columns, *counts])

    kept = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in documents.schema if field.name in columns)
    return documents.join(runs, documents["doc_id"] == runs["_doc"], "left").select(*[documents[c] for c in columns], runs["_runs"]).mapInArrow(
        remove, f"{kept}, n_words bigint, n_removed bigint")


def without(words: Words, first: int, last: int, end: int, gone: np.ndarray) -> str:
    """A text without the words marked ``gone``; each takes the white space after it along."""
    starts = np.append(words.starts[first:last], end)
    turns = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]]).astype(np.int8)))
    return b"".join(words.data[starts[a]:starts[b]].tobytes() for a, b in zip(turns[::2], turns[1::2])).decode()


def copied_word_report(documents: DataFrame) -> DataFrame:
    """Per document: words, words removed, and SHA-256 of the kept words joined by single spaces."""
    spaced = F.translate(F.coalesce("text", F.lit("")), "\t\n\x0b\f\r", " " * 5)
    kept = F.array_join(F.array_remove(F.split(spaced, " "), ""), " ")
    return remove_copied(documents.select("doc_id", "text")).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
