"""Alignment of the tokens that two tokenizers make of the same texts.

Both vocabularies cut a text, with a space put before it, into tokens that
cover all its bytes. Where a token of each ends at the same byte, the text is
cut into groups: the smallest stretches that both cover with whole tokens.
The ends are found by intersecting the keys of two dictionaries from end to
token. Every token of one vocabulary in a group is linked to every one of the
other, and links are counted over all documents, to see which tokens stand for
each other.

Both tokenizers always end a token where a word ends before a space, so texts
are aligned word by word, and a worker remembers the words it has aligned.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.encoding import ChunkEncoder, byte_characters, vocabulary_file, word_and_mark
from quarry.llm.words import slices
from quarry.sources.tables import stored

#: The byte-level vocabulary (A) and the one of pieces with byte fallback (B).
BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"

#: Aligned words that a worker remembers: about 500 bytes each, in two generations.
MEMO_WORDS = 150_000

#: Links that are counted together before they leave their task.
BLOCK_LINKS = 2_000_000

SPACE_BEFORE_SPACE = re.compile(r" (?!\S)")
WORD_START = re.compile(r"(?<=\S)(?= +\S)")
BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")


#: An aligned word: tokens of A and B, groups, the groups as ``a1,a2|b1;a3|b2,b3``, and its links as 64-bit numbers, two for
#: each linked pair of ids: ``a << 32 | b`` and how many occurrences are linked. A plain tuple of numbers, text and bytes
#: costs the garbage collector nothing, however many are remembered.
Aligned = tuple[int, int, int, str, bytes]


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ends that both lists hold, in order, and how many tokens of each reach that far."""
    at_a = dict(zip(a_ends.tolist(), range(1, len(a_ends) + 1)))
    at_b = dict(zip(b_ends.tolist(), range(1, len(b_ends) + 1)))
    ends = sorted(at_a.keys() & at_b.keys())
    return (np.array(ends, np.int64), np.fromiter(map(at_a.__getitem__, ends), np.int64, len(ends)),
            np.fromiter(map(at_b.__getitem__, ends), np.int64, len(ends)))


def linked(a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(group, (pair, times))``: the ids of both lists that stand in the same group, each pair of a group once."""
    sides = []
    for ids, cuts in ((a, a_cuts), (b, b_cuts)):
        sides.append(np.unique(np.repeat(np.arange(len(cuts)), np.diff(cuts, prepend=0)) << 32 | ids, return_counts=True))
    (a, a_times), (b, b_times) = sides
    partners = np.bincount(b >> 32, minlength=len(b_cuts))
    repeats = partners[a >> 32]
    left = np.repeat(np.arange(len(a)), repeats)
    right = np.arange(len(left)) - np.repeat(np.cumsum(repeats) - repeats, repeats) + (np.cumsum(partners) - partners)[a[left] >> 32]
    return a[left] >> 32, np.column_stack([(a[left] & 0xFFFFFFFF) << 32 | b[right] & 0xFFFFFFFF, a_times[left] * b_times[right]])


def read_groups(written: str) -> list[list[list[int]]]:
    """The groups written as ``a1,a2|b1;a3|b2,b3``."""
    return [[[int(i) for i in side.split(",")] for side in group.split("|")] for group in written.split(";")]


def words(text: str) -> list[str]:
    """A space and the text, cut where both tokenizers always end a token: before the spaces of each word."""
    if SPACE_BEFORE_SPACE.search(" " + text):
        return WORD_START.split(" " + text)
    return [" " + word for word in text.split(" ")]


class Aligner:
    """Aligns texts word by word, each distinct word once while it is remembered."""

    def __init__(self, byte_json: str, piece_file: str, memo: int = MEMO_WORDS):
        from sentencepiece import SentencePieceProcessor

        self.encoder = ChunkEncoder(byte_json, memo)
        byte = {shown: value for value, shown in enumerate(byte_characters())}
        vocabulary = self.encoder.tokenizer.get_vocab(with_added_tokens=False)
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(map(byte.__getitem__, token))
        self.pieces = SentencePieceProcessor(model_file=piece_file)
        pieces = [self.pieces.id_to_piece(i) for i in range(self.pieces.vocab_size())]
        self.b_bytes = [self.piece_bytes(piece) for piece in pieces]
        self.marks_apart = not any(x.isalpha() and y in ",.!?;:" for piece in pieces for x, y in zip(piece, piece[1:]))
        self.memo = memo
        self.young: dict[str, Aligned | None] = {}
        self.old: dict[str, Aligned | None] = {}

    @staticmethod
    def piece_bytes(piece: str) -> bytes:
        byte = BYTE_PIECE.fullmatch(piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()

    def encode_pieces(self, words: list[str]) -> list[list[int]]:
        """B's ids of each word. The library puts a space before every text, so marks that follow a word are encoded behind a letter."""
        ids = self.pieces.encode([word[1:] if word[0] == " " else "a" + word for word in words], num_threads=1)
        return [x if word[0] == " " else x[1:] for word, x in zip(words, ids)]

    def align_words(self, words: list[str]) -> Iterator[tuple[str, Aligned | None]]:
        """Each word aligned, all in one go; None if either side's tokens don't spell it."""
        a = [np.frombuffer(ids, "<u4").tolist() for ids in self.encoder.encode([[word] for word in words])]
        b = self.encode_pieces(words)
        spelled = [b"".join(map(self.a_bytes.__getitem__, i)) == b"".join(map(self.b_bytes.__getitem__, j)) == word.encode() for word, i, j in zip(words, a, b)]
        yield from ((word, None) for word, right in zip(words, spelled) if not right)
        words, a, b = ([x for x, right in zip(column, spelled) if right] for column in (words, a, b))
        all_a, all_b = list(chain.from_iterable(a)), list(chain.from_iterable(b))
        a_ends = np.fromiter(accumulate(len(self.a_bytes[i]) for i in all_a), np.int64, len(all_a))
        b_ends = np.fromiter(accumulate(len(self.b_bytes[i]) for i in all_b), np.int64, len(all_b))
        ends, a_cuts, b_cuts = common_ends(a_ends, b_ends)
        group, links = linked(np.array(all_a, np.int64), np.array(all_b, np.int64), a_cuts, b_cuts)
        all_a, all_b = list(map(str, all_a)), list(map(str, all_b))
        written = [",".join(all_a[i:j]) + "|" + ",".join(all_b[k:m]) for i, j, k, m in zip(
            chain([0], a_cuts.tolist()), a_cuts.tolist(), chain([0], b_cuts.tolist()), b_cuts.tolist())]
        # every word ends a group, so its groups are those up to its last token
        last = np.searchsorted(a_cuts, np.cumsum([len(x) for x in a]), side="left") + 1
        link_ends, links = (16 * np.searchsorted(group, last)).tolist(), links.tobytes()
        start = link_start = 0
        for word, i, j, end, link_end in zip(words, a, b, last.tolist(), link_ends):
            yield word, (len(i), len(j), end - start, ";".join(written[start:end]), links[link_start:link_end])
            start, link_start = end, link_end

    @staticmethod
    def joined(first: Aligned | None, second: Aligned | None) -> Aligned | None:
        if first is None or second is None:
            return None
        return first[0] + second[0], first[1] + second[1], first[2] + second[2], first[3] + ";" + second[3], first[4] + second[4]

    def align(self, texts: list[str | None]) -> list[list[Aligned] | None]:
        """The aligned words of each text; None for null and empty texts and those that one side doesn't spell."""
        young, old = self.young, self.old
        split = [words(text) if text else [] for text in texts]
        missing = set(chain.from_iterable(split)).difference(young)
        young.update((word, old[word]) for word in missing if word in old)
        parts = {word: word_and_mark(word) if self.marks_apart else (word, "") for word in missing if word not in old}
        young.update(self.align_words(list(set(chain.from_iterable(parts.values())).difference(young, [""]))))
        young.update((word, self.joined(young[first], young[mark])) for word, (first, mark) in parts.items() if mark)
        aligned = [list(map(young.__getitem__, text)) for text in split]
        if len(young) > self.memo:
            self.old, self.young = young, {}
        return [text if text and None not in text else None for text in aligned]


@lru_cache(maxsize=1)
def aligner(byte_json: str, piece_file: str) -> Aligner:
    """One per worker process, kept between tasks."""
    return Aligner(byte_json, piece_file)


def vocabularies(folder: str | None) -> Callable[[], Aligner]:
    """Opens both vocabularies in ``folder``, by default the one that TOKENIZER_DIR names, on every worker."""
    byte_json = vocabulary_file(BYTE_FILE, folder)
    return lambda: aligner(byte_json, os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_FILE))


def align_column(documents: DataFrame, key: str = "doc_id", text: str = "text", folder: str | None = None) -> DataFrame:
    """``(key, groups)`` of every row: the ids of both vocabularies, ``a`` and ``b``, in each group in order.

    Null and empty texts, and those that one vocabulary doesn't spell exactly,
    have no groups. Other columns are ignored, whatever their names.
    """
    opened = vocabularies(folder)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = pa.list_(pa.int32())
        for batch in batches:
            for rows in slices(batch, 1):
                groups = [[{"a": a, "b": b} for word in text or () for a, b in read_groups(word[3])] for text in opened().align(rows.column(1).to_pylist())]
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(groups, pa.list_(pa.struct({"a": ids, "b": ids})))], names=["key", "groups"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(F.col(key), F.col(text)).mapInArrow(
        align, f"key {kind}, groups array<struct<a: array<int>, b: array<int>>>").withColumnRenamed("key", key)


def linked_blocks(documents: DataFrame, folder: str | None, block_links: int) -> DataFrame:
    """One row per document, with its linked pairs as places in the pair list of its block.

    A block is a run of documents of one task with about ``block_links`` pairs. Its
    first row holds the list, ``pairs``, and in how many of its documents each
    stands, ``holders``.
    """
    opened = vocabularies(folder)
    counts = ["n_a", "n_b", "n_groups", "n_links"]

    def finish(rows: list[tuple], links: list[np.ndarray], block: int) -> pa.RecordBatch:
        pairs, places = np.unique(np.concatenate(links), return_inverse=True)
        cuts = np.cumsum([len(x) for x in links])[:-1]
        first = [None] * (len(rows) - 1)
        doc, *numbers, digests, times = zip(*rows)
        return pa.RecordBatch.from_pydict({
            "block": pa.array([block] * len(rows), pa.int64()), "doc_id": pa.array(doc, documents_type), **{name: pa.array(x, pa.int64()) for name, x in zip(counts, numbers)},
            "groups_sha256": pa.array(digests, pa.string()), "places": pa.array([x.astype("<u4").tobytes() for x in np.split(places, cuts)], pa.binary()),
            "times": pa.array(times, pa.binary()), "pairs": pa.array([pairs.tobytes(), *first], pa.binary()),
            "holders": pa.array([np.bincount(places, minlength=len(pairs)).astype(np.int64).tobytes(), *first], pa.binary())})

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = TaskContext.get().partitionId() << 32, 0
        rows: list[tuple] = []
        links: list[np.ndarray] = []
        for batch in batches:
            for run in slices(batch, 1):
                for doc, text in zip(run.column(0).to_pylist(), opened().align(run.column(1).to_pylist())):
                    n_a, n_b, n_groups, written, pairs = zip(*text) if text else ((),) * 5
                    found = np.frombuffer(b"".join(pairs), np.int64).reshape(-1, 2)
                    found = found[np.argsort(found[:, 0], kind="stable")]
                    new = np.flatnonzero(np.diff(found[:, 0], prepend=-1))
                    times = np.add.reduceat(found[:, 1], new) if len(new) else found[:0, 1]
                    digest = hashlib.sha256(";".join(written).encode()).hexdigest() if text else ""
                    rows.append((doc, sum(n_a), sum(n_b), sum(n_groups), int(times.sum()), digest, times.tobytes()))
                    links.append(found[new, 0])
                    size += len(new)
                    if size >= block_links:
                        yield finish(rows, links, block)
                        block, size, rows, links = block + 1, 0, [], []
        if rows:
            yield finish(rows, links, block)

    kind = documents.schema["doc_id"].dataType
    documents_type = pa.schema(documents.select("doc_id").limit(0).toArrow().schema).field(0).type
    return documents.select("doc_id", "text").mapInArrow(link, f"block bigint, doc_id {kind.simpleString()}, " + ", ".join(f"{name} bigint" for name in counts)
                                                         + ", groups_sha256 string, places binary, times binary, pairs binary, holders binary")


def link_report(documents: DataFrame, folder: str | None = None, block_links: int = BLOCK_LINKS) -> DataFrame:
    """Token, group and link counts of every document, and how its links rank among those of all documents.

    A pair of ids counts as many documents as hold it linked. ``n_best`` is the
    number of links whose pair counts most of all pairs of its A id, ties
    included; ``count_sum`` adds the counts up over all links. Null and empty
    texts, and those that one vocabulary doesn't spell exactly, have zeros and
    an empty digest. Repeated rows count each; other columns are ignored.

    Pairs are counted in blocks before they are shuffled, and the counts go
    back to each block once, however many of its documents hold a pair.
    """
    blocks = stored(linked_blocks(documents, folder, block_links), "token-links")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, pairs, holders in zip(*(column.to_pylist() for column in batch.columns)):
                pairs = np.frombuffer(pairs, np.int64)
                yield pa.RecordBatch.from_pydict({"block": pa.array(np.full(len(pairs), block)), "place": pa.array(np.arange(len(pairs), dtype=np.int32)),
                                                  "pair": pa.array(pairs), "holders": pa.array(np.frombuffer(holders, np.int64))})

    listed = blocks.where("pairs IS NOT NULL").select("block", "pairs", "holders").mapInArrow(unpack, "block bigint, place int, pair bigint, holders bigint")
    counts = stored(listed.groupBy("pair").agg(F.sum("holders").alias("n")).withColumn("a", F.shiftright("pair", 32)), "pair-counts")
    most = counts.groupBy(F.col("a").alias("_a")).agg(F.max("n").alias("most"))
    ranked = counts.join(most, F.col("a") == F.col("_a")).select(F.col("pair").alias("_pair"), "n", (F.col("n") == F.col("most")).alias("best"))
    known = listed.join(ranked, F.col("pair") == F.col("_pair")).select("block", "place", "n", "best")

    def add_up(rows: pa.Table, known: pa.Table) -> pa.Table:
        n, best = np.zeros(known.num_rows, np.int64), np.zeros(known.num_rows, np.int64)
        place = known.column("place").to_numpy()
        n[place], best[place] = known.column("n").to_numpy(), known.column("best").to_numpy()
        links = [(np.frombuffer(places.as_py(), "<u4"), np.frombuffer(times.as_py(), np.int64)) for places, times in zip(rows["places"], rows["times"])]
        found = rows.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
        for name, values in (("n_best", best), ("count_sum", n)):
            found = found.append_column(name, pa.array([int(times @ values[places]) for places, times in links], pa.int64()))
        return found.append_column("groups_sha256", rows["groups_sha256"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return blocks.drop("pairs", "holders").groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        add_up, f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string")
