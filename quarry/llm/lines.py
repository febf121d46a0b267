"""Removal of lines that repeat across a corpus, also with small changes.

Lines are compared without letter case, punctuation and the values of
digits. Two lines are similar if few of their words must be inserted,
deleted or replaced to turn one into the other. Such lines share many windows
of three words, so that even a few of each line's windows, chosen in one order
for all lines, have one in common: each line is listed under these few
(see ``line_keys``). Only lines that meet and whose sets of words differ little
have their texts fetched, to be compared by the edit distance of their words.
Of every connected group the first occurrence in the corpus is kept.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected
from quarry.llm.hash_sets import hash_set, in_set
from quarry.llm.runs import tiled, whole_runs
from quarry.llm.words import LOWER_CASE, WORD_BASE, Words, hash_ranges, mix, places, slices
from quarry.sources.tables import stored

#: Lines with fewer words and fewer characters ("Yes.", "Chapter 2") repeat in honest text and are left alone. Short
#: notices ("All rights reserved.") and sentences in scripts without spaces have few words but enough characters.
MIN_WORDS, MIN_CHARS = 5, 15

#: The least edit similarity in %: 100 less the share of the longer line's words that differ.
PERCENT = 80

#: The most keys of a line. Lines of up to 32 words have as many as they need to meet every similar line. Longer lines that are
#: exactly 80 % alike share a quarter of all their windows and miss each other about once in 20,000 times.
KEYS = 20

#: The last bits of a key hold the number of words of its line.
LENGTH_BITS = 16
LENGTH_MASK = (1 << LENGTH_BITS) - 1

#: Bits in which the words of a line are marked.
CODE_BITS = 256

#: Lines of one bucket that are compared in one go.
CHUNK = 1024

#: Pairs of lines, and words of pairs, that are looked at at once.
PAIRS_AT_ONCE, WORDS_AT_ONCE = 1 << 19, 1 << 20

#: Digits count as 0, ASCII punctuation as a space.
PLAIN = LOWER_CASE.copy()
PLAIN[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = ord(" ")
PLAIN[48:58] = ord("0")


def line_spans(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, line number, first word and past-last word of each line with words."""
    breaks = np.flatnonzero(words.data == 10)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    count = np.cumsum(np.bincount(np.searchsorted(words.starts, breaks), minlength=len(text) + 1))[:len(text)]
    line = count - np.searchsorted(breaks, words.offsets)[text]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (line[1:] != line[:-1])
    start = np.flatnonzero(new)
    return text[start], line[start], start, np.append(start[1:], len(text))


def long_enough(words: Words, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which lines have MIN_WORDS words or MIN_CHARS characters, with one space between words."""
    long = end - start >= MIN_WORDS
    few = np.flatnonzero(~long)
    if len(few):
        size = end[few] - start[few]
        word = places(start[few], size)
        inner = np.flatnonzero((words.data & 0xC0) == 0x80)  # bytes that begin no character
        chars = words.ends[word] - words.starts[word] - np.searchsorted(inner, words.ends[word]) + np.searchsorted(inner, words.starts[word])
        long[few] = np.add.reduceat(chars, np.cumsum(size) - size) + size - 1 >= MIN_CHARS
    return long


def changes(words):
    """How many words of a similar line of at most so many words may differ."""
    return words * (100 - PERCENT) // 100


def line_keys(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all lines in one row, and how many each line has.

    Keys are windows of three words, also over the line's edges; one that comes again in a line counts as another one. A changed
    word changes three windows. So if all lines put their windows in one order, here that of a hash, similar lines have one of
    their first windows in common.
    """
    size = end - start
    windows = size + 2
    first = np.cumsum(windows) - windows
    at = np.arange(windows.sum())
    place, words = at - np.repeat(first, windows), np.repeat(size, windows)
    last = np.repeat(start, windows) + place
    edged = np.append(hashes, np.zeros(2, np.uint64))
    window = np.zeros(len(at), np.uint64)
    for back in range(3):
        window = window * np.uint64(WORD_BASE) + np.where((place >= back) & (place - back < words), edged[last - back], np.uint64(0))
    line, low = np.repeat(np.arange(len(size), dtype=np.uint64), windows) << np.uint64(43), np.uint64((1 << 43) - 1)
    ranked = line | mix(window) >> np.uint64(21)
    ranked.sort()
    repeat = at - np.maximum.accumulate(np.where(np.append(True, ranked[1:] != ranked[:-1])[:len(at)], at, 0))
    ranked = line | mix(ranked & low | repeat.astype(np.uint64) << np.uint64(43)) >> np.uint64(21)
    ranked.sort()  # again, since repeats of one window would stand together
    # A similar line may be longer and, at the next multiple of five words, have one more change.
    count = np.minimum(3 * changes(size) + 1 + np.maximum(size % 5 - 2, 0), KEYS)
    return mix(ranked[place < np.repeat(count, windows)] & low), count


def codes(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The words of each line as marks in CODE_BITS bits. Every word that only one of two lines has changes one bit at most."""
    marks = np.zeros((len(start), CODE_BITS), bool)
    size = end - start
    marks[np.repeat(np.arange(len(size)), size), hashes[places(start, size)] % np.uint64(CODE_BITS)] = True
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(CODE_BITS // 8), len(marks), [None, pa.py_buffer(np.packbits(marks, axis=1))]).cast(pa.binary())


def read_codes(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, CODE_BITS // 64)


def numbered_lines(documents: DataFrame) -> DataFrame:
    """``(doc_id, line, same, code, words)``: number, content hash, code and length of each line that is long enough."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, 1):
                words = Words(rows.column(1), PLAIN)
                text, line, start, end = line_spans(words)
                long = long_enough(words, start, end)
                hashes = words.hashes()
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows.column(0).take(pa.array(text[long])), "line": pa.array(line[long].astype(np.int32)),
                    "same": pa.array(hash_ranges(hashes, start[long], end[long], WORD_BASE).view(np.int64)),
                    "code": codes(hashes, start[long], end[long]), "words": pa.array((end - start)[long].astype(np.int32))})

    return documents.select("doc_id", "text").mapInArrow(number, f"doc_id {id_type(documents)}, line int, same bigint, code binary, words int")


def id_type(documents: DataFrame) -> str:
    return documents.schema["doc_id"].dataType.simpleString()


def place_hash(doc: Column, line: Column) -> Column:
    """A hash of a line's place, from that of its document."""
    return doc.bitwiseXOR(F.shiftleft(line.cast("bigint"), 40))


def plain_lines(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(same, content)`` of the lines at the places ``wanted`` (doc_id, line), and perhaps a few others.

    ``content`` is 32 bits of each word's hash. Texts are read where they are; only the content of these lines leaves.
    """
    known = documents.sparkSession.sparkContext.broadcast(hash_set(wanted.select(place_hash(F.xxhash64("doc_id"), F.col("line")).alias("hash"))))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, 1):
                words = Words(rows.column(1), PLAIN)
                text, line, start, end = line_spans(words)
                place = rows.column(0).to_numpy()[text].view(np.uint64) ^ line.astype(np.uint64) << np.uint64(40)
                chosen = in_set(place, known.value) & long_enough(words, start, end)
                size = (end - start)[chosen]
                hashes = words.hashes(places(start[chosen], size))
                ends = np.append(0, np.cumsum(size))
                content = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(hashes.astype(np.uint32))])
                yield pa.RecordBatch.from_pydict({"same": pa.array(hash_ranges(hashes, ends[:-1], ends[1:], WORD_BASE).view(np.int64)), "content": content})

    return documents.select(F.xxhash64("doc_id"), "text").mapInArrow(read, "same bigint, content binary")


def edit_distance(a: Sequence, b: Sequence) -> int:
    """Insertions, deletions and replacements that turn one into the other, one column of the table per step as bits."""
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    a, b = a[start:], b[start:]
    end = next((i for i, (x, y) in enumerate(zip(reversed(a), reversed(b))) if x != y), min(len(a), len(b)))
    a, b = a[:len(a) - end], b[:len(b) - end]
    if not a or not b:
        return len(a) + len(b)
    places: dict = {}
    for i, item in enumerate(a):
        places[item] = places.get(item, 0) | 1 << i
    every, last = (1 << len(a)) - 1, 1 << len(a) - 1
    more, less, distance = every, 0, len(a)  # cells one above, one below the cell before
    for item in b:
        equal = places.get(item, 0)
        down = equal | less
        across = ((equal & more) + more ^ more) | equal
        up_row, down_row = less | ~(across | more) & every, more & across
        distance += bool(up_row & last) - bool(down_row & last)
        up_row, down_row = up_row << 1 | 1, down_row << 1
        more, less = (down_row | ~(down | up_row)) & every, up_row & down & every
    return distance


def near_pairs(runs: list[tuple[int, int]], codes: np.ndarray, words: np.ndarray, label: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of lines of one run that may be similar by length and code, and in how many bits they differ, some at a time.

    The lines of a run stand in order of length. Pairs with equal ``label`` are left out; it may change meanwhile.
    """
    start, end = np.array(runs).T
    run = np.repeat(np.arange(len(runs)) << 32, end - start)
    before = np.arange(len(words)) - np.searchsorted(run + words, run + words - changes(words))  # lines before each one that are long enough
    pairs = np.append(0, np.cumsum(before))
    row = 0
    while row < len(words):
        stop = max(row + 1, int(np.searchsorted(pairs, pairs[row] + PAIRS_AT_ONCE, side="right")) - 1)
        a = np.repeat(np.arange(row, stop), before[row:stop])
        b = places(np.arange(row, stop) - before[row:stop], before[row:stop])
        new = label[a] != label[b]
        a, b = a[new], b[new]
        bits = np.bitwise_count(codes[a] ^ codes[b]).sum(axis=1, dtype=np.int64)
        near = bits <= 2 * changes(words[a]) - (words[a] - words[b])  # a replaced word differs in both lines, others in one
        yield a[near], b[near], bits[near]
        row = stop


def merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked items ``a`` and ``b``, and all that had their labels, the smallest label among them."""
    while len(a):
        x, y = label[a], label[b]
        parent = np.arange(len(label))
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        label[:] = parent[label]
        new = label[a] != label[b]
        a, b = a[new], b[new]


def likely_sets(tiles: DataFrame) -> DataFrame:
    """The rows of ``(tile, same, code, words)`` within reach of others in their tile, each connected set as a tile of its own.

    Lines that are alike meet in many tiles; equal sets become one.
    """
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, runs in whole_runs(batches, "tile"):
            codes, words = read_codes(table.column("code")), table.column("words").to_numpy().astype(np.int64)
            label = np.arange(len(words))
            for a, b, _ in near_pairs(runs, codes, words, label):
                merge(label, a, b)
            rows = np.flatnonzero(np.bincount(label)[label] > 1)
            if len(rows):
                rows = rows[np.argsort(label[rows], kind="stable")]
                first = np.flatnonzero(np.append(True, np.diff(label[rows])))
                sets = np.add.reduceat(mix(table.column("same").to_numpy()[rows].view(np.uint64)), first)
                sets = np.repeat(sets, np.diff(np.append(first, len(rows)))).view(np.int64)
                yield from table.take(pa.array(rows)).set_column(0, "tile", pa.array(sets)).to_batches()

    return tiles.repartition("tile").sortWithinPartitions("tile", "words").mapInArrow(keep, "tile bigint, same bigint, code binary, words int").dropDuplicates(["tile", "same"])


class Contents:
    """The words of many lines as numbers, to compare many pairs of lines at once."""

    def __init__(self, content: pa.ChunkedArray):
        lines = content.to_pylist()
        self.words = np.frombuffer(b"".join(lines), np.uint32)
        self.size = np.array([len(x) // 4 for x in lines])
        self.first = np.cumsum(self.size) - self.size
        # The same with repeats of a word in a line as other words.
        line = np.repeat(np.arange(len(lines), dtype=np.uint64) << np.uint64(32), self.size)
        self.once = line | self.words
        self.once.sort()
        at = np.arange(len(line))
        repeat = at - np.maximum.accumulate(np.where(np.append(True, self.once[1:] != self.once[:-1])[:len(at)], at, 0))
        self.once = mix(self.once & np.uint64(0xFFFFFFFF) | repeat.astype(np.uint64) << np.uint64(32)) >> np.uint64(32)

    def similar(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which lines ``a`` are similar to lines ``b``."""
        words = np.cumsum(self.size[a] + self.size[b])
        parts = np.flatnonzero(np.diff(words // WORDS_AT_ONCE)) + 1
        return np.concatenate([self.compare(x, y) for x, y in zip(np.split(a, parts), np.split(b, parts))])

    def compare(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        most = changes(np.maximum(self.size[a], self.size[b]))
        possible = np.flatnonzero(self.shared(a, b) + most >= np.maximum(self.size[a], self.size[b]))  # every change takes away one word at most
        found = np.zeros(len(a), bool)
        found[possible] = self.aligned(a[possible], b[possible]) <= most[possible]
        for i in possible[~found[possible]].tolist():
            x, y = (self.words[self.first[k]:self.first[k] + self.size[k]].tolist() for k in (a[i], b[i]))
            found[i] = edit_distance(x, y) <= most[i]
        return found

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words each pair has in common, in any order."""
        both, pair = np.concatenate([a, b]), np.tile(np.arange(len(a), dtype=np.uint64) << np.uint64(32), 2)
        met = np.repeat(pair, self.size[both]) | self.once[places(self.first[both], self.size[both])]
        met.sort()
        return np.bincount((met[1:][met[1:] == met[:-1]] >> np.uint64(32)).astype(np.int64), minlength=len(a))

    def aligned(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Changes that turn one line into the other if words are inserted or deleted at one place only: never less than the edit distance."""
        if not len(a):
            return a
        a, b = np.where(self.size[a] <= self.size[b], a, b), np.where(self.size[a] <= self.size[b], b, a)
        size, more = self.size[a], self.size[b] - self.size[a]
        x, y = places(self.first[a], size), places(self.first[b], size)
        before, after = self.words[x] != self.words[y], self.words[x] != self.words[y + np.repeat(more, size)]
        first = np.cumsum(size) - size
        saved = np.append(0, np.cumsum(before.astype(np.int64) - after))
        return more + np.add.reduceat(after, first, dtype=np.int64) + np.minimum(np.minimum.reduceat(saved[1:], first) - saved[first], 0)


def line_links(tiles: DataFrame) -> DataFrame:
    """``(a, b)``: similar lines in each tile of ``(tile, same, words, code, content)``, enough to connect all that are connected.

    Every line is compared with the likeliest others first, and with none that it is connected to by then.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, runs in whole_runs(batches, "tile"):
            same, contents = table.column("same").to_numpy(), Contents(table.column("content"))
            label = np.arange(len(same))
            for a, b, bits in near_pairs(runs, read_codes(table.column("code")), contents.size, label):
                order = np.lexsort((bits, a))
                a, b, tries = a[order], b[order], 1
                while len(a):
                    turn = np.arange(len(a)) - np.searchsorted(a, a)
                    now = turn < tries
                    x, y = a[now], b[now]
                    found = contents.similar(x, y)
                    x, y = x[found], y[found]
                    yield pa.RecordBatch.from_arrays([pa.array(same[x]), pa.array(same[y])], names=["a", "b"])
                    merge(label, x, y)
                    left = ~now & (label[a] != label[b])
                    a, b, tries = a[left], b[left], 2 * tries

    return tiles.repartition("tile").sortWithinPartitions("tile", "words", "same").mapInArrow(compare, "a bigint, b bigint")


def meetings(documents: DataFrame) -> DataFrame:
    """``(same, bucket)``: different lines that share a key. Keys shared by exactly the same lines are one bucket.

    The last bits of a key hold the line's length, so that lines of one key come in order of length. Where the next line is too long to
    be similar to any before it, another bucket begins.
    """
    def list_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, 0):
                words = Words(rows.column(0), PLAIN)
                _, _, start, end = line_spans(words)
                long = long_enough(words, start, end)
                hashes = words.hashes()
                same, once = np.unique(hash_ranges(hashes, start[long], end[long], WORD_BASE), return_index=True)
                start, end = start[long][once], end[long][once]
                keys, count = line_keys(hashes, start, end)
                size = np.repeat(np.minimum(end - start, LENGTH_MASK), count)
                yield pa.RecordBatch.from_pydict({"same": pa.array(np.repeat(same.view(np.int64), count)), "key": pa.array(keys.view(np.int64) & ~LENGTH_MASK | size)})

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_runs((x.append_column("run", pc.shift_right(x.column("key"), LENGTH_BITS)) for x in batches), "run"):
            same, key = table.column("same").to_numpy(), table.column("key").to_numpy()
            new = np.append(True, (key[1:] != key[:-1]) | (same[1:] != same[:-1]))
            same, run, size = same[new], key[new] >> LENGTH_BITS, key[new] & LENGTH_MASK
            first = np.flatnonzero(np.append(True, (run[1:] != run[:-1]) | (size[1:] - changes(size[1:]) > size[:-1])))
            lines = np.diff(np.append(first, len(run)))
            sets = np.add.reduceat(mix(same.view(np.uint64)), first).view(np.int64)
            shared = np.repeat(lines > 1, lines)
            yield pa.RecordBatch.from_pydict({"same": pa.array(same[shared]), "bucket": pa.array(np.repeat(sets, lines)[shared])})

    keyed = documents.select("text").mapInArrow(list_keys, "same bigint, key bigint")
    return keyed.repartition(F.shiftright("key", LENGTH_BITS)).sortWithinPartitions("key", "same").mapInArrow(share, "same bigint, bucket bigint").distinct()


def repeated_lines(documents: DataFrame) -> DataFrame:
    """``(doc_id, line)`` of every line of which an equal or similar one comes earlier, by ``doc_id`` and line."""
    numbered = stored(numbered_lines(documents), "lines")
    place = F.struct("doc_id", "line")
    distinct = stored(numbered.groupBy("same").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("times"), F.min("code").alias("code"), F.min("words").alias("words")), "distinct-lines")
    met = stored(meetings(documents), "line-meetings")
    known = distinct.select(F.col("same").alias("_same"), "first", "code", "words")

    coded = tiled(met, F.col("bucket"), "same", CHUNK).select("tile", "same").join(known, F.col("same") == F.col("_same")).select("tile", "same", "code", "words")
    tiles = stored(likely_sets(coded), "line-tiles")
    wanted = known.join(tiles.select("same").distinct(), F.col("same") == F.col("_same"), "left_semi").select("first.doc_id", "first.line")
    plain = plain_lines(documents, wanted).select(F.col("same").alias("_same"), "content")
    links = line_links(tiles.join(plain, F.col("same") == F.col("_same")).drop("_same"))
    groups = connected(links)
    grouped = distinct.join(groups, F.col("same") == F.col("id"), "left").select("same", "first", "times", F.coalesce("component", "same").alias("group"))
    kept = grouped.groupBy(F.col("group").alias("_group")).agg(F.min("first").alias("kept"), F.sum("times").alias("_times")).where("_times > 1")
    repeats = grouped.join(kept, F.col("group") == F.col("_group")).select(F.col("same").alias("_same"), "kept")
    return numbered.join(repeats, F.col("same") == F.col("_same")).where(place != F.col("kept")).select("doc_id", "line")


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents without their repeated lines, with ``n_lines`` and ``n_removed``.

    All columns stay, but for others of these two names. A text that loses nothing stays as it is, a null text
    has no lines, and a text may lose all its lines and be empty.
    """
    gone = repeated_lines(documents.select("doc_id", "text")).groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list("line").alias("_gone"))
    columns = [c for c in documents.columns if c not in ("n_lines", "n_removed")]
    at = columns.index("text")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, at):
                texts, found = rows.column(at).to_pylist(), rows.column(len(columns)).to_pylist()
                for i, lines in enumerate(found):
                    if lines:
                        dropped = set(lines)
                        texts[i] = "\n".join(x for n, x in enumerate(texts[i].split("\n")) if n not in dropped)
                count = pc.fill_null(pc.add(pc.count_substring(rows.column(at), "\n"), 1), 0).cast(pa.int64())
                arrays = [pa.array(texts, pa.string()) if k == at else rows.column(k) for k in range(len(columns))]
                yield pa.RecordBatch.from_arrays([*arrays, count, pa.array([len(x or ()) for x in found], pa.int64())],
                                                 names=[*columns, "n_lines", "n_removed"])

    kept = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in documents.schema if field.name in columns)
    return documents.join(gone, documents["doc_id"] == gone["_doc"], "left").select(*[documents[c] for c in columns], gone["_gone"]).mapInArrow(
        remove, f"{kept}, n_lines bigint, n_removed bigint")
