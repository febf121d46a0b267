"""Phrases whose words stand together more often than their parts would by chance.

Every phrase of up to ``longest`` words is counted in a suffix tree over words,
cut off at that depth. The tree never exists as a whole. Suffixes are parted by
their first words into groups that fit in a task's memory, and each group's
subtree is built on its own: its suffixes in sorted order are the leaves, runs
with the same first words are the inner nodes, and a node's count is the total
of its leaves. If a word begins too many suffixes for one group, they are
parted by their second word too, and so on.

Rare words can't be part of a frequent phrase, so suffixes end before them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.hash_sets import hash_set, in_set
from quarry.llm.runs import whole_runs
from quarry.llm.words import BYTE_BASE, BYTE_VALUES, LOWER_CASE, Words, hash_ranges, mix, slices
from quarry.sources.tables import stored

#: Phrases have two to so many words, and stand so often in the texts of their language.
LONGEST, LEAST = 3, 10

#: A phrase is dropped if a longer one around it makes up so many % of its occurrences.
COVERED = 50

TOP = 2000

#: Suffixes in a group, on average: about 200 bytes each while its subtree is built.
GROUP_SUFFIXES = 500_000

#: Marks that end a piece of text count as line breaks, A-Z as a-z.
PLAIN = LOWER_CASE.copy()
PLAIN[list(b".,;:!?\x0b\x0c\r")] = 10


class CodedWords:
    """The words of texts as codes into ``names``, with the text and the piece each stands in."""

    def __init__(self, texts: pa.Array):
        words = Words(texts, PLAIN)
        space = (words.data == 32) | (words.data == 9) | (words.data == 10)
        offsets = np.append(0, np.cumsum(words.ends - words.starts)).astype(np.int32)
        names = pa.StringArray.from_buffers(len(words.starts), pa.py_buffer(offsets), pa.py_buffer(words.data[~space])).dictionary_encode()
        self.names, self.codes = names.dictionary, names.indices.to_numpy()
        self.text = np.repeat(np.arange(len(texts)), np.diff(words.first))
        self.piece = np.append(0, np.cumsum(words.data == 10))[words.starts] + self.text


def text_hashes(names: pa.StringArray) -> np.ndarray:
    words = Words(names)
    return hash_ranges(BYTE_VALUES[words.data], words.offsets[:-1], words.offsets[1:], BYTE_BASE)


class SpokenWords(CodedWords):
    """The words of texts with their languages; ``lang`` is coded too, a null one as ``und``."""

    def __init__(self, rows: pa.RecordBatch):
        super().__init__(rows.column(0))
        lang = rows.column(1).cast(pa.string()).fill_null("und").dictionary_encode()
        self.langs, self.lang = lang.dictionary, lang.indices.to_numpy().astype(np.int64)[self.text]
        self.lang_hashes, self.hashes = text_hashes(self.langs), text_hashes(self.names)


def count_words(documents: DataFrame) -> DataFrame:
    """``(lang, word, hash, n)``: how often each word stands in the texts of each language; ``hash`` is of both."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, 0):
                words = SpokenWords(rows)
                found, n = np.unique(words.lang << 32 | words.codes, return_counts=True)
                lang, word = found >> 32, found & 0xFFFFFFFF
                yield pa.RecordBatch.from_pydict({"lang": words.langs.take(pa.array(lang)), "word": words.names.take(pa.array(word)),
                                                  "hash": pa.array(mix(words.lang_hashes[lang] + words.hashes[word]).view(np.int64)), "n": pa.array(n)})

    return documents.select("text", "lang").mapInArrow(count, "lang string, word string, hash bigint, n bigint").groupBy("lang", "word", "hash").agg(F.sum("n").alias("n"))


class Suffixes(SpokenWords):
    """Runs of up to ``longest`` frequent words within a piece, one from each of them.

    ``follows[d]`` is the word of each suffix at depth d, or -1 after its end.
    """

    def __init__(self, rows: pa.RecordBatch, frequent: np.ndarray, longest: int):
        super().__init__(rows)
        known = in_set(mix(self.lang_hashes[self.lang] + self.hashes[self.codes]), frequent) if len(self.codes) else self.codes > 0
        piece, codes = (self.piece + np.cumsum(~known))[known], self.codes[known]
        self.lang = self.lang[known]
        self.follows = np.full((longest, len(codes)), -1)
        for depth in range(min(longest, len(codes))):
            same = piece[depth:] == piece[:len(piece) - depth]
            self.follows[depth, :len(same)] = np.where(same, codes[depth:], -1)

    def prefixes(self, chosen: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each depth, which of the chosen suffixes reach it and a hash of their words so far."""
        found = self.lang_hashes[self.lang[chosen]]
        for column in self.follows[:, chosen]:
            found = mix(found + self.hashes[column])
            yield column >= 0, found


def heavy_prefixes(documents: DataFrame, words: DataFrame, frequent: np.ndarray, limit: int, longest: int) -> np.ndarray:
    """The set of first words, and of first words and next ones, that begin more than ``limit`` suffixes.

    Longer prefixes are counted only where every shorter one is too heavy. At
    most one prefix in ``limit`` words of text can be.
    """
    heavy = hash_set(words.where(F.col("n") > limit))
    for depth in range(2, longest):
        if not heavy.any():
            break
        sets = documents.sparkSession.sparkContext.broadcast((frequent, heavy))

        def count(batches: Iterator[pa.RecordBatch], depth: int = depth, sets=sets) -> Iterator[pa.RecordBatch]:
            frequent, heavy = sets.value
            for batch in batches:
                for rows in slices(batch, 0):
                    suffixes = Suffixes(rows, frequent, depth)
                    *shorter, (reaches, hashes) = suffixes.prefixes(np.arange(len(suffixes.lang)))
                    for _, before in shorter:
                        reaches = reaches & in_set(before, heavy)
                    found, n = np.unique(hashes[reaches], return_counts=True)
                    yield pa.RecordBatch.from_pydict({"hash": pa.array(found.view(np.int64)), "n": pa.array(n)})

        longer = documents.select("text", "lang").mapInArrow(count, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n"))
        found = hash_set(longer.where(F.col("n") > limit))
        if not found.any():
            break
        heavy |= found
    return heavy


def group_suffixes(documents: DataFrame, frequent: np.ndarray, heavy: np.ndarray, groups: int, longest: int) -> DataFrame:
    """``(part, lang, suffixes, counts)``: suffixes of two words or more by their group.

    The group follows from the shortest prefix that is not heavy. Suffixes of
    one group and language that are found together travel in one row, one per
    line, with their counts as 64-bit numbers.
    """
    sets = documents.sparkSession.sparkContext.broadcast((frequent, heavy))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, heavy = sets.value
        for batch in batches:
            for rows in slices(batch, 0):
                words = Suffixes(rows, frequent, longest)
                node = words.lang
                for column in words.follows:
                    node = np.unique(node, return_inverse=True)[1] * (len(words.hashes) + 1) + column + 1
                _, first, n = np.unique(node, return_index=True, return_counts=True)
                first, n = first[words.follows[1, first] >= 0], n[words.follows[1, first] >= 0]
                part, open_ended = np.zeros(len(first), np.uint64), np.ones(len(first), bool)
                for reaches, hashes in words.prefixes(first):
                    part = np.where(open_ended & reaches, hashes, part)
                    open_ended &= in_set(hashes, heavy)
                part = (part % np.uint64(groups)).astype(np.int64) << 32 | words.lang[first]
                order = np.argsort(part, kind="stable")
                part, first, n = part[order], first[order], n[order]
                suffixes = pc.binary_join_element_wise(*[words.names.take(pa.array(column, mask=column < 0)) for column in words.follows[:, first]], " ", null_handling="skip")
                start = np.flatnonzero(np.diff(part, prepend=-1))
                ends = np.append(start[1:], len(part))
                lines = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(start, len(part)).astype(np.int32)), suffixes), "\n")
                yield pa.RecordBatch.from_pydict({"part": pa.array(part[start] >> 32), "lang": words.langs.take(pa.array(part[start] & 0xFFFFFFFF)), "suffixes": lines,
                                                  "counts": pa.array([n[a:b].tobytes() for a, b in zip(start.tolist(), ends.tolist())], pa.binary())})

    return documents.select("text", "lang").mapInArrow(cut, "part bigint, lang string, suffixes string, counts binary")


def count_phrases(grouped: DataFrame, heavy: np.ndarray, longest: int, least: int) -> DataFrame:
    """``(lang, phrase, size, n)`` of the phrases of two words or more that stand in a language ``least`` times or more."""
    sets = grouped.sparkSession.sparkContext.broadcast(heavy)

    def subtree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, runs in whole_runs(batches, "part"):
            for start, end in runs:
                rows = table.slice(start, end - start).combine_chunks()
                lines = pc.split_pattern(rows["suffixes"].combine_chunks(), "\n")
                lang = rows["lang"].combine_chunks().dictionary_encode()
                split = pc.split_pattern(lines.flatten(), " ")
                words = split.flatten().dictionary_encode()
                codes, sizes = words.indices.to_numpy(), pc.list_value_length(split).to_numpy()
                first = np.cumsum(sizes) - sizes
                levels = [np.repeat(lang.indices.to_numpy(), pc.list_value_length(lines).to_numpy())]
                levels += [np.where(sizes > d, codes[np.minimum(first + d, len(codes) - 1)], -1) for d in range(longest)]
                order = np.lexsort(levels[::-1])
                levels, n = [level[order] for level in levels], np.frombuffer(b"".join(rows["counts"].to_pylist()), np.int64)[order]
                hashes, names = text_hashes(lang.dictionary)[levels[0]], text_hashes(words.dictionary)
                turn = np.diff(levels[0], prepend=-1) != 0
                for depth in range(1, longest + 1):
                    turn |= np.diff(levels[depth], prepend=-2) != 0
                    hashes = mix(hashes + names[levels[depth]])
                    if depth == 1:
                        continue
                    node = np.flatnonzero(turn)
                    total = np.add.reduceat(n, node)
                    wanted = total >= least
                    if depth < longest:  # other groups may hold more leaves of a heavy prefix
                        wanted |= in_set(hashes[node], sets.value)
                    wanted &= levels[depth][node] >= 0
                    node, total = node[wanted], total[wanted]
                    phrase = pc.binary_join_element_wise(*[words.dictionary.take(pa.array(level[node])) for level in levels[1:depth + 1]], " ")
                    yield pa.RecordBatch.from_pydict({"lang": lang.dictionary.take(pa.array(levels[0][node])), "phrase": phrase,
                                                      "size": pa.array(np.full(len(node), depth, np.int32)), "n": pa.array(total)})

    nodes = grouped.repartition("part").sortWithinPartitions("part").mapInArrow(subtree, "lang string, phrase string, size int, n bigint")
    return nodes.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def scored(counts: DataFrame) -> DataFrame:
    """``(lang, phrase, size, a, l, r, score)``: each phrase cut in two where its parts explain it best.

    ``counts`` holds how often phrases and their parts stand, ``n``. The score of a cut is a million times ``a * a / (l * r)``, rounded
    down; the lowest one counts, and the first of equal ones. Products are exact up to 38 digits.
    """
    cuts = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    parted = cuts.select("*", F.expr("substring_index(phrase, ' ', k)").alias("left"), F.expr("substring_index(phrase, ' ', k - size)").alias("right"))
    for part, n in (("left", "l"), ("right", "r")):
        known = counts.select(F.col("lang").alias("_lang"), F.col("phrase").alias("_phrase"), F.col("n").alias(n))
        parted = parted.join(known, (F.col("lang") == F.col("_lang")) & (F.col(part) == F.col("_phrase"))).drop("_lang", "_phrase")
    score = F.expr("1000000BD * CAST(a AS DECIMAL(19, 0)) * CAST(a AS DECIMAL(19, 0)) div (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))")
    best = parted.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return best.select("lang", "phrase", "size", "a", "cut.l", "cut.r", "cut.score")


def without_covered(phrases: DataFrame) -> DataFrame:
    """The phrases but for those that mostly stand inside one longer phrase."""
    inner = F.expr("""flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), s -> array_join(slice(split(phrase, ' '), s, m), ' '))))""")
    around = (phrases.where("size > 2").select(F.col("lang").alias("_lang"), F.col("a").alias("_a"), F.explode(inner).alias("_phrase"))
              .groupBy("_lang", "_phrase").agg(F.max("_a").alias("_around")))
    return phrases.join(around, (F.col("lang") == F.col("_lang")) & (F.col("phrase") == F.col("_phrase")), "left").where(
        F.col("_around").isNull() | (100 * F.col("_around") < COVERED * F.col("a"))).select(phrases.columns)


def top_phrases(documents: DataFrame, top: int = TOP, longest: int = LONGEST, least: int = LEAST, in_group: int = GROUP_SUFFIXES) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of each language by score, then frequency, then alphabet.

    Words are what spaces and tabs part, compared with A-Z as a-z; a phrase
    doesn't reach across ``. , ; : ! ?`` or a line break. A null language
    counts as ``und``, a null text has no words, repeated rows count each, and
    other columns are ignored. ``a`` is how often the phrase stands in texts of
    its language, ``l`` and ``r`` how often its parts do (see :func:`scored`),
    ``n`` how many words they have.
    """
    words = stored(count_words(documents), "word-counts")
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = hash_set(words.where(F.col("n") >= least))
    heavy = heavy_prefixes(documents, words, frequent, in_group // 8, longest)
    grouped = group_suffixes(documents, frequent, heavy, 1 + 2 * total // in_group, longest)
    single = words.where(F.col("n") >= least).select("lang", F.col("word").alias("phrase"), F.lit(1).alias("size"), "n")
    counts = stored(count_phrases(grouped, heavy, longest, least).union(single), "phrase-counts")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = without_covered(stored(scored(counts), "phrase-scores")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    sizes = words.groupBy(F.col("lang").alias("_lang")).agg(F.sum("n").alias("n"))
    return ranked.join(sizes, F.col("lang") == F.col("_lang")).select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score")
