"""Language of texts by unigram pieces, summed over all ways to cut a word into pieces.

The pieces are those of a fixed public vocabulary. Each language has its own
piece probabilities, learned from texts whose language is known. The
probability of a word is the sum over all its segmentations, which a forward
pass finds in one sweep: the first j characters are as likely as every
shorter start times the piece that leads from there to j. Letter case and
punctuation around words are ignored.
"""

from __future__ import annotations

import os
import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIECE_MODEL = "piece_bpe_32k.model"

#: Learned from at most so many texts of each language, taken in the order of a hash of their ids.
TEXTS_PER_LANGUAGE = 1000

#: Added to every piece's count, so that no piece is impossible in a language.
SMOOTHING = 0.1

#: For a character that the vocabulary lacks, in every language.
UNKNOWN_CHARACTER = 1e-7

#: Longer words are scored in parts of this length, which keeps probabilities within range.
LONGEST = 48

#: Keeps the forward sums near 1: about the inverse probability of one character.
PER_CHARACTER = 8.0

UNDETERMINED = "und"

#: Texts in work at once.
TEXTS_AT_ONCE = 400

#: Remembered words per worker.
MEMO_WORDS = 400_000

WORD_START = "▁"  # how the vocabulary marks the start of a word
BASE = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=2)
def piece_processor(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


def read_piece_model(folder: str | None = None, name: str = PIECE_MODEL) -> bytes:
    """The content of a piece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Languages in order, and the probability of each piece in each of them."""

    languages: list[str]
    pieces: list[str]
    probabilities: np.ndarray  # pieces x languages


def piece_counts(texts: DataFrame, model: bytes) -> DataFrame:
    """``(lang, piece, count)`` over all of ``(lang, text)``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = piece_processor(model)
        for batch in batches:
            languages, values = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for language in sorted(set(languages)):
                found = np.zeros(processor.get_piece_size(), dtype=np.int64)
                for text in (t for t, x in zip(values, languages) if x == language):
                    found += np.bincount(processor.encode(text.lower(), num_threads=1), minlength=len(found))
                used = np.flatnonzero(found)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([language] * len(used), pa.string()),
                                                  "piece": pa.array(used, pa.int32()), "count": pa.array(found[used])})

    return texts.select("lang", "text").mapInArrow(count, "lang string, piece int, count bigint").groupBy("lang", "piece").agg(
        F.sum("count").alias("count"))


def learn(texts: DataFrame, folder: str | None = None, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Piece probabilities from rows ``(doc_id, text, lang)``; rows without text or language are ignored.

    What reaches the driver is bounded by the vocabulary and the number of languages.
    """
    model = read_piece_model(folder)
    processor = piece_processor(model)
    drawn = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = texts.where("text IS NOT NULL AND lang IS NOT NULL")
    chosen = known.select("doc_id", "lang", F.row_number().over(drawn).alias("_drawn")).where(F.col("_drawn") <= per_language)
    sample = known.join(F.broadcast(chosen.select(F.col("doc_id").alias("_chosen"))), F.col("doc_id") == F.col("_chosen"), "left_semi")
    counts = piece_counts(sample, model).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((processor.get_piece_size(), len(languages)), SMOOTHING)
    table[counts["piece"], np.searchsorted(languages, counts["lang"])] += counts["count"]
    pieces = [processor.id_to_piece(i) for i in range(len(table))]
    return LanguageModel(languages, pieces, table / table.sum(axis=0))


def prefix_hashes(characters: np.ndarray) -> np.ndarray:
    """Of each row of code points, a hash of its first 0, 1, 2, ... characters."""
    hashes = np.zeros((len(characters), characters.shape[1] + 1), dtype=np.uint64)
    for i in range(characters.shape[1]):
        hashes[:, i + 1] = hashes[:, i] * BASE + characters[:, i] + np.uint64(1)
    return hashes


class WordScorer:
    """Log probabilities of words in each language, remembered for words met before."""

    def __init__(self, model: LanguageModel):
        self.languages = len(model.languages)
        known = {piece: i for i, piece in enumerate(model.pieces) if not re.fullmatch(r"<.*>", piece)}
        hashes = np.array([prefix_hashes(code_points([piece]))[0, -1] for piece in known], dtype=np.uint64)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.longest = max(map(len, known), default=1)
        # the last row stands for strings that are no piece
        self.probabilities = np.vstack([model.probabilities[np.array(list(known.values()), dtype=int)[order]], np.zeros(self.languages)])
        self.row: dict[str, int] = {}
        self.scores = np.empty((0, self.languages))

    def forward(self, words: list[str]) -> np.ndarray:
        """Log probabilities of words of one length."""
        hashes = prefix_hashes(code_points(words))
        length = hashes.shape[1] - 1
        reached = np.zeros((length + 1, len(words), self.languages))
        reached[0] = 1.0
        powers = BASE ** np.arange(self.longest + 1, dtype=np.uint64)
        for end in range(1, length + 1):
            for size in range(1, min(end, self.longest) + 1):
                piece = hashes[:, end] - hashes[:, end - size] * powers[size]
                at = np.searchsorted(self.hashes, piece)
                found = self.hashes[np.minimum(at, len(self.hashes) - 1)] == piece
                if size == 1:
                    chance = np.where(found[:, None], self.probabilities[np.where(found, at, -1)], UNKNOWN_CHARACTER)
                    reached[end] += reached[end - 1] * chance * PER_CHARACTER
                elif found.any():
                    rows = np.flatnonzero(found)
                    reached[end, rows] += reached[end - size, rows] * self.probabilities[at[rows]] * PER_CHARACTER ** size
        return np.log(reached[length]) - length * np.log(PER_CHARACTER)

    def add(self, words: list[str]) -> None:
        bare = [word.strip(punctuation) for word in words]
        distinct = {word: i for i, word in enumerate(dict.fromkeys(bare))}
        marked = [WORD_START + word for word in distinct]
        parts = [(owner, word[at:at + LONGEST]) for owner, word in enumerate(marked) for at in range(0, len(word), LONGEST)]
        by_length: dict[int, list[int]] = {}
        for i, (_, part) in enumerate(parts):
            by_length.setdefault(len(part), []).append(i)
        new = np.zeros((len(distinct), self.languages))
        for same in by_length.values():
            np.add.at(new, [parts[i][0] for i in same], self.forward([parts[i][1] for i in same]))
        self.row.update(zip(words, range(len(self.scores), len(self.scores) + len(words))))
        self.scores = np.concatenate([self.scores, new[[distinct[word] for word in bare]]])

    def texts(self, texts: list[str]) -> np.ndarray:
        """Log probabilities of whole texts: the sums of their words'."""
        words = [text.lower().split() for text in texts]
        distinct = set().union(*words)
        unseen = distinct.difference(self.row)
        if len(self.row) + len(unseen) > MEMO_WORDS:
            self.row, self.scores, unseen = {}, np.empty((0, self.languages)), distinct
        if unseen:
            self.add(sorted(unseen))
        find = self.row.__getitem__
        return np.array([self.scores[np.fromiter(map(find, x), dtype=np.int64, count=len(x))].sum(axis=0) for x in words])


@lru_cache(maxsize=1)
def word_scorer(packed: bytes) -> WordScorer:
    """The scorer of a pickled model, kept between a worker's tasks."""
    return WordScorer(pickle.loads(packed))


def code_points(words: list[str]) -> np.ndarray:
    """Words of one length as rows of code points."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4").reshape(len(words), -1).astype(np.uint64)


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)``: the likeliest language of each whole text and its share of the probability.

    A null text or one without letters is ``und`` with score 0. Nothing but
    the text is looked at.
    """
    if not model.languages:
        return documents.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    packed = pickle.dumps(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = word_scorer(packed)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = batch.slice(start, TEXTS_AT_ONCE)
                texts = [text if text and any(map(str.isalpha, text)) else "" for text in rows.column(1).to_pylist()]
                found = scorer.texts(texts)
                best = found.argmax(axis=1)
                score = 1 / np.exp(found - found.max(axis=1, keepdims=True)).sum(axis=1)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows.column(0),
                    "lang_pred": pa.array([model.languages[i] if text else UNDETERMINED for i, text in zip(best, texts)], pa.string()),
                    "score": pa.array(np.where([bool(text) for text in texts], score, 0.0))})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def identify_held_out(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """Languages of all documents by a model that never saw a third of them.

    ``held_out`` marks that third: ids whose CRC-32, as decimal text, leaves 1
    when divided by 3.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = learn(documents.where(~held_out), folder)
    return identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
