"""Byte-level BPE: texts to token ids and ids back to bytes, with the characters each token covers.

The vocabulary is a rank file: one line per token, its bytes in base64 and
its rank. The tokenizers library does the merging; it works on characters,
so every byte stands as one printable character (the byte table) while
texts are encoded, and decoding reverses that table.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.encoding import TEXTS_AT_ONCE, byte_characters, encode_texts, vocabulary_file

#: How texts are cut before merging: contractions, letters, numbers, other symbols, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANK_FILE = "byte_bpe_50k.tiktoken"

#: SPLIT_PATTERN always cuts before a space that a visible character follows.
CHUNK_START = re.compile(r"(?= \S)")
LAST_SPACE = re.compile(r" (?!\S)")


def chunks(text: str) -> list[str]:
    """The text cut before every space that a visible character follows."""
    if LAST_SPACE.search(text):
        return CHUNK_START.split(text)
    first, *rest = text.split(" ")
    return [first, *[" " + chunk for chunk in rest]]


def read_ranks(content: str) -> dict[bytes, int]:
    """Token bytes and ranks from the text of a rank file."""
    pairs = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


@lru_cache(maxsize=2)
def tokenizer_json(content: str) -> str:
    """A tokenizers definition that merges by the ranks of a rank file.

    Ranks say which joined tokens come first, not from which halves, so every
    way of cutting a token in two known tokens becomes a merge of its rank.
    """
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    ranks = read_ranks(content)
    shown = byte_characters()
    name = {token: "".join(shown[byte] for byte in token) for token in ranks}
    merges = [(name[token[:cut]], name[token[cut:]])
              for token in sorted(ranks, key=ranks.__getitem__)
              for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks]
    tokenizer = Tokenizer(models.BPE(vocab={name[token]: rank for token, rank in ranks.items()}, merges=merges))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer.to_str()


@lru_cache(maxsize=2)
def token_bytes(content: str) -> np.ndarray:
    """The bytes of each token id, as an array of objects."""
    ranks = read_ranks(content)
    table = np.full(max(ranks.values()) + 1, b"", dtype=object)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def character_spans(ids: bytes, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and one-past-last character of each token in the decoded text.

    A token that holds only a part of a character's bytes covers that whole
    character, so neighbours that share a split character overlap by one.
    """
    tokens = table[np.frombuffer(ids, dtype="<u4")].tolist()
    data = np.frombuffer(b"".join(tokens), dtype=np.uint8)
    ends = np.cumsum([len(token) for token in tokens], dtype=np.int64)
    if not len(ends):
        return ends, ends
    character = np.cumsum((data & 0xC0) != 0x80) - 1  # of each byte
    starts = np.concatenate([[0], ends[:-1]])
    return character[starts], character[ends - 1] + 1


def encode_column(documents: DataFrame, key: str = "doc_id", text: str = "text", folder: str | None = None,
                  rank_file: str = RANK_FILE, spans: bool = False) -> DataFrame:
    """``(key, n_tokens, ids)`` of every row; ``ids`` is binary, little-endian unsigned 32-bit.

    A null or empty text has no tokens. With ``spans``, ``char_starts`` and
    ``char_ends`` give the characters of each token. Other columns are
    ignored, whatever their names. There is no shuffle: texts are encoded
    where they are read.
    """
    content = vocabulary_file(rank_file, folder)
    definition = tokenizer_json(content)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = batch.slice(start, TEXTS_AT_ONCE)
                ids = encode_texts(rows.column(1).to_pylist(), chunks, definition)
                columns = {"key": rows.column(0), "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                           "ids": pa.array(ids, pa.binary())}
                if spans:
                    found = [character_spans(x, token_bytes(content)) for x in ids]
                    for i, name in enumerate(("char_starts", "char_ends")):
                        columns[name] = pa.array([x[i] for x in found], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_pydict(columns)

    kind = documents.schema[key].dataType.simpleString()
    schema = f"key {kind}, n_tokens bigint, ids binary" + ", char_starts array<bigint>, char_ends array<bigint>" * spans
    return documents.select(F.col(key), F.col(text)).mapInArrow(encode, schema).withColumnRenamed("key", key)


def decode_column(encoded: DataFrame, key: str = "doc_id", ids: str = "ids", folder: str | None = None,
                  rank_file: str = RANK_FILE) -> DataFrame:
    """The rows with ``decoded``, the bytes that their ids stand for; a null ``ids`` gives null.

    Bytes, not text: any run of ids can be decoded, also one that begins or
    ends within a character. Whole texts come back exactly.
    """
    content = vocabulary_file(rank_file, folder)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(content)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = batch.slice(start, TEXTS_AT_ONCE)
                decoded = [None if x is None else b"".join(table[np.frombuffer(x, dtype="<u4")].tolist())
                           for x in (value.as_py() for value in rows.column(at))]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(decoded, pa.binary())],
                                                 names=[*rows.schema.names, "decoded"])

    at = encoded.columns.index(ids)
    kept = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in encoded.schema)
    return encoded.mapInArrow(decode, f"{kept}, decoded binary")


def text_digests(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """Per document: token count and SHA-256 of its ids and of the bytes decoded from them."""
    round_trip = decode_column(encode_column(documents, folder=folder), folder=folder)
    return round_trip.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                             F.sha2("decoded", 256).alias("decoded_sha256"))
