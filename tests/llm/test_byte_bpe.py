"""Byte-level BPE against the tiktoken library, and exact round trips."""

import random

import numpy as np
import pytest
import tiktoken

from quarry.llm.byte_bpe import RANK_FILE, SPLIT_PATTERN, character_spans, decode_column, encode_column, read_ranks, token_bytes
from quarry.llm.encoding import ChunkEncoder, vocabulary_file

PARTS = ["a", "s", "'s", " ", "  ", "\n", "\t", "é", "日本", "́", "1", "23", "!!", "\x1c", "\x85", " ", "<|endoftext|>",
         "the", "aaaa", "'ll", ",", "😀", "ß", "word, "]


@pytest.fixture(scope="module")
def reference():
    ranks = read_ranks(vocabulary_file(RANK_FILE))
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def random_texts(count):
    chosen = random.Random(5)
    return ["".join(chosen.choices(PARTS, k=chosen.randint(0, 30))) for _ in range(count)]


def test_equals_tiktoken_and_round_trips(spark, reference):
    texts = [None, "", "x" * 70000, "word " * 20000, *random_texts(3000)]
    rows = spark.createDataFrame([(i, t, "clash", i) for i, t in enumerate(texts)], "doc_id long, text string, ids string, key int")
    found = decode_column(encode_column(rows)).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == reference.encode_ordinary(text)
        assert row.n_tokens == len(row.ids) // 4
        assert row.decoded == text.encode()


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert decode_column(encode_column(empty)).count() == 0


def test_spans_cover_the_text_and_share_split_characters(spark):
    text = "naïve 😀😀 日本"
    row = encode_column(spark.createDataFrame([(1, text)], "doc_id long, text string"), spans=True).first()
    assert row.char_starts[0] == 0 and row.char_ends[-1] == len(text)
    table = token_bytes(vocabulary_file(RANK_FILE))
    for token, start, end in zip(np.frombuffer(row.ids, "<u4"), row.char_starts, row.char_ends):
        assert table[token] in text[start:end].encode()
    assert any(b == a for a, b in zip(row.char_starts, row.char_starts[1:]))
    assert [len(x) for x in character_spans(b"", table)] == [0, 0]


def test_a_small_memory_changes_no_ids():
    from quarry.llm.byte_bpe import chunks, tokenizer_json

    definition = tokenizer_json(vocabulary_file(RANK_FILE))
    texts = [chunks(t) for t in random_texts(500)]
    small, large = ChunkEncoder(definition, memo=5), ChunkEncoder(definition)
    assert [small.encode([t]) for t in texts] == [large.encode([t]) for t in texts]
