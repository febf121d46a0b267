"""Aligned tokens against both tokenizer libraries run on whole texts."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quarry.llm.alignment import BYTE_FILE, PIECE_FILE, Aligner, align_column, link_report
from quarry.llm.encoding import byte_characters, vocabulary_file
from tests.llm.conftest import frame

PARTS = ["a", "s", "'s", " ", " ", "  ", "\n", "\t", "\r", "é", "é", "日本", "1", "23", "!!", "\x1c", "\x85", " ", "<|endoftext|>", "<s>", "the", "Thing",
         "aaaa", "'ll", ",", "😀", "ß", "word, ", "\x00", "▁", "ﬁ"]


@pytest.fixture(scope="module")
def libraries():
    tokenizer = Tokenizer.from_str(vocabulary_file(BYTE_FILE))
    tokenizer.encode_special_tokens = True
    return tokenizer, SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE))


def groups_of(text, libraries):
    """Both id lists, cut wherever both have covered the same bytes."""
    if not text:
        return []
    tokenizer, pieces = libraries
    byte = {shown: value for value, shown in enumerate(byte_characters())}
    a = [(i, bytes(byte[c] for c in tokenizer.id_to_token(i))) for i in tokenizer.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, Aligner.piece_bytes(pieces.id_to_piece(i))) for i in pieces.encode(text)]
    if not b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
        return []
    groups, some_a, some_b, ahead = [], [], [], 0
    while a or b or some_a:
        if ahead == 0 and some_a:
            groups.append((some_a, some_b))
            some_a, some_b = [], []
        elif ahead <= 0:
            i, token = a.pop(0)
            some_a.append(i)
            ahead += len(token)
            while ahead > 0:
                i, token = b.pop(0)
                some_b.append(i)
                ahead -= len(token)
    return groups


def random_texts(count):
    chosen = random.Random(8)
    return ["".join(chosen.choices(PARTS, k=chosen.randint(0, 25))) for _ in range(count)]


def test_groups_equal_whole_texts(spark, libraries, texts):
    rows = [*texts[:14], "x" * 3000, " ", "  a", "a ", "a \n b", "word " * 900, *random_texts(3000)]
    found = align_column(frame(spark, rows)).collect()
    assert len(found) == len(rows)
    for row in found:
        assert [(x.a, x.b) for x in row.groups] == groups_of(rows[row.doc_id], libraries), repr(rows[row.doc_id])


def test_report_equals_links_counted_one_by_one(spark, libraries, texts):
    rows = [*texts[:14], "ab" * 40, "é日本 " * 20, *random_texts(400)]
    aligned = [groups_of(text, libraries) for text in rows]
    links = [Counter((i, j) for a, b in groups for i in a for j in b) for groups in aligned]
    documents = Counter(pair for found in links for pair in found)
    most = defaultdict(int)
    for (i, _), n in documents.items():
        most[i] = max(most[i], n)
    found = {row.doc_id: row for row in link_report(frame(spark, rows).repartition(3), block_links=300).collect()}
    assert len(found) == len(rows)
    for doc, groups in enumerate(aligned):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert tuple(found[doc]) == (
            doc, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(links[doc].values()),
            sum(times for pair, times in links[doc].items() if documents[pair] == most[pair[0]]),
            sum(times * documents[pair] for pair, times in links[doc].items()),
            hashlib.sha256(written.encode()).hexdigest() if groups else "")


def test_no_rows_and_no_tokens(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert link_report(empty).count() == align_column(empty).count() == 0
    assert tuple(link_report(spark.createDataFrame([(1, None)], "doc_id long, text string")).first()) == (1, 0, 0, 0, 0, 0, 0, "")
