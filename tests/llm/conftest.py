"""Small documents with everything that real ones hold."""

from __future__ import annotations

import random

import pytest

#: Names that operators use for their own columns.
CLASHING = "doc_id long, text string, lang string, source string, n_chars long, id string, size int, same int, n_words string, component long, n_removed long, _doc int"

WORDS = ["".join(x) for x in zip("abcdefghij" * 30, "klmnopqrst" * 30, "uvwxyz" * 50)]


def sentence(chosen: random.Random, words: int) -> str:
    return " ".join(chosen.choice(WORDS) + str(chosen.randint(0, 99)) for _ in range(words))


def frame(spark, texts):
    """Documents with these texts, ids from 0, and columns whose names clash."""
    rows = [(i, t, "en" if i % 3 else None, None, len(t or ""), "x", 1, 2, "w", 3, 4, 5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, CLASHING)


@pytest.fixture(scope="session")
def texts():
    """Null, empty and blank texts, copies, near copies, shared passages, repeated lines and one very long text."""
    chosen = random.Random(11)
    base, passage = sentence(chosen, 240), sentence(chosen, 70)
    near = [base.replace(word, "changed", 1) for word in base.split()[3:60:9]]
    lines = [f"{sentence(chosen, 12)}\nThis very line, with its 1 number, repeats.\n{sentence(chosen, 12)}" for _ in range(4)]
    return [None, "", " \n\t ", "one", "one two", base, base, *near, base.upper(), *lines,
            *(f"{sentence(chosen, 30)}\n{passage} {sentence(chosen, 20)}" for _ in range(5)),
            sentence(chosen, 60_000), "é ö\x0b日本 " * 30, *(sentence(chosen, 80) for _ in range(10))]
