"""Repeated lines against comparing every two lines."""

import random
import re

import numpy as np
import pyarrow as pa

from quarry.llm import lines
from quarry.llm.lines import PLAIN, Contents, edit_distance, line_keys, line_spans, meetings, remove_repeated_lines
from quarry.llm.words import Words
from tests.llm.conftest import WORDS


def test_groups_equal_comparing_all_lines(spark):
    chosen = random.Random(6)
    lines = []
    for _ in range(60):
        words = chosen.choices(WORDS, k=chosen.choice([3, 5, 6, 9, 14, 30]))
        lines.append(" ".join(words))
        for _ in range(chosen.randint(0, 5)):  # changed copies, some of copies, some too far from the first
            for _ in range(chosen.randint(0, max(1, len(words) // 6))):
                at = chosen.randrange(len(words))
                words[at:at + 1] = chosen.choice([[], [chosen.choice(WORDS)], [words[at], chosen.choice(WORDS)]])
            lines.append(chosen.choice([str.upper, str.title, str])(" ".join(words)) + chosen.choice(["", ".", "!"]))
    chosen.shuffle(lines)
    documents = ["\n".join(lines[i:i + 7]) for i in range(0, len(lines), 7)]
    plain = [re.findall("[a-z]+", line.lower()) for line in lines]
    group = list(range(len(lines)))
    for a in range(len(lines)):
        for b in range(a):
            if all(len(x) >= 5 or len(" ".join(x)) >= 15 for x in (plain[a], plain[b])) and 5 * edit_distance(plain[a], plain[b]) <= max(len(plain[a]), len(plain[b])):
                group = [group[b] if x == group[a] else x for x in group]
    first = {label: group.index(label) for label in set(group)}
    expected = ["\n".join(lines[j] for j in range(i, min(i + 7, len(lines))) if first[group[j]] == j) for i in range(0, len(lines), 7)]
    found = remove_repeated_lines(spark.createDataFrame(list(enumerate(documents)), "doc_id long, text string"))
    assert [row.text for row in sorted(found.collect())] == expected
    assert len(set(group)) < len(lines) - 50


def test_similar_lines_share_one_of_few_keys():
    chosen = random.Random(3)
    for size in [5, 9, 10, 14, 26, 60, 200]:
        words = chosen.choices(WORDS, k=size)
        repeated = words[:2] * (size // 2) + words[:size % 2]
        for line in (words, repeated):
            changed = ["changed" if i % 5 == 4 else word for i, word in enumerate(line)]
            texts = Words(pa.array([" ".join(line) + "\n" + " ".join(changed)]), PLAIN)
            _, _, start, end = line_spans(texts)
            keys, count = line_keys(texts.hashes(), start, end)
            assert max(count) <= 20
            assert set(keys[:count[0]].tolist()) & set(keys[count[0]:].tolist())


def test_lines_of_unlike_length_do_not_meet(spark):
    start = "one two three four five six seven"
    texts = [start, f"{start} eight", f"{start} {' '.join(WORDS[:20])}"]
    met = meetings(spark.createDataFrame([(x,) for x in texts], "text string"))
    assert met.select("same").distinct().count() == 2


def test_pairs_compared_at_once_equal_their_edit_distance(monkeypatch):
    chosen = random.Random(4)
    found = []
    for _ in range(300):
        words = [chosen.randrange(40) for _ in range(chosen.choice([1, 5, 12, 40]))]
        found.append(words)
        other = list(words)
        for _ in range(chosen.randint(0, len(words) // 3)):
            at = chosen.randrange(len(other) + 1)
            other[at:at + chosen.randint(0, 1)] = chosen.choice([[], [chosen.randrange(40)]])
        found.append(other or [1])
    contents = Contents(pa.chunked_array([pa.array([np.array(x, np.uint32).tobytes() for x in found])]))
    a, b = np.arange(0, 600, 2), np.arange(1, 600, 2)
    expected = [5 * edit_distance(x, y) <= max(len(x), len(y)) for x, y in zip(found[::2], found[1::2])]
    called = []
    monkeypatch.setattr(lines, "edit_distance", lambda x, y: called.append(1) or edit_distance(x, y))
    assert contents.similar(a, b).tolist() == expected
    assert len(called) < 100
