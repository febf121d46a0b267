"""Phrases against counting every phrase one by one."""

import random
import re
from collections import Counter, defaultdict

import pytest

from quarry.llm.phrases import top_phrases


def expected(rows, top, longest, least):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            counts[lang].update(tuple(found[i:i + size]) for size in range(1, longest + 1) for i in range(len(found) - size + 1))
    result = []
    for lang, f in counts.items():
        candidates = {phrase: a for phrase, a in f.items() if len(phrase) > 1 and a >= least}
        kept = []
        for phrase, a in candidates.items():
            if any(len(x) > len(phrase) and 100 * b >= 50 * a and any(x[i:i + len(phrase)] == phrase for i in range(len(x))) for x, b in candidates.items()):
                continue
            score, _, l, r = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
            kept.append((-score, -a, " ".join(phrase).encode(), l, r))
        result += [(lang, rank, phrase.decode(), -a, l, r, words[lang], -score) for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1)]
    return sorted(result)


def random_rows(seed, count=400):
    chosen = random.Random(seed)
    vocabulary = ["the", "The", "of", "new", "york", "New", "York", "é", "É", "日本", "x\x1cy", "z\xa0z", *(f"w{i}" for i in range(40))]
    gaps = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", "\r\n", " - ", "\x0b", "!"]
    weights = [9, 5, 7, *[3] * 9, *[1] * 40]
    rows = [(chosen.choice(["en", "en", "en", "de", None, "und"]), "".join(w + chosen.choice(gaps) for w in chosen.choices(vocabulary, weights, k=chosen.randint(0, 60)))) for _ in range(count)]
    return rows + [("en", None), (None, None), ("fr", ""), ("de", " .,\n"), ("it", "one two three " * 5000), ("es", "solo"), *[("en", "an exact copy of this text, every time")] * 30]


@pytest.mark.parametrize("in_group, longest", [(500_000, 3), (200, 3), (400, 4)])
def test_equals_counting_every_phrase(spark, in_group, longest):
    rows = random_rows(in_group)
    frame = spark.createDataFrame([(lang, text, i, "clash", "clash") for i, (lang, text) in enumerate(rows)], "lang string, text string, n long, phrase string, _lang string")
    found = top_phrases(frame.repartition(5), top=40, longest=longest, in_group=in_group)
    assert sorted(tuple(row) for row in found.collect()) == expected(rows, 40, longest, 10)


def test_no_rows(spark):
    assert top_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0
