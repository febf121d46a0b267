"""Operators on documents against brute-force versions, on odd rows and on none."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import jaccard, lines, packing, quality, sharding, substrings
from quarry.llm.encoding import vocabulary_file
from tests.llm.conftest import WORDS, frame, sentence


def split(text):
    return (text or "").encode().split()


def components(ids, links):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_copied_passages_equal_brute_force(spark, texts):
    first = {}
    for i, text in enumerate(texts):
        words = split(text)
        for at in range(len(words) - 49):
            first.setdefault(tuple(words[at:at + 50]), i)
    for row in substrings.copied_word_report(frame(spark, texts)).collect():
        words = split(texts[row.doc_id])
        gone = {at + k for at in range(len(words) - 49) if first[tuple(words[at:at + 50])] < row.doc_id for k in range(50)}
        kept = b" ".join(word for k, word in enumerate(words) if k not in gone)
        assert (row.n_words, row.n_removed, row.kept_sha256) == (len(words), len(gone), hashlib.sha256(kept).hexdigest())


@pytest.mark.parametrize("gram, percent", [(3, 90), (5, 80)])
def test_similar_documents_equal_brute_force(spark, texts, gram, percent):
    def grams(text):
        words = [bytes(b + 32 if 65 <= b <= 90 else b for b in word) for word in split(text)]
        return {tuple(words[i:i + gram]) for i in range(max(1, len(words) - gram + 1))} if words else set()

    sets = [grams(text) for text in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = components(range(len(sets)), links)
    rows = jaccard.similar_documents(frame(spark, texts), gram, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), expected[i]) for i, s in enumerate(sets)}
    kept = jaccard.keep_one_of_each(frame(spark, texts), gram, percent)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in expected if expected[i] == i)


@pytest.mark.parametrize("percent", [80, 90])
def test_joined_sets_connect_what_similar_pairs_connect(percent):
    draw = np.random.default_rng(percent)
    sets = []
    for size in (3, 9, 10, 17, 18, 25, 60, 200):
        base = draw.integers(0, 2**63, size, dtype=np.uint64)
        for _ in range(10):
            kept = base[draw.random(size) > draw.random() * 0.12]
            sets.append(np.unique(np.concatenate([kept, draw.integers(0, 2**63, draw.integers(0, 1 + size // 15 + 1), dtype=np.uint64)])))
    pairs = [(a, b) for a in range(len(sets)) for b in range(a)
             if len(sets[a]) and 100 * len(np.intersect1d(sets[a], sets[b])) >= percent * len(np.union1d(sets[a], sets[b]))]
    found = list(jaccard.join_sets(np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])]), percent))
    assert {tuple(sorted(x)) for x in found} <= {tuple(sorted(x)) for x in pairs}
    assert components(range(len(sets)), found) == components(range(len(sets)), pairs)


@pytest.mark.parametrize("variants", [2, 10, 30, 200])
def test_variants_of_a_short_text_link_to_it_in_any_order(variants):
    """Each text is the last one and a word more: similar to it, but not to the others."""
    short = " ".join(WORDS[:12])
    texts = [*(f"{short} last{i}" for i in range(variants)), short]
    members, first = jaccard.gram_sets(pa.array(texts), 3)
    sets = [set(members[a:b].tolist()) for a, b in zip(first[:-1], first[1:])]
    similar = [(a, b) for b in range(len(sets)) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    assert similar == [(a, variants) for a in range(variants)]
    ids = range(len(texts))
    assert components(ids, jaccard.join_sets(members, first, 90)) == components(ids, similar)


def test_large_families_are_joined_in_chunks(spark, texts, monkeypatch):
    expected = sorted(map(tuple, jaccard.similar_documents(frame(spark, texts)).collect()))
    monkeypatch.setattr(jaccard, "CHUNK_MEMBERS", 300)
    assert sorted(map(tuple, jaccard.similar_documents(frame(spark, texts)).collect())) == expected


def test_repeated_lines_keep_their_first_occurrence(spark, texts):
    changed = "A much longer line that somebody changed a little here, " + " ".join(f"w{chr(97 + i)}" for i in range(26)) * 2
    extra = [*texts, changed, "own words of this document here\n" + changed.replace("little", "LITTLE!"), changed.replace("wb", "wq", 1)]
    rows = {r.doc_id: r for r in lines.remove_repeated_lines(frame(spark, extra)).collect()}
    assert len(rows) == len(extra)
    assert rows[0].text is None and rows[0].n_lines == 0 and rows[1].text == "" and rows[1].n_lines == 1
    holders = [i for i, t in enumerate(extra) if t and "This very line" in t]
    assert [i for i in holders if "This very line" in rows[i].text] == holders[:1]
    assert rows[len(extra) - 2].text == "own words of this document here"
    assert rows[texts.index(texts[5]) + 1].text == ""  # a whole copy
    for i, text in enumerate(extra):
        if not rows[i].n_removed:
            assert rows[i].text == text


@pytest.mark.parametrize("share", [0, 0.2])
def test_changed_lines_are_found_at_every_length(spark, share):
    """One word changed, or as many as the similarity allows."""
    chosen, texts, lengths = random.Random(5), [], []
    for length in (5, 6, 8, 10, 15, 20, 35, 50, 100):
        for _ in range(20):
            words = [x.strip("0123456789") * chosen.randint(1, 3) + chosen.choice(WORDS) for x in sentence(chosen, length).split()]
            changed = list(words)
            for at in chosen.sample(range(length), max(1, int(share * length))):
                changed[at] = chosen.choice(["new", "replacement" * 3])
            texts += [" ".join(words), " ".join(changed)]
            lengths += [length, length]
    removed = {r.doc_id: r.n_removed for r in lines.remove_repeated_lines(frame(spark, texts)).collect()}
    found = Counter(lengths[i] for i in range(1, len(texts), 2) if removed[i])
    assert found == {length: 20 for length in lengths}
    assert not any(removed[i] for i in range(0, len(texts), 2))


def test_short_lines_count_by_their_characters(spark):
    notices = ["All rights reserved.", "この文章はすべての文書に出てくる決まり文句です。", "Terms, and conditions"]
    honest = ["Yes.", "Chapter 2", "はい。", "He said no."]
    texts = ["\n".join([*notices, *honest]), "\n".join([*honest, *(x.upper() for x in notices)]), "Terms and the new conditions\nTerms and new conditions"]
    rows = {r.doc_id: r for r in lines.remove_repeated_lines(frame(spark, texts)).collect()}
    assert rows[0].text == texts[0] and rows[1].text == "\n".join(honest)
    assert rows[2].text == "Terms and the new conditions"  # four words of five


def test_edit_distance():
    table = {("", ""): 0, ("abc", ""): 3, ("kitten", "sitting"): 3, ("flaw", "lawn"): 2, ("aaaa", "aa"): 2, ("ab", "ba"): 2}
    assert all(lines.edit_distance(a.encode(), b.encode()) == n == lines.edit_distance(b.encode(), a.encode()) for (a, b), n in table.items())


def test_pieces_fill_sequences_without_gaps(spark, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary_file(packing.WORD_VOCABULARY))
    tokenizer.encode_special_tokens = True
    rows = packing.pack_documents(frame(spark, texts)).collect()
    pieces = packing.token_pieces(frame(spark, texts), with_ids=True).collect()
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.piece)
        ids = b"".join(p.ids for p in own)
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(p.length == packing.CAPACITY for p in own[:-1]) and [p.start for p in own] == [k * packing.CAPACITY for k in range(len(own))]
    assert sorted((r.doc_id, r.piece, r.length, r.ids_crc32) for r in rows) == sorted((p.doc_id, p.piece, p.length, p.ids_crc32) for p in pieces)
    filled = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled.get(row.sequence_id, 0)
        filled[row.sequence_id] = row.offset + row.length
    assert max(filled.values()) <= packing.CAPACITY
    assert len(filled) <= -(-sum(filled.values()) // packing.CAPACITY) + 1


@pytest.mark.parametrize("times", [1, 1000])
def test_packed_histograms_hold_every_piece(times):
    draw = np.random.default_rng(1)
    counts = {int(k): int(v) * times for k, v in zip(*np.unique(np.minimum(2048, draw.lognormal(5.5, 1.2, 3000).astype(int) + 1), return_counts=True))}
    packed = packing.pack_histogram(counts)
    held = Counter()
    for filled, n in packed.items():
        assert sum(filled) <= 2048
        for length in filled:
            held[length] += n
    assert held == counts
    assert packed.total() <= 1.002 * sum(k * v for k, v in counts.items()) / 2048 + 1


def test_shards_are_even_and_keep_copies_together(spark, texts):
    many = [*texts, *(f"{i} " * (i % 50) for i in range(2000))]
    rows = sharding.shard_documents(frame(spark, many), shards=7).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(many)))
    sizes, slots, shard_of = Counter(), {}, {}
    for r in rows:
        assert r.size == len((many[r.doc_id] or "").encode()) + 16
        assert shard_of.setdefault(many[r.doc_id], r.shard) == r.shard
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    rest = sorted(sizes.values())[:-1]  # one text is longer than a shard
    assert len(sizes) == 7 and max(rest) - min(rest) <= 100


def test_many_buckets_are_combined_level_by_level(spark):
    groups = spark.range(500).selectExpr("id", "id * 7 % 101 + 1 as size")
    placed = {r.id: r.shard for r in sharding.shard_groups(groups, shards=5, bucket=12).collect()}
    sums = Counter()
    for i, shard in placed.items():
        sums[shard] += i * 7 % 101 + 1
    assert len(placed) == 500 and max(sums.values()) - min(sums.values()) <= 20


def test_quality_counts_and_verdicts(spark, texts):
    noisy = ["### $$$ word &&& %%% " * 20 + f"{i} " + " ".join(f"u{i}x{k}" for k in range(60)) for i in range(5)]
    repeated = ["again and again the very same eight words " * 9]
    clean = [" ".join(f"plain{i}x{k}" for k in range(40)) for i in range(900)]
    every = [*texts, *noisy, *repeated, *clean]
    documents = frame(spark, every).withColumn("lang", documents_language(len(texts)))
    labels = spark.createDataFrame([(i, 1, 0) for i in range(len(every) - 900, len(every))] + [(10**9, 1, 0), (0, None, None)],
                                   "doc_id long, quality int, toxic int")
    rows = {r.doc_id: r for r in quality.judge(documents, labels).collect()}
    assert len(rows) == len(every)
    for i, text in enumerate(every[:len(texts) + 20]):
        words = split(text)
        windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        again = {k + j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(8)}
        own = [x for x in (text or "").split("\n") if x.encode().split()]
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_symbols, rows[i].n_dup_lines, rows[i].n_repeat_words) == (
            len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text or ""), len(own) - len(set(own)), len(again))
        assert rows[i].base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words))
    assert not any(rows[i].kept for i in range(len(texts), len(texts) + 6))
    assert all(rows[i].kept for i in range(len(every) - 900, len(every)))
    kept = quality.keep_good(documents, labels)
    assert kept.columns == documents.columns and kept.count() == sum(r.kept for r in rows.values())


def documents_language(unlabelled: int):
    from pyspark.sql import functions as F

    return F.when(F.col("doc_id") >= unlabelled, "en")


def test_cutoffs_need_enough_labels_and_few_rejections(spark):
    from math import comb

    rows = spark.createDataFrame([("few", 0.0)] * 50 + [("many", 0.0)] * 1500 + [("noisy", 0.25)] * 60 + [("noisy", 0.0)] * 1500,
                                 "stratum string, severity double")
    assert {r.stratum: r.cutoff for r in quality.choose_cutoffs(rows).collect()} == {"many": 0.1, "noisy": 0.3}
    tail = spark.range(1).select(quality.log_binomial_tail(*(quality.F.lit(x).cast("bigint") for x in (300, 4)), 0.03)).first()[0]
    assert np.exp(tail) == pytest.approx(sum(comb(300, k) * 0.03**k * 0.97**(300 - k) for k in range(5)))


def test_strata_rarely_lose_more_good_documents_than_allowed(spark):
    chosen = np.random.default_rng(5)
    # Made-up severities: 3 % of good documents reach 0.5 and 0.5 % reach 0.8, so that cutoffs up to 0.5 break a risk of 1 %.
    trials = 300
    draws = chosen.random((trials, 700))
    severities = np.where(draws < 0.005, 0.8, np.where(draws < 0.03, 0.5, 0.0))
    rows = spark.createDataFrame([(f"{t}", float(x)) for t in range(trials) for x in severities[t]], "stratum string, severity double")
    # One family of tests for each stratum: a doubt of 0.05 for each of them.
    cutoffs = [r.cutoff for r in quality.choose_cutoffs(rows, doubt=0.05 * trials).collect()]
    assert sum(x <= 0.5 for x in cutoffs) <= 0.05 * trials < len(cutoffs)


def test_empty_tables(spark):
    none = frame(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for made in (substrings.remove_copied(none), lines.remove_repeated_lines(none), jaccard.similar_documents(none),
                 packing.pack_documents(none), sharding.shard_documents(none), quality.judge(none, labels)):
        assert made.count() == 0
