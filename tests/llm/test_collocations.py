"""Strong phrases, compared with counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from ballotwise.llm.collocations import find_collocations
from ballotwise.llm.hash_parts import FrequentItems


def collocations_by_counting(rows, least_count=10, most_words=3, top=2000, inside_percent=50):
    counts: dict[str, Counter] = {}
    for _, text, lang in rows:
        own = counts.setdefault("und" if lang is None else lang, Counter({(): 0}))
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", lower):
            words = re.findall("[^ \t]+", piece)
            own[()] += len(words)
            own.update(tuple(words[i : i + n]) for n in range(1, most_words + 1) for i in range(len(words) - n + 1))
    found = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least_count}
        hidden = set()
        for longer, a in frequent.items():
            for n in range(2, len(longer)):
                hidden |= {q for i in range(len(longer) - n + 1) if 100 * a >= inside_percent * own[q := longer[i : i + n]]}
        scored = []
        for p, a in frequent.items():
            if p not in hidden:
                score, _, l, r = min((1000000 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, own[()], -score))
    return sorted(found)


def check(spark, rows, **settings):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(5)
    found = sorted(tuple(r) for r in find_collocations(docs, **settings).collect())
    assert found == collocations_by_counting(rows, **settings)
    return found


def made_up_rows(seed: int, count: int) -> list[tuple]:
    """Random words, some of which often follow each other."""
    rng = random.Random(seed)
    words = ["New", "york", "é", "of", "the", "Times", "a\x00b", "x", *(f"w{k}" for k in range(40))]
    rows = []
    for k in range(count):
        text = ""
        for _ in range(rng.randint(0, 80)):
            text += rng.choice(["new york times", "of the", rng.choice(words), rng.choice(words)])
            text += rng.choice([" ", " ", " ", "\t", " , ", ".", "\n"])
        rows.append((k, text, rng.choice(["en", "de", None, "und"])))
    return rows


def test_collocations_equal_counting_all_phrases(spark):
    assert len(check(spark, made_up_rows(1, 300))) > 50


def test_longer_phrases_and_a_short_list(spark):
    check(spark, made_up_rows(2, 150), least_count=3, most_words=4, top=20, inside_percent=80)


def test_odd_rows(spark):
    rows = [(1, None, "en"), (2, "", None), (None, "Ho ho, " * 5000, "en"), (4, "a b " * 6, "x"), (4, "a b " * 6, "x")]
    check(spark, rows)
    assert check(spark, rows[:2]) == []
    assert find_collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_a_small_summary_keeps_every_frequent_item():
    rng = np.random.default_rng(5)
    for _ in range(20):
        items = np.concatenate([np.repeat(np.arange(50), 10), rng.integers(100, 1 << 31, 20_000)]).astype(np.uint32)
        rng.shuffle(items)
        summary = FrequentItems(threshold=10, capacity=len(items) // 10 + 1)
        for part in np.array_split(items, 40):
            keys, counts = np.unique(part, return_counts=True)
            summary.add(keys, counts.astype(np.uint8))
            summary._merge()
        assert summary.lost > 0
        assert len(summary.keys) <= summary.capacity
        assert set(range(50)) <= set(summary.frequent().tolist())
