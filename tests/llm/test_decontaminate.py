"""Benchmark leaks against scoring every item for every passage."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from ballotwise.llm.decontaminate import find_leaks

THRESHOLD, OVERLAP, SHINGLE = 0.7, 0.8, 5


def _words(text):
    return re.findall(r"[a-z0-9]+", (text or "").lower())


def _shared(part, passage):
    size = min(SHINGLE, len(part))
    own = [part[k : k + size] for k in range(len(part) - size + 1)] if part else []
    held = {tuple(passage[k : k + size]) for k in range(len(passage) - size + 1)}
    return sum(tuple(s) in held for s in own) / len(own) if own else 1.0


def _plain(docs, items):
    """(doc_id, item_id) of every row whose passages hold an item; passages overlap by half."""
    items = [(i, _words(q), _words(a)) for i, q, a in items if _words(q) or _words(a)]
    counts = [Counter(q + a) for _, q, a in items]
    frequency = Counter(t for c in counts for t in c)
    longest, mean = max(c.total() for c in counts), sum(c.total() for c in counts) / len(counts)

    def weight(t, c):
        idf = math.log(1 + (len(items) - frequency[t] + 0.5) / (frequency[t] + 0.5))
        return idf * c[t] * 2.2 / (c[t] + 1.2 * (0.25 + 0.75 * c.total() / mean))

    found = []
    for doc_id, text in docs:
        words, held = _words(text), set()
        for start in range(0, len(words), longest):
            passage = words[start : start + 2 * longest]
            terms = set(passage)
            for (item_id, question, answer), c in zip(items, counts):
                score = sum(weight(t, c) for t in c if t in terms) / sum(weight(t, c) for t in c)
                if score >= THRESHOLD and min(_shared(question, passage), _shared(answer, passage)) >= OVERLAP:
                    held.add(item_id)
        found += [(doc_id, item_id) for item_id in held]
    return found


def test_equals_scoring_every_item(spark):
    """Documents and items are made up: whole, cut, shuffled and slightly edited items among common words."""
    rng = random.Random(11)
    vocabulary = [f"w{k}" for k in range(300)]

    def text(n):
        return rng.choices(vocabulary, [1 / (k + 1) for k in range(300)], k=n)

    items = [(k, " ".join(text(rng.randint(3, 30))) + "?", " ".join(text(rng.randint(0, 6)))) for k in range(150)]
    items += [(200, None, None), (201, "", "..."), (202, None, "only an answer of some seven words"), (203, items[0][1].upper(), items[0][2])]
    docs = [(900, None), (901, ""), (902, "!!"), (None, f"{items[5][1]} {items[5][2]}")]
    for k in range(200):
        _, question, answer = items[rng.randrange(150)]
        own = f"{question} {answer}".split()
        if k % 4 == 1:
            own = own[: int(len(own) * rng.uniform(0.5, 1))]
        elif k % 4 == 2:
            rng.shuffle(own)
        elif k % 4 == 3:
            own[rng.randrange(len(own))] = "edited"
        docs.append((k, " ".join(text(rng.randint(0, 90)) + own + text(rng.randint(0, 90)))))
    docs += [docs[4], (903, "x " * 150_000 + items[7][1] + " " + items[7][2] + " y" * 10)]
    found = find_leaks(
        spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, item_id string"),
        spark.createDataFrame(items, "item_id long, question string, answer string"),
        THRESHOLD, OVERLAP, SHINGLE,
    ).collect()
    expected = _plain(docs, items)
    assert sorted(map(repr, ((r.doc_id, r.item_id) for r in found))) == sorted(map(repr, expected))
    assert len(expected) > 50
    assert (903, 7) in expected


def test_no_items_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some text", "")], "item_id long, question string, answer string")
    assert find_leaks(docs, items.limit(0)).count() == 0
    assert find_leaks(docs.limit(0), items).count() == 0
