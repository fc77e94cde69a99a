"""Periodic runs, compared with trying every period at every place."""

from __future__ import annotations

import random

from ballotwise.llm.runs import find_runs


def runs_by_trial(words: list[str], least_length: int, least_copies: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                if i - start >= period:
                    found.setdefault((start, i + period), period)
                start = i + 1
    runs = [(s, e - s, p) for (s, e), p in found.items() if e - s >= max(least_length, least_copies * p)]
    return sorted(runs, key=lambda r: (r[0], r[2]))


def made_up_texts(seed: int, count: int) -> list[str]:
    """Words of small alphabets, many of which repeat a stretch to the end."""
    rng = random.Random(seed)
    texts = []
    for _ in range(count):
        words = [rng.choice("abcdé"[: rng.choice([1, 2, 3, 5])]) for _ in range(rng.randint(0, 60))]
        if words and rng.random() < 0.5:
            start = rng.randrange(len(words))
            period = 1 + rng.randrange(max(1, (len(words) - start) // 3))
            words = words[:start] + [words[start + i % period] for i in range(len(words) - start)]
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    return texts


def check(spark, rows, least_length=6, least_copies=4):
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = find_runs(docs, least_length, least_copies).collect()
    texts = dict(row[:2] for row in rows)
    assert sorted((r["doc_id"] is None, r["doc_id"]) for r in found) == sorted((r[0] is None, r[0]) for r in rows)
    for row in found:
        words = (texts[row["doc_id"]] or "").replace("\n", " ").replace("\t", " ").split(" ")
        words = [w for w in words if w]
        runs = runs_by_trial(words, least_length, least_copies)
        assert [tuple(r) for r in row["runs"]] == runs
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_equal_trying_every_period(spark):
    check(spark, [(k, t, "own") for k, t in enumerate(made_up_texts(1, 400))])


def test_short_runs_of_two_copies(spark):
    check(spark, [(k, t, "own") for k, t in enumerate(made_up_texts(2, 200))], 2, 2)


def test_odd_rows(spark):
    long_text = "a b c " * 20_000
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n\t", "x"), (None, "no no no no no no", "x"), (5, "a a " * 6, "x"), (5, "a a " * 6, "x")]
    check(spark, rows)
    docs = spark.createDataFrame([(1, long_text)], "doc_id long, text string")
    assert [tuple(r) for r in find_runs(docs).first()["runs"]] == [(0, 60_000, 3)]
    assert find_runs(docs.where("doc_id = 0")).collect() == []
