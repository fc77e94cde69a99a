"""The pipeline keeps clean documents and each of its decisions takes effect."""

from __future__ import annotations

import os
import random
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

from corpus_pipeline import STAGES, known_language, run

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, path string, digest string, score string"


@pytest.fixture
def tables(spark, tmp_path):
    """Made-up documents: ten clean ones, copies, near copies, junk and a leaked question."""
    rng = random.Random(3)
    words = ["".join(rng.choices("aeioubcdfghlmnrst", k=rng.randint(2, 9))) for _ in range(900)]
    clean = [" ".join(rng.choices(words, k=80)) for _ in range(10)]
    leak = " ".join(rng.choices(words, k=30)) + ". The answer is a made up one."
    texts = [*clean, clean[0], clean[1] + " more", None, "", "1234 ---", f"{clean[2][:40]} {leak} and so on"]
    rows = [(k, t, "en", "s", len(t or ""), "x", "y", f"z{k}") for k, t in enumerate(texts)]
    rows += [rows[3], (None, clean[4], None, None, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak), (2, None), (None, "")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    given, left = {tuple(r) for r in docs.collect()}, []
    for name, stage in STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, tables).collect(), docs.schema)
        assert {tuple(r) for r in docs.collect()} <= given
        left.append((name, sorted((r.doc_id for r in docs.collect()), key=lambda i: (i is None, i))))
    assert left == [
        ("language", [0, 1, 2, 3, 3, 4, 5, 6, 7, 8, 9, 10, 11, 15, None]),
        ("exact_copies", [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 15]),
        ("near_copies", [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 15]),
        ("benchmark_leaks", [1, 2, 3, 4, 5, 6, 7, 8, 9, 10]),
    ]


def test_run(spark, tables):
    packed = run(spark, tables)
    assert {r.doc_id for r in packed.collect()} == set(range(1, 11))


def test_stages_take_an_empty_table(spark, tables):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in STAGES:
        assert stage(spark, docs, tables).count() == 0


def test_only_known_languages_stay(spark, data_root):
    """Random letters and Polish, both made up for the test, go; every labelled document stays."""
    rng = random.Random(4)
    letters = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(60)) for _ in range(20)]
    polish = "Wczoraj wieczorem poszliśmy z przyjaciółmi nad rzekę, żeby zobaczyć zachód słońca i porozmawiać o wszystkim, co się wydarzyło."
    clean = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang").where("text RLIKE '[a-zA-Z]'")
    other = spark.createDataFrame([(-k, t, None) for k, t in enumerate([*letters, polish], 1)], "doc_id long, text string, lang string")
    kept = known_language(spark, clean.unionByName(other), "")
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in clean.collect())
