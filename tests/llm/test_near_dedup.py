"""Near copies against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from ballotwise.llm.near_dedup import estimate_similarity, find_near_copies, sketch
from ballotwise.llm.queries import near_copies

SCHEMA = "doc_id long, text string, node string, row int"
_UPPER = re.compile("[A-Z]")


def plain(rows, shingle: int, percent: int) -> list[tuple]:
    """doc_id, set size and component of each row."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", _UPPER.sub(lambda m: m[0].lower(), text or ""))
        size = min(shingle, len(words))
        sets.append(frozenset(tuple(words[k : k + size]) for k in range(len(words) - size + 1)) if size else frozenset())
    root = list(range(len(rows)))

    def find(k: int) -> int:
        while root[k] != k:
            root[k] = k = root[root[k]]
        return k

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and min(len(a), len(b)) * 100 >= percent * max(len(a), len(b)) and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    least: dict[int, int] = {}
    for k, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[find(k)] = min(doc_id, least.get(find(k), doc_id))
    return [(doc_id, len(sets[k]), least.get(find(k))) for k, (doc_id, _) in enumerate(rows)]


def _found(frame) -> list[str]:
    return sorted(repr((r.doc_id, r.n_shingles, r.component_id)) for r in frame.collect())


def test_estimate_is_near_the_similarity():
    rng = np.random.default_rng(1)
    for shared in (0, 300, 800, 1000):
        pool = rng.integers(0, 1 << 63, 2000 - shared, dtype=np.uint64)
        sets = pool[:1000], pool[-1000:]
        a, b = (sketch(s)[None, :] for s in sets)
        n = np.array([1000])
        assert abs(estimate_similarity(a, b, n, n)[0] - shared / (2000 - shared)) < 0.15
        assert (sketch(np.concatenate(sets)) == np.maximum(a, b)).all()


def test_odd_rows_and_a_large_group(spark):
    rng = random.Random(7)
    words = [f"w{k}" for k in range(3000)]
    base = rng.choices(words, k=120)
    rows = []
    for k in range(400):
        text = [rng.choice(words) if rng.random() < 0.001 * (k % 60) else w for w in base]
        rows.append((k + 10, " ".join(text)))
    rows += [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, "ONE"), (5, "ONE"), (6, "one two"), (None, "one"), (None, "alone here now")]
    rows += [(7, "É x y z"), (8, "é x y z"), (9, "long text " * 30_000), (9, "the same id, another text")]
    found = find_near_copies(spark.createDataFrame([(*r, "clash", 0) for r in rows], SCHEMA), shingle=3, percent=85)
    assert _found(found) == sorted(map(repr, plain(rows, 3, 85)))
    groups = {(r.component_id, r.digest if r.n_shingles == 0 or r.component_id is None else None) for r in found.collect()}
    assert found.where("first").count() >= len({g[0] for g in groups})


def test_empty_table(spark):
    assert find_near_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_whole_table(spark, data_root):
    for scale in ("sf0.001", "odd"):
        rows = spark.read.parquet(f"{data_root}/{scale}/documents.parquet").select("doc_id", "text").collect()
        assert _found(near_copies(spark, f"{data_root}/{scale}")) == sorted(map(repr, plain(rows, 3, 85)))


def test_copies_that_are_only_like_their_original(spark):
    """The bands of the original have more sets than a partition."""
    rng = random.Random(5)
    base = [f"w{k}" for k in range(200)]
    rows = [(0, " ".join(base))]
    for k in range(1, 1500):
        edited = set(rng.sample(range(200), 19))
        rows.append((k, " ".join(f"c{k}x{i}" if i in edited else w for i, w in enumerate(base))))
    held = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "200"}
    before = {key: spark.conf.get(key) for key in held}
    for key, value in held.items():
        spark.conf.set(key, value)
    try:
        found = find_near_copies(spark.createDataFrame(rows, "doc_id long, text string"), shingle=1, percent=80).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert {r.component_id for r in found} == {0}


def test_pairs_among_pages_of_one_template(spark):
    """Any two pages are 0.786 alike, and each has one partner that is 0.818 alike."""
    template = " ".join(f"t{k}" for k in range(88))
    rows = [(k, f"{template} p{k // 2}a p{k // 2}b " + " ".join(f"o{k}x{i}" for i in range(10))) for k in range(3000)]
    found = find_near_copies(spark.createDataFrame(rows, "doc_id long, text string"), shingle=1, percent=80).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(k, k - k % 2) for k in range(3000)}
