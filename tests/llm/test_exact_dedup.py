"""Exact copies against a plain grouping, within and across batches."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from ballotwise.llm.exact_dedup import DigestIndex, find_exact_copies
from ballotwise.llm.queries import exact_copies

SCHEMA = "doc_id long, text string, digest string, row int"
ROWS = [
    (1, "same", "clash", 1),
    (4, "same", None, 2),
    (4, "same", None, 2),
    (3, "Same", "x", 3),
    (7, None, "x", 4),
    (6, "", "x", 5),
    (None, "alone", "x", 6),
    (9, "long " * 100_000, "x", 7),
    (9, "another text of the same id", "x", 8),
]


def plain(rows) -> list[tuple]:
    """keep_id, group_size and digest of each row."""
    groups: dict[str, list] = {}
    for r in rows:
        groups.setdefault(r[1] or "", []).append(r[0])
    largest = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    return sorted(
        repr((r[0], largest[r[1] or ""], len(groups[r[1] or ""]), hashlib.sha256((r[1] or "").encode()).hexdigest()))
        for r in rows
    )


def _sha256(row) -> str:
    return row.text_sha256 if "text_sha256" in row else row.digest.hex()


def _columns(found) -> list[str]:
    return sorted(repr((r.doc_id, r.keep_id, r.group_size, _sha256(r))) for r in found)


def _one_stays(found) -> None:
    kept = [r for r in found if r.kept]
    assert len(kept) == len({_sha256(r) for r in found}) == len({_sha256(r) for r in kept})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_odd_rows_and_a_second_batch(spark, tmp_path):
    index = DigestIndex(spark, f"file://{tmp_path}/index", buckets=4)
    found = find_exact_copies(spark.createDataFrame(ROWS, SCHEMA), index, "first").collect()
    assert _columns(found) == plain(ROWS)
    _one_stays(found)
    assert index.read().count() == 6
    again = find_exact_copies(spark.createDataFrame(ROWS, SCHEMA), index, "first").collect()
    assert sorted(map(repr, again)) == sorted(map(repr, found))

    later = find_exact_copies(spark.createDataFrame([(99, "same", "", 0), (50, "new", "", 0)], SCHEMA), index).collect()
    assert sorted((r.doc_id, r.keep_id, r.kept) for r in later) == [(50, 50, True), (99, 4, False)]
    assert index.read().count() == 7


def test_a_repeated_batch_keeps_its_documents(spark, tmp_path):
    """A batch stops after it has stored its digests, and runs again with its rows elsewhere."""
    rows = [(k, f"text {k % 50}") for k in range(100)] + [(99, "text 49")] * 3
    index = DigestIndex(spark, f"file://{tmp_path}/index", buckets=4)
    for order, partitions in ((rows, 7), (rows[::-1], 3), (rows[40:] + rows[:40], 1)):
        docs = spark.createDataFrame(order, "doc_id long, text string").repartition(partitions)
        found = find_exact_copies(docs, index, "nightly").collect()
        assert sorted(r.doc_id for r in found if r.kept) == list(range(50, 100))
    assert index.read().count() == 50


def test_a_digest_stored_twice_counts_once(spark, tmp_path):
    index = DigestIndex(spark, f"file://{tmp_path}/index", buckets=2)
    docs = spark.createDataFrame([(1, "same"), (2, "same")], "doc_id long, text string")
    find_exact_copies(docs, index, "a")
    index.append(index.read().withColumn("batch", F.lit("b")))
    assert sorted((r.doc_id, r.kept) for r in find_exact_copies(docs, index, "b").collect()) == [(1, False), (2, False)]
    assert sorted((r.doc_id, r.kept) for r in find_exact_copies(docs, index, "a").collect()) == [(1, False), (2, True)]


def test_empty_table(spark, tmp_path):
    index = DigestIndex(spark, f"file://{tmp_path}/index", buckets=2)
    assert find_exact_copies(spark.createDataFrame([], SCHEMA), index).count() == 0


def test_whole_table(spark, data_root):
    for scale in ("sf0.001", "odd"):
        rows = spark.read.parquet(f"{data_root}/{scale}/documents.parquet").select("doc_id", "text").collect()
        found = exact_copies(spark, f"{data_root}/{scale}").collect()
        assert _columns(found) == plain(rows)
        _one_stays(found)
