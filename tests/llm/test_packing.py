"""Packed sequences hold every id once, in order, with little padding."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from ballotwise.llm.packing import pack_documents
from ballotwise.llm.queries import packed_sequences, word_tokenizer_path

SCHEMA = "doc_id long, text string, ids string, start int"


def _check(pieces, rows, length: int) -> int:
    """Every document can be put together from its pieces; returns the padding."""
    tokenizer = Tokenizer.from_file(word_tokenizer_path())
    expected = defaultdict(int)
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        expected[doc_id, ids] += 1
    by_start, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_start[p.doc_id, p.doc_tokens, p.start].append(p)
        sequences[p.sequence_id].append((p.offset, p.length))
    for (doc_id, ids), times in expected.items():
        for _ in range(times):
            start = 0
            while start < len(ids) // 4:
                found = next(
                    p
                    for p in by_start[doc_id, len(ids) // 4, start]
                    if zlib.crc32(ids[4 * start : 4 * (start + p.length)]) == p.ids_crc32
                )
                by_start[doc_id, len(ids) // 4, start].remove(found)
                start += found.length
    assert not any(by_start.values())
    padding = 0
    for parts in sequences.values():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at
            at += size
        assert at <= length
        padding += length - at
    return padding


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "a few words"), (3, "a few words"), (None, "no id"), (4, "word " * 30_000)]
    rows += [(k, "some words of a text " * (k % 23)) for k in range(10, 300)]
    docs = spark.createDataFrame([(*r, "clash", 0) for r in rows], SCHEMA)
    pieces = pack_documents(docs, word_tokenizer_path(), length=64, open_windows=4).collect()
    assert _check(pieces, rows, 64) < 64
    assert all(zlib.crc32(p.ids) == p.ids_crc32 and len(p.ids) == 4 * p.length for p in pieces)


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), word_tokenizer_path()).count() == 0


def test_whole_table(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text").collect()
    assert _check(packed_sequences(spark, f"{data_root}/odd").collect(), rows, 2048) < 2048
