"""Find benchmark items in training texts.

Items are indexed once; every passage of every document is a query. BM25
weights are divided by the item's score for its own text, so a passage that
holds a whole item scores 1. Block-max WAND retrieves each item above a
threshold: terms' greatest weights in a block of items bound what the block
can score, and only blocks that can reach the threshold are searched. The
overlap of an item's question and answer with the passage then decides.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import repeat
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotwise.session import ship_package

#: Benchmark text that one index holds; more of it makes more indexes, each of which sees all documents.
INDEX_CHARS = 2_000_000

#: Blocks of items in an index.
BLOCKS = 64

#: Longer texts are searched in overlapping parts of about so many words.
PART_WORDS = 100_000

_SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
_FOLD = bytes.maketrans(_SEPARATORS + b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b" " * len(_SEPARATORS) + b"abcdefghijklmnopqrstuvwxyz")


def words(text: str | bytes | None) -> list[bytes]:
    """Words without ASCII punctuation and case."""
    return (text.encode() if isinstance(text, str) else text or b"").translate(_FOLD).split()


class Item(NamedTuple):
    """A benchmark item by the words of its question and answer."""

    item_id: int | None
    question: list[bytes]
    answer: list[bytes]


class Postings(NamedTuple):
    """Items with a term, ascending, and their weights."""

    items: list[int]
    weights: list[float]


class BenchmarkIndex:
    """BM25 index over benchmark items."""

    def __init__(self, items: list[Item], k1: float = 1.2, b: float = 0.75):
        self.items = [i for i in items if i.question or i.answer]
        counts = [Counter(i.question + i.answer) for i in self.items]
        lengths = [sum(c.values()) for c in counts]
        mean = sum(lengths) / max(1, len(lengths))
        frequency = Counter(t for c in counts for t in c)
        found: dict[bytes, tuple[list[int], list[float]]] = defaultdict(lambda: ([], []))
        for k, (count, length) in enumerate(zip(counts, lengths)):
            weights = {
                t: math.log(1 + (len(counts) - frequency[t] + 0.5) / (frequency[t] + 0.5)) * n * (k1 + 1) / (n + k1 * (1 - b + b * length / mean))
                for t, n in count.items()
            }
            total = sum(weights.values())
            for t, w in weights.items():
                found[t][0].append(k)
                found[t][1].append(w / total)
        self.terms = {t: k for k, t in enumerate(found)}
        self.postings = [Postings(*p) for p in found.values()]
        self.edges = np.linspace(0, len(self.items), min(BLOCKS, len(self.items)) + 1).astype(int)
        block = np.searchsorted(self.edges, range(len(self.items)), side="right") - 1
        self.most = np.zeros((len(self.postings), max(1, len(self.edges) - 1)), dtype=np.float32)
        for term, p in enumerate(self.postings):
            np.maximum.at(self.most[term], block[p.items], p.weights)
        self.longest = max(lengths, default=1)

    def retrieve(self, terms: list[int], block: int, threshold: float) -> list[int]:
        """All items of a block that score ``threshold`` or more for a passage's distinct terms."""
        start, end = self.edges[block], self.edges[block + 1]
        cursors = []
        for t in terms:
            if most := float(self.most[t, block]):
                items, weights = self.postings[t]
                at = bisect_left(items, start)
                cursors.append([items[at], at, bisect_left(items, end, at), most, items, weights])
        found = []
        while True:
            cursors.sort(key=itemgetter(0))
            bound, pivot = 0.0, None
            for c in cursors:
                bound += c[3]
                if bound >= threshold:
                    pivot = c[0]
                    break
            if pivot is None:
                return found
            # Nothing before the pivot can reach the threshold.
            score, left = 0.0, []
            for c in cursors:
                if c[0] <= pivot:
                    at = bisect_left(c[4], pivot, c[1], c[2])
                    if at < c[2] and c[4][at] == pivot:
                        score += c[5][at]
                        at += 1
                    if at == c[2]:
                        continue
                    c[0], c[1] = c[4][at], at
                left.append(c)
            cursors = left
            if score >= threshold:
                found.append(pivot)


def overlap(part: list[bytes], shingles: set[tuple[bytes, ...]], size: int) -> float:
    """Share of a part's word shingles among ``shingles``; a shorter part is one shingle."""
    size = min(size, len(part))
    own = [tuple(part[k : k + size]) for k in range(len(part) - size + 1)]
    return sum(s in shingles for s in own) / len(own) if part else 1.0


def leaked_items(text: list[bytes], index: BenchmarkIndex, threshold: float, least_overlap: float, shingle: int) -> list[tuple[int, float, float]]:
    """Items that a text of words holds: place in the index, question overlap, answer overlap."""
    # Passages overlap by half, so any run as long as the longest item lies in one of them.
    half = index.longest
    part = half * max(1, PART_WORDS // half)
    found: dict[int, tuple[float, float]] = {}
    for start in range(0, len(text), part):
        for item, shares in _search_part(text[start : start + part + half], index, threshold, shingle):
            if min(shares) >= least_overlap:
                found[item] = max(found.get(item, (0.0, 0.0)), shares)
    return [(item, *shares) for item, shares in sorted(found.items())]


def _search_part(text: list[bytes], index: BenchmarkIndex, threshold: float, shingle: int) -> Iterator[tuple[int, tuple[float, float]]]:
    """Items that the passages of a part retrieve, with the overlaps of question and answer."""
    half, n_terms = index.longest, max(1, len(index.postings))
    terms = np.fromiter(map(index.terms.get, text, repeat(-1)), dtype=np.int64, count=len(text))
    places = np.flatnonzero(terms >= 0)
    if not len(places):
        return
    pairs = np.unique((places // half) * n_terms + terms[places])
    halves, terms = np.divmod(pairs, n_terms)
    first = np.flatnonzero(np.diff(halves, prepend=-1))
    bounds = np.zeros((len(text) // half + 2, index.most.shape[1]), dtype=np.float32)
    bounds[halves[first]] = np.add.reduceat(index.most[terms], first)
    for k, block in np.argwhere(bounds[:-1] + bounds[1:] >= threshold):
        start, end = np.searchsorted(halves, (k, k + 2))
        passage = text[k * half : (k + 2) * half]
        shingles: dict[int, set] = {}
        for item in index.retrieve(np.unique(terms[start:end]).tolist(), block, threshold):
            shares = []
            for own in (index.items[item].question, index.items[item].answer):
                size = min(shingle, len(own))
                if size not in shingles:
                    shingles[size] = {tuple(passage[i : i + size]) for i in range(len(passage) - size + 1)}
                shares.append(overlap(own, shingles[size], shingle))
            yield item, tuple(shares)


def _indexes(benchmark: DataFrame) -> Iterator[Broadcast]:
    """Indexes over benchmark (item_id, question, answer), each of a bounded size."""
    benchmark = benchmark.select("item_id", F.coalesce("question", F.lit("")).alias("question"), F.coalesce("answer", F.lit("")).alias("answer"))
    chars = benchmark.agg(F.sum(F.length("question") + F.length("answer"))).first()[0] or 0
    parts = 1 + chars // INDEX_CHARS
    part = F.pmod(F.xxhash64("item_id", "question"), F.lit(parts))
    for k in range(parts):
        rows = benchmark.where(part == k).orderBy("item_id", "question").collect()
        yield benchmark.sparkSession.sparkContext.broadcast(BenchmarkIndex([Item(r.item_id, words(r.question), words(r.answer)) for r in rows]))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, threshold: float = 0.7, least_overlap: float = 0.8, shingle: int = 5
) -> DataFrame:
    """Benchmark items in ``docs`` (doc_id, text).

    Returns doc_id, item_id, question_overlap and answer_overlap for every
    document and item of which a passage scores ``threshold`` or more and
    holds ``least_overlap`` of the word shingles of both question and
    answer. ``benchmark`` has item_id, question and answer; a part without
    words is not asked for, and an item without any is never found. Null or
    empty texts hold nothing. Repeated rows repeat their result.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())])

    def search(index: Broadcast):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [
                    (doc_id, index.value.items[item].item_id, *shares)
                    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                    for item, *shares in leaked_items(words(text.as_py()), index.value, threshold, least_overlap, shingle)
                ]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        return docs.mapInArrow(run, "doc_id long, item_id long, question_overlap double, answer_overlap double")

    found = None
    for index in _indexes(benchmark):
        found = search(index) if found is None else found.unionByName(search(index))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.7, least_overlap: float = 0.8, shingle: int = 5) -> DataFrame:
    """``docs`` (text, any other columns) without the documents in which ``find_leaks`` finds an item."""
    ship_package(docs.sparkSession)

    def keep(index: Broadcast):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = [not leaked_items(words(t.as_py()), index.value, threshold, least_overlap, shingle) for t in batch.column("text")]
                yield batch.filter(pa.array(clean, pa.bool_()))

        return run

    for index in _indexes(benchmark):
        docs = docs.mapInArrow(keep(index), docs.schema)
    return docs


def question_and_answer(items: DataFrame) -> DataFrame:
    """Split items (item_id, text) into a question and, after the last sentence break, an answer."""
    last = r"(?s)^(.*[.?!])\s+(\S.*?)$"
    answer = F.regexp_extract("text", last, 2)
    return items.select("item_id", F.when(answer != "", F.regexp_extract("text", last, 1)).otherwise(F.col("text")).alias("question"), answer.alias("answer"))
