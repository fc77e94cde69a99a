"""Periodic runs: stretches in which the same few words repeat over and over.

Every run ends in a square, two equal halves, that the next word breaks off.
The suffixes that start at the halves share exactly one half, so they part in
the LCP interval of that depth. For each interval the suffixes of its smaller
side look up, in the inverse suffix array, whether the suffix one depth
before or after them lies on the other side. Each square found is rotated to
the left as far as its period holds, which gives the run.

The arrays are built for a batch of documents at once, with ranks that never
compare words of two documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotwise.llm.words import Words, joined_texts, left_in_text, slices, split_words
from ballotwise.session import ship_package


def _ranks(words: Words) -> list[np.ndarray]:
    """Ranks of all stretches of 1, 2, 4, ... words within their text.

    Two places have the same rank in table k only if the 2**k words from
    there are equal and lie in one text. The last table has no equal ranks:
    it is the inverse suffix array. Places that are unique already keep their rank.
    """
    n, left = len(words.codes), left_in_text(words.bounds)
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    places, rank = np.arange(n), np.zeros(n, dtype=np.int64)
    key = text * (len(words.vocabulary) + 1) + words.codes
    tables: list[np.ndarray] = []
    while True:
        # ``places`` are those not unique yet, by rank; each group of equal ranks is sorted by its new key.
        order = np.lexsort((key, rank[places]))
        places, key = places[order], key[order]
        old = rank[places]
        new_group = np.ones(len(places), dtype=bool)
        new_group[1:] = old[1:] != old[:-1]
        position = np.arange(len(places))
        offset = position - np.maximum.accumulate(np.where(new_group, position, 0))
        starts = new_group.copy()
        starts[1:] |= key[1:] != key[:-1]
        rank = rank.copy()
        rank[places] = old + offset[np.maximum.accumulate(np.where(starts, position, 0))]
        tables.append(rank)
        alone = starts & np.append(starts[1:], True)
        places = places[~alone]
        if not len(places):
            return tables
        step = 1 << (len(tables) - 1)
        ahead = np.minimum(places + step, n - 1)
        key = np.where(left[places] > step, rank[ahead] + 1, 0)


def _common(tables: list[np.ndarray], a: np.ndarray, b: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Number of equal words from places ``a`` and ``b`` of one text on."""
    found = np.zeros(len(a), dtype=np.int64)
    for k in range(len(tables) - 1, -1, -1):
        open_ = np.flatnonzero((left[a] > found) & (left[b] > found))
        same = open_[tables[k][a[open_] + found[open_]] == tables[k][b[open_] + found[open_]]]
        found[same] += 1 << k
    return found


def _intervals(lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place r of ``lcp``, the ranks from which and before which suffixes share ``lcp[r]`` words.

    Of equal values the first one's interval is widest to the right, so each pair of suffixes parts at one r only.
    """
    first, end = np.zeros(len(lcp), dtype=np.int64), np.full(len(lcp), len(lcp), dtype=np.int64)
    values, open_ = lcp.tolist(), [0]
    for r in range(1, len(values)):
        value = values[r]
        while value < values[open_[-1]]:
            end[open_.pop()] = r
        first[r] = open_[-1]
        open_.append(r)
    return first, end


def _squares(tables: list[np.ndarray], left: np.ndarray, least_copies: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length of every square that the next word breaks off, for halves with enough copies."""
    inverse = tables[-1]
    suffixes = np.empty_like(inverse)
    suffixes[inverse] = np.arange(len(inverse))
    lcp = np.zeros(len(inverse), dtype=np.int64)
    before, after = suffixes[:-1], suffixes[1:]
    alike = np.flatnonzero(tables[0][before] == tables[0][after]) if len(inverse) else np.zeros(0, dtype=np.int64)
    lcp[alike + 1] = _common(tables, before[alike], after[alike], left)

    # Only suffixes with an equal first word share an interval; the others close all that are open.
    kept = np.flatnonzero((lcp > 0) | (np.append(lcp[1:], 0) > 0))
    first, end = _intervals(lcp[kept]) if len(kept) else (kept, kept)
    depth = lcp[kept]
    inner = np.flatnonzero((depth > 0) & (end - first >= least_copies))
    depth, middle, first, end = depth[inner], inner, first[inner], end[inner]
    small_left = middle - first <= end - middle
    low, high = np.where(small_left, first, middle), np.where(small_left, middle, end)
    other_low, other_high = np.where(small_left, middle, first), np.where(small_left, end, middle)
    size = high - low
    side = np.repeat(np.arange(len(low)), size)
    own = suffixes[kept[np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + low[side]]]
    place_of_rank = np.zeros(len(lcp) + 1, dtype=np.int64)
    place_of_rank[kept] = np.arange(len(kept))
    is_kept = np.zeros(len(lcp), dtype=bool)
    is_kept[kept] = True
    starts, halves = [], []
    for sign in (1, -1):
        partner = own + sign * depth[side]
        inside = np.flatnonzero((partner >= 0) & (partner < len(inverse)))
        rank = inverse[partner[inside]]
        place, at = place_of_rank[rank], side[inside]
        hit = inside[is_kept[rank] & (other_low[at] <= place) & (place < other_high[at])]
        starts.append(np.minimum(own[hit], partner[hit]))
        halves.append(depth[side[hit]])
    return np.concatenate(starts), np.concatenate(halves)


def word_runs(words: Words, least_length: int, least_copies: int) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and then period; starts count from the first text."""
    if not len(words.codes):
        return np.zeros((0, 3), dtype=np.int64)
    left, tables = left_in_text(words.bounds), _ranks(words)
    start, period = _squares(tables, left, least_copies)
    end = start + 2 * period
    text_start = np.repeat(words.bounds[:-1], np.diff(words.bounds))
    # Rotate to the left, by powers of two; the ranks tell whether the words before both halves are equal.
    for k in range(len(tables) - 1, -1, -1):
        step = 1 << k
        open_ = np.flatnonzero(start - step >= text_start[start])
        same = open_[tables[k][start[open_] - step] == tables[k][start[open_] + period[open_] - step]]
        start[same] -= step
    # Squares whose halves are periodic themselves give the same stretch with a multiple of its period.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), dtype=bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    runs = np.stack([start, end - start, period], axis=1)[new]
    runs = runs[(runs[:, 1] >= least_length) & (runs[:, 1] >= least_copies * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def find_runs(docs: DataFrame, least_length: int = 6, least_copies: int = 4) -> DataFrame:
    """Find periodic runs in every text of ``docs`` (doc_id, text), and collapse them.

    A run is a stretch of words in which words ``period`` apart are equal,
    for the smallest such period, that can't be extended on either side. It
    has ``least_length`` words and ``least_copies`` periods or more. Words
    are parted by ASCII white space and compared unchanged. Returns doc_id,
    runs (start, length, period; by start, then period; start counts words
    from 0) and collapsed, the text without what a run holds after its first
    period, its words joined by one blank. A null or empty text has no runs
    and is empty. Repeated rows stay; other columns are ignored.
    """
    if least_copies < 2:
        raise ValueError("a run repeats its period at least once")
    ship_package(docs.sparkSession)
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(joined_texts(batch))
            runs = word_runs(words, least_length, least_copies)
            text = np.searchsorted(words.bounds, runs[:, 0], side="right") - 1
            cuts = np.zeros(len(words.codes) + 1, dtype=np.int64)
            np.add.at(cuts, runs[:, 0] + runs[:, 2], 1)
            np.add.at(cuts, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(cuts[:-1]) == 0
            tokens = words.vocabulary.take(pa.array(words.codes)).to_pylist()
            bounds, with_runs, collapsed = words.bounds.tolist(), set(text.tolist()), []
            for k, (start, end) in enumerate(zip(bounds, bounds[1:])):
                own = tokens[start:end]
                collapsed.append(b" ".join(compress(own, kept[start:end].tolist()) if k in with_runs else own))
            fields = [pa.array(c) for c in (runs[:, 0] - words.bounds[text], runs[:, 1], runs[:, 2])]
            offsets = pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32))
            lists = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, fields=list(run_type)))
            texts = pa.array(collapsed, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, texts], names=["doc_id", "runs", "collapsed"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
