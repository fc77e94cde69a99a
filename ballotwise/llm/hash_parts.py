"""Hashed items, shared out over hash partitions, and a bitmap of those found frequent or in differing company.

Each slice of the data is reduced to its distinct hashes. These go to the
partition that the upper half of the hash names, packed in one row for each
partition; the lower half tells items of a partition apart. Distinct items
with one hash count as one, so an answer may hold too much, never too little.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotwise.llm.encoding import small_batches

#: Bits of the bitmap, whatever the size of the data: 32 MB.
BITMAP_BITS = 1 << 28

#: Items that a partition receives on average at most.
PART_ITEMS = 1 << 25

_LOWER_HALF = np.uint64(0xFFFFFFFF)

#: Each item sets one bit for each of these odd factors, so that few others pass even when many bits are set.
_FACTORS = tuple(np.uint64(f) for f in (1, 0x9E3779B1, 0x85EBCA77))


class Summary(Protocol):
    """What a partition keeps of its items while the slices' rows come in."""

    #: Type of the values that come with the keys.
    kind: type[np.number]

    def add(self, keys: np.ndarray, values: np.ndarray) -> None: ...

    def marked(self) -> np.ndarray:
        """Keys of the items to mark."""


class FrequentItems:
    """A Misra-Gries summary: at most ``capacity`` counters, merged from the counts of many slices.

    When there are more counters, all lose as much as leaves ``capacity`` of
    them. No item loses more than the total count divided by the capacity. If
    the total is larger than planned, so that an item could lose
    ``threshold``, counters are kept beyond the capacity instead.
    """

    kind = np.uint8

    def __init__(self, threshold: int, capacity: int):
        self.threshold, self.capacity = threshold, capacity
        self.keys, self.counts, self.lost = np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.uint32), 0
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add counts; they wait until there are as many as counters, so each is sorted only a few times."""
        self.waiting.append((keys, counts))
        if sum(len(k) for k, _ in self.waiting) > max(len(self.keys), 1 << 20):
            self._merge()

    def _merge(self) -> None:
        # Key and count in one integer sort faster than two arrays.
        both = [k.astype(np.uint64) << np.uint64(32) | c for k, c in [(self.keys, self.counts), *self.waiting]]
        self.waiting = []
        sorted_ = np.sort(np.concatenate(both))
        keys, counts = (sorted_ >> np.uint64(32)).astype(np.uint32), (sorted_ & _LOWER_HALF).astype(np.uint32)
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        keys = keys[starts]
        # Above the threshold the exact count doesn't matter.
        counts = np.minimum(np.add.reduceat(counts, starts), np.uint32(1 << 30)) if len(starts) else counts
        if len(keys) > self.capacity:
            cut = int(np.partition(counts, len(counts) - self.capacity - 1)[len(counts) - self.capacity - 1])
            if self.lost + cut < self.threshold:
                stay = counts > cut
                keys, counts, self.lost = keys[stay], counts[stay] - np.uint32(cut), self.lost + cut
        self.keys, self.counts = keys, counts

    def frequent(self) -> np.ndarray:
        """Keys of all items that occurred ``threshold`` times or more, and perhaps of a few others."""
        self._merge()
        return self.keys[self.counts + np.uint32(self.lost) >= self.threshold]

    marked = frequent


class DifferingItems:
    """Items that come with more than one value; of all others, the one value is kept."""

    kind = np.uint64

    def __init__(self):
        self.keys, self.values, self.differing = np.zeros(0, np.uint32), np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add items; they wait until there are as many as known ones, so each is sorted only a few times."""
        self.waiting.append((keys, values))
        if sum(len(k) for k, _ in self.waiting) > max(len(self.keys), 1 << 20):
            self._merge()

    def _merge(self) -> None:
        keys, values = map(np.concatenate, zip((self.keys, self.values), *self.waiting))
        self.waiting = []
        order = np.argsort(keys, kind="stable")
        keys, values = keys[order], values[order]
        same = keys[1:] == keys[:-1]
        self.differing = np.union1d(self.differing, keys[1:][same & (values[1:] != values[:-1])])
        first = np.append(True, ~same)[: len(keys)]
        self.keys, self.values = keys[first], values[first]

    def marked(self) -> np.ndarray:
        """Keys of the items that came with different values."""
        self._merge()
        return self.differing


def number_of_parts(spark: SparkSession, items: int) -> int:
    """Partitions for about ``items`` items: enough for all cores, but few, since each slice sends a row to each."""
    return max(4 * spark.sparkContext.defaultParallelism, -(-items // PART_ITEMS))


def _placed(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The partition of each hash in the upper half, its key there in the lower half."""
    return ((hashes >> np.uint64(32)) % np.uint64(parts)) << np.uint64(32) | (hashes & _LOWER_HALF)


def _packed(placed: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """A row per partition with its keys and their values; ``placed`` is sorted."""
    part = (placed >> np.uint64(32)).astype(np.int64)
    starts = np.flatnonzero(np.append(True, part[1:] != part[:-1])[: len(part)])
    ends = np.append(starts[1:], len(part))
    packed = [[column[s:e].tobytes() for s, e in zip(starts, ends)] for column in ((placed & _LOWER_HALF).astype(np.uint32), values)]
    return pa.RecordBatch.from_arrays(
        [pa.array(part[starts], pa.int32()), *(pa.array(p, pa.binary()) for p in packed)], names=["part", "keys", "values"]
    )


def packed_counts(hashes: np.ndarray, parts: int, most: int) -> pa.RecordBatch:
    """The distinct ``hashes`` of a slice for :class:`FrequentItems`; counts stop at ``most`` (255 at most)."""
    placed, counts = np.unique(_placed(hashes, parts), return_counts=True)
    return _packed(placed, np.minimum(counts, most).astype(FrequentItems.kind))


def packed_values(hashes: np.ndarray, values: np.ndarray, parts: int) -> pa.RecordBatch:
    """The distinct ``hashes`` of a slice for :class:`DifferingItems`, each with its least and greatest value."""
    placed = _placed(hashes, parts)
    order = np.argsort(placed)
    placed, values = placed[order], values[order]
    starts = np.flatnonzero(np.append(True, placed[1:] != placed[:-1])[: len(placed)])
    if not len(starts):
        return _packed(placed, values)
    least, greatest = np.minimum.reduceat(values, starts), np.maximum.reduceat(values, starts)
    times = 1 + (least != greatest)
    values = np.repeat(least, times)
    values[np.cumsum(times) - 1] = greatest
    return _packed(np.repeat(placed[starts], times), values)


PACKED_SCHEMA = "part int, keys binary, values binary"


class Bitmap:
    """A Bloom filter of items, sent to all executors."""

    def __init__(self, bits: Broadcast, parts: int):
        self.bits, self.parts = bits, parts

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash may belong to a marked item; true for all that do."""
        bits = np.frombuffer(self.bits.value, dtype=np.uint8)
        found = np.arange(len(hashes))
        for factor in _FACTORS:
            left = hashes[found]
            place = _bit(left & _LOWER_HALF, factor, self.parts) + (left >> np.uint64(32)) % np.uint64(self.parts) * np.uint64(_part_bits(self.parts))
            found = found[(bits[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1]
        held = np.zeros(len(hashes), dtype=bool)
        held[found] = True
        return held


def _part_bits(parts: int) -> int:
    return max(8, BITMAP_BITS // parts // 8 * 8)


def _bit(keys: np.ndarray, factor: np.uint64, parts: int) -> np.ndarray:
    return (keys.astype(np.uint64) * factor & _LOWER_HALF) * np.uint64(_part_bits(parts)) >> np.uint64(32)


def frequent_bitmap(packed: DataFrame, parts: int, threshold: int) -> Bitmap:
    """Merge the packed counts of all slices, and mark the items that occur ``threshold`` times or more."""
    # Above PART_ITEMS / threshold, which is what the guarantee needs; more counters lose less.
    capacity = 2 * PART_ITEMS // threshold
    return _marked_bitmap(packed, parts, lambda: FrequentItems(threshold, capacity))


def differing_bitmap(packed: DataFrame, parts: int) -> Bitmap:
    """Merge the packed values of all slices, and mark the items that come with more than one value."""
    return _marked_bitmap(packed, parts, DifferingItems)


def _marked_bitmap(packed: DataFrame, parts: int, new_summary: Callable[[], Summary]) -> Bitmap:
    spark = packed.sparkSession

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def marked() -> pa.RecordBatch:
            bits = np.zeros(_part_bits(parts), dtype=np.uint8)
            keys = summary.marked()
            for factor in _FACTORS:
                bits[_bit(keys, factor, parts).astype(np.int64)] = 1
            return pa.RecordBatch.from_pylist([{"part": part, "bits": np.packbits(bits, bitorder="little").tobytes()}], schema)

        schema = pa.schema([("part", pa.int32()), ("bits", pa.binary())])
        part, summary = None, None
        for batch in batches:
            for own, keys, values in zip(*(column.to_pylist() for column in batch.columns)):
                if own != part:
                    if summary:
                        yield marked()
                    part, summary = own, new_summary()
                summary.add(np.frombuffer(keys, dtype=np.uint32), np.frombuffer(values, dtype=summary.kind))
        if summary:
            yield marked()

    with small_batches(spark, 64):
        dealt = packed.repartitionById(parts, F.col("part")).sortWithinPartitions("part")
        # The bitmap has a fixed size, so what reaches the driver does too.
        found = {row["part"]: bytes(row["bits"]) for row in dealt.mapInArrow(merge, "part int, bits binary").collect()}
    empty = bytes(_part_bits(parts) // 8)
    return Bitmap(spark.sparkContext.broadcast(b"".join(found.get(p, empty) for p in range(parts))), parts)
