"""Pack token ids into fixed-length training sequences in bounded memory.

Each task keeps a fixed number of open windows. A document's piece goes into
the window it fits best; when none has room, the piece's head tops the
fullest window up and that window is emitted. What is open at the end of a
task is merged with the leftovers of other tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotwise.llm.encoding import ID_TYPE, share_tokenizer, small_batches, worker_encoder
from ballotwise.session import ship_package
from ballotwise.sources.stages import new_run_dir, write_and_reload

#: Tasks whose leftovers one merging task takes: some MB of token ids.
MERGED_TASKS = 64

#: Sequence ids hold the task in the upper 32 bits; merging tasks count from here.
_FIRST_MERGING_TASK = 1 << 30

_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, leftover boolean, ids binary"
)
_ARROW = pa.schema(
    [(k, pa.int64()) for k in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]
    + [("leftover", pa.bool_()), ("ids", pa.binary())]
)


class Piece(NamedTuple):
    """A run of one document's ids."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """The first ``length`` ids, and the rest."""
        at = length * ID_TYPE.itemsize
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + length, ids=self.ids[at:])

    @property
    def size(self) -> int:
        return len(self.ids) // ID_TYPE.itemsize


class Window:
    """An open sequence."""

    def __init__(self, room: int):
        self.room = room
        self.pieces: list[Piece] = []

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.room -= piece.size


class Packer:
    """Best-fit packing with at most ``open_windows`` windows open."""

    def __init__(self, length: int, open_windows: int):
        self.length, self.limit = length, open_windows
        self.open: list[Window] = []

    def add(self, piece: Piece) -> Iterator[Window]:
        """Place a piece; yields the windows that it fills."""
        while piece.size >= self.length:
            head, piece = piece.cut(self.length)
            full = Window(self.length)
            full.add(head)
            yield full
        while piece.size:
            size = piece.size
            best = min((w for w in self.open if w.room >= size), key=lambda w: w.room, default=None)
            if best is None and len(self.open) < self.limit:
                best = Window(self.length)
                self.open.append(best)
            if best is None:
                best = min(self.open, key=lambda w: w.room)
                head, piece = piece.cut(best.room)
            else:
                head, piece = piece.cut(size)
            best.add(head)
            if not best.room:
                self.open.remove(best)
                yield best

    def close(self) -> Iterator[Window]:
        """Empty the emptiest windows into the others, so that only one stays partly filled."""
        left, self.open = sorted(self.open, key=lambda w: w.room), []
        self.limit = 1
        for window in left:
            for piece in window.pieces:
                yield from self.add(piece)
        yield from self.open


def _rows(window: Window, sequence_id: int, leftover: bool, keep_ids: bool) -> Iterator[tuple]:
    offset = 0
    for p in window.pieces:
        ids = p.ids if keep_ids or leftover else None
        yield p.doc_id, p.start, p.size, zlib.crc32(p.ids), p.doc_tokens, sequence_id, offset, leftover, ids
        offset += p.size


def _batches(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    part: list[tuple] = []
    size = 0
    for row in rows:
        part.append(row)
        size += 100 + len(row[-1] or b"")
        if size > 4 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), _ARROW)], schema=_ARROW)
            part, size = [], 0
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), _ARROW)], schema=_ARROW)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    length: int = 2048,
    end_id: int = 1,
    open_windows: int = 32,
    keep_ids: bool = True,
    markers_as_text: bool = False,
) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of ``length`` ids.

    Returns one row per piece: doc_id, start (ids of its document before it),
    length, ids_crc32, doc_tokens, sequence_id, offset in the sequence, and
    ids (little-endian uint32; null without ``keep_ids``). Every document
    ends with ``end_id``; a null or empty text is that id alone. Repeated
    rows and null ids are documents of their own. Other columns are ignored.
    With ``markers_as_text``, a text that spells out a special token of the
    tokenizer gets the ids of ordinary text there.

    Only the last sequence of each merging task, one for every 64 tasks, is
    shorter than ``length`` and needs padding.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tokenizer = share_tokenizer(spark, tokenizer_path)
    end = np.array([end_id], dtype=ID_TYPE).tobytes()

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = worker_encoder(tokenizer, markers_as_text), Packer(length, open_windows)

        def rows() -> Iterator[tuple]:
            sequence = TaskContext.get().partitionId() << 32
            for batch in batches:
                texts = (t.as_py() for t in batch.column("text"))
                for doc_id, found in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts)):
                    ids = found + end
                    for window in packer.add(Piece(doc_id, 0, len(ids) // ID_TYPE.itemsize, ids)):
                        yield from _rows(window, sequence, False, keep_ids)
                        sequence += 1
            for window in packer.open:
                yield from _rows(window, sequence, True, keep_ids)
                sequence += 1

        yield from _batches(rows())

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(length, open_windows)

        def rows() -> Iterator[tuple]:
            sequence = (_FIRST_MERGING_TASK + TaskContext.get().partitionId()) << 32
            for batch in batches:
                for p in batch.select(["doc_id", "start", "doc_tokens", "ids"]).to_pylist():
                    for window in packer.add(Piece(**p)):
                        yield from _rows(window, sequence, False, keep_ids)
                        sequence += 1
            for window in packer.close():
                yield from _rows(window, sequence, False, keep_ids)
                sequence += 1

        yield from _batches(rows())

    packed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, _SCHEMA)
    with small_batches(spark):
        packed = write_and_reload(packed, new_run_dir(spark, "packed-sequences"))
    task = F.shiftright("sequence_id", 32)
    left = packed.where("leftover").withColumn("group", F.floor(task / MERGED_TASKS))
    merged = left.repartition("group").sortWithinPartitions("group", F.desc("length"), "sequence_id", "offset")
    merged = merged.drop("group").mapInArrow(merge, _SCHEMA)
    return packed.where("not leftover").unionByName(merged).drop("leftover")
