"""Token ids in seekable Zstandard files, one independent frame per document.

A shard is a standard ``.zst`` stream: any Zstandard tool can decompress it
whole. Its layout::

    frame of document 0 .. frame of document n-1     ids, little-endian uint32
    skippable frame: partition, number, document ids
    skippable frame: seek table in the published seekable format, with the
                     low 32 bits of each frame's XXH64 as its checksum

A reader looks a document up in the two small tables at the end and
decompresses that document's frame alone.
"""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotwise.llm.encoding import ID_TYPE, share_tokenizer, small_batches, worker_encoder
from ballotwise.session import ship_package

SEEKABLE_MAGIC = struct.pack("<I", 0x8F92EAB1)
_SEEK_FRAME = 0x184D2A5E
_INDEX_FRAME = 0x184D2A50
_CHECKSUMS = 0x80
_ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])


class ShardBuilder:
    """Collects encoded documents and turns them into one shard."""

    def __init__(self, partition: int, number: int, level: int):
        self.where = (partition, number)
        self.compressor = zstandard.ZstdCompressor(level=level)
        self.frames: list[bytes] = []
        self.entries: list[tuple[int, int, int]] = []
        self.doc_ids: list[int | None] = []
        self.size = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Append one document as a frame of its own."""
        frame = self.compressor.compress(ids)
        self.frames.append(frame)
        self.entries.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        self.doc_ids.append(doc_id)
        self.size += len(frame)

    def finish(self) -> bytes:
        """The whole shard, seek table included."""
        known = np.array([d is not None for d in self.doc_ids], dtype="u1")
        ids = np.array([d or 0 for d in self.doc_ids], dtype="<i8")
        index = struct.pack("<II", *self.where) + known.tobytes() + ids.tobytes()
        index_frame = struct.pack("<II", _INDEX_FRAME, len(index)) + index
        table = np.array([*self.entries, (len(index_frame), 0, 0)], dtype=_ENTRY)
        footer = struct.pack("<IB", len(table), _CHECKSUMS) + SEEKABLE_MAGIC
        seek = table.tobytes() + footer
        return b"".join([*self.frames, index_frame, struct.pack("<II", _SEEK_FRAME, len(seek)), seek])


class ShardReader:
    """Random access to the documents of one shard in a seekable file."""

    def __init__(self, file: BinaryIO):
        self.file = file
        end = file.seek(0, io.SEEK_END)
        if end < 17:
            raise ValueError("too short for a token shard")
        file.seek(end - 9)
        count, flags, magic = struct.unpack("<IB4s", file.read(9))
        if magic != SEEKABLE_MAGIC or flags != _CHECKSUMS or not count:
            raise ValueError("no seek table at the end of the file")
        file.seek(end - 9 - count * _ENTRY.itemsize)
        table = np.frombuffer(file.read(count * _ENTRY.itemsize), dtype=_ENTRY)
        self.offsets = np.concatenate([[0], np.cumsum(table["packed"], dtype=np.int64)])
        self.table = table[:-1]
        n = count - 1
        file.seek(int(self.offsets[n]) + 8)
        self.partition, self.number = struct.unpack("<II", file.read(8))
        known = np.frombuffer(file.read(n), dtype="u1")
        ids = np.frombuffer(file.read(8 * n), dtype="<i8")
        self.doc_ids = [int(i) if k else None for i, k in zip(ids, known)]
        self.lengths = (self.table["plain"] // ID_TYPE.itemsize).astype(np.int64)
        self.decompressor = zstandard.ZstdDecompressor()

    def document(self, position: int) -> bytes:
        """Ids of one document; decompresses its frame only and checks the checksum."""
        self.file.seek(int(self.offsets[position]))
        frame = self.file.read(int(self.table["packed"][position]))
        ids = self.decompressor.decompress(frame, max_output_size=int(self.table["plain"][position]))
        if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != int(self.table["checksum"][position]):
            raise ValueError(f"checksum of document {self.doc_ids[position]} does not match")
        return ids


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 2,
    shard_bytes: int = 16 << 20,
    level: int = 1,
    markers_as_text: bool = False,
) -> None:
    """Encode ``docs`` (doc_id, text) and write shards in ascending doc_id order.

    A null text is an empty document and still gets ``end_id``; a null doc_id
    sorts first; rows that repeat a doc_id are all kept, in a fixed order of
    their texts. Other columns are ignored. An empty table writes no shard.
    With ``markers_as_text``, a text that spells out a special token of the
    tokenizer gets the ids of ordinary text there.

    Each shard is one record of Spark's text writer, whose line end is the
    seekable format's closing magic number. So files go to any storage Spark
    can write, through its commit protocol: a lost executor leaves no half
    shard behind.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tokenizer = share_tokenizer(spark, tokenizer_path)
    end = np.array([end_id], dtype=ID_TYPE).tobytes()

    def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, partition, number = worker_encoder(tokenizer, markers_as_text), TaskContext.get().partitionId(), 0
        shard = ShardBuilder(partition, number, level)

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"shard": pa.array([shard.finish()[:-4]], pa.binary())})

        for batch in batches:
            texts = (t.as_py() for t in batch.column("text"))
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts)):
                shard.add(doc_id, found + end)
                if shard.size >= shard_bytes:
                    yield out()
                    number += 1
                    shard = ShardBuilder(partition, number, level)
        if shard.frames:
            yield out()

    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    files = ordered.mapInArrow(shards, "shard binary").select(F.col("shard").cast("string"))
    writer = files.write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1")
    with small_batches(spark):
        writer.option("lineSep", SEEKABLE_MAGIC.decode("latin-1")).text(path)


def read_token_shards(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of a folder of shards: doc_id, start, n_tokens, ids (uint32 bytes), ids_crc32.

    ``start`` is the number of ids of all documents before this one in the
    folder. With ``doc_ids``, only those documents are decompressed.
    """
    ship_package(spark)
    wanted = None if doc_ids is None else frozenset(doc_ids)
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")

    def sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [ShardReader(io.BytesIO(c)) for c in batch.column(0).to_pylist()]
            rows = [{"partition": r.partition, "number": r.number, "total": int(r.lengths.sum())} for r in found]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([(k, pa.int64()) for k in ("partition", "number", "total")]))

    schema = pa.schema(
        [(k, pa.int64()) for k in ("partition", "number", "doc_id", "local_start", "n_tokens", "ids_crc32")]
        + [("ids", pa.binary())]
    )

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                reader = ShardReader(io.BytesIO(content.as_py()))
                starts = np.cumsum(reader.lengths) - reader.lengths
                rows, size = [], 0
                for k, doc_id in enumerate(reader.doc_ids):
                    if wanted is not None and doc_id not in wanted:
                        continue
                    ids = reader.document(k)
                    size += len(ids)
                    rows.append(
                        (reader.partition, reader.number, doc_id, int(starts[k]), int(reader.lengths[k]), zlib.crc32(ids), ids)
                    )
                    if size >= 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    # One row per shard of tens of MB, so this running sum is small at any corpus size.
    before = Window.orderBy("partition", "number").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.mapInArrow(sizes, "partition long, number long, total long").select(
        "partition", "number", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset")
    )
    found = files.mapInArrow(
        documents,
        "partition long, number long, doc_id long, local_start long, n_tokens long, ids_crc32 long, ids binary",
    )
    return found.join(offsets, ["partition", "number"]).select(
        "doc_id", (F.col("offset") + F.col("local_start")).alias("start"), "n_tokens", "ids_crc32", "ids"
    )
