"""Near-duplicate documents by SetSketch registers over word shingles.

A register holds the exponentially spaced rank of the least hash of a
document's shingles, so registers of two sets merge by their maximum and
agree the more often the more similar the sets are. Documents that agree in
a band of registers become candidates; the joint likelihood of all registers
estimates their similarity, and full shingle sets confirm each link.

Bands that many documents share are searched with the full shingle sets at
once. They are split into blocks, and each two blocks meet in one task, which
returns only as many links as it takes to join what is similar.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotwise.llm.components import connected_components
from ballotwise.llm.joins import join_groups
from ballotwise.llm.rows import row_key
from ballotwise.session import ship_package
from ballotwise.sources.stages import new_run_dir, write_and_reload

#: Ratio of neighbouring register values, the rate of the hashes, and the largest value.
BASE, RATE, LARGEST = 1.001, 20.0, (1 << 16) - 1

BANDS, ROWS = 25, 5
REGISTERS = BANDS * ROWS

#: A candidate is confirmed if its estimate is within this many standard errors of the threshold.
MARGIN = 4.0

#: A band with more sets than this is searched in blocks.
CROWD = 9

#: Sets, and shingles of all sets together, that a block holds on average at most.
BLOCK_SETS, BLOCK_SHINGLES = 512, 1 << 20

_RANDOM = np.random.default_rng(20240229)
_MULTIPLIERS = _RANDOM.integers(1, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _RANDOM.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles of ``size`` words.

    Words are runs without ASCII white space, with A-Z in lower case. Fewer
    words than ``size`` are one shingle; no words, or a null text, are none.
    """
    words = (text or b"").translate(_LOWER).split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    size = min(size, len(hashes))
    if not size:
        return hashes
    mixed = np.zeros(len(hashes) - size + 1, dtype=np.uint64)
    for k in range(size):
        part = (hashes[k : k + len(mixed)] + np.uint64(k)) * _PLACES[k % 64]
        mixed = (mixed ^ (part >> np.uint64(29)) ^ part) * _PLACES[-1]
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of hashes; all 0 for an empty set."""
    if not len(shingles):
        return np.zeros(REGISTERS, dtype=np.uint16)
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 512):
        np.minimum(least, (shingles[start : start + 512, None] * _MULTIPLIERS).min(axis=0), out=least)
    # A uniform minimum becomes an exponential one, then its rank on the logarithmic scale.
    exponential = -np.log1p(-(least.astype(np.float64) + 1) / 2.0**64 * (1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, LARGEST).astype(np.uint16)


def estimate_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity with the greatest joint likelihood, for rows of registers and known set sizes."""
    above, below = (a > b).sum(axis=1), (a < b).sum(axis=1)
    equal = a.shape[1] - above - below
    u, v = n_a / (n_a + n_b), n_b / (n_a + n_b)
    best, found = np.full(len(a), -np.inf), np.zeros(len(a))

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)

    for similarity in np.linspace(0, 1, 101):
        more, less = chance(u - v * similarity), chance(v - u * similarity)
        with np.errstate(divide="ignore", invalid="ignore"):
            terms = [np.where(n > 0, n * np.log(np.maximum(p, 0)), 0.0) for n, p in ((above, more), (below, less), (equal, 1 - more - less))]
        likelihood = sum(terms)
        better = (likelihood > best) & (similarity <= np.minimum(u / v, v / u) + 1e-9)
        best[better], found[better] = likelihood[better], similarity
    return found


def _sketches(docs: DataFrame, shingle: int) -> DataFrame:
    """A row per document: its row number, set size, a digest of the set, registers and band keys."""
    schema = pa.schema(
        [("n_shingles", pa.int64()), ("set_digest", pa.binary()), ("registers", pa.binary()), ("bands", pa.list_(pa.int64()))]
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), shingle)
                registers = sketch(shingles)
                bands = [xxhash.xxh3_64_intdigest(r.tobytes(), seed=k) >> 1 for k, r in enumerate(registers.reshape(BANDS, ROWS))]
                rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), registers.tobytes(), bands))
            if rows:
                own = batch.drop_columns(["text"])
                found = [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)]
                yield pa.RecordBatch.from_arrays([*own.columns, *found], names=[*own.schema.names, *schema.names])

    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), *row_key(), F.col("text").cast("binary").alias("text")
    )
    return rows.mapInArrow(
        run,
        "row long, doc_id long, path long, digest binary, n_shingles long, set_digest binary, registers binary, bands array<long>",
    )


def _shared_bands(sets: DataFrame) -> DataFrame:
    """A row for each set and each band that it shares with others, with the number of blocks of the band."""
    banded = sets.select("node", "n_shingles", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("size"), F.sum("n_shingles").alias("total")).where(F.col("size") > 1)
    blocks = F.ceil(F.greatest(F.col("size") / BLOCK_SETS, F.col("total") / BLOCK_SHINGLES))
    return banded.join(shared.select("band", "size", blocks.alias("blocks")), "band")


def _candidates(banded: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of sets that share a band of at most ``CROWD`` sets, with an estimated similarity of ``least`` or more."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_band: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([*open_band, batch]).combine_chunks()
            new = np.arange(len(rows) - batch.num_rows, len(rows))
            node, band, n = (rows.column(c).to_numpy() for c in ("node", "band", "n_shingles"))
            registers = np.frombuffer(b"".join(rows.column("registers").to_pylist()), dtype=np.uint16).reshape(-1, REGISTERS)
            for step in range(1, CROWD):
                right = new[new >= step]
                right = right[band[right] == band[right - step]]
                left = right - step
                likely = estimate_similarity(registers[left], registers[right], n[left], n[right]) >= least
                a, b = node[left[likely]], node[right[likely]]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])
            # The next batch may go on with the last band.
            open_band = rows.slice(max(0, len(rows) - CROWD + 1)).to_batches()

    ordered = banded.repartition("band").sortWithinPartitions("band")
    return ordered.select("node", "band", "n_shingles", "registers").mapInArrow(run, "a long, b long").distinct()


def joining_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Places of similar sets, as few pairs as join all that similar pairs join.

    Each set is compared with all that no link has reached yet, so no pair
    between two groups is left out. ``sets`` are not empty and hold nothing twice.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    values, items = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(items, np.cumsum(sizes)[:-1])
    held = np.zeros(len(values), dtype=np.int32)
    left, reached, links = np.arange(len(sets)), [], []
    while len(left):
        if not reached:
            reached.append(int(left[0]))
            items, left = items[sizes[left[0]] :], left[1:]
            continue
        k = reached.pop()
        held[own[k]] = 1
        shared = np.add.reduceat(held[items], np.cumsum(sizes[left]) - sizes[left])
        held[own[k]] = 0
        similar = 100 * shared.astype(np.int64) >= percent * (sizes[k] + sizes[left] - shared)
        if similar.any():
            found = left[similar].tolist()
            links += [(k, other) for other in found]
            reached += found
            items, left = items[np.repeat(~similar, sizes[left])], left[~similar]
    return links


def _crowded_links(crowded: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join all similar sets of each crowded band."""

    def compare(rows: pa.Table) -> pa.Table:
        node = rows.column("node").to_numpy()
        links = joining_links([np.frombuffer(s.as_py(), dtype=np.uint64) for s in rows.column("shingles")], percent)
        a, b = node[np.array(links, dtype=np.int64).reshape(-1, 2)].T
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    # A set goes to each pair of blocks that has its own; a band of one block is compared with itself.
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda x: (x != F.col("block")) | (F.col("blocks") == 1))
    pairs = F.transform(others, lambda x: F.struct(F.least(x, "block").alias("i"), F.greatest(x, "block").alias("j")))
    met = crowded.join(full, "node").withColumn("block", block).select("node", "shingles", "band", F.inline(pairs))
    return met.groupBy("band", "i", "j").applyInArrow(compare, "a long, b long").distinct()


def _full_sets(nodes: DataFrame, sets: DataFrame, docs: DataFrame, shingle: int) -> DataFrame:
    """The whole shingle sets of some nodes, made anew from the texts."""
    keys = nodes.distinct().join(sets.select("node", "path", "digest"), "node")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(t.as_py(), shingle).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(found, pa.binary())], names=["node", "shingles"])

    texts = docs.select(*row_key(), F.col("text").cast("binary").alias("text")).join(keys.hint("shuffle_hash"), ["path", "digest"])
    return texts.select("node", "text").mapInArrow(run, "node long, shingles binary")


def _confirmed(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose whole shingle sets are similar enough."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for left, right in zip(batch.column("shingles_a"), batch.column("shingles_b")):
                x, y = (np.frombuffer(s.as_py(), dtype=np.uint64) for s in (left, right))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    for name in ("a", "b"):
        pairs = pairs.join(full.select(F.col("node").alias(name), F.col("shingles").alias(f"shingles_{name}")), name)
    return pairs.select("a", "b", "shingles_a", "shingles_b").mapInArrow(run, "a long, b long")


def find_near_copies(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose texts are near copies of each other.

    Documents are linked if their sets of ``shingle``-word shingles have a
    Jaccard similarity of ``percent`` or more; a group is all that links
    reach. Returns a row per row of ``docs``: doc_id, path and digest (see
    ``row_key``), n_shingles, component_id (the smallest doc_id of the
    group), and first, true for one row of each group, which has that id. A
    document without words is linked with nothing. A null doc_id is the
    largest. Other columns are ignored.
    """
    spark, run = docs.sparkSession, new_run_dir(docs.sparkSession, "near-copies")
    ship_package(spark)
    sketches = write_and_reload(_sketches(docs, shingle), f"{run}/sketches")
    # Documents with the same shingles are one node; an empty set is a node of its own.
    own = F.when(F.col("n_shingles") > 0, F.col("set_digest")).otherwise(F.col("row").cast("string").cast("binary"))
    sketches = sketches.withColumn("set_digest", own)
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row")).alias("smallest")
    groups = sketches.groupBy("set_digest").agg(F.min("row").alias("node"), F.count(F.lit(1)).alias("copies"), smallest)
    groups = write_and_reload(groups, f"{run}/groups")
    sets = sketches.where("n_shingles > 0").join(groups.select(F.col("node").alias("row")), "row").withColumnRenamed("row", "node")
    sets = write_and_reload(sets, f"{run}/sets")

    share = percent / 100
    least = share - MARGIN * (share * (1 - share) / REGISTERS) ** 0.5

    def write(table: DataFrame, name: str) -> DataFrame:
        return write_and_reload(table, f"{run}/{name}")

    banded = write(_shared_bands(sets), "bands")
    crowded = banded.where(F.col("size") > CROWD)
    few = banded.where(F.col("size") <= CROWD).drop("n_shingles").join(sets.select("node", "n_shingles", "registers"), "node")
    pairs = write(_candidates(few, least), "pairs")
    nodes = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).unionByName(crowded.select("node"))
    # Rows that repeat a document repeat its set.
    full = write(_full_sets(nodes, sets, docs, shingle).dropDuplicates(["node"]), "full-sets")
    links = _confirmed(pairs, full, percent).unionByName(_crowded_links(crowded, full, percent))
    roots = connected_components(links)

    groups = groups.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = groups.groupBy("root").agg(F.min("smallest").alias("first"))
    groups = write_and_reload(groups.join(first, "root").select("set_digest", "copies", "first"), f"{run}/components")
    rows = sketches.select("row", "doc_id", "path", "digest", "n_shingles", "set_digest")
    return join_groups(rows, groups, "set_digest", "copies").select(
        "doc_id",
        "path",
        "digest",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        (F.col("row") == F.col("first.row")).alias("first"),
    )
