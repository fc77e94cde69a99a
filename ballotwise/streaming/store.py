"""A table of the latest version of every filed transaction, kept as batches.

Each merge writes only its own rows, to a new folder, and then appends a
commit record that names the folder; so it costs as much as the batch is
large, and a job stopped before its commit leaves nothing that readers see.
A batch is stored as it comes, without a shuffle. Readers resolve the latest version of the columns they ask for over all committed folders, from the last
snapshot on: now and then the whole table is written anew, and older folders
may stay or be deleted by whoever owns them. Merging is a set operation (latest ``loaded_at`` per id, union of the ``loaded_at`` values
seen), so replaying a batch changes nothing.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotwise.sources.tables import CONTRIBUTIONS_SCHEMA

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("high_water", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("folder", T.StringType()),
        T.StructField("snapshot", T.BooleanType()),
    ]
)

#: Batches that may follow a snapshot before the next one is written.
BATCHES_PER_SNAPSHOT = 20

SOURCE_COLUMNS = [f.name for f in CONTRIBUTIONS_SCHEMA.fields]


class TransactionStore:
    """Latest version per ``transaction_id``, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _commits_path(self) -> str:
        return f"{self.root}/commits"

    def commits(self) -> DataFrame | None:
        """The commit log, or None before the first commit."""
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(self._commits_path)
        except AnalysisException:
            return None

    def last_commit(self) -> tuple[int, object, int] | None:
        """(version, high-water mark, batch id) of the newest commit."""
        log = self.commits()
        if log is None:
            return None
        row = log.orderBy(F.desc("version")).select("version", "high_water", "batch_id").first()
        return None if row is None else (row["version"], row["high_water"], row["batch_id"])

    def is_committed(self, batch_id: int) -> bool:
        log = self.commits()
        return log is not None and log.filter(F.col("batch_id") == batch_id).limit(1).count() > 0

    def _live(self) -> list:
        """Commits from the last snapshot on, a bounded number."""
        log = self.commits()
        if log is None:
            return []
        first = log.where("snapshot").agg(F.max("version")).first()[0] or 0
        return log.where(F.col("version") >= first).orderBy("version").collect()

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self._schema()).parquet(*[f"{self.root}/{f}" for f in folders])

    def current(self, columns: Sequence[str] = SOURCE_COLUMNS) -> DataFrame | None:
        """The latest version of each transaction, or None when nothing was merged yet.

        ``transaction_id``, ``loaded_at`` and the ``loaded_at`` values ``seen``
        come with any ``columns``; what isn't asked for is neither read nor shuffled.
        """
        folders = [c["folder"] for c in self._live()]
        return _latest(self._read(folders), columns) if folders else None

    def arrived_since(self, mark: _dt.datetime) -> DataFrame:
        """(transaction_id, loaded_at) of the stored versions that arrived at ``mark`` or later; pairs may repeat.

        Batches committed before the store had reached the mark are not read.
        """
        folders = [c["folder"] for c in self._live() if c["high_water"] is not None and c["high_water"] >= mark]
        if not folders:
            return self.spark.createDataFrame([], "transaction_id long, loaded_at timestamp")
        # A row's own loaded_at is the latest that it has seen.
        rows = self._read(folders).where(F.col("loaded_at") >= F.lit(mark))
        return rows.select("transaction_id", F.explode("seen").alias("loaded_at")).where(F.col("loaded_at") >= F.lit(mark))

    def _schema(self) -> T.StructType:
        return T.StructType([*CONTRIBUTIONS_SCHEMA.fields, T.StructField("seen", T.ArrayType(T.TimestampType()))])

    def merge(self, batch: DataFrame, batch_id: int | None = None) -> bool:
        """Add filing rows; False if there are none, or if ``batch_id`` was committed before."""
        if batch_id is not None and self.is_committed(batch_id):
            return False
        live = self._live()
        version, mark = (live[-1]["version"], live[-1]["high_water"]) if live else (0, None)
        folder = self._write(batch.select(*SOURCE_COLUMNS, F.array("loaded_at").alias("seen")))
        rows, high = self._read([folder]).agg(F.count(F.lit(1)), F.max("loaded_at")).first()
        if not rows:
            return False
        mark = max((t for t in (mark, high) if t is not None), default=None)
        self._commit(version + 1, mark, batch_id, folder, False)
        if len(live) >= BATCHES_PER_SNAPSHOT:
            self._commit(version + 2, mark, None, self._write(self.current()), True)
        return True

    def _write(self, rows: DataFrame) -> str:
        folder = f"batches/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.root}/{folder}")
        return folder

    def _commit(self, *values) -> None:
        self.spark.createDataFrame([values], COMMIT_SCHEMA).coalesce(1).write.mode("append").json(self._commits_path)


def _latest(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per transaction id the row with the greatest ``loaded_at``, and the ``loaded_at`` values seen.

    Rows equal in id and ``loaded_at`` are identical. The shuffle is on the
    transaction id, which spreads evenly however skewed recipients are.
    """
    others = [c for c in SOURCE_COLUMNS if c in columns and c not in ("transaction_id", "loaded_at")]
    latest = rows.groupBy("transaction_id").agg(
        F.max(F.struct("loaded_at", *others)).alias("r"),
        # A set, not a list: copies of one version collapse map-side, so a
        # transaction filed many times never gathers its copies in one task.
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("seen")))).alias("seen"),
    )
    found = latest.select("transaction_id", "r.*", "seen")
    return found.select(*[c for c in SOURCE_COLUMNS if c in found.columns], "seen")
