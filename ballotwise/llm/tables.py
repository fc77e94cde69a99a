"""Tables on shared storage that grow from run to run."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


class BucketedTable:
    """An append-only Parquet table, bucketed and sorted by ``key``.

    The files at ``path`` are the table; the session's catalog only gets an
    entry that tells Spark of the buckets. Open a path with the ``columns``
    and ``buckets`` it was made with.
    """

    def __init__(self, spark: SparkSession, path: str, columns: str, key: str, buckets: int = 64):
        self.spark, self.key, self.buckets = spark, key, buckets
        self.name = f"corpus_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        location = path.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{location}'"
        )

    def read(self) -> DataFrame:
        """All rows so far."""
        return self.spark.table(self.name)

    def append(self, new: DataFrame) -> None:
        """Add rows; each task writes one bucket."""
        new.repartition(self.buckets, self.key).select(self.read().columns).write.insertInto(self.name)
