"""Stage tables written by partition."""

from __future__ import annotations

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from ballotwise.sources import stages


def test_partitioned_tables_are_written_without_a_sort(spark, tmp_path, monkeypatch):
    key, save, during = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.save, []

    def recorded(writer, path):
        during.append(int(spark.conf.get(key)))
        save(writer, path)

    monkeypatch.setattr(DataFrameWriter, "save", recorded)
    before = spark.conf.get(key, None)
    # More values than files may be open: the rest is sorted, and nothing is lost.
    rows = spark.range(500, numPartitions=1).withColumn("part", F.col("id") % (stages.OPEN_FILES + 9))
    stages.write_stage(rows, str(tmp_path / "table"), partition_by="part")
    assert during == [stages.OPEN_FILES] and spark.conf.get(key, None) == before
    assert {(r.id, r.part) for r in spark.read.parquet(str(tmp_path / "table")).collect()} == {(r.id, r.part) for r in rows.collect()}
