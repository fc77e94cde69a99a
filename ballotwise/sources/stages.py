"""Stage tables that jobs hand to each other, and where they live.

Stage tables go to shared storage: the folder named by the session
setting ``spark.ballotwise.stage.dir``, else a ``ballotwise-stages`` folder
beside the cluster's ``spark.checkpoint.dir``. Only a local-mode session
with neither setting gets a fresh private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STAGE_DIR_KEY = "spark.ballotwise.stage.dir"

#: Files that a task may hold open while it writes a partitioned table.
OPEN_FILES = 32


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set up for local runs only.

    On a cluster the folder must be configured (``spark.checkpoint.dir``);
    a machine-local folder would not survive the loss of an executor.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = _conf(spark, "spark.checkpoint.dir")
    if configured is None:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        configured = tempfile.mkdtemp(prefix="ballotwise-checkpoints-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def stage_root(spark: SparkSession) -> str:
    """Root folder for stage tables of this session."""
    configured = _conf(spark, STAGE_DIR_KEY)
    if configured:
        return configured.rstrip("/")
    base = _conf(spark, "spark.checkpoint.dir")
    if base:
        return base.rstrip("/") + "/ballotwise-stages"
    if not _is_local(spark):
        raise RuntimeError(f"set {STAGE_DIR_KEY} or spark.checkpoint.dir to a shared folder")
    return tempfile.mkdtemp(prefix="ballotwise-stages-")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, so concurrent runs never collide."""
    return f"{stage_root(spark)}/{job}/run-{uuid.uuid4().hex}"


@contextmanager
def _setting(spark: SparkSession, key: str, value: int) -> Iterator[None]:
    """A session setting that holds inside the block."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def write_stage(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: str | list[str] | None = None,
    mode: str = "overwrite",
) -> None:
    """Write a stage table; Parquet by default, CSV (with header) for export.

    With ``partition_by``, a task keeps a file open for each of the first
    values it meets, so tables of few values are written without the sort
    that would spill all their rows to disk.
    """
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    with _setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES):
        writer.save(path)


def read_stage(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Reload a stage table, restoring declared types.

    A leading unnamed index column, as some exports carry, is dropped.
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    df = reader.load(path)
    for junk in ("_c0", "Unnamed: 0", ""):
        if junk in df.columns:
            df = df.drop(junk)
    if schema is not None:
        df = df.select(
            *[
                (df[f.name].try_cast(f.dataType) if df.schema[f.name].dataType != f.dataType else df[f.name]).alias(
                    f.name
                )
                for f in schema.fields
                if f.name in df.columns
            ]
        )
    return df


def write_and_reload(df: DataFrame, path: str, partition_by: str | list[str] | None = None) -> DataFrame:
    """Write a stage table and return a DataFrame that reads it back.

    Cutting the lineage this way means a lost executor re-reads the
    written table instead of recomputing the whole upstream plan.
    """
    write_stage(df, path, partition_by=partition_by)
    return df.sparkSession.read.parquet(path)
