"""Nightly refresh of the stored contribution table, and running totals as a stream."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotwise.sources.stages import write_and_reload
from ballotwise.sources.tables import CONTRIBUTIONS_SCHEMA
from ballotwise.streaming.store import SOURCE_COLUMNS, TransactionStore

STORED_COLUMNS = (
    "transaction_id",
    "recipient_candidate_name",
    "election",
    "transaction_date",
    "transaction_amount",
    "donor_entity_type",
    "loaded_at",
)


def refresh(store: TransactionStore, source: DataFrame, up_to: _dt.datetime | None = None) -> bool:
    """Merge source rows that arrived since the stored high-water mark.

    Rows with ``loaded_at`` at or after the last committed mark and (if
    given) at most ``up_to`` form the batch, less those that are stored
    already; a later export may bring more rows that carry the mark itself.
    Running a refresh again is a no-op, and one stopped before its commit
    simply runs again. Returns whether anything new was committed.
    """
    last = store.last_commit()
    batch = source
    if up_to is not None:
        batch = batch.filter(F.col("loaded_at") <= F.lit(up_to))
    if last is not None and last[1] is not None:
        stored = store.arrived_since(last[1]).withColumnsRenamed({"transaction_id": "id", "loaded_at": "at"})
        same = F.col("transaction_id").eqNullSafe(F.col("id")) & (F.col("loaded_at") == F.col("at"))
        batch = batch.filter(F.col("loaded_at") >= F.lit(last[1])).join(stored, same, "left_anti")
    return store.merge(batch)


def stored_table(store: TransactionStore) -> DataFrame:
    """The stored contributions: latest row per transaction and its version count."""
    state = store.current(STORED_COLUMNS)
    if state is None:
        raise RuntimeError("nothing has been merged into the store yet")
    return state.select(*STORED_COLUMNS, F.size("seen").cast("long").alias("versions"))


def recipient_totals(state: DataFrame) -> DataFrame:
    """Per filed recipient name: transactions, their latest amounts' sum, last arrival."""
    return state.groupBy("recipient_candidate_name").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("transaction_amount").cast("decimal(18,2)").alias("total_amount"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def stream_recipient_totals(
    spark: SparkSession,
    filings: str,
    work_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the running-totals stream over ``filings`` until all files are processed.

    ``filings`` is a Parquet file or a folder in which files arrive. The
    stream's checkpoint tracks which were read, and each micro-batch is
    merged into the transaction store under its batch id, so one that is
    replayed after a stop does not count twice. Every run then writes the
    totals anew from what is committed, also when a stopped run merged its
    rows but wrote no totals. Returns these totals.
    """
    store = TransactionStore(spark, f"{work_dir}/transactions")
    reader = spark.readStream.schema(CONTRIBUTIONS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Spark streams from folders only; a pattern that names the one path takes a file as well.
    query = (
        reader.parquet(f"{filings[:-1]}[{filings[-1]}]")
        .select(*SOURCE_COLUMNS)
        .writeStream.foreachBatch(store.merge)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    state = store.current(["recipient_candidate_name", "transaction_amount"])
    if state is None:
        state = spark.createDataFrame([], CONTRIBUTIONS_SCHEMA)
    return write_and_reload(recipient_totals(state), f"{work_dir}/totals/{uuid.uuid4().hex}")
