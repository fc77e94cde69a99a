"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A batch of documents is
reduced to one row per digest, anti-joined with the index bucket by bucket,
and what is new is appended; the stored rows are never shuffled again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotwise.llm.joins import join_groups
from ballotwise.llm.rows import row_key
from ballotwise.llm.tables import BucketedTable
from ballotwise.sources.stages import new_run_dir, write_and_reload


class DigestIndex(BucketedTable):
    """All distinct texts seen so far: digest, the document that stays, and the batch that brought it."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        super().__init__(spark, path, "digest BINARY, keep_id BIGINT, batch STRING", "digest", buckets)

    def seen(self) -> DataFrame:
        """One row for each digest, also where two batches that ran at once both added it."""
        first = F.min(F.struct("batch", "keep_id")).alias("first")
        return self.read().groupBy("digest").agg(first).select("digest", "first.*")


def find_exact_copies(docs: DataFrame, index: DigestIndex, batch: str | None = None) -> DataFrame:
    """Decide for every row of ``docs`` (doc_id, text) whether it stays.

    Returns doc_id, path and digest (see ``row_key``), keep_id, group_size
    and kept, a row for each row of ``docs``. Of equal texts in the batch the row with the largest
    doc_id stays, and one of them if rows repeat; a null doc_id counts as the
    smallest. A text that the index has from an earlier batch is dropped, and
    keep_id names the document that brought it. ``group_size`` counts the
    batch. Other columns are ignored. A job that stopped half-way can run
    again under the same ``batch`` name, with its rows in any order: its own
    digests don't count as seen.
    """
    spark = docs.sparkSession
    digests = write_and_reload(
        docs.select(
            F.col("doc_id").cast("long"), *row_key(), F.monotonically_increasing_id().alias("row")
        ),
        new_run_dir(spark, "text-digests"),
    )
    batch = batch or uuid.uuid4().hex
    groups = digests.groupBy("digest").agg(
        F.max(F.struct("doc_id", "row")).alias("last"), F.count(F.lit(1)).alias("group_size")
    )
    unseen = groups.join(index.read().select("digest").hint("merge"), "digest", "left_anti")
    index.append(unseen.select("digest", F.col("last.doc_id").alias("keep_id"), F.lit(batch).alias("batch")))
    # Row numbers hold for this run only, so the row that stays comes from its own groups.
    own = F.col("batch") == batch
    stays = groups.join(index.seen().hint("merge"), "digest").select(
        "digest",
        "group_size",
        F.when(own, F.col("last.doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.when(own, F.col("last.row")).alias("keep_row"),
    )
    return join_groups(digests, stays, "digest", "group_size").select(
        "doc_id", "path", "digest", "keep_id", "group_size", F.col("row").eqNullSafe(F.col("keep_row")).alias("kept")
    )
