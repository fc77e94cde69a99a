"""Small building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotwise.config import RACE


def race_window(*extra: str) -> Window:
    """Window over one race (plus any scope columns)."""
    return Window.partitionBy(*extra, *RACE)


def deterministic_sum(values: Column) -> Column:
    """Sum of a small array of doubles in sorted order.

    Floating-point addition depends on order; summing the sorted values
    gives the same bits however rows were partitioned.
    """
    return F.aggregate(F.array_sort(values), F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def dense_index(df: DataFrame, order: list[Column | str], name: str = "pos") -> DataFrame:
    """Add a dense 0-based position in ``order`` without a single-task window.

    Rows are range-partitioned and sorted, each row gets its position
    inside its partition, and per-partition counts (one row per
    partition) turn that into a global position. The sorted rows are
    checkpointed first so that both passes see the same partitioning.
    ``order`` must be a total order over the rows.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = (
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    from ballotwise.sources.stages import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    ranged = ranged.checkpoint(eager=True)
    ranged = ranged.withColumn("_pid", F.shiftright(F.col("_mid"), 33)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_pid", "_offset")
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_mid", "_pid", "_local", "_offset")
    )


def one_task_per_core(df: DataFrame) -> DataFrame:
    """The same rows read by no more tasks than there are cores, for sums and distinct values of many filings.

    Each task sends every name that it meets once, and most names stand in
    all parts of a large table, so fewer tasks shuffle fewer rows.
    """
    return df.coalesce(df.sparkSession.sparkContext.defaultParallelism)
