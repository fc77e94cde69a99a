"""Spend the budgets of like-minded donors together, one recommended candidate after another.

Budgets and required donations are both laid end to end on one line of
dollars; where a budget's stretch meets a candidate's, the donor gives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotwise.config import RACE
from ballotwise.operators.recommend import priority_order

MONEY = "decimal(18,2)"
POOL = ("as_of", "donor", "priority")

#: Budgets and candidates meet in blocks of this many dollars, so a budget is compared with few candidates.
BLOCK_DOLLARS = 1_000_000


def _stretches(rows: DataFrame, size: str, order: Sequence[Column | str], day: Column) -> DataFrame:
    """Add ``begin`` and ``finish``: the pool's dollars before a row, and those with it.

    ``order`` starts with ``day``. Whole days are summed first, so a large
    pool is sorted day by day and never in one task.
    """
    rows = rows.withColumn("_day", day)
    days = rows.groupBy(*POOL, "_day").agg(F.sum(size).alias("_sum"))
    earlier = Window.partitionBy(*POOL).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*POOL, "_day", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_earlier"))
    own = Window.partitionBy(*POOL, "_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.join(days, [*POOL, "_day"]).withColumn("finish", (F.col("_earlier") + F.sum(size).over(own)).cast("decimal(38,2)"))
    return placed.withColumn("begin", (F.col("finish") - F.col(size)).cast("decimal(38,2)")).drop("_day", "_earlier")


def _blocks(rows: DataFrame) -> DataFrame:
    first, last = [F.floor(F.col(c) / BLOCK_DOLLARS).cast("long") for c in ("begin", "finish")]
    return rows.withColumn("block", F.explode(F.sequence(first, last)))


def pool_budgets(requests: DataFrame, eligible: DataFrame) -> DataFrame:
    """What each request (request_id, requested_at, budget and its pool) gives to which candidate.

    ``eligible`` holds every candidate that qualifies for a pool (see
    ``eligible_for_requests``). The first of each race gets its required
    donation, in the pool's order, from budgets in the order of the requests.
    Money left once all are covered stays unspent.
    """
    best = Window.partitionBy(*POOL, *RACE).orderBy(*priority_order(F.col("priority")))
    listed = eligible.withColumn("_nth", F.row_number().over(best)).where("_nth = 1").drop("_nth")
    # A row for each race at most.
    listed = _stretches(listed, "min_donation", priority_order(F.col("priority")), F.lit(0))
    needs = listed.groupBy(*POOL).agg(F.max("finish").alias("needed"))

    given = _stretches(requests, "budget", ["requested_at", "request_id"], F.to_date("requested_at"))
    pooled = given.groupBy(*POOL).agg(F.max("finish").alias("pooled"))
    given = given.join(needs, list(POOL)).where(F.col("begin") < F.col("needed")).withColumn("finish", F.least("finish", "needed"))

    wanted = listed.join(pooled, list(POOL)).select(
        *POOL, *RACE, "favorite", F.col("begin").alias("from"), F.col("finish").alias("to"), "begin", "finish",
        (F.col("pooled") >= F.col("finish")).alias("covered"),
    )
    wanted = _blocks(wanted).drop("begin", "finish")
    shared = _blocks(given.select(*POOL, "request_id", "begin", "finish")).join(wanted, [*POOL, "block"])
    amount = F.least("finish", "to") - F.greatest("begin", "from")
    # A stretch that crosses into another block meets its candidate there again.
    met = shared.withColumn("amount", amount.cast(MONEY)).where("amount > 0")
    return met.select("request_id", *RACE, "favorite", "amount", "covered").distinct()
