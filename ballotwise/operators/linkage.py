"""Linking filed recipient names to ballot names, and money to candidates.

Fuzzy matching compares distinct names only. Scoring every recipient
against every ballot name costs too much, so a search by rare words and a
quick comparison of letters provably keep every pair able to score above
the threshold (for thresholds of 80 and up; see :func:`candidate_pairs`).
Those pairs are scored where they are found. In a corpus of common names
they are many more than the names, so only the best match of each recipient
is shuffled.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from ballotwise.config import MATCH_THRESHOLD
from ballotwise.functions.name_pairs import alike, share_words, with_shared_words
from ballotwise.functions.names import ballot_order, name_tokens, token_set_score
from ballotwise.operators.cleaning import typed_results
from ballotwise.operators.common import one_task_per_core
from ballotwise.sources.stages import new_run_dir, write_and_reload

# Lowest threshold for which the blocking below is lossless.
_MIN_LOSSLESS_THRESHOLD = 80

#: Most names of one side that are compared with as many of the other in one group.
NAMES_PER_BLOCK = 1 << 17


def recipient_names(contributions: DataFrame) -> DataFrame:
    """Distinct filed recipient names, upper-cased and in ballot order.

    The raw names are made distinct first (a map-side partial aggregate),
    so the reordering runs once per distinct name rather than per filing.
    """
    raw = one_task_per_core(contributions.select("recipient_candidate_name")).distinct()
    return raw.select(ballot_order("recipient_candidate_name").alias("recipient_name")).distinct()


def ballot_names(results: DataFrame) -> DataFrame:
    """Distinct upper-cased ballot names of all statewide races."""
    return typed_results(results).select(F.col("candidate_name").alias("ballot_name")).distinct()


def _pairs_of_blocks(recipients: pd.DataFrame, ballots: pd.DataFrame) -> pd.DataFrame:
    """All pairs of two blocks that could score above 80, each once."""
    x, y = (d.assign(slen=d["s"].str.len().astype("int64")).sort_values("slen", ignore_index=True) for d in (recipients, ballots))
    if x.empty or y.empty:
        return pd.DataFrame({"recipient_name": [], "ballot_name": []}, dtype=object)
    i, j = alike(x, y)
    new = ~share_words(x, y, i, j)
    i, j = map(np.concatenate, zip(with_shared_words(x, y), (i[new], j[new])))
    return pd.DataFrame({"recipient_name": x["name"].to_numpy()[i], "ballot_name": y["name"].to_numpy()[j]})


def candidate_pairs(recipients: DataFrame, ballots: DataFrame) -> DataFrame:
    """Distinct (recipient_name, ballot_name) pairs that could score above 80.

    The token-set score is the best of three ratios: shared words against
    each side's full word string, and the two full word strings against
    each other. Both sides are dealt into blocks by hash, and every block of
    recipients meets every block of ballot names in a group of its own.
    There, rare words lead to every pair that passes on the first two, and a
    comparison of letters to every pair that passes on the third, so no pair
    scoring above 80 is ever lost, and only pairs that pass leave the group.

    A name is sent once for each block of the other side, so blocks are as
    large as memory allows, except that recipients are dealt into up to one
    for each core.
    """
    spark = recipients.sparkSession
    # Written once, so that the filings are read once. Columnar files take a
    # small part of the room that checkpointed rows do.
    names = recipients.select(F.lit("r").alias("side"), F.col("recipient_name").alias("name")).unionByName(
        ballots.select(F.lit("b").alias("side"), F.col("ballot_name").alias("name"))
    )
    names = write_and_reload(names, f"{new_run_dir(spark, 'names')}/distinct")
    sizes = {r["side"]: r["count"] for r in names.groupBy("side").count().collect()}
    blocks = {side: max(1, -(-sizes.get(side, 0) // NAMES_PER_BLOCK)) for side in "rb"}
    small = -(-8 * sizes.get("r", 0) // NAMES_PER_BLOCK)
    blocks["r"] = max(blocks["r"], min(small, spark.sparkContext.defaultParallelism))
    words = names.withColumn("s", F.array_join(name_tokens("name"), " ")).filter("s != ''")

    def dealt(side: str, other: str) -> GroupedData:
        own = F.pmod(F.xxhash64("name"), F.lit(blocks[side])).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(blocks[other] - 1)))
        rows = words.filter(F.col("side") == side).select("name", "s", own.alias(side), every.alias(other))
        # A group costs far more than its bytes suggest, so few may share a task.
        return rows.repartition(_spread(spark), "r", "b").groupBy("r", "b")

    found = dealt("r", "b").cogroup(dealt("b", "r")).applyInPandas(_pairs_of_blocks, "recipient_name string, ballot_name string")
    # Spark drops the groups' own columns where a caller only counts the pairs, unless a filter reads them.
    return found.filter(F.col("recipient_name").isNotNull() & F.col("ballot_name").isNotNull())


def _spread(spark) -> int:
    """Partition count for CPU-heavy per-pair work: the session's shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def score_pairs(pairs: DataFrame) -> DataFrame:
    """Token-set score of each (recipient_name, ballot_name) pair."""
    return pairs.select(
        "recipient_name",
        "ballot_name",
        token_set_score(name_tokens("recipient_name"), name_tokens("ballot_name")).alias("score"),
    )


def similar_names(recipients: DataFrame, ballots: DataFrame, threshold: int = MATCH_THRESHOLD) -> DataFrame:
    """All pairs (recipient_name, ballot_name) whose token-set score exceeds ``threshold``, with the score."""
    if threshold < _MIN_LOSSLESS_THRESHOLD:
        raise ValueError(f"blocking is lossless only for thresholds of {_MIN_LOSSLESS_THRESHOLD} and up")
    return score_pairs(candidate_pairs(recipients, ballots)).filter(F.col("score") > threshold)


def best_matches(scored: DataFrame) -> DataFrame:
    """The ballot name with the highest score of each recipient; ties go to the smallest ballot name."""
    best = scored.groupBy("recipient_name").agg(
        F.min(F.struct((-F.col("score")).alias("neg"), F.col("ballot_name"))).alias("best")
    )
    return best.select(
        "recipient_name",
        F.col("best.ballot_name").alias("ballot_name"),
        (-F.col("best.neg")).cast("int").alias("score"),
    )


def match_names(
    recipients: DataFrame,
    ballots: DataFrame,
    threshold: int = MATCH_THRESHOLD,
) -> DataFrame:
    """Best ballot name for each recipient whose token-set score exceeds ``threshold``.

    Recipients with no ballot name above the threshold are absent.
    """
    return best_matches(similar_names(recipients, ballots, threshold))


def resolve_names(money: DataFrame, name_map: DataFrame, name_col: str = "recipient_name") -> DataFrame:
    """Add ``candidate_name``: the recipient's matched ballot name, null if unmatched.

    ``name_map`` has one row per matched recipient. Adaptive execution
    broadcasts it if its measured size allows, and else splits the filings
    of a recipient that holds very many.
    """
    mapping = name_map.select(F.col("recipient_name").alias(name_col), F.col("ballot_name").alias("candidate_name"))
    return money.join(mapping, name_col, "left")


def match_changes(earlier: DataFrame, later: DataFrame, name_map: DataFrame) -> DataFrame:
    """Recipients whose ballot name differs between two exports, with the money that moves.

    ``earlier`` has transaction_id, recipient_name and transaction_amount,
    ``later`` transaction_id and recipient_name, each one row per
    transaction. Only transactions in both count. A recipient without a
    match has the ballot name null, which equals null alone.
    """
    both = earlier.join(later.withColumnRenamed("recipient_name", "later_name"), "transaction_id")
    # Summed per pair of spellings first, so names are looked up once for each pair.
    spellings = both.groupBy("recipient_name", "later_name").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("transaction_amount").alias("amount")
    )
    resolved = resolve_names(spellings, name_map).withColumnRenamed("candidate_name", "ballot_before")
    resolved = resolve_names(resolved, name_map, "later_name").withColumnRenamed("candidate_name", "ballot_after")
    moved = resolved.filter(~F.col("ballot_before").eqNullSafe(F.col("ballot_after")))
    return moved.groupBy("recipient_name", "ballot_before", "ballot_after").agg(
        F.sum("transactions").alias("transactions"), F.sum("amount").cast("decimal(18,2)").alias("amount")
    )


def link_contributions(money: DataFrame, cands: DataFrame, how: str = "right") -> DataFrame:
    """Attach money rows to candidates on (candidate_name, election_date).

    ``how='right'`` keeps every candidate: one with no money gets one row
    with amount 0 and null transaction columns; unmatched money is
    dropped. ``how='inner'`` keeps matched rows only. A name standing in
    two contests on one day receives the money in both.
    """
    keys = ["candidate_name", "election_date"]
    matched = money.join(cands, keys, "inner")
    if how == "inner":
        return matched
    funded = money.select(*keys).filter(F.col("candidate_name").isNotNull()).distinct()
    unfunded = cands.join(funded, keys, "left_anti").withColumn(
        "transaction_amount", F.lit(0).cast("decimal(18,2)")
    )
    return matched.unionByName(unfunded, allowMissingColumns=True)
