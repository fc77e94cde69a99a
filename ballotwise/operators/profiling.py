"""Labels, ids and summaries of the election data."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotwise.config import CAND, LEGISLATIVE_PATTERN, RACE, SEATS
from ballotwise.operators.cleaning import legislative_races
from ballotwise.operators.common import dense_index
from ballotwise.operators.elections import latest_election_before

MONEY = "decimal(18,2)"


def primary_outcome(cands: DataFrame, seats: int = SEATS) -> DataFrame:
    """``outcome`` = 1 for the ``seats`` highest statewide vote totals of each race.

    Missing totals sort last and ties go to the smaller name, so a race
    of one or two candidates labels all of them 1.
    """
    w = Window.partitionBy(*RACE).orderBy(F.desc_nulls_last("vote_total"), F.asc("candidate_name"))
    return cands.withColumn("outcome", (F.row_number().over(w) <= seats).cast("int"))


def linked_totals(money: DataFrame, name_map: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """All linked money per (ballot name, election[, extra keys]).

    Filing rows are summed per recipient first (map-side partial
    aggregation absorbs a recipient with a huge share of rows), then the
    small totals are resolved to ballot names.
    """
    extra = extra or {}
    by_recipient = money.groupBy(
        "recipient_name", "election_date", *[c.alias(k) for k, c in extra.items()]
    ).agg(F.sum("transaction_amount").alias("amount"))
    mapping = name_map.select("recipient_name", F.col("ballot_name").alias("candidate_name"))
    return (
        by_recipient.join(mapping, "recipient_name")
        .groupBy("candidate_name", "election_date", *extra.keys())
        .agg(F.sum("amount").cast(MONEY).alias("amount"))
    )


def top_funded_flag(cand_keys: DataFrame, totals: DataFrame, seats: int = SEATS) -> DataFrame:
    """Mark the ``seats`` best-funded candidates of contested legislative races.

    ``totals`` holds all linked money per (candidate_name, election_date).
    The leaders get ``most_ind_dollars`` 1 and their total in
    ``total_funds``; everyone else gets 0 in both.
    """
    legis = legislative_races(cand_keys, LEGISLATIVE_PATTERN)
    legis = legis.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*RACE))).filter(F.col("_n") > seats)
    funded = legis.join(totals, ["candidate_name", "election_date"], "left").withColumn(
        "total", F.coalesce(F.col("amount"), F.lit(0).cast(MONEY))
    )
    w = Window.partitionBy(*RACE).orderBy(F.desc("total"), F.asc("candidate_name"))
    top = F.row_number().over(w) <= seats
    return funded.select(
        *CAND,
        F.when(top, 1).otherwise(0).cast("int").alias("most_ind_dollars"),
        F.when(top, F.col("total")).otherwise(F.lit(0).cast(MONEY)).cast(MONEY).alias("total_funds"),
    )


def surrogate_ids(cand_keys: DataFrame) -> DataFrame:
    """Dense 0-based ``cid`` per name (sorted) and ``rid`` per race (sorted), joined back."""
    names = dense_index(cand_keys.select("candidate_name").distinct(), ["candidate_name"], "cid")
    races = dense_index(cand_keys.select(*RACE).distinct(), [F.asc_nulls_first("contest_name"), "election_date"], "rid")
    return cand_keys.join(names, "candidate_name").join(races, [*RACE]).select(*CAND, "cid", "rid")


def top_funded_win_rate(
    money: DataFrame,
    name_map: DataFrame,
    cands: DataFrame,
    calendar: DataFrame,
    election: _dt.date,
    as_of: _dt.date,
    seats: int = SEATS,
) -> DataFrame:
    """How often the ``seats`` best-funded names (by money to date) advanced.

    Money to date runs from just after the previous election through
    ``as_of``. Races of ``election`` with at least ``seats + 1`` distinct
    funded names count; the result is one row with the number of races,
    of leaders counted, and the percentage of leaders who advanced.
    """
    prev = latest_election_before(calendar, election)
    d = F.col("transaction_date")
    in_range = d <= F.lit(as_of)
    if prev is not None:
        in_range = in_range & (d > F.lit(prev))
    amount = F.col("transaction_amount")
    by_recipient = (
        money.filter(F.col("election_date") == F.lit(election))
        .groupBy("recipient_name")
        .agg(F.sum(F.when(in_range, amount)).alias("m"), F.count(F.lit(1)).alias("rows"))
    )
    mapping = name_map.select("recipient_name", F.col("ballot_name").alias("candidate_name"))
    per_name = by_recipient.join(mapping, "recipient_name").groupBy("candidate_name").agg(
        F.coalesce(F.sum("m"), F.lit(0).cast(MONEY)).cast(MONEY).alias("money_to_date")
    )
    labelled = primary_outcome(cands.filter(F.col("election_date") == F.lit(election)))
    in_races = labelled.join(per_name, "candidate_name")
    in_races = in_races.withColumn(
        "_names", F.size(F.collect_set("candidate_name").over(Window.partitionBy(*RACE)))
    ).filter(F.col("_names") > seats)
    w = Window.partitionBy(*RACE).orderBy(F.desc("money_to_date"), F.asc("candidate_name"))
    leaders = in_races.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= seats)
    return leaders.agg(
        F.count_distinct(*[F.col(c) for c in RACE]).alias("races"),
        F.count(F.lit(1)).alias("top_two"),
        (F.avg("outcome") * 100).cast("double").alias("win_rate"),
    )


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each non-null value, most frequent first."""
    return df.filter(F.col(col).isNotNull()).groupBy(col).count().orderBy(F.desc("count"), F.asc(col))


def race_size_distribution(cands: DataFrame) -> DataFrame:
    """How many races have each number of distinct candidate names (a count of counts)."""
    sizes = cands.groupBy(*RACE).agg(F.count_distinct("candidate_name").alias("candidates"))
    return (
        sizes.groupBy("candidates")
        .agg(F.count(F.lit(1)).alias("races"))
        .orderBy(F.desc("races"), F.asc("candidates"))
    )


def dataset_summary(cands: DataFrame) -> DataFrame:
    """Distinct candidates per party, with the overall race, date and candidate counts.

    One rollup computes the per-party and overall figures together; the
    overall figures are then spread over the party rows, a handful of rows.
    """
    rolled = cands.rollup("party_name").agg(
        F.count_distinct(*[F.col(c) for c in CAND]).alias("candidates"),
        F.count_distinct(*[F.col(c) for c in RACE]).alias("races"),
        F.count_distinct("election_date").alias("election_dates"),
        F.grouping("party_name").alias("_total"),
    )
    everything = Window.partitionBy()

    def overall(c: str) -> Column:
        return F.max(F.when(F.col("_total") == 1, F.col(c))).over(everything)

    return (
        rolled.select(
            "party_name",
            "candidates",
            overall("races").alias("races_all"),
            overall("election_dates").alias("election_dates_all"),
            overall("candidates").alias("total_candidates"),
            "_total",
        )
        .filter(F.col("_total") == 0)
        .select(
            "party_name",
            "candidates",
            F.col("races_all").alias("races"),
            F.col("election_dates_all").alias("election_dates"),
            "total_candidates",
        )
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: non-null count, total rows, and whether any value is missing."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(c)).alias(f"_nn_{i}") for i, c in enumerate(df.columns)],
    )
    stacked = counts.select(
        "_rows",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"_nn_{i}").alias("non_null"))
                    for i, c in enumerate(df.columns)
                ]
            )
        ).alias("s"),
    )
    return stacked.select(
        "s.column_name",
        "s.non_null",
        F.col("_rows").alias("rows"),
        (F.col("s.non_null") < F.col("_rows")).alias("has_null"),
    )


def describe_measure(df: DataFrame, col: str, qs: tuple[float, ...] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of one column.

    Quartiles interpolate linearly between the closest ranks. Values are
    ranked with a distributed sort instead of being gathered into one
    task, and one aggregate over the ranked rows reads off every figure.
    """
    vals = df.select(F.col(col).alias("v")).filter(F.col("v").isNotNull())
    ranked = dense_index(vals, ["v"], "pos")
    n = ranked.count()
    quantiles = []
    v = F.col("v").cast("double")
    for q in qs:
        p = q * (n - 1) if n else -1.0
        lo, hi = int(p // 1), int(-(-p // 1))
        at_lo = F.max(F.when(F.col("pos") == lo, v))
        at_hi = F.max(F.when(F.col("pos") == hi, v))
        quantiles.append((at_lo + F.lit(p - lo) * (at_hi - at_lo)).cast("double"))
    names = [f"q{int(round(q * 100))}" for q in qs]
    return ranked.agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("v").cast("double").alias("mean"),
        F.stddev_samp("v").cast("double").alias("std"),
        F.min("v").alias("min"),
        *[c.alias(name) for c, name in zip(quantiles, names)],
        F.max("v").alias("max"),
    )


def quarterly_funding(totals: DataFrame, cand_keys: DataFrame) -> DataFrame:
    """Linked money per candidate, calendar year and quarter (1 to 4).

    ``totals`` holds money per (candidate_name, election_date, year,
    quarter), already pre-aggregated before linking.
    """
    return cand_keys.join(totals, ["candidate_name", "election_date"]).select(
        *CAND, F.col("year").cast("int"), F.col("quarter").cast("int"), "amount"
    )
