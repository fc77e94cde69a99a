"""Did trailing candidates who later raised their required donation reach the top two?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotwise.config import CAND, RACE, SEATS, SERVED_GRID
from ballotwise.operators import scenarios
from ballotwise.operators.cleaning import legislative_races
from ballotwise.operators.profiling import primary_outcome

MONEY = "decimal(18,2)"


def past_primary_candidates(cand_keys: DataFrame, money: DataFrame, name_map: DataFrame, calendar: DataFrame, lead_days: int) -> DataFrame:
    """Candidates of contested legislative primaries, with the money they had ``lead_days`` before and raised after.

    Money dated on election day or later counts for neither.
    """
    primaries = calendar.where("election_type = 'primary'").select("election_date").distinct()
    races = legislative_races(cand_keys.where("contest_name IS NOT NULL")).join(primaries, "election_date", "left_semi")
    day, cutoff = F.col("transaction_date"), F.date_sub("election_date", lead_days)
    amount = F.col("transaction_amount")
    raised = money.where(day < F.col("election_date")).groupBy("recipient_name", "election_date").agg(
        F.sum(F.when(day < cutoff, amount)).alias("before"), F.sum(F.when(day >= cutoff, amount)).alias("after")
    )
    named = raised.join(name_map.select("recipient_name", F.col("ballot_name").alias("candidate_name")), "recipient_name")
    totals = named.groupBy("candidate_name", "election_date").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))

    def or_zero(name: str):
        return F.coalesce(F.col(name), F.lit(0)).cast(MONEY)

    funded = scenarios.contested(races).join(totals, ["candidate_name", "election_date"], "left")
    return funded.select(*CAND, or_zero("before").alias("cand_total_raised"), or_zero("after").alias("money_after"))


def backtest_donations(cands: DataFrame, results: DataFrame, scorer: scenarios.Scorer) -> DataFrame:
    """For every candidate ranked below the top two at the cutoff, whether the required donation came and the candidate advanced.

    ``cands`` comes from :func:`past_primary_candidates`, ``results`` are the
    distinct statewide rows. Votes decide nothing but ``advanced``.
    """
    scored = scenarios.score_candidates(cands, scorer)
    needed = scenarios.required_donation(scenarios.favorite_scenarios(scored, scorer, SERVED_GRID)).withColumnRenamed("favorite", "candidate_name")
    outcomes = primary_outcome(results).groupBy(*CAND).agg((F.max("outcome") == 1).alias("advanced"))
    trailing = scored.where(F.col("rank") > SEATS).join(needed, list(CAND)).join(outcomes, list(CAND))
    return trailing.select(
        *CAND,
        F.col("cand_total_raised").alias("money_before"),
        "min_donation",
        "money_after",
        (F.col("money_after") >= F.col("min_donation")).alias("reached"),
        "advanced",
    )


def advance_rates(backtest: DataFrame) -> DataFrame:
    """Per election, how many trailing candidates advanced with the required donation, without it, and where none was enough."""
    advanced = F.count(F.when(F.col("advanced"), F.lit(1)))
    return backtest.groupBy(RACE[1], "reached").agg(
        F.count(F.lit(1)).alias("candidates"), advanced.alias("advanced"), (advanced / F.count(F.lit(1))).alias("advance_rate")
    )
