"""Scoring candidates and what-if donations.

A *scorer* is any callable that takes a DataFrame of feature rows and
returns it with a double ``prediction`` column: a fitted
``PipelineModel.transform`` or a column formula. Predictions are turned
into race shares by dividing by the race sum (not a softmax).

A what-if scenario (race, favorite, donation) adds the donation to the
favorite's money only; every other feature and every rival is
unchanged. Rivals therefore keep their baseline predictions, and only
the favorite's row needs scoring: n candidates and g grid amounts cost
n * g model rows instead of the n * n * g of a full copy of each race.
The full expansion is kept for reports and gives bit-identical shares,
because both paths sum a scenario's predictions in sorted order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotwise.config import CAND, FORMULA_BASE, RACE, SEATS, SERVED_GRID
from ballotwise.functions.parties import party_lean
from ballotwise.operators.common import deterministic_sum

Scorer = Callable[[DataFrame], DataFrame]
MONEY = "decimal(18,2)"


def formula_scorer(base: float = FORMULA_BASE) -> Scorer:
    """Stand-in scorer: ``base + cand_total_raised`` as a double."""

    def score(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "prediction", (F.lit(int(base)).cast(MONEY) + F.col("cand_total_raised")).cast("double")
        )

    return score


def model_scorer(model) -> Scorer:
    """Scorer backed by a fitted pipeline (feature assembly plus regressor)."""

    def score(df: DataFrame) -> DataFrame:
        out = model.transform(df)
        return out.drop(*[c for c in out.columns if c.startswith("_f_") or c == "_features"])

    return score


def grid_column(grid: Sequence[int | float]) -> Column:
    """The donation grid as an array of money values."""
    return F.array(*[F.lit(g).cast(MONEY) for g in grid])


def _race_preds(scope: list[str]) -> Column:
    return F.collect_list(F.struct("candidate_name", "prediction")).over(Window.partitionBy(*scope, *RACE))


def score_candidates(
    features: DataFrame, scorer: Scorer, scope: Sequence[str] = (), seats: int = SEATS
) -> DataFrame:
    """Predict, normalise within each race, rank, and flag the top ``seats``.

    ``pred_vote_pct`` is the prediction over its race sum (null when the
    sum is 0); rank 1 is the largest share, ties to the smaller name.
    Adds ``race_preds``, the race's (name, prediction) list, for scenario
    scoring.
    """
    scope = list(scope)
    scored = scorer(features).withColumn("race_preds", _race_preds(scope))
    race_sum = deterministic_sum(F.transform("race_preds", lambda x: x["prediction"]))
    wr_rank = Window.partitionBy(*scope, *RACE).orderBy(F.desc("pred_vote_pct"), F.asc("candidate_name"))
    return (
        scored.withColumn("race_sum", race_sum)
        .withColumn("pred_vote_pct", F.when(F.col("race_sum") != 0, F.col("prediction") / F.col("race_sum")))
        .withColumn("rank", F.row_number().over(wr_rank).cast("int"))
        .withColumn("wins", F.col("rank") <= seats)
    )


def race_leaders(scored: DataFrame, scope: Sequence[str] = (), seats: int = SEATS) -> DataFrame:
    """Predicted winner and runner-up of each race with more than ``seats`` candidates."""
    scope = list(scope)
    contested = scored.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*scope, *RACE))).filter(
        F.col("_n") > seats
    )

    def at(rank: int, col: str) -> Column:
        return F.max(F.when(F.col("rank") == rank, F.col(col)))

    leaders = contested.groupBy(*scope, *RACE).agg(
        at(1, "candidate_name").alias("winner"),
        at(1, "party_name").alias("winner_party_name"),
        at(2, "candidate_name").alias("runner_up"),
        at(2, "party_name").alias("runner_up_party_name"),
    )
    return leaders.select(
        *scope,
        *RACE,
        "winner",
        "winner_party_name",
        party_lean("winner_party_name").alias("winner_party_lean"),
        "runner_up",
        "runner_up_party_name",
        party_lean("runner_up_party_name").alias("runner_up_party_lean"),
    )


def contested(features: DataFrame, scope: Sequence[str] = (), seats: int = SEATS) -> DataFrame:
    """Feature rows of races with more candidates than seats."""
    n = F.count(F.lit(1)).over(Window.partitionBy(*scope, *RACE))
    return features.withColumn("_n", n).filter(F.col("_n") > seats).drop("_n")


def race_peers(cands: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Each candidate paired with every candidate of its race, itself included.

    A race of n candidates gives n * n rows; races are ballot-sized, so
    the self-join on the race key stays local to each race.
    """
    keys = [*scope, *RACE]
    left = cands.select(*keys, "candidate_name")
    right = cands.select(*keys, F.col("candidate_name").alias("peer_name"))
    return left.join(right, keys)


def donation_scenarios(
    features: DataFrame, grid: Sequence[int] = SERVED_GRID, scope: Sequence[str] = (), seats: int = SEATS
) -> DataFrame:
    """Full what-if expansion: every recipient, grid amount and candidate of contested races.

    One row per (race, favorite, donation, candidate); the candidate's
    ``cand_total_raised`` includes the donation only when it is the
    favorite. Every other feature column is carried unchanged.
    """
    scope = list(scope)
    base = contested(features, scope, seats)
    favorites = base.select(*scope, *RACE, F.col("candidate_name").alias("favorite")).withColumn(
        "donation", F.explode(grid_column(grid))
    )
    rows = favorites.join(base, [*scope, *RACE])
    return rows.withColumn(
        "cand_total_raised",
        F.when(
            F.col("candidate_name") == F.col("favorite"),
            (F.col("cand_total_raised") + F.col("donation")).cast(MONEY),
        ).otherwise(F.col("cand_total_raised")),
    )


def required_amount(wins: Column, donation: Column, nth: int = 2) -> Column:
    """Aggregate: the ``nth``-smallest winning donation, or the largest if fewer win.

    With ``nth=2``: null when none wins, the only one when one wins,
    otherwise the second-smallest.
    """
    return F.array_max(F.slice(F.array_sort(F.collect_list(F.when(wins, donation))), 1, nth))


def score_donation_scenarios(
    features: DataFrame,
    scorer: Scorer,
    grid: Sequence[int] = SERVED_GRID,
    scope: Sequence[str] = (),
    seats: int = SEATS,
) -> DataFrame:
    """Score, normalise and rank every row of the full what-if expansion.

    Adds ``pred_vote_pct``, ``rank``, ``wins`` and the favorite's
    ``min_donation`` (second-smallest winning grid amount) on all rows
    of that favorite.
    """
    scope = list(scope)
    scen = scorer(donation_scenarios(features, grid, scope, seats))
    ws = Window.partitionBy(*scope, *RACE, "favorite", "donation")
    s_sum = deterministic_sum(F.collect_list("prediction").over(ws))
    ranked = (
        scen.withColumn("scenario_sum", s_sum)
        .withColumn(
            "pred_vote_pct",
            F.when(F.col("scenario_sum") != 0, F.col("prediction") / F.col("scenario_sum")),
        )
        .withColumn(
            "rank",
            F.row_number().over(ws.orderBy(F.desc("pred_vote_pct"), F.asc("candidate_name"))).cast("int"),
        )
        .withColumn("wins", F.col("rank") <= seats)
    )
    wf = Window.partitionBy(*scope, *RACE, "favorite")
    own = F.when(F.col("candidate_name") == F.col("favorite"), F.col("wins"))
    return ranked.withColumn(
        "min_donation",
        F.array_max(F.slice(F.array_sort(F.collect_list(F.when(own, F.col("donation"))).over(wf)), 1, 2)),
    )


def favorite_scenarios(
    scored: DataFrame,
    scorer: Scorer,
    grid: Sequence[int] = SERVED_GRID,
    scope: Sequence[str] = (),
    seats: int = SEATS,
) -> DataFrame:
    """Each recipient's own row in every scenario of contested races.

    ``scored`` is the output of :func:`score_candidates`. Only the
    favorite is re-scored with the donation added; its scenario share
    divides by the race's predictions with the favorite's replaced, and
    its rank counts the rivals whose share is larger (ties to the
    smaller name), exactly as ranking the full scenario would.
    """
    scope = list(scope)
    base = contested(scored.drop("prediction"), scope, seats)
    rows = (
        base.withColumn("favorite", F.col("candidate_name"))
        .withColumn("baseline_total_raised", F.col("cand_total_raised"))
        .withColumn("donation", F.explode(grid_column(grid)))
        .withColumn("cand_total_raised", (F.col("cand_total_raised") + F.col("donation")).cast(MONEY))
    )
    rescored = scorer(rows)
    fav = F.col("favorite")
    p_new = F.col("prediction")
    preds = F.transform(
        "race_preds", lambda x: F.when(x["candidate_name"] == fav, p_new).otherwise(x["prediction"])
    )
    with_sum = rescored.withColumn("scenario_sum", deterministic_sum(preds))
    share = F.when(F.col("scenario_sum") != 0, p_new / F.col("scenario_sum"))
    with_share = with_sum.withColumn("pred_vote_pct", share)
    mine = F.col("pred_vote_pct")

    def ahead(x: Column) -> Column:
        theirs = x["prediction"] / F.col("scenario_sum")
        return (x["candidate_name"] != fav) & ((theirs > mine) | ((theirs == mine) & (x["candidate_name"] < fav)))

    return (
        with_share.withColumn("rank", (F.size(F.filter("race_preds", ahead)) + 1).cast("int"))
        .withColumn("wins", F.col("rank") <= seats)
        .withColumn("cand_total_raised", F.col("baseline_total_raised"))
        .drop("baseline_total_raised")
    )


def required_donation(fav_scen: DataFrame, scope: Sequence[str] = (), nth: int = 2) -> DataFrame:
    """Per recipient, the second-smallest grid donation at which it is in the top two."""
    return fav_scen.groupBy(*scope, *RACE, "favorite").agg(
        required_amount(F.col("wins"), F.col("donation"), nth).alias("min_donation")
    )


def first_winning_donation(fav_scen: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Per recipient, the smallest grid donation at which it is in the top two."""
    return fav_scen.groupBy(*scope, *RACE, "favorite").agg(
        F.min(F.when(F.col("wins"), F.col("donation"))).alias("first_win")
    )


def precompute(
    features: DataFrame,
    scorer: Scorer,
    grid: Sequence[int] = SERVED_GRID,
    scope: Sequence[str] = (),
    seats: int = SEATS,
) -> tuple[DataFrame, DataFrame]:
    """Baseline leaders, and each recipient's share before and at its required donation.

    Returns ``(scenarios, leaders)``. Scenario rows exist for recipients
    of contested races that win at some grid amount.
    """
    scope = list(scope)
    scored = score_candidates(features, scorer, scope, seats)
    leaders = race_leaders(scored, scope, seats)
    fav = favorite_scenarios(scored, scorer, grid, scope, seats)
    need = required_donation(fav, scope).filter(F.col("min_donation").isNotNull())
    at_need = fav.join(need, [*scope, *RACE, "favorite"]).filter(F.col("donation") == F.col("min_donation"))
    before = scored.select(
        *scope,
        *RACE,
        F.col("candidate_name").alias("favorite"),
        F.col("pred_vote_pct").alias("vote_pct_before"),
    )
    scen = at_need.join(before, [*scope, *RACE, "favorite"]).select(
        *scope,
        *RACE,
        "favorite",
        "party_name",
        "cand_total_raised",
        "min_donation",
        "vote_pct_before",
        F.col("pred_vote_pct").alias("vote_pct_after"),
    )
    return scen, leaders


def budget_uplift(features: DataFrame, scorer: Scorer, budget: float) -> DataFrame:
    """Raw prediction before and after adding one budget to each candidate alone.

    Each candidate's scenario is independent: budgets never accumulate
    across candidates. Both predictions come from one pass over the rows.
    """
    before = scorer(features).withColumnRenamed("prediction", "before")
    bumped = before.withColumn(
        "cand_total_raised", (F.col("cand_total_raised") + F.lit(budget).cast(MONEY)).cast(MONEY)
    )
    after = scorer(bumped).withColumnRenamed("prediction", "after")
    return after.select(*CAND, "before", "after", (F.col("after") - F.col("before")).alias("uplift"))
