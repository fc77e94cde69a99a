"""What-if scoring: the recipient-only shortcut equals the full race expansion."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ballotwise.operators import scenarios
from ballotwise.plans.jobs import CampaignJob


@pytest.fixture(scope="module")
def feats(spark, data_root):
    job = CampaignJob(spark, f"{data_root}/sf0.01", "scenario-tests")
    return job.features(dt.date(2017, 1, 1), dt.date(2018, 12, 31)).cache()


def test_shortcut_equals_full_expansion(feats):
    scorer = scenarios.formula_scorer()
    full = scenarios.score_donation_scenarios(feats, scorer)
    own = full.filter(F.col("candidate_name") == F.col("favorite"))
    fav = scenarios.favorite_scenarios(scenarios.score_candidates(feats, scorer), scorer)
    a = {(r.contest_name, r.favorite, r.donation): (r.pred_vote_pct, r.rank, r.wins) for r in own.collect()}
    b = {(r.contest_name, r.favorite, r.donation): (r.pred_vote_pct, r.rank, r.wins) for r in fav.collect()}
    assert a == b
    need_full = {(r.contest_name, r.favorite): r.min_donation for r in own.select("contest_name", "favorite", "min_donation").distinct().collect()}
    need = {(r.contest_name, r.favorite): r.min_donation for r in scenarios.required_donation(fav).collect()}
    assert need == need_full


def test_scenario_shares_sum_to_one_and_two_advance(feats):
    full = scenarios.score_donation_scenarios(feats, scenarios.formula_scorer())
    per = full.groupBy("contest_name", "election_date", "favorite", "donation").agg(
        F.sum("pred_vote_pct").alias("s"), F.sum(F.col("wins").cast("int")).alias("w")
    ).collect()
    assert per
    for r in per:
        assert r.s == pytest.approx(1.0)
        assert r.w == 2


@pytest.mark.parametrize(
    "wins, expected",
    [([], None), ([1000000], 1000000), ([10000, 500000], 500000), ([10000, 25000, 50000], 25000)],
)
def test_required_donation_rule(spark, wins, expected):
    grid = [10000, 25000, 50000, 75000, 100000, 250000, 500000, 750000, 1000000]
    rows = [("C", dt.date(2018, 6, 5), "F", g, g in wins) for g in grid]
    df = spark.createDataFrame(rows, "contest_name string, election_date date, favorite string, donation int, wins boolean")
    got = scenarios.required_donation(df).first().min_donation
    assert got == expected
    first = scenarios.first_winning_donation(df).first().first_win
    assert first == (min(wins) if wins else None)


def test_budget_uplift_is_independent_per_candidate(feats):
    up = scenarios.budget_uplift(feats, scenarios.formula_scorer(), 4700).collect()
    assert up and all(r.uplift == pytest.approx(4700.0) for r in up)
