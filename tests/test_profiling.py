"""Labels, funding summaries and model reports against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from ballotwise.config import LEGISLATIVE_PATTERN, MONEY_AS_OF, MONEY_ELECTION
from ballotwise.operators import models, profiling
from ballotwise.plans import queries
from ballotwise.plans.jobs import CampaignJob


@pytest.fixture(scope="module")
def job(spark, data_root):
    return CampaignJob(spark, f"{data_root}/sf0.01", "profiling-test")


@pytest.fixture(scope="module")
def gifts(job):
    """(ballot name, election, day, amount) of every usable filing of a matched recipient."""
    names = {r.recipient_name: r.ballot_name for r in job.name_map.collect()}
    rows = job.money.select("recipient_name", "election_date", "transaction_date", "transaction_amount").collect()
    return [(names[who], *rest) for who, *rest in rows if who in names]


@pytest.fixture(scope="module")
def races(job):
    """Candidates' names by race, and the names that came first or second in it."""
    votes = defaultdict(list)
    for r in job.cand_attrs.collect():
        votes[r.contest_name, r.election_date].append((r.vote_total is None, -(r.vote_total or 0), r.candidate_name))
    return {race: ({v[2] for v in own}, {v[2] for v in sorted(own)[:2]}) for race, own in votes.items()}


def _legislative(contest: str | None) -> bool:
    return any(p in (contest or "") for p in LEGISLATIVE_PATTERN.split("|"))


def test_quarterly_funding_and_best_funded(job, gifts, races):
    quarters, totals = defaultdict(Decimal), defaultdict(Decimal)
    for name, election, day, amount in gifts:
        totals[name, election] += amount
        for contest, when in races:
            if when == election and name in races[contest, when][0]:
                quarters[contest, when, name, day.year, (day.month + 2) // 3] += amount
    d = F.col("transaction_date")
    by_quarter = profiling.linked_totals(job.money, job.name_map, {"year": F.year(d), "quarter": F.quarter(d)})
    found = profiling.quarterly_funding(by_quarter, job.cand_keys).collect()
    assert {tuple(r)[:5]: r.amount for r in found} == quarters and len(found) == len(quarters) > 0

    expected = {}
    for (contest, day), (own, _) in races.items():
        if _legislative(contest) and len(own) > 2:
            best = sorted(own, key=lambda n: (-totals[n, day], n))[:2]
            expected |= {(contest, day, n): (1, totals[n, day]) if n in best else (0, 0) for n in own}
    found = profiling.top_funded_flag(job.cand_keys, profiling.linked_totals(job.money, job.name_map)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected and len(found) == len(expected) > 0


def test_top_funded_win_rate(job, gifts, races):
    before = max(r.election_date for r in job.calendar.collect() if r.election_date < MONEY_ELECTION)
    to_date = defaultdict(Decimal)
    for name, election, day, amount in gifts:
        if election == MONEY_ELECTION:
            to_date[name] += amount if before < day <= MONEY_AS_OF else 0
    wins, counted = [], 0
    for (_, day), (own, first_two) in races.items():
        funded = own & to_date.keys()
        if day == MONEY_ELECTION and len(funded) > 2:
            counted += 1
            wins += [n in first_two for n in sorted(funded, key=lambda n: (-to_date[n], n))[:2]]
    (found,) = profiling.top_funded_win_rate(job.money, job.name_map, job.cand_attrs, job.calendar, MONEY_ELECTION, MONEY_AS_OF).collect()
    assert counted > 0
    assert tuple(found) == (counted, len(wins), pytest.approx(100 * sum(wins) / len(wins)))


def test_labelled_training_tables(spark, data_root, races):
    found = queries.labelled_training_tables(spark, f"{data_root}/sf0.01").collect()
    names = {n: k for k, n in enumerate(sorted(set().union(*(own for own, _ in races.values()))))}
    places = {race: k for k, race in enumerate(sorted(races, key=lambda r: (r[0] is not None, r)))}
    expected = {
        (names[n], places[race], *race, n, int(n in first_two))
        for race, (own, first_two) in races.items() if _legislative(race[0]) and len(own) > 2 for n in own
    }
    assert {(r.cid, r.rid, r.contest_name, r.election_date, r.candidate_name, r.outcome) for r in found} == expected
    assert len(found) == len(expected) > 0


def test_regression_metrics(spark):
    """Shares and predictions are made up; one group has a single row."""
    rng, day = np.random.default_rng(2), dt.date(2018, 6, 5)
    rows = [(day if k % 2 else dt.date(2016, 6, 7), float(y), float(p)) for k, (y, p) in enumerate(rng.random((41, 2)))]
    rows.append((dt.date(2014, 6, 3), 0.5, 0.25))
    table = spark.createDataFrame(rows, "election_date date, y double, p double")
    found = {r.election_date: r for r in models.regression_metrics(table, "y", "p", ["election_date"]).collect()}
    for group in (None, *{r[0] for r in rows}):
        y, p = 100 * np.array([r[1:] for r in rows if group in (None, r[0])]).T
        r, e = found.pop(group), y - p
        assert (r.n, r.rmse, r.max_error) == (len(y), pytest.approx(np.sqrt((e**2).mean())), pytest.approx(abs(e).max()))
        if len(y) == 1:
            assert r.explained_variance is None and r.r2 is None
        else:
            assert r.explained_variance == pytest.approx(1 - e.var() / y.var())
            assert r.r2 == pytest.approx(1 - (e**2).sum() / ((y - y.mean()) ** 2).sum())
    assert not found


def test_best_setting_and_confusion_matrix(spark):
    # Depth, trees, test error, train error: the lowest test error, then the lowest gap, then the smaller setting.
    assert models.best_setting([(1, 1, 9.0, 1.0), (2, 3, 5.0, 1.0), (3, 2, 5.0, 4.0), (4, 1, 5.0, 4.0)]) == (3, 2)
    pairs = [(1, 1)] * 3 + [(1, 0)] * 2 + [(0, 0)]
    found = models.confusion_matrix(spark.createDataFrame(pairs, "outcome int, predicted int")).collect()
    assert {tuple(r) for r in found} == {(1, 1, 3), (1, 0, 2), (0, 0, 1)}
