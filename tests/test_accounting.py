"""Accounts of filed money, gifts over the limit, the backtest and pooled budgets, each against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from ballotwise.config import LEGISLATIVE_PATTERN, SERVED_GRID
from ballotwise.operators import backtest
from ballotwise.operators.accounting import account_for_money, gifts_over_limit
from ballotwise.operators.pooling import pool_budgets
from ballotwise.operators.scenarios import formula_scorer
from ballotwise.plans.jobs import CampaignJob


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def job(spark, data_root, request):
    return CampaignJob(spark, f"{data_root}/{request.param}", "accounting-test")


@pytest.fixture(scope="module")
def filed(job):
    """Filing rows, ballot name by recipient, and contests by name and election date."""
    contests = defaultdict(list)
    for contest, day, name in job.cand_keys.collect():
        contests[name, day].append(contest)
    return job.filings.collect(), {r.recipient_name: r.ballot_name for r in job.name_map.collect()}, contests


def test_every_filed_dollar_has_one_status(job, filed):
    rows, names, contests = filed
    expected = defaultdict(lambda: [0, set(), Decimal(0), 0])
    for r in rows:
        standing = contests.get((names.get(r.recipient_name), r.election_date), [])
        if r.transaction_date is None:
            status = "no_date"
        elif r.election_date is None:
            status = "no_election"
        elif r.recipient_name not in names:
            status = "no_match"
        else:
            status = "linked" if standing else "not_running"
        own = expected[r.election_date, status]
        own[0] += 1
        own[1].add(r.recipient_candidate_name)
        own[2] += r.transaction_amount
        own[3] += len(standing) if status == "linked" else 0
    found = account_for_money(job.filings, job.name_map, job.cand_keys).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == {k: (n, len(who), amount, linked) for k, (n, who, amount, linked) in expected.items()}
    assert len(found) == len(expected)
    assert sum(r.linked_rows for r in found) == job.linked().where("transaction_id IS NOT NULL").count()


@pytest.mark.parametrize("limit", [4700, 500])
def test_gifts_over_limit(job, filed, limit):
    rows, names, contests = filed
    latest = {}
    for r in rows:
        if r.transaction_id not in latest or r.loaded_at > latest[r.transaction_id].loaded_at:
            latest[r.transaction_id] = r
    gifts = defaultdict(list)
    for r in latest.values():
        if r.donor_entity_type == "IND" and None not in (r.donor_name, r.donor_zip, r.transaction_date, r.election_date):
            for contest in contests.get((names.get(r.recipient_name), r.election_date), []):
                key = (contest, r.election_date, names[r.recipient_name], r.donor_name, r.donor_zip[:5])
                gifts[key].append((r.transaction_date, r.transaction_amount))
    expected = {}
    for key, own in gifts.items():
        total = sum(a for _, a in own)
        if total > limit:
            first = min(d for d, _ in own if sum(a for e, a in own if e <= d) > limit)
            expected[key] = (len(own), total, total - limit, first)
    found = gifts_over_limit(job.filings, job.name_map, job.cand_keys, limit).collect()
    assert {tuple(r)[:5]: tuple(r)[5:] for r in found} == expected
    assert len(found) == len(expected) > 0


def test_backtest_equals_ranking_every_scenario(job, filed):
    rows, names, contests = filed
    primaries = {r.election_date for r in job.calendar.collect() if r.election_type == "primary"}
    before, after = defaultdict(Decimal), defaultdict(Decimal)
    for r in rows:
        if None not in (r.transaction_date, r.election_date) and r.transaction_date < r.election_date:
            early = r.transaction_date < r.election_date - dt.timedelta(days=180)
            (before if early else after)[names.get(r.recipient_name), r.election_date] += r.transaction_amount
    races = defaultdict(set)
    for (name, day), own in contests.items():
        for contest in own:
            if day in primaries and any(p in contest for p in LEGISLATIVE_PATTERN.split("|")):
                races[contest, day].add(name)
    votes = defaultdict(list)
    for r in job.candidate_rows.collect():
        votes[r.contest_name, r.election_date].append((r.vote_total is None, -(r.vote_total or 0), r.candidate_name))

    def ranked(money):
        return sorted(money, key=lambda n: (-money[n], n))

    expected = {}
    for (contest, day), own in races.items():
        money = {n: before[n, day] for n in own}
        for name in ranked(money)[2:]:
            wins = [g for g in SERVED_GRID if name in ranked({**money, name: money[name] + g})[:2]]
            need = wins[:2][-1] if wins else None
            advanced = name in {n for *_, n in sorted(votes[contest, day])[:2]}
            expected[contest, day, name] = (money[name], need, after[name, day], None if need is None else after[name, day] >= need, advanced)
    cands = backtest.past_primary_candidates(job.cand_keys, job.money, job.name_map, job.calendar, 180)
    found = backtest.backtest_donations(cands, job.candidate_rows, formula_scorer())
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == expected
    rates = backtest.advance_rates(found).collect()
    assert sum(r.candidates for r in rates) == len(expected)
    assert sum(r.advanced for r in rates) == sum(e[-1] for e in expected.values())


def test_pooled_budgets_equal_giving_dollar_by_dollar(spark):
    """Requests and candidates are made up for the test."""
    rng = random.Random(3)
    day, start = dt.date(2018, 12, 31), dt.datetime(2018, 1, 1)
    requests, listed = [], []
    for donor, most in (("republican", 9_000), ("democrat", 3_000_000), ("nobody left", 10)):
        requests += [(len(requests) + k, start + dt.timedelta(hours=rng.randrange(90)), donor, "impact", day, Decimal(rng.randrange(1, most * 100)) / 100) for k in range(60)]
        if donor != "nobody left":
            listed += [(day, donor, "impact", f"Race {k % 17}", day, f"N{k}", Decimal(rng.choice(SERVED_GRID)), rng.random(), 1.0) for k in range(40)]
    expected = {}
    for donor in ("republican", "democrat"):
        seen, needs = set(), []
        for c in sorted((c for c in listed if c[1] == donor), key=lambda c: -c[7]):
            if c[3] not in seen:
                seen.add(c[3])
                needs.append([c[3], c[5], c[6]])
        given = []
        for r in sorted((r for r in requests if r[2] == donor), key=lambda r: (r[1], r[0])):
            left = r[5]
            for need in needs:
                amount = min(left, need[2])
                if amount > 0:
                    given.append((r[0], need[0], need[1], amount))
                    need[2] -= amount
                    left -= amount
        missing = {n[0] for n in needs if n[2] > 0}
        expected |= {(i, race, day, name): (amount, race not in missing) for i, race, name, amount in given}
    requests = spark.createDataFrame(requests, "request_id long, requested_at timestamp, donor string, priority string, as_of date, budget decimal(18,2)")
    columns = "as_of date, donor string, priority string, contest_name string, election_date date, favorite string"
    listed = spark.createDataFrame(listed, f"{columns}, min_donation decimal(18,2), impact double, ideology_alignment double")
    found = pool_budgets(requests, listed).collect()
    assert {tuple(r)[:4]: tuple(r)[4:] for r in found} == expected
    assert len(found) == len(expected)
    assert {covered for _, covered in expected.values()} == {True, False}
