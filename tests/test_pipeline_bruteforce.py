"""The money path checked against a plain-Python brute force over whole tables.

The brute force parses every row, scores every recipient against every
ballot name, links row by row and expands every what-if scenario in
full, with none of the Spark plan's blocking, pre-aggregation or
shortcuts.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from decimal import Decimal

import pandas as pd
import pytest

from ballotwise.functions.names import token_set_score_of_tokens
from ballotwise.plans import queries

IDEO = {"democratic": -0.7, "democrat": -0.7, "establishment democratic": -0.4, "green": -0.8,
        "republican": 0.7, "libertarian": 0.5}
LEAN = {"Democratic": -1, "Green": -1, "Republican": 1, "American Independent": 1}
GRID = [10000, 25000, 50000, 75000, 100000, 250000, 500000, 750000, 1000000]


def parse(s):
    if s is None or (isinstance(s, float) and pd.isna(s)):
        return None
    for pattern, fmt in ((r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{1,2}/\d{1,2}/\d{4}", "%m/%d/%Y"),
                         (r"[A-Za-z]+ \d{1,2}, \d{4}", "%B %d, %Y")):
        if re.fullmatch(pattern, s):
            try:
                return dt.datetime.strptime(s, fmt).date()
            except ValueError:
                return None
    return None


def ballot_order(s):
    u = s.upper()
    i = u.rfind(", ")
    return u if i < 0 else u[i + 2:] + " " + u[:i]


def tokens(s):
    s = "".join(ch for ch in s if not 128 <= ord(ch) <= 255)
    s = "".join(ch if ch.isalnum() else " " for ch in s).lower()
    return sorted(set(s.split()))


def brute_force(folder, start, end):
    c = pd.read_parquet(f"{folder}/contributions.parquet")
    r = pd.read_parquet(f"{folder}/results.parquet")
    cal = sorted(pd.read_parquet(f"{folder}/election_calendar.parquet")["election_date"].tolist())

    r = r[r["county_name"] == "State Totals"].copy()
    r["d"] = r["election_date"].map(parse)
    r = r[r["d"].notna()]
    r["name"] = r["candidate_name"].str.upper()
    cands = {}
    for row in r.itertuples():
        key = (row.contest_name, row.d, row.name)
        cands.setdefault(key, (row.party_name, row.vote_total))

    ballots = sorted({k[2] for k in cands})
    btoks = {b: tokens(b) for b in ballots}
    name_map = {}
    for rec in {ballot_order(x) for x in c["recipient_candidate_name"]}:
        rt = tokens(rec)
        best = None
        for b in ballots:
            s = token_set_score_of_tokens(rt, btoks[b])
            if s > 80 and (best is None or (-s, b) < (-best[1], best[0])):
                best = (b, s)
        if best:
            name_map[rec] = best[0]

    money = defaultdict(lambda: [Decimal(0), 0, Decimal(0), Decimal(0)])
    for row in c.itertuples():
        td = parse(row.transaction_date)
        el = parse(row.election)
        if el is None and row.election_cycle is not None and not pd.isna(row.election_cycle):
            after = [e for e in cal if e > dt.date(int(row.election_cycle), 1, 1)]
            el = after[0] if after else None
        if td is None or el is None or not (start < td < end):
            continue
        name = name_map.get(ballot_order(row.recipient_candidate_name))
        if name is None:
            continue
        m = money[(name, el)]
        m[0] += row.transaction_amount
        if row.donor_entity_type == "IND":
            m[1] += 1
            m[2] += row.transaction_amount
        if row.donor_entity_type == "PTY":
            m[3] += row.transaction_amount

    kept = {k: v for k, v in cands.items()
            if (k[0] is None or re.search("State Assembly|State Senate", k[0])) and start < k[1] < end}
    races = defaultdict(list)
    for k in kept:
        races[(k[0], k[1])].append(k)
    feats = {}
    for race, members in races.items():
        rows = {k: money.get((k[2], k[1]), [Decimal(0), 0, Decimal(0), Decimal(0)]) for k in members}
        total = sum(v[0] for v in rows.values())
        ind = sum(v[1] for v in rows.values())
        votes = [kept[k][1] for k in members if kept[k][1] is not None and not pd.isna(kept[k][1])]
        vsum = sum(votes) if votes else None
        by_party = defaultdict(list)
        for k in members:
            by_party[kept[k][0]].append(rows[k][3])
        for k in members:
            raised, n_ind, s_ind, s_pty = rows[k]
            party, vote = kept[k]
            mx = max(by_party[party])
            feats[k] = {
                "party_name": party,
                "cand_total_raised": float(raised),
                "num_ind_donors": n_ind,
                "sum_ind_donations": float(s_ind),
                "money_from_party": float(s_pty),
                "cand_share_of_money_raised": 0.0 if total == 0 else float(raised) / float(total),
                "ind_donor_ratio": n_ind / ind if ind else 1 / len(members),
                "party_favorite": mx != 0 and s_pty == mx,
                "vote_share": (vote / vsum) if (vsum and vote is not None and not pd.isna(vote)) else 0.0,
                "candidate_count": len(members),
                "race_total_raised": float(total),
            }
    return feats, races


def brute_scenarios(feats, races):
    out = {}
    leaders = {}
    for race, members in races.items():
        if len(members) <= 2:
            continue
        base = {k: 25000.0 + feats[k]["cand_total_raised"] for k in members}
        s = sum(sorted(base.values()))
        order = sorted(members, key=lambda k: (-base[k] / s, k[2]))
        leaders[race] = feats[order[0]]["party_name"]
        for f in members:
            wins = []
            shares = {}
            for d in GRID:
                preds = dict(base)
                preds[f] = 25000.0 + feats[f]["cand_total_raised"] + d
                ss = sum(sorted(preds.values()))
                ranked = sorted(members, key=lambda k: (-preds[k] / ss, k[2]))
                shares[d] = preds[f] / ss
                if ranked.index(f) < 2:
                    wins.append(d)
            if wins:
                need = wins[1] if len(wins) > 1 else wins[0]
                out[(race[0], race[1], f[2])] = (base[f] / s, need, shares[need], feats[f]["party_name"])
    return out, leaders


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    folder = f"{data_root}/{request.param}"
    feats, races = brute_force(folder, dt.date(2015, 1, 1), dt.date(2018, 12, 31))
    sfeats, sraces = brute_force(folder, dt.date(2017, 1, 1), dt.date(2018, 12, 31))
    scen, leaders = brute_scenarios(sfeats, sraces)
    return folder, feats, scen, leaders


def test_candidate_features(spark, case):
    folder, feats, _scen, _leaders = case
    rows = queries.candidate_features(spark, folder).collect()
    assert len(rows) == len(feats)
    for row in rows:
        exp = feats[(row.contest_name, row.election_date, row.candidate_name)]
        for col, value in exp.items():
            got = getattr(row, col)
            got = float(got) if isinstance(got, Decimal) else got
            assert got == pytest.approx(value), (row.candidate_name, col)


def test_precompute_scenarios(spark, case):
    folder, _feats, scen, _leaders = case
    rows = queries.precompute_scenarios(spark, folder).collect()
    assert len(rows) == len(scen)
    for row in rows:
        before, need, after, party = scen[(row.contest_name, row.election_date, row.favorite)]
        assert float(row.min_donation) == need
        assert row.vote_pct_before == pytest.approx(before, rel=1e-12)
        assert row.vote_pct_after == pytest.approx(after, rel=1e-12)
        assert row.party_name == party


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scoped_features_equal_single_windows(spark, data_root, scale):
    import datetime as dt

    from ballotwise.config import DEFAULT_AS_OF, SCENARIO_START
    from ballotwise.plans.jobs import CampaignJob

    from conftest import assert_same_rows

    job = CampaignJob(spark, f"{data_root}/{scale}", "scoped-features-test")
    # An empty window (as-of before its start), a mid-cycle date, the day after a primary, the default.
    dates = [dt.date(2016, 12, 31), dt.date(2017, 9, 30), dt.date(2018, 6, 6), DEFAULT_AS_OF]
    scopes = spark.createDataFrame(
        [(d, SCENARIO_START, d) for d in dates], "as_of date, window_start date, window_end date"
    )
    scoped = job.features(SCENARIO_START, DEFAULT_AS_OF, scopes=scopes).cache()
    for d in dates:
        single = job.features(SCENARIO_START, d)
        got = scoped.filter(scoped["as_of"] == d).select(*single.columns)
        assert_same_rows(got.collect(), single.collect())
