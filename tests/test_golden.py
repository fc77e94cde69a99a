"""A hand-built primary worked end to end: cleaning, features, scenarios, recommendations.

All names, parties, amounts and donors below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ballotwise.operators import cleaning, contributions, features, linkage, scenarios
from ballotwise.sources.tables import CALENDAR_SCHEMA, CONTRIBUTIONS_SCHEMA, RESULTS_SCHEMA

RESULTS = [
    ("2018-06-05", "State Totals", "State Assembly Member District 1", "Ana Rivera", "Democratic", 1, "Y", "N", 5000),
    ("2018-06-05", "State Totals", "State Assembly Member District 1", "Ben Okafor", "Democratic", 1, "N", "N", 3000),
    ("2018-06-05", "State Totals", "State Assembly Member District 1", "Cara O'Neil-Smith", "Republican", 2, "N", "N", 1500),
    ("2018-06-05", "State Totals", "State Assembly Member District 1", "Dev Patel", "Libertarian", 3, "N", "Y", 500),
    ("2018-06-05", "State Totals", "State Senate District 2", "Eli Stone", "Republican", 2, "Y", "N", 600),
    ("2018-06-05", "State Totals", "State Senate District 2", "Fay Wong", "Green", 4, "N", "N", 400),
    ("2018-06-05", "State Totals", "Governor", "Gus Hart", "Democratic", 1, "N", "N", 9000),
    # A repeated statewide row, a county row and an unusable date.
    ("2018-06-05", "State Totals", "State Senate District 2", "Fay Wong", "Green", 4, "N", "N", 400),
    ("2018-06-05", "Butte", "State Assembly Member District 1", "Ana Rivera", "Democratic", 1, "Y", "N", 1200),
    ("unknown", "State Totals", "State Senate District 2", "Hal Young", "Green", 4, "N", "N", 10),
]

MONEY = [
    ("Rivera, Ana", "2018-06-05", 2017, "2018-01-10", 100000, "IND"),
    ("Rivera, Ana M.", "0000-00-00", 2017, "2018-02-10", 100000, "PTY"),
    ("Okafor, Ben", "2018-06-05", 2017, "2018-03-01", 60000, "IND"),
    ("Okafor, Benn", "2018-06-05", 2017, "2018-04-01", 40000, "IND"),
    ("O'Neil-Smith, Cara", "2018-06-05", 2017, "2018-03-15", 65000, "OTH"),
    ("O'Neil-Smith, Cara", "2018-06-05", 2017, "2018-04-15", -5000, "OTH"),
    ("Patel, Dev", "2018-06-05", 2017, "2018-05-01", 40000, "IND"),
    ("Patel, Dev", "2018-06-05", 2017, "2017-01-01", 999, "IND"),
    ("Hart, Gus", "2018-06-05", 2017, "2018-01-05", 7000, "SCC"),
    ("Nobody, Zed", "2018-06-05", 2017, "2018-01-05", 500, "IND"),
    ("Rivera, Ana", "2018-06-05", 2017, "0000-00-00", 123, "IND"),
]

CALENDAR = [
    (dt.date(2014, 6, 3), "2014 Primary", "primary"),
    (dt.date(2014, 11, 4), "2014 General", "general"),
    (dt.date(2016, 6, 7), "2016 Primary", "primary"),
    (dt.date(2016, 11, 8), "2016 General", "general"),
    (dt.date(2018, 6, 5), "2018 Primary", "primary"),
    (dt.date(2018, 11, 6), "2018 General", "general"),
    (dt.date(2020, 3, 3), "2020 Primary", "primary"),
    (dt.date(2020, 11, 3), "2020 General", "general"),
]


@pytest.fixture(scope="module")
def golden(spark):
    results = spark.createDataFrame(RESULTS, RESULTS_SCHEMA)
    rows = [
        (i, name, el, cyc, td, Decimal(amt), et, "DONOR", "90001", None, None, None, None, dt.datetime(2018, 6, 1))
        for i, (name, el, cyc, td, amt, et) in enumerate(MONEY)
    ]
    contribs = spark.createDataFrame(rows, CONTRIBUTIONS_SCHEMA)
    calendar = spark.createDataFrame(CALENDAR, CALENDAR_SCHEMA)
    filings = contributions.with_elections(contribs, calendar)
    money = filings.filter(F.col("transaction_date").isNotNull() & F.col("election_date").isNotNull())
    name_map = linkage.match_names(linkage.recipient_names(contribs), linkage.ballot_names(results)).cache()
    attrs = cleaning.candidate_attributes(results)
    feats = features.candidate_features(attrs, money, name_map, dt.date(2017, 1, 1), dt.date(2018, 12, 31)).cache()
    return {
        "results": results,
        "contribs": contribs,
        "money": money,
        "name_map": name_map,
        "features": feats,
        "keys": cleaning.candidate_keys(results),
    }


def test_cleaning_counts(golden):
    resolved = linkage.resolve_names(golden["money"], golden["name_map"])
    linked = linkage.link_contributions(resolved, golden["keys"])
    assert golden["keys"].count() == 7
    assert cleaning.race_table(golden["results"]).count() == 3
    assert linked.count() == 11
    assert linked.filter(F.col("transaction_id").isNull()).count() == 2


def test_name_map(golden):
    got = {r.recipient_name: (r.ballot_name, r.score) for r in golden["name_map"].collect()}
    assert got["BENN OKAFOR"] == ("BEN OKAFOR", 95)
    assert got["ANA M. RIVERA"] == ("ANA RIVERA", 100)
    assert "ZED NOBODY" not in got


def test_features_table(golden):
    rows = {r.candidate_name: r for r in golden["features"].collect()}
    assert set(rows) == {"ANA RIVERA", "BEN OKAFOR", "CARA O'NEIL-SMITH", "DEV PATEL", "ELI STONE", "FAY WONG"}
    expected = {
        # lean, raised, money share, vote share, ind n, ind sum, party money, favourite, ind ratio
        "ANA RIVERA": (-1, 200000, 0.5, 0.5, 1, 100000, 100000, True, 0.25),
        "BEN OKAFOR": (-1, 100000, 0.25, 0.3, 2, 100000, 0, False, 0.5),
        "CARA O'NEIL-SMITH": (1, 60000, 0.15, 0.15, 0, 0, 0, False, 0.0),
        "DEV PATEL": (0, 40000, 0.1, 0.05, 1, 40000, 0, False, 0.25),
        "ELI STONE": (1, 0, 0.0, 0.6, 0, 0, 0, False, 0.5),
        "FAY WONG": (-1, 0, 0.0, 0.4, 0, 0, 0, False, 0.5),
    }
    for name, exp in expected.items():
        r = rows[name]
        got = (
            r.party_lean,
            float(r.cand_total_raised),
            r.cand_share_of_money_raised,
            r.vote_share,
            r.num_ind_donors,
            float(r.sum_ind_donations),
            float(r.money_from_party),
            r.party_favorite,
            r.ind_donor_ratio,
        )
        assert got == pytest.approx(exp), name


def test_old_donor_ratio_width(golden, spark):
    feats = features.candidate_features(
        cleaning.candidate_attributes(golden["results"]),
        golden["money"],
        golden["name_map"],
        dt.date(2017, 1, 1),
        dt.date(2018, 12, 31),
        width=19,
    )
    ratios = {r.candidate_name: r.ind_donor_ratio for r in feats.collect()}
    assert ratios["ELI STONE"] == pytest.approx(1 / 38)
    assert ratios["FAY WONG"] == pytest.approx(1 / 38)


def test_full_expansion_size(golden):
    full = scenarios.donation_scenarios(golden["features"])
    assert full.count() == 9 * 16
    assert full.filter(F.col("candidate_name") == F.col("favorite")).count() == 36
