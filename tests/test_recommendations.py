"""Recommendations by ideology, from a saved forest, and for dates without elections."""

from __future__ import annotations

import datetime as dt

import pytest
from ballotwise.operators.elections import impute_election
from ballotwise.plans import queries

BEFORE_ALL = dt.date(2017, 1, 2)


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_cycle_years_find_their_election(spark):
    days = [dt.date(2016, 6, 7), dt.date(2017, 1, 1), dt.date(2018, 6, 5), dt.date(2018, 11, 6)]
    calendar = spark.createDataFrame([(d,) for d in days], "election_date date")
    cycles = [None, -5, 0, 1, 2015, 2016, 2017, 2018, 2019, 12000]
    rows = spark.createDataFrame([(c, None) for c in cycles], "election_cycle int, election_parsed date")
    found = {r.election_cycle: r.election_date for r in impute_election(rows, calendar).collect()}

    def expected(cycle):
        if cycle is None or not 1 <= cycle <= 9999:
            return None
        return min((d for d in days if d > dt.date(cycle, 1, 1)), default=None)

    assert found == {c: expected(c) for c in cycles}
