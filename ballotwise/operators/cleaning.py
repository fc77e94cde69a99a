"""Results-side cleaning: statewide rows, the candidate and race dimensions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotwise.config import CAND, LEGISLATIVE_PATTERN, RACE, STATEWIDE_COUNTY
from ballotwise.functions.dates import parse_date_text
from ballotwise.functions.names import upper_name
from ballotwise.operators.common import race_window

CANDIDATE_COLUMNS = (
    "contest_name",
    "election_date",
    "candidate_name",
    "party_name",
    "party_id",
    "incumbent_flag",
    "write_in_flag",
    "vote_total",
)


def statewide_rows(results: DataFrame, county: str = STATEWIDE_COUNTY) -> DataFrame:
    """Rows whose county is exactly the statewide marker (case and blanks matter)."""
    return results.filter(F.col("county_name") == F.lit(county))


def drop_incomplete(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Drop rows with a null in ``cols`` (every column when ``cols`` is None)."""
    return df.na.drop(how="any", subset=cols)


def typed_results(results: DataFrame) -> DataFrame:
    """Statewide results with a parsed election date and an upper-cased ballot name.

    One row per statewide raw row whose date parses; repeated rows stay.
    """
    return drop_incomplete(
        statewide_rows(results).select(
            parse_date_text("election_date").alias("election_date"),
            "contest_name",
            upper_name("candidate_name").alias("candidate_name"),
            "party_name",
            "party_id",
            "incumbent_flag",
            "write_in_flag",
            "vote_total",
        ),
        ["election_date"],
    )


def candidate_table(results: DataFrame) -> DataFrame:
    """Distinct statewide candidate rows over all eight columns.

    A candidate appears twice only if two of its rows differ somewhere,
    e.g. in the vote total.
    """
    return typed_results(results).select(*CANDIDATE_COLUMNS).distinct()


def race_table(results: DataFrame) -> DataFrame:
    """Distinct races (contest, election date) of the statewide results."""
    return typed_results(results).select(*RACE).distinct()


def candidate_keys(results: DataFrame) -> DataFrame:
    """Distinct (contest, election date, ballot name): one row per candidate."""
    return typed_results(results).select(*CAND).distinct()


def candidate_attributes(results: DataFrame) -> DataFrame:
    """One row per candidate key with its party, flags and statewide votes.

    Should two distinct statewide rows disagree for one candidate, the
    row with the most votes wins, then the smallest other values, so
    the choice never depends on row order.
    """
    rows = candidate_table(results)
    pick = F.min(
        F.struct(
            F.coalesce(-F.col("vote_total"), F.lit(1 << 62)).alias("neg_votes"),
            "party_name",
            "party_id",
            "incumbent_flag",
            "write_in_flag",
            "vote_total",
        )
    ).alias("_pick")
    return rows.groupBy(*CAND).agg(pick).select(
        *CAND,
        "_pick.party_name",
        "_pick.party_id",
        "_pick.incumbent_flag",
        "_pick.write_in_flag",
        "_pick.vote_total",
    )


def legislative_races(races: DataFrame, pattern: str = LEGISLATIVE_PATTERN) -> DataFrame:
    """Races whose contest names a state legislative office; a null contest is kept."""
    return races.filter(F.coalesce(F.col("contest_name").rlike(pattern), F.lit(True)))


def contested_races(cands: DataFrame, seats: int = 2, *scope: str) -> DataFrame:
    """Candidates of races with more candidates than seats, with the race size."""
    return cands.withColumn("candidate_count", F.count(F.lit(1)).over(race_window(*scope))).filter(
        F.col("candidate_count") > seats
    )


def complete_races(cands: DataFrame, cols: tuple[str, ...] = CANDIDATE_COLUMNS) -> DataFrame:
    """Keep whole races in which no candidate row has a null in ``cols``."""
    row_ok = F.lit(True)
    for c in cols:
        row_ok = row_ok & F.col(c).isNotNull()
    return cands.withColumn("_ok", F.bool_and(row_ok).over(race_window())).filter("_ok").drop("_ok")


def election_year_slice(cands: DataFrame, year: int, drop_labels: bool = True) -> DataFrame:
    """One election year's candidates; optionally without the vote results."""
    start, end = _dt.date(year, 1, 1), _dt.date(year + 1, 1, 1)
    out = cands.filter((F.col("election_date") >= F.lit(start)) & (F.col("election_date") < F.lit(end)))
    if drop_labels:
        out = out.drop(*[c for c in ("vote_total", "outcome") if c in out.columns])
    return out
