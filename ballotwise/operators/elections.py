"""As-of lookups against the statewide election calendar.

A date's next (or previous) election is looked up once per distinct
date, never per row: the set of distinct days is bounded by the span of
the calendar, so the range join only ever pairs two small tables. Fact
rows then pick their election up with an equi-join on the date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def calendar_bounds(calendar: DataFrame) -> DataFrame:
    """Each election with its predecessor and successor (null at the ends)."""
    w = Window.orderBy("e")
    cal = calendar.select(F.col("election_date").alias("e")).distinct()
    return cal.select(
        F.lag("e").over(w).alias("prev"),
        "e",
        F.lead("e").over(w).alias("next"),
    )


def _lookup(dates: DataFrame, date_col: str, calendar: DataFrame, direction: str, out: str) -> DataFrame:
    bounds = F.broadcast(calendar_bounds(calendar))
    d = F.col(date_col)
    if direction == "next":
        cond = (F.col("prev").isNull() | (d >= F.col("prev"))) & (d < F.col("e"))
    else:
        cond = (d > F.col("e")) & (F.col("next").isNull() | (d <= F.col("next")))
    return dates.join(bounds, cond, "left").select(date_col, F.col("e").alias(out))


def next_election(dates: DataFrame, date_col: str, calendar: DataFrame, out: str = "next_election") -> DataFrame:
    """For each distinct non-null date, the earliest election strictly after it.

    A date on an election day gets the following election; a date after
    the last election gets null.
    """
    distinct = dates.select(date_col).filter(F.col(date_col).isNotNull()).distinct()
    return _lookup(distinct, date_col, calendar, "next", out)


def previous_election(
    dates: DataFrame, date_col: str, calendar: DataFrame, out: str = "previous_election"
) -> DataFrame:
    """For each distinct non-null date, the latest election strictly before it."""
    distinct = dates.select(date_col).filter(F.col(date_col).isNotNull()).distinct()
    return _lookup(distinct, date_col, calendar, "previous", out)


def cycle_elections(calendar: DataFrame) -> DataFrame:
    """The earliest election after 1 January of each cycle year, from the calendar alone.

    Returns ``_cycle`` and ``_cycle_next`` for years from 1 to that of the
    last election, so the table is small whatever the filings hold.
    """

    def first_year(day: str) -> Column:
        # The first year whose 1 January is on or after the day.
        return F.year(F.date_sub(day, 1)) + 1

    bounds = calendar_bounds(calendar).filter(F.col("e").isNotNull())
    years = bounds.select("e", F.coalesce(first_year("prev"), F.lit(1)).alias("first"), (first_year("e") - 1).alias("last"))
    years = years.filter(F.col("first") <= F.col("last"))
    return years.select(F.explode(F.sequence("first", "last")).alias("_cycle"), F.col("e").alias("_cycle_next"))


def impute_election(
    money: DataFrame,
    calendar: DataFrame,
    parsed_col: str = "election_parsed",
    cycle_col: str = "election_cycle",
    out: str = "election_date",
) -> DataFrame:
    """Fill a missing election with the next election after its cycle starts.

    Adds ``out`` (the parsed election, else the earliest calendar election
    strictly after 1 January of the cycle year) and ``imputed``.
    """
    filled = money.join(F.broadcast(cycle_elections(calendar)), F.col(cycle_col) == F.col("_cycle"), "left")
    return filled.withColumn(out, F.coalesce(F.col(parsed_col), F.col("_cycle_next"))).withColumn(
        "imputed", F.col(parsed_col).isNull() & F.col(out).isNotNull()
    ).drop("_cycle", "_cycle_next")


def latest_election_before(calendar: DataFrame, election: _dt.date) -> _dt.date | None:
    """The last calendar election strictly before ``election`` (a scalar)."""
    row = calendar.filter(F.col("election_date") < F.lit(election)).agg(F.max("election_date")).first()
    return row[0] if row else None


def money_to_date(
    money: DataFrame,
    calendar: DataFrame,
    as_of: _dt.date,
    election: _dt.date,
    name_col: str = "recipient_name",
    date_col: str = "transaction_date",
) -> DataFrame:
    """Per name, money dated after the previous election and on or before ``as_of``.

    Every name in ``money`` gets a row, 0 when it raised nothing in the
    range; the sums are partial aggregates, so a name holding a large
    share of rows costs no more than any other.
    """
    prev = latest_election_before(calendar, election)
    d = F.col(date_col)
    in_range = d <= F.lit(as_of)
    if prev is not None:
        in_range = in_range & (d > F.lit(prev))
    return money.groupBy(name_col).agg(
        F.coalesce(
            F.sum(F.when(in_range, F.col("transaction_amount"))),
            F.lit(0).cast("decimal(18,2)"),
        )
        .cast("decimal(18,2)")
        .alias("money_to_date")
    )
