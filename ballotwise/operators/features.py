"""Per-candidate race features over a date window.

Money is aggregated before it is linked: filing rows are summed per
(recipient, election) inside the window with map-side partial
aggregation, so a recipient holding a large share of all filings costs
one small pre-aggregated row per task instead of a skewed shuffle. The
much smaller totals are then resolved to ballot names and attached to
candidates.

Features can also be computed for several windows at once: pass a
``scopes`` DataFrame with columns (``as_of``, ``window_start``,
``window_end``) and every output gains an ``as_of`` column.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotwise.config import CAND, FEATURE_END, FEATURE_START, LEGISLATIVE_PATTERN, RACE
from ballotwise.functions.parties import flag_to_int, party_lean
from ballotwise.operators.cleaning import legislative_races
from ballotwise.operators.common import one_task_per_core

MONEY = "decimal(18,2)"


def _zero() -> Column:
    return F.lit(0).cast(MONEY)


def _in_window(col: str, start: _dt.date | None, end: _dt.date | None) -> Column:
    """Whether a date lies strictly between two days; None leaves a side open."""
    after = F.lit(True) if start is None else F.col(col) > F.lit(start)
    return after if end is None else after & (F.col(col) < F.lit(end))


def _scope_cols(scopes: DataFrame | None) -> list[str]:
    return [] if scopes is None else ["as_of"]


def windowed_candidates(
    cands: DataFrame,
    start: _dt.date = FEATURE_START,
    end: _dt.date = FEATURE_END,
    scopes: DataFrame | None = None,
    pattern: str = LEGISLATIVE_PATTERN,
) -> DataFrame:
    """Candidates of legislative races whose election falls strictly inside the window."""
    legis = legislative_races(cands, pattern)
    if scopes is None:
        return legis.filter(_in_window("election_date", start, end))
    d = F.col("election_date")
    cond = (d > F.col("window_start")) & (d < F.col("window_end"))
    return legis.join(F.broadcast(scopes), cond).drop("window_start", "window_end")


def money_measures() -> dict[str, Column]:
    """All money with refunds netting, count and sum of exactly ``IND`` rows, and sum of exactly ``PTY`` rows."""
    amount, etype = F.col("transaction_amount"), F.col("donor_entity_type")
    return {
        "raised": F.sum(amount),
        "n_ind": F.count(F.when(etype == "IND", F.lit(1))),
        "s_ind": F.sum(F.when(etype == "IND", amount)),
        "s_pty": F.sum(F.when(etype == "PTY", amount)),
    }


def totals_by_ballot_name(money: DataFrame, name_map: DataFrame, *extra: str) -> DataFrame:
    """The measures of filing rows per (ballot name, election, ``extra``), summed before names are looked up."""
    measures = money_measures()
    by_recipient = one_task_per_core(money).groupBy("recipient_name", "election_date", *extra).agg(*[m.alias(k) for k, m in measures.items()])
    mapping = name_map.select("recipient_name", F.col("ballot_name").alias("candidate_name"))
    return (
        by_recipient.join(mapping, "recipient_name")
        .groupBy("candidate_name", "election_date", *extra)
        .agg(*[F.sum(k).alias(k) for k in measures])
    )


def money_totals(
    money: DataFrame,
    name_map: DataFrame,
    start: _dt.date | None = FEATURE_START,
    end: _dt.date | None = FEATURE_END,
) -> DataFrame:
    """Money per (ballot name, election) in one window: ``raised``, ``n_ind``, ``s_ind`` and ``s_pty``.

    ``money`` holds filing rows with ``recipient_name``, ``election_date``,
    ``transaction_date``, ``transaction_amount`` and ``donor_entity_type``;
    ``name_map`` maps ``recipient_name`` to ``ballot_name``.
    """
    return totals_by_ballot_name(money.filter(_in_window("transaction_date", start, end)), name_map)


def scoped_money_totals(money: DataFrame, name_map: DataFrame, cands: DataFrame, scopes: DataFrame) -> DataFrame:
    """:func:`money_totals` of each candidate of ``cands`` in the window of its ``as_of``.

    Days are summed between the dates at which windows begin or end. A
    window's money is then the running total at its end less that at its
    start, so no day is paired with all windows that contain it.
    """
    start, end = F.col("window_start").alias("at"), F.date_sub("window_end", 1).alias("at")
    edges = scopes.select("as_of", F.explode(F.array(F.struct(start, F.lit(False).alias("ends")), F.struct(end, F.lit(True).alias("ends")))).alias("edge"))
    edges = edges.select("as_of", "edge.*")
    steps = edges.select("at").distinct().withColumn("before", F.lag("at").over(Window.orderBy("at"))).filter(F.col("before").isNotNull())
    # One row for each calendar day at most.
    days = steps.select("at", F.explode(F.sequence(F.date_add("before", 1), "at")).alias("transaction_date"))
    sums = totals_by_ballot_name(money.join(F.broadcast(days), "transaction_date"), name_map, "at")

    keys = ["candidate_name", "election_date"]
    lookups = cands.select("as_of", *keys).distinct().join(edges, "as_of")
    upto = Window.partitionBy(*keys).orderBy("at")
    running = sums.unionByName(lookups, allowMissingColumns=True).withColumns({k: F.sum(k).over(upto) for k in money_measures()})
    return (
        running.filter(F.col("ends").isNotNull())
        .groupBy("as_of", *keys)
        .agg(*[F.sum(F.when(F.col("ends"), F.col(k)).otherwise(-F.col(k))).alias(k) for k in money_measures()])
    )


def candidate_money(
    cands: DataFrame,
    totals: DataFrame,
    scopes: DataFrame | None = None,
) -> DataFrame:
    """Attach windowed money to candidates; a candidate with none gets zeros."""
    scope = _scope_cols(scopes)
    joined = cands.join(totals, [*scope, "candidate_name", "election_date"], "left")
    return joined.select(
        *cands.columns,
        F.coalesce(F.col("raised"), _zero()).cast(MONEY).alias("cand_total_raised"),
        F.coalesce(F.col("n_ind"), F.lit(0)).cast("long").alias("num_ind_donors"),
        F.coalesce(F.col("s_ind"), _zero()).cast(MONEY).alias("sum_ind_donations"),
        F.coalesce(F.col("s_pty"), _zero()).cast(MONEY).alias("money_from_party"),
    )


def race_level(df: DataFrame, scopes: DataFrame | None = None, width: int = 1) -> DataFrame:
    """Race totals, shares, party favourite and donor ratio for each candidate row."""
    scope = _scope_cols(scopes)
    wr = Window.partitionBy(*scope, *RACE)
    wp = Window.partitionBy(*scope, *RACE, "party_name")
    race_raised = F.sum("cand_total_raised").over(wr)
    race_votes = F.sum("vote_total").over(wr)
    ind_total = F.sum("num_ind_donors").over(wr)
    party_max = F.max("money_from_party").over(wp)
    out = df.withColumns(
        {
            "candidate_count": F.count("candidate_name").over(wr),
            "race_total_raised": F.coalesce(race_raised, _zero()).cast(MONEY),
            "race_vote_total": race_votes.cast("long"),
            "_race_n": F.count(F.lit(1)).over(wr),
            "_ind_total": ind_total,
            "_party_max": party_max,
        }
    )
    return out.withColumns(
        {
            "vote_share": F.coalesce(
                F.try_divide(F.col("vote_total").cast("double"), F.col("race_vote_total").cast("double")),
                F.lit(0.0),
            ),
            "cand_share_of_money_raised": F.when(F.col("race_total_raised") == 0, F.lit(0.0)).otherwise(
                F.col("cand_total_raised").cast("double") / F.col("race_total_raised").cast("double")
            ),
            "party_favorite": (F.col("_party_max") != 0) & (F.col("money_from_party") == F.col("_party_max")),
            "ind_donor_ratio": F.when(
                F.col("_ind_total") != 0,
                F.col("num_ind_donors").cast("double") / F.col("_ind_total").cast("double"),
            ).otherwise(F.lit(1.0) / (F.lit(float(width)) * F.col("_race_n"))),
        }
    ).drop("_race_n", "_ind_total", "_party_max")


FEATURE_COLUMNS = (
    "contest_name",
    "election_date",
    "candidate_name",
    "party_name",
    "incumbent_flag",
    "party_lean",
    "write_in_flag",
    "vote_total",
    "cand_total_raised",
    "legislature",
    "candidate_count",
    "race_total_raised",
    "race_vote_total",
    "vote_share",
    "cand_share_of_money_raised",
    "num_ind_donors",
    "sum_ind_donations",
    "money_from_party",
    "party_favorite",
    "ind_donor_ratio",
)


def candidate_features(
    cand_attrs: DataFrame,
    money: DataFrame,
    name_map: DataFrame,
    start: _dt.date | None = FEATURE_START,
    end: _dt.date | None = FEATURE_END,
    scopes: DataFrame | None = None,
    width: int = 1,
) -> DataFrame:
    """The 20-column feature and label table, one row per kept candidate.

    ``cand_attrs`` is one row per candidate with party, flags and votes;
    flags are encoded 1/0 (other values null) and the party becomes a
    model-scale lean. Race turnout and the vote-share label are known
    only after the election, so scores built on them are retrospective.
    """
    cands = windowed_candidates(cand_attrs, start, end, scopes)
    if scopes is None:
        totals = money_totals(money, name_map, start, end)
    else:
        totals = scoped_money_totals(money, name_map, cands, scopes)
    return feature_table(cands, totals, scopes, width)


def feature_table(cands: DataFrame, totals: DataFrame, scopes: DataFrame | None = None, width: int = 1) -> DataFrame:
    """The feature columns of candidates whose money in the window is ``totals``."""
    with_money = candidate_money(cands, totals, scopes)
    encoded = with_money.withColumns(
        {
            "incumbent_flag": flag_to_int("incumbent_flag"),
            "write_in_flag": flag_to_int("write_in_flag"),
            "party_lean": party_lean("party_name"),
            "legislature": F.coalesce(F.col("contest_name").rlike(LEGISLATIVE_PATTERN), F.lit(True)),
        }
    )
    return race_level(encoded, scopes, width).select(*_scope_cols(scopes), *FEATURE_COLUMNS)


def party_codes(cands: DataFrame) -> DataFrame:
    """Party lean and 1/0 flags of each candidate row."""
    return cands.select(
        *CAND,
        "party_name",
        party_lean("party_name").alias("party_lean"),
        flag_to_int("incumbent_flag").alias("incumbent_flag"),
        flag_to_int("write_in_flag").alias("write_in_flag"),
    )


def vote_share(cands: DataFrame) -> DataFrame:
    """Each candidate row's share of its race's statewide votes (0 if undefined)."""
    wr = Window.partitionBy(*RACE)
    total = F.sum("vote_total").over(wr).cast("double")
    return cands.select(
        *CAND,
        "vote_total",
        F.coalesce(F.try_divide(F.col("vote_total").cast("double"), total), F.lit(0.0)).alias("vote_share"),
    )
