"""A forecast knows nothing of its own election's votes, or of later ones."""

from __future__ import annotations

import shutil
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ballotwise.functions.dates import parse_date_text
from ballotwise.plans.queries import walk_forward_forecast


def test_later_votes_change_no_forecast(spark, data_root, tmp_path):
    for name in ("contributions", "results", "election_calendar"):
        shutil.copy(f"{data_root}/sf0.01/{name}.parquet", tmp_path)
    before = walk_forward_forecast(spark, str(tmp_path)).collect()
    days = sorted({r.election_date for r in before})
    assert len(days) > 2
    middle = days[len(days) // 2]

    # Votes from the middle election on are made up anew for the test.
    results = spark.read.parquet(f"{data_root}/sf0.01/results.parquet")
    votes = F.when(parse_date_text("election_date") >= F.lit(middle), F.pmod(F.xxhash64("candidate_name"), F.lit(100_000))).otherwise(F.col("vote_total"))
    (tmp_path / "changed").mkdir()
    results.withColumn("vote_total", votes).write.parquet(str(tmp_path / "changed" / "results.parquet"))
    for name in ("contributions", "election_calendar"):
        shutil.copy(f"{data_root}/sf0.01/{name}.parquet", tmp_path / "changed")
    after = walk_forward_forecast(spark, str(tmp_path / "changed")).collect()

    def forecasts(rows, last):
        return {tuple(r)[:3]: (r.training_rows, r.prediction, r.pred_vote_pct) for r in rows if r.election_date <= last}

    assert forecasts(before, middle) == forecasts(after, middle)
    assert forecasts(before, days[-1]) != forecasts(after, days[-1])

    races = defaultdict(list)
    for r in before:
        races[r.contest_name, r.election_date].append(r)
    for rows in races.values():
        assert sum(r.vote_share for r in rows) == pytest.approx(1) or not any(r.vote_share for r in rows)
        assert all(r.pred_vote_pct is None for r in rows) or sum(r.pred_vote_pct for r in rows) == pytest.approx(1)
    sizes = {d: len([r for r in before if r.election_date == d]) for d in days}
    training = {r.election_date: r.training_rows for r in before}
    assert all(training[b] == training[a] + sizes[a] for a, b in zip(days, days[1:]))
