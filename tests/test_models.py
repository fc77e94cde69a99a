"""Models: folds, splits, the forest, least squares and the advance classifier."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ballotwise.config import LINEAR_FEATURES
from ballotwise.operators import models
from ballotwise.plans import queries
from ballotwise.plans.jobs import CampaignJob


@pytest.fixture(scope="module")
def train(spark, data_root):
    job = CampaignJob(spark, f"{data_root}/sf0.01", "model-tests")
    return job.features().cache()


def test_race_folds_keep_races_whole(spark):
    rows = [(f"R{r}", f"C{c}") for r in range(13) for c in range(3)]
    df = spark.createDataFrame(rows, "contest_name string, candidate_name string").withColumn(
        "election_date", F.lit("2018-06-05").cast("date")
    )
    folded = models.race_folds(df, 5, seed=7)
    per_race = folded.groupBy("contest_name").agg(F.count_distinct("fold").alias("n")).collect()
    assert all(r.n == 1 for r in per_race)
    sizes = sorted(r["count"] for r in folded.select("contest_name", "fold").distinct().groupBy("fold").count().collect())
    assert sizes == [2, 2, 2, 2, 5]
    again = models.race_folds(df.repartition(3), 5, seed=7)
    assert sorted(folded.collect()) == sorted(again.select(*folded.columns).collect())


def test_holdout_split_is_exact_and_repeatable(spark):
    df = spark.range(1000).select(
        F.col("id").cast("string").alias("contest_name"),
        F.lit("2018-06-05").cast("date").alias("election_date"),
        F.lit("X").alias("candidate_name"),
    )
    a = models.holdout_split(df, 0.2, seed=3)
    assert a.filter(F.col("split") == "test").count() == 200
    b = models.holdout_split(df.repartition(7), 0.2, seed=3)
    assert sorted(a.collect()) == sorted(b.select(*a.columns).collect())


def test_forest_beats_mean_and_reloads(spark, train, tmp_path):
    model = models.fit_forest(train)
    pred = models.predict(model, train)
    path = str(tmp_path / "forest")
    models.save_model(model, path)
    again = models.predict(models.load_model(path), train)
    a = sorted((r.candidate_name, r.prediction) for r in pred.collect())
    b = sorted((r.candidate_name, r.prediction) for r in again.collect())
    assert a == b
    stats = pred.agg(
        F.avg((F.col("vote_share") - F.col("prediction")) ** 2).alias("mse"),
        F.var_pop("vote_share").alias("var"),
    ).first()
    assert stats.mse < stats.var
    assert all(0 <= p <= 1 for _, p in a)


def test_least_squares_matches_numpy(spark, train):
    rows = train.dropna(subset=[*LINEAR_FEATURES, "vote_total"])
    model = models.fit_linear(rows, LINEAR_FEATURES, "vote_total")
    data = rows.select(*[F.col(c).cast("double") for c in LINEAR_FEATURES], F.col("vote_total").cast("double")).collect()
    x = np.array([list(r)[:-1] for r in data])
    y = np.array([r[-1] for r in data])
    design = np.hstack([x, np.ones((len(x), 1))])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    lr = model.stages[-1]
    fitted = design @ np.append(lr.coefficients.toArray(), lr.intercept)
    assert np.allclose(fitted, design @ coef, rtol=1e-6, atol=1e-3 * np.abs(y).max())


def test_advance_classifier(spark, data_root):
    pred = queries.fit_advance_classifier(spark, f"{data_root}/sf0.01").collect()
    assert pred
    assert all(0 <= r.probability <= 1 for r in pred)
    assert all(r.predicted == int(r.probability > 0.5) for r in pred)


def test_cross_validation_report(spark, data_root):
    rows = queries.cross_validate_forest(spark, f"{data_root}/sf0.01").collect()
    folds = [r for r in rows if r.fold is not None]
    overall = [r for r in rows if r.fold is None][0]
    assert sorted(r.fold for r in folds) == [0, 1, 2, 3, 4]
    assert overall.rmse_test == pytest.approx(sum(r.rmse_test for r in folds) / 5)
    assert all(r.rmse_test >= 0 and r.rmse_train >= 0 for r in folds)


def test_feature_importance(spark, data_root):
    rows = queries.feature_importance(spark, f"{data_root}/sf0.01").collect()
    assert len(rows) == 12
    assert sum(r.importance_pct for r in rows) == pytest.approx(100.0)
    assert {r.feature: r.importance_pct for r in rows}["random_variable"] == 0.0
    assert sorted(r.rank for r in rows) == list(range(1, 13))


def test_fold_scores_match_separate_scoring(spark):
    import datetime as dt

    # Made-up races: six races of three candidates, two features, whole races per fold.
    rows = [
        (f"Race {r}", dt.date(2016, 6, 7), f"C{r}{c}", float(r + c), float((r * c) % 4), (c + 1) / 6.0, r % 3)
        for r in range(6)
        for c in range(3)
    ]
    df = spark.createDataFrame(
        rows,
        "contest_name string, election_date date, candidate_name string, x1 double, x2 double, "
        "vote_share double, fold int",
    )
    params = {"num_trees": 3, "max_depth": 3, "seed": 14, "features_per_split": "all"}
    got_test, got_train = models._fold_scores(df, 1, ["x1", "x2"], "vote_share", params)

    model = models.fit_forest(df.filter("fold != 1"), ["x1", "x2"], "vote_share", **params)
    test = models.predict(model, df.filter("fold = 1")).toPandas()
    train = models.predict(model, df.filter("fold != 1")).toPandas()
    share = test.prediction / test.groupby("contest_name").prediction.transform("sum")
    want_test = float(np.sqrt(np.mean((100 * test.vote_share - 100 * share) ** 2)))
    want_train = float(np.sqrt(np.mean((100 * train.vote_share - 100 * train.prediction) ** 2)))
    assert got_test == pytest.approx(want_test, rel=1e-9)
    assert got_train == pytest.approx(want_train, rel=1e-9)


def test_cut_forest_equals_separate_fits(spark):
    """Races are made up; every depth and number of trees is also fitted on its own."""
    rng = np.random.default_rng(8)
    rows = [(f"Race {r}", f"C{c}", *map(float, rng.integers(0, 30, 2)), float(rng.random()), r % 3) for r in range(40) for c in range(4)]
    df = spark.createDataFrame(rows, "contest_name string, candidate_name string, x1 double, x2 double, vote_share double, fold int")
    df = df.withColumn("election_date", F.lit("2018-06-05").cast("date")).cache()
    found = models.grid_search(df, (1, 3, 7), (1, 4), 3, ["x1", "x2"])
    assert [r[:2] for r in found] == [(1, 1), (1, 4), (3, 1), (3, 4), (7, 1), (7, 4)]
    for depth, trees, test, train in found:
        params = {"max_depth": depth, "num_trees": trees, "features_per_split": "all"}
        alone = [models._fold_scores(df, f, ["x1", "x2"], "vote_share", params) for f in range(3)]
        assert (test, train) == (pytest.approx(np.mean([a[0] for a in alone])), pytest.approx(np.mean([a[1] for a in alone])))
