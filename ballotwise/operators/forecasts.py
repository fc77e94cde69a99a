"""Forecasts of past elections by models that knew only what came before."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotwise.config import CAND, LEGISLATIVE_PATTERN, SERVING_FEATURES
from ballotwise.operators.features import candidate_features
from ballotwise.operators.models import FIT_PARALLELISM, fit_forest, normalise_by_race, predict

#: The serving features without the turnout, which only the vote reveals.
FORECAST_FEATURES = tuple(c for c in SERVING_FEATURES if c != "race_vote_total")


def forecast_candidates(candidates: DataFrame, money: DataFrame, name_map: DataFrame) -> DataFrame:
    """Features of all legislative candidates, from money dated before their own election day.

    ``candidates`` are the distinct statewide rows. Where a candidate has
    several, the smallest party and flags count, whatever the votes say, so
    the features of an election never depend on its votes.
    """
    attributes = candidates.where(F.col("contest_name").rlike(LEGISLATIVE_PATTERN)).groupBy(*CAND).agg(
        F.min(F.struct("party_name", "incumbent_flag", "write_in_flag")).alias("own"), F.max("vote_total").alias("vote_total")
    )
    early = money.where(F.col("transaction_date") < F.col("election_date"))
    return candidate_features(attributes.select(*CAND, "own.*", "vote_total"), early, name_map, start=None, end=None)


def walk_forward(features: DataFrame) -> DataFrame:
    """Forecast the vote shares of every election with a forest fitted on all earlier ones.

    ``features`` should be a stored table, since every fit reads it. Returns
    a row per candidate of each election but the first: training_rows, the raw
    prediction, its share of the race's predictions, and the actual vote_share.
    """
    # One row for each election day.
    sizes = features.groupBy("election_date").count().orderBy("election_date").collect()

    def forecast(k: int) -> DataFrame:
        day = F.lit(sizes[k]["election_date"])
        model = fit_forest(features.where(F.col("election_date") < day), FORECAST_FEATURES)
        found = predict(model, features.where(F.col("election_date") == day))
        return found.withColumn("training_rows", F.lit(sum(r["count"] for r in sizes[:k])).cast("long"))

    with ThreadPoolExecutor(FIT_PARALLELISM) as pool:
        found = list(pool.map(forecast, range(1, len(sizes))))
    if not found:
        found = [features.limit(0).withColumns({"training_rows": F.lit(0).cast("long"), "prediction": F.lit(0.0)})]
    forecasts = found[0]
    for other in found[1:]:
        forecasts = forecasts.unionByName(other)
    return normalise_by_race(forecasts).select(*CAND, "training_rows", "prediction", "pred_vote_pct", "vote_share")
