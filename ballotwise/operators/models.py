"""Vote-share and advancement models on MLlib.

Every model is a ``PipelineModel`` whose first stages fill missing
numeric features with 0 and assemble the feature vector, so a saved
model carries its own feature assembly and a scoring job only needs the
feature table. Cross-validation groups rows by race: all candidates of
a race fall in one fold, because shares within a race are not
independent.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotwise.config import (
    CAND,
    FOREST_FEATURES_PER_SPLIT,
    FOREST_MAX_BINS,
    FOREST_MAX_DEPTH,
    FOREST_SEED,
    FOREST_TREES,
    RACE,
    RANDOM_VARIABLE,
    SERVING_FEATURES,
)
from ballotwise.operators.common import dense_index
from ballotwise.sources.stages import new_run_dir

FEATURES_COL = "_features"

# Threads submitting independent fits at once; each fit is its own Spark job.
FIT_PARALLELISM = 8


def feature_stages(feature_cols: Sequence[str]) -> list:
    """Fill nulls with 0 (as doubles), add the constant stand-in, assemble."""
    exprs = []
    for c in feature_cols:
        if c == "random_variable":
            exprs.append(f"CAST({RANDOM_VARIABLE} AS DOUBLE) AS `_f_{c}`")
        else:
            exprs.append(f"COALESCE(CAST(`{c}` AS DOUBLE), 0D) AS `_f_{c}`")
    fill = SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")
    assemble = VectorAssembler(inputCols=[f"_f_{c}" for c in feature_cols], outputCol=FEATURES_COL)
    return [fill, assemble]


def drop_model_columns(df: DataFrame) -> DataFrame:
    """Remove the filled copies and the feature vector after scoring."""
    return df.drop(*[c for c in df.columns if c.startswith("_f_") or c == FEATURES_COL])


def forest(
    label: str = "vote_share",
    num_trees: int = FOREST_TREES,
    max_depth: int = FOREST_MAX_DEPTH,
    features_per_split: str = FOREST_FEATURES_PER_SPLIT,
    seed: int = FOREST_SEED,
    max_bins: int = FOREST_MAX_BINS,
) -> RandomForestRegressor:
    """Random-forest regressor with the served settings as defaults."""
    return RandomForestRegressor(
        featuresCol=FEATURES_COL,
        labelCol=label,
        predictionCol="prediction",
        numTrees=num_trees,
        maxDepth=max_depth,
        featureSubsetStrategy=features_per_split,
        seed=seed,
        maxBins=max_bins,
    )


def training_rows(df: DataFrame, label: str, keys: Sequence[str] = CAND) -> DataFrame:
    """Rows with a label, in a fixed order so one seed grows the same forest."""
    return df.filter(F.col(label).isNotNull()).orderBy(*keys)


def fit_forest(
    df: DataFrame,
    feature_cols: Sequence[str] = SERVING_FEATURES,
    label: str = "vote_share",
    **params,
) -> PipelineModel:
    """Fit fill + assembly + forest on the rows of ``df``."""
    pipeline = Pipeline(stages=[*feature_stages(feature_cols), forest(label=label, **params)])
    return pipeline.fit(training_rows(df, label))


def save_model(model: PipelineModel, path: str) -> None:
    """Persist a fitted pipeline (overwriting)."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a pipeline saved by :func:`save_model`."""
    return PipelineModel.load(path)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply a fitted pipeline and drop its helper columns."""
    return drop_model_columns(model.transform(df))


# Splits -----------------------------------------------------------------


def race_folds(df: DataFrame, k: int = 5, seed: int = FOREST_SEED) -> DataFrame:
    """Assign whole races to ``k`` folds: shuffled by seed, cut into equal chunks.

    With G races, chunks hold G // k races and the last takes the
    remainder (13 races, k = 5: 2, 2, 2, 2, 5). Requires G >= k.
    """
    races = df.select(*RACE).distinct()
    races = races.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in RACE]))
    ranked = dense_index(races, ["_h", F.asc_nulls_first("contest_name"), "election_date"], "_pos")
    g = ranked.count()
    if g < k:
        raise ValueError(f"need at least {k} races for {k} folds, got {g}")
    chunk = g // k
    folds = ranked.select(*RACE, F.least(F.floor(F.col("_pos") / chunk), F.lit(k - 1)).cast("int").alias("fold"))
    return df.join(folds, list(RACE))


def holdout_split(df: DataFrame, test_fraction: float = 0.2, seed: int = FOREST_SEED, keys=CAND) -> DataFrame:
    """Repeatable row-level train/test split with an exact test share.

    Rows are ordered by a seeded hash of their key (key order breaks
    ties) and the first round(fraction * n) are the test rows, so the
    split depends only on the seed and the rows, never on partitioning.
    """
    keyed = df.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in keys]))
    ranked = dense_index(keyed, ["_h", *[F.asc_nulls_first(c) for c in keys]], "_pos")
    n = ranked.count()
    n_test = int(round(test_fraction * n))
    return ranked.withColumn("split", F.when(F.col("_pos") < n_test, "test").otherwise("train")).drop("_h", "_pos")


# Metrics ----------------------------------------------------------------


def normalise_by_race(
    df: DataFrame, col: str = "prediction", out: str = "pred_vote_pct", by: Sequence[str] = ()
) -> DataFrame:
    """Divide predictions by their race sum (null when that sum is 0), for each value of ``by`` apart."""
    s = F.sum(col).over(Window.partitionBy(*by, *RACE))
    return df.withColumn(out, F.when(s != 0, F.col(col) / s))


def regression_metrics(df: DataFrame, label: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    """RMSE, explained variance, maximum error and R² on shares times 100.

    With ``by`` columns, one row per group plus an overall row whose
    ``by`` columns are null. A zero denominator gives null.
    """
    y = F.col(label).cast("double") * 100
    p = F.col(pred).cast("double") * 100
    e = y - p
    grouped = df.rollup(*by) if by else df.groupBy()
    out = grouped.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.var_pop(e).alias("_ve"),
        F.var_pop(y).alias("_vy"),
        F.max(F.abs(e)).alias("max_error"),
        F.sum(e * e).alias("_sse"),
        (F.count(y) * F.var_pop(y)).alias("_sst"),
    )
    return out.select(
        *by,
        "n",
        "rmse",
        F.when(F.col("_vy") != 0, 1 - F.col("_ve") / F.col("_vy")).alias("explained_variance"),
        "max_error",
        F.when(F.col("_sst") != 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"),
    )


def _rmse(df: DataFrame, label: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    e = F.col(label).cast("double") * 100 - F.col(pred).cast("double") * 100
    return df.groupBy(*by).agg(F.sqrt(F.avg(e * e)).alias("rmse"))


# Cross-validation -------------------------------------------------------


def _fold_scores(
    folded: DataFrame, fold: int, feature_cols: Sequence[str], label: str, params: dict
) -> tuple[float, float]:
    train = folded.filter(F.col("fold") != fold)
    test = folded.filter(F.col("fold") == fold)
    model = fit_forest(train, feature_cols, label, **params)
    test_pred = normalise_by_race(predict(model, test))
    train_pred = predict(model, train)
    rmse_test = _rmse(test_pred, label, "pred_vote_pct").first()["rmse"]
    rmse_train = _rmse(train_pred, label, "prediction").first()["rmse"]
    return rmse_test, rmse_train


def cross_validate(
    folded: DataFrame,
    k: int = 5,
    feature_cols: Sequence[str] = SERVING_FEATURES,
    label: str = "vote_share",
    **params,
) -> list[tuple[int, float, float]]:
    """Per fold: fit on the other folds, score race-normalised test and raw train.

    ``folded`` carries a ``fold`` column (see :func:`race_folds`) and
    should be cached. Folds are fitted concurrently; each fit is a
    distributed job. Returns ``(fold, rmse_test, rmse_train)``.
    """
    with ThreadPoolExecutor(max_workers=min(k, FIT_PARALLELISM)) as pool:
        futures = {f: pool.submit(_fold_scores, folded, f, feature_cols, label, params) for f in range(k)}
        return [(f, *futures[f].result()) for f in range(k)]


def _mean(xs: list[float]) -> float:
    return sum(xs) / len(xs)


def _pstd(xs: list[float]) -> float:
    m = _mean(xs)
    return math.sqrt(sum((x - m) ** 2 for x in xs) / len(xs))


def cv_report(spark, scores: list[tuple[int, float, float]], spread: bool = True) -> DataFrame:
    """Fold rows plus an overall row (fold null): means and population deviations."""
    tests = [s[1] for s in scores]
    trains = [s[2] for s in scores]
    rows = [(f, t, r, None, None) for f, t, r in scores]
    rows.append((None, _mean(tests), _mean(trains), _pstd(tests), _pstd(trains)))
    df = spark.createDataFrame(
        rows, "fold int, rmse_test double, rmse_train double, rmse_test_std double, rmse_train_std double"
    )
    return df if spread else df.select("fold", "rmse_test", "rmse_train")


def cut_predictions(model: PipelineModel, depths: Sequence[int]) -> Callable[[DataFrame], DataFrame]:
    """A scorer that adds a row's predictions as if the forest had only grown to each of ``depths``.

    Every node keeps the mean of its training rows, which is what it would
    predict as a leaf. If no feature is left out at random, a tree cut at a
    depth is the tree that a fit to that depth grows. Adds ``depth`` and
    ``prediction``, so each row comes back once for each depth.
    """
    fitted = model.stages[-1]
    spark = SparkSession.active()
    path = new_run_dir(spark, "cut-forest")
    fitted.save(path)
    # At most 2 ** (depth + 1) nodes of each tree.
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.id", "nodeData.prediction", "nodeData.leftChild", "nodeData.rightChild")
    trees = defaultdict(dict)
    for tree, node, *rest in nodes.collect():
        trees[tree][node] = rest
    leaves = []
    for _, tree in sorted(trees.items()):
        paths, found = {0: [tree[0][0]]}, []
        for node, (_, left, right) in sorted(tree.items()):
            own = paths.pop(node)
            if left < 0:
                found.append([own[min(d, len(own) - 1)] for d in depths])
            else:
                paths |= {child: [*own, tree[child][0]] for child in (left, right)}
        leaves.append(np.array(found))

    @F.pandas_udf("array<double>")
    def by_depth(reached: pd.Series) -> pd.Series:
        places = np.stack(reached).astype(int)
        return pd.Series(list(sum(own[places[:, k]] for k, own in enumerate(leaves)) / len(leaves)))

    def score(df: DataFrame) -> DataFrame:
        fitted.setLeafCol("_leaf")
        scored = drop_model_columns(model.transform(df)).withColumn("_cut", by_depth(vector_to_array("_leaf")))
        each = F.transform("_cut", lambda p, k: F.struct(F.get(F.array(*map(F.lit, depths)), k).alias("depth"), p.alias("prediction")))
        return scored.drop("prediction", "_leaf").select("*", F.inline(each)).drop("_cut")

    return score


def _fold_scores_by_depth(
    folded: DataFrame, fold: int, depths: Sequence[int], feature_cols: Sequence[str], label: str, params: dict
) -> dict[int, tuple[float, float]]:
    """What :func:`_fold_scores` gives for each depth, from one forest."""
    train, test = folded.filter(F.col("fold") != fold), folded.filter(F.col("fold") == fold)
    score = cut_predictions(fit_forest(train, feature_cols, label, max_depth=max(depths), **params), depths)
    errors = []
    for rows, pred in ((normalise_by_race(score(test), by=["depth"]), "pred_vote_pct"), (score(train), "prediction")):
        errors.append({r.depth: r.rmse for r in _rmse(rows, label, pred, ["depth"]).collect()})
    return {d: (errors[0].get(d), errors[1].get(d)) for d in depths}


def grid_search(
    folded: DataFrame,
    depths: Sequence[int] = tuple(range(1, 11)),
    trees: Sequence[int] = tuple(range(1, 11)),
    k: int = 5,
    feature_cols: Sequence[str] = SERVING_FEATURES,
    label: str = "vote_share",
    seed: int = FOREST_SEED,
) -> list[tuple[int, int, float, float]]:
    """Race-grouped CV of every (depth, trees) setting: mean test and train RMSE.

    Every feature is tried at each split, so one forest of the greatest depth
    also answers for all smaller ones. Forests of other sizes draw other rows
    and are fitted on their own, concurrently, over the cached folds.
    """
    params = {"features_per_split": "all", "seed": seed}

    def run(setting):
        t, f = setting
        return t, _fold_scores_by_depth(folded, f, depths, feature_cols, label, {"num_trees": t, **params})

    acc: dict[tuple[int, int], list[tuple[float, float]]] = {}
    with ThreadPoolExecutor(max_workers=FIT_PARALLELISM) as pool:
        for t, scores in pool.map(run, [(t, f) for t in trees for f in range(k)]):
            for d, errors in scores.items():
                acc.setdefault((d, t), []).append(errors)
    return [
        (d, t, _mean([x[0] for x in v]), _mean([x[1] for x in v])) for (d, t), v in sorted(acc.items())
    ]


def best_setting(rows: list[tuple[int, int, float, float]]) -> tuple[int, int]:
    """Lowest mean test RMSE, ties to the lowest test-minus-train gap."""
    d, t, _te, _tr = min(rows, key=lambda r: (r[2], r[2] - r[3], r[0], r[1]))
    return d, t


def feature_importance(spark, model: PipelineModel, feature_cols: Sequence[str] = SERVING_FEATURES) -> DataFrame:
    """Importance per feature in percent, with its population deviation across trees."""
    rf = model.stages[-1]
    overall = rf.featureImportances.toArray()
    per_tree = [t.featureImportances.toArray() for t in rf.trees]
    rows = []
    for i, name in enumerate(feature_cols):
        vals = [float(tree[i]) for tree in per_tree]
        rows.append((name, float(overall[i]) * 100, _pstd(vals) * 100 if vals else 0.0))
    df = spark.createDataFrame(rows, "feature string, importance_pct double, std_pct double")
    w = Window.orderBy(F.desc("importance_pct"), F.asc("feature"))
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


# Linear and logistic models ---------------------------------------------


def fit_linear(df: DataFrame, feature_cols: Sequence[str], label: str) -> PipelineModel:
    """Ordinary least squares with an intercept and no regularisation."""
    lr = LinearRegression(
        featuresCol=FEATURES_COL,
        labelCol=label,
        solver="normal",
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=False,
    )
    return Pipeline(stages=[*feature_stages(feature_cols), lr]).fit(df)


def linear_report(spark, model: PipelineModel, feature_cols: Sequence[str], test: DataFrame, label: str) -> DataFrame:
    """Coefficient rows, the intercept, and holdout MSE and RMSE."""
    lr = model.stages[-1]
    pred = model.transform(test)
    e = F.col(label).cast("double") - F.col("prediction")
    mse = pred.agg(F.avg(e * e).alias("mse"))
    terms = [(c, float(v)) for c, v in zip(feature_cols, lr.coefficients.toArray())]
    terms.append(("intercept", float(lr.intercept)))
    coef = spark.createDataFrame(terms, "term string, value double")
    errors = mse.select(
        F.explode(
            F.array(
                F.struct(F.lit("mse").alias("term"), F.col("mse").alias("value")),
                F.struct(F.lit("rmse").alias("term"), F.sqrt("mse").alias("value")),
            )
        ).alias("t")
    ).select("t.term", "t.value")
    return coef.unionByName(errors)


def fit_logistic(df: DataFrame, feature_cols: Sequence[str], label: str) -> PipelineModel:
    """L2-penalised logistic regression equal to C = 1 on unstandardised features.

    MLlib minimises mean loss + regParam/2 * |w|^2, so regParam = 1/n
    matches a summed loss with penalty |w|^2 / 2.
    """
    n = df.count()
    lr = LogisticRegression(
        featuresCol=FEATURES_COL,
        labelCol=label,
        regParam=1.0 / max(n, 1),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=200,
    )
    return Pipeline(stages=[*feature_stages(feature_cols), lr]).fit(df)


def class_probability(pred: DataFrame) -> DataFrame:
    """Probability of class 1 and the predicted class from a classifier's output."""
    return pred.withColumn("probability", vector_to_array("probability")[1]).withColumn(
        "predicted", F.col("prediction").cast("int")
    )


def confusion_matrix(pred: DataFrame, label: str = "outcome", predicted: str = "predicted") -> DataFrame:
    """Counts by actual and predicted class."""
    return pred.groupBy(F.col(label).cast("int").alias("actual"), F.col(predicted).cast("int").alias("predicted")).agg(
        F.count(F.lit(1)).alias("count")
    )
