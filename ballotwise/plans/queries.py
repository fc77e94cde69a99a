"""Named queries over one folder of campaign tables.

Each function takes a ``SparkSession`` and the folder holding the
Parquet tables (``contributions``, ``results``, ``election_calendar``,
``donor_requests``, ``geo_pairs``) and returns a DataFrame. Defaults are
those of the served application: the 2015-2018 feature window, the
2017-01-01 scenario window ending 2018-12-31, the nine-step donation
grid and a Republican donor.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotwise.config import (
    APPLY_PRIMARY,
    CAND,
    DEFAULT_AS_OF,
    DEFAULT_BUDGET,
    LINEAR_FEATURES,
    LOGISTIC_FEATURES,
    MONEY_AS_OF,
    MONEY_ELECTION,
    RACE,
    SCENARIO_START,
    SCRIPT_FEATURES,
    SERVED_GRID,
    SERVING_FEATURES,
    TRAIN_PRIMARY,
)
from ballotwise.functions.parties import election_code, flag_to_int, party_lean
from ballotwise.operators import (
    accounting,
    backtest,
    cleaning,
    contributions,
    elections,
    features,
    forecasts,
    linkage,
    models,
    pooling,
    profiling,
    scenarios,
)
from ballotwise.plans.jobs import CampaignJob
from ballotwise.sources import CsvExports, table_path
from ballotwise.sources.stages import write_and_reload, write_stage
from ballotwise.streaming import TransactionStore, refresh, stored_table
from ballotwise.streaming import stream_recipient_totals as run_totals_stream

# Ingest and cleaning ----------------------------------------------------


def ingest_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed filing rows with a usable date and election; the rest quarantined.

    Writes the typed table partitioned by election date and the
    quarantine table with a reason per row.
    """
    job = CampaignJob(spark, data_dir, "ingest_contributions")
    good, bad = contributions.ingest_contributions(job.raw_contributions, job.calendar)
    write_stage(bad, job.stage_path("quarantine"))
    path = job.stage_path("contributions")
    write_stage(good, path, partition_by="election_date")
    return spark.read.schema(good.schema).parquet(path).select(*good.columns)


def ingest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed statewide results rows (repeats kept), written as a stage table."""
    job = CampaignJob(spark, data_dir, "ingest_results")
    typed = job.statewide.select(
        "election_date",
        "contest_name",
        "candidate_name",
        "party_name",
        "party_id",
        "incumbent_flag",
        "write_in_flag",
        "vote_total",
    )
    return write_and_reload(typed, job.stage_path("results"))


def candidate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct statewide candidate rows."""
    return CampaignJob(spark, data_dir).candidate_rows.select(
        *CAND, "party_name", "incumbent_flag", "write_in_flag", "vote_total", "party_id"
    )


def race_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct statewide races."""
    return cleaning.race_table(CampaignJob(spark, data_dir).raw_results)


def impute_election_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each filing row's parsed election and the election filled from its cycle."""
    job = CampaignJob(spark, data_dir)
    return job.filings.select("transaction_id", "loaded_at", "election_parsed", "election_date", "imputed")


def parse_transaction_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and parsed transaction date of every filing row."""
    return contributions.parse_transaction_dates(CampaignJob(spark, data_dir).raw_contributions)


def normalize_recipient_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct filed recipient name in upper-case ballot order."""
    return contributions.normalize_recipient_names(CampaignJob(spark, data_dir).raw_contributions)


def refresh_contributions(spark: SparkSession, data_dir: str, slices: int = 4) -> DataFrame:
    """The stored contribution table after nightly refreshes over the export.

    The export is merged in ``slices`` successive refreshes by arrival
    time, as nightly runs would see it, then once more to catch up.
    """
    job = CampaignJob(spark, data_dir, "refresh_contributions")
    source = job.raw_contributions
    store = TransactionStore(spark, job.stage_path("store"))
    lo, hi = source.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    if lo is not None:
        step = (hi - lo) / slices
        for i in range(1, slices):
            refresh(store, source, up_to=lo + step * i)
    refresh(store, source)
    return stored_table(store)


def stream_recipient_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running money totals per filed recipient name, from a file stream of filings."""
    job = CampaignJob(spark, data_dir, "stream_recipient_totals")
    return run_totals_stream(spark, table_path(data_dir, "contributions"), job.run_dir)


def contribution_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present-value counts per column of the raw contribution export."""
    return profiling.null_profile(CampaignJob(spark, data_dir).raw_contributions)


def contributions_before_year(spark: SparkSession, data_dir: str, year: int = 2018) -> DataFrame:
    """Filing rows dated before 1 January of ``year``."""
    return contributions.contributions_before_year(CampaignJob(spark, data_dir).raw_contributions, year)


# Linkage ----------------------------------------------------------------


def match_recipient_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The name map: best ballot name per filed recipient scoring above 80."""
    return CampaignJob(spark, data_dir, "match_recipient_names").name_map


def name_map_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipients matched to another ballot name in the later filing export, with the money that moves."""
    job = CampaignJob(spark, data_dir, "name_map_changes")
    later = job.tables.later_filings().dropDuplicates(["transaction_id"])
    filed = job.raw_contributions.select("recipient_candidate_name").unionByName(later.select("recipient_candidate_name"))
    matched = linkage.match_names(linkage.recipient_names(filed), linkage.ballot_names(job.raw_results))
    name_map = write_and_reload(matched, job.stage_path("name_map"))
    version = F.struct(linkage.ballot_order("recipient_candidate_name").alias("recipient_name"), "transaction_amount")
    latest = job.raw_contributions.groupBy("transaction_id").agg(F.max_by(version, "loaded_at").alias("v"))
    later = later.select("transaction_id", linkage.ballot_order("recipient_candidate_name").alias("recipient_name"))
    return linkage.match_changes(latest.select("transaction_id", "v.*"), later, name_map)


def resolve_recipient_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every filing row with its ballot-order recipient and matched ballot name."""
    job = CampaignJob(spark, data_dir, "resolve_recipient_names")
    rows = job.raw_contributions.select(
        "transaction_id",
        "loaded_at",
        linkage.ballot_order("recipient_candidate_name").alias("recipient_name"),
    )
    return linkage.resolve_names(rows, job.name_map).select(
        "transaction_id", "loaded_at", "recipient_name", "candidate_name"
    )


def link_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money rows attached to ballot candidates; unfunded candidates get a zero row."""
    return CampaignJob(spark, data_dir, "link_contributions").linked()


def clean_and_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning job: writes candidates, races and linked money; returns linked money."""
    return CampaignJob(spark, data_dir, "clean_and_link").clean_and_link()["linked"]


def link_csv_exports(spark: SparkSession, data_dir: str, filings: Sequence[str], results: Sequence[str]) -> DataFrame:
    """Money attached to ballot candidates, from yearly CSV exports of filings and results.

    ``filings`` and ``results`` are the files of each kind. They may order
    their columns differently, and filings carry no transaction id; the
    election calendar comes from ``data_dir``.
    """
    job = CampaignJob(spark, data_dir, "link_csv_exports", CsvExports(spark, data_dir, filings, results))
    return job.linked([*CAND, "transaction_date", "transaction_amount", "donor_entity_type", "donor_name", "donor_zip"])


def account_for_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the filed money reaches a candidate, and how much is lost at which step of the linking."""
    job = CampaignJob(spark, data_dir, "account_for_money")
    return accounting.account_for_money(job.filings, job.name_map, job.cand_keys)


def gifts_over_limit(spark: SparkSession, data_dir: str, limit: int = DEFAULT_BUDGET) -> DataFrame:
    """Individual donors who gave one candidate more than ``limit`` dollars for an election, and the excess to return."""
    job = CampaignJob(spark, data_dir, "gifts_over_limit")
    return accounting.gifts_over_limit(job.filings, job.name_map, job.cand_keys, limit)


def next_election(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest election strictly after each distinct transaction date."""
    job = CampaignJob(spark, data_dir)
    return elections.next_election(job.filings.select("transaction_date"), "transaction_date", job.calendar)


def previous_election(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest election strictly before each distinct transaction date."""
    job = CampaignJob(spark, data_dir)
    return elections.previous_election(job.filings.select("transaction_date"), "transaction_date", job.calendar)


def money_to_date(
    spark: SparkSession,
    data_dir: str,
    election: _dt.date = MONEY_ELECTION,
    as_of: _dt.date = MONEY_AS_OF,
) -> DataFrame:
    """Money per recipient name since the election before ``election``, through ``as_of``."""
    job = CampaignJob(spark, data_dir)
    return elections.money_to_date(job.filings, job.calendar, as_of, election)


# Features ---------------------------------------------------------------


def legislative_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """State legislative races among the statewide races."""
    return cleaning.legislative_races(cleaning.race_table(CampaignJob(spark, data_dir).raw_results))


def contested_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates of races with more than two candidates, with the race size."""
    return cleaning.contested_races(CampaignJob(spark, data_dir).cand_keys, 2)


def candidate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20-column per-candidate feature and label table (2015-2018 window)."""
    return CampaignJob(spark, data_dir, "candidate_features").features()


def race_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kept race: candidates, money raised and votes, within the window."""
    feats = CampaignJob(spark, data_dir, "race_totals").features()
    return feats.groupBy(*RACE).agg(
        F.max("candidate_count").alias("candidate_count"),
        F.max("race_total_raised").alias("race_total_raised"),
        F.max("race_vote_total").alias("race_vote_total"),
    )


def _feature_cols(spark: SparkSession, data_dir: str, *cols: str, width: int = 1) -> DataFrame:
    return CampaignJob(spark, data_dir, "features").features(width=width).select(*CAND, *cols)


def candidate_total_raised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money each kept candidate raised within the window."""
    return _feature_cols(spark, data_dir, "cand_total_raised")


def individual_giving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum of individual-donor filings per kept candidate."""
    return _feature_cols(spark, data_dir, "num_ind_donors", "sum_ind_donations")


def party_giving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money from party committees per kept candidate."""
    return _feature_cols(spark, data_dir, "money_from_party")


def money_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept candidate's share of its race's money."""
    return _feature_cols(spark, data_dir, "cand_share_of_money_raised")


def individual_donor_ratio(spark: SparkSession, data_dir: str, width: int = 1) -> DataFrame:
    """Each kept candidate's share of its race's individual-donor filings."""
    return _feature_cols(spark, data_dir, "ind_donor_ratio", width=width)


def party_favorite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates with the most party money among same-party rivals."""
    return _feature_cols(spark, data_dir, "party_name", "party_favorite")


def vote_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each statewide candidate row's share of its race's votes."""
    return features.vote_share(CampaignJob(spark, data_dir).candidate_rows)


def party_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Party lean and 1/0 flags of each statewide candidate row."""
    rows = CampaignJob(spark, data_dir).statewide.select(
        *CAND, "party_name", "incumbent_flag", "write_in_flag"
    ).distinct()
    return features.party_codes(rows)


# Scoring, scenarios and recommendations -----------------------------------


def _scenario_features(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    return CampaignJob(spark, data_dir, job).scenario_features(DEFAULT_AS_OF)


def scored_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Formula-scored, race-normalised and ranked candidates (scenario window)."""
    feats = _scenario_features(spark, data_dir, "scored_candidates")
    scored = scenarios.score_candidates(feats, scenarios.formula_scorer())
    return scored.select(*CAND, "prediction", "pred_vote_pct", "rank", "wins")


def baseline_race_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted winner and runner-up of each contested race; written as a stage table."""
    job = CampaignJob(spark, data_dir, "baseline_race_leaders")
    scored = scenarios.score_candidates(job.scenario_features(), scenarios.formula_scorer())
    return write_and_reload(scenarios.race_leaders(scored), job.stage_path("leaders"))


def race_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every statewide candidate paired with each candidate of its race."""
    return scenarios.race_peers(CampaignJob(spark, data_dir).cand_keys)


def donation_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full what-if expansion of contested races over the donation grid."""
    feats = _scenario_features(spark, data_dir, "donation_scenarios")
    return scenarios.donation_scenarios(feats, SERVED_GRID).select(
        *RACE, "favorite", "donation", "candidate_name", "cand_total_raised"
    )


def score_donation_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every what-if scenario row scored, normalised and ranked, with the required donation."""
    feats = _scenario_features(spark, data_dir, "score_donation_scenarios")
    scored = scenarios.score_donation_scenarios(feats, scenarios.formula_scorer(), SERVED_GRID)
    return scored.select(
        *RACE, "favorite", "donation", "candidate_name", "pred_vote_pct", "rank", "wins", "min_donation"
    )


def _favorite_scenarios(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    feats = _scenario_features(spark, data_dir, job)
    scorer = scenarios.formula_scorer()
    return scenarios.favorite_scenarios(scenarios.score_candidates(feats, scorer), scorer, SERVED_GRID)


def required_donation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-smallest winning grid donation per recipient."""
    return scenarios.required_donation(_favorite_scenarios(spark, data_dir, "required_donation"))


def first_winning_donation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest winning grid donation per recipient."""
    return scenarios.first_winning_donation(_favorite_scenarios(spark, data_dir, "first_winning_donation"))


def precompute_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recipient's share before and at its required donation; writes scenario and leader tables."""
    scen, _leaders = CampaignJob(spark, data_dir, "precompute_scenarios").precompute()
    return scen


def budget_uplift(spark: SparkSession, data_dir: str, budget: int = DEFAULT_BUDGET) -> DataFrame:
    """Raw formula prediction before and after adding ``budget`` to each candidate."""
    feats = _scenario_features(spark, data_dir, "budget_uplift")
    return scenarios.budget_uplift(feats, scenarios.formula_scorer(), budget)


def backtest_donations(spark: SparkSession, data_dir: str, lead_days: int = 180) -> DataFrame:
    """Whether candidates who trailed ``lead_days`` before a past primary got the required donation, and whether they advanced.

    Writes a report of both per election beside it.
    """
    job = CampaignJob(spark, data_dir, "backtest_donations")
    cands = backtest.past_primary_candidates(job.cand_keys, job.money, job.name_map, job.calendar, lead_days)
    cands = write_and_reload(cands, job.stage_path("candidates"))
    tested = backtest.backtest_donations(cands, job.candidate_rows, scenarios.formula_scorer())
    tested = write_and_reload(tested, job.stage_path("backtest"))
    write_stage(backtest.advance_rates(tested), job.stage_path("advance_rates"))
    return tested


def _request_scopes(good: DataFrame) -> DataFrame:
    return (
        good.select("as_of")
        .distinct()
        .select("as_of", F.lit(SCENARIO_START).alias("window_start"), F.col("as_of").alias("window_end"))
    )


# Models -------------------------------------------------------------------


def _training_table(job: CampaignJob) -> DataFrame:
    return job.features().select(*CAND, "vote_share", "vote_total", *[
        c for c in SERVING_FEATURES if c != "random_variable"
    ], "incumbent_flag")


def train_vote_share_forest(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit the served forest on all training rows, save it, reload it and predict.

    Without ``model_path`` the model goes to the run's stage folder.
    """
    job = CampaignJob(spark, data_dir, "train_vote_share_forest")
    train = write_and_reload(_training_table(job), job.stage_path("training"))
    model = models.fit_forest(train)
    path = model_path or job.stage_path("model")
    models.save_model(model, path)
    reloaded = models.load_model(path)
    return models.predict(reloaded, train).select(*CAND, "vote_share", "prediction")


def walk_forward_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each election's vote shares with a forest that knows only earlier elections."""
    job = CampaignJob(spark, data_dir, "walk_forward_forecast")
    features = forecasts.forecast_candidates(job.candidate_rows, job.money, job.name_map)
    features = write_and_reload(features, job.stage_path("features"))
    return write_and_reload(forecasts.walk_forward(features), job.stage_path("forecasts"))


def race_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Whole-race cross-validation folds of the training table."""
    job = CampaignJob(spark, data_dir, "race_folds")
    return models.race_folds(job.features().select(*CAND), k).select(*CAND, "fold")


@contextmanager
def _folded(job: CampaignJob, k: int = 5, extra: DataFrame | None = None) -> Iterator[DataFrame]:
    """The training table with folds, cached while many models are fitted on it."""
    train = extra if extra is not None else _training_table(job)
    folded = models.race_folds(write_and_reload(train, job.stage_path("training")), k)
    folded = write_and_reload(folded, job.stage_path("folds")).cache()
    try:
        yield folded
    finally:
        folded.unpersist()


def cross_validate_forest(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Race-grouped k-fold CV of the served forest: test and train RMSE per fold and overall."""
    job = CampaignJob(spark, data_dir, "cross_validate_forest")
    with _folded(job, k) as folded:
        scores = models.cross_validate(folded, k)
    return models.cv_report(spark, scores)


def grid_search_forest(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """CV of every depth 1..10 by trees 1..10 setting; flags and saves the best."""
    job = CampaignJob(spark, data_dir, "grid_search_forest")
    with _folded(job, k) as folded:
        rows = models.grid_search(folded, k=k)
        best = models.best_setting(rows)
        model = models.fit_forest(folded, max_depth=best[0], num_trees=best[1], features_per_split="all")
    models.save_model(model, job.stage_path("best_model"))
    out = spark.createDataFrame(
        [(d, t, te, tr, te - tr, (d, t) == best) for d, t, te, tr in rows],
        "max_depth int, num_trees int, rmse_test double, rmse_train double, gap double, best boolean",
    )
    return out


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each serving feature in the served forest, in percent."""
    job = CampaignJob(spark, data_dir, "feature_importance")
    train = write_and_reload(_training_table(job), job.stage_path("training"))
    return models.feature_importance(spark, models.fit_forest(train))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of formula shares against actual vote shares, per election and overall."""
    feats = _scenario_features(spark, data_dir, "regression_metrics")
    scored = scenarios.score_candidates(feats, scenarios.formula_scorer())
    shares = features.vote_share(CampaignJob(spark, data_dir).candidate_rows).select(*CAND, "vote_share")
    joined = scored.select(*CAND, "pred_vote_pct").join(shares, list(CAND))
    return models.regression_metrics(joined, "vote_share", "pred_vote_pct", by=["election_date"])


def holdout_split(spark: SparkSession, data_dir: str, test_fraction: float = 0.2) -> DataFrame:
    """Repeatable 80/20 row split of the training table."""
    job = CampaignJob(spark, data_dir, "holdout_split")
    return models.holdout_split(job.features().select(*CAND), test_fraction).select(*CAND, "split")


def fit_vote_total_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of vote totals on incumbency, lean and money, with holdout error."""
    job = CampaignJob(spark, data_dir, "fit_vote_total_linear")
    rows = cleaning.drop_incomplete(job.features(), [*LINEAR_FEATURES, "vote_total"])
    split = write_and_reload(models.holdout_split(rows), job.stage_path("split"))
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    model = models.fit_linear(train, LINEAR_FEATURES, "vote_total")
    models.save_model(model, job.stage_path("model"))
    return models.linear_report(spark, model, LINEAR_FEATURES, test, "vote_total")


def _advance_rows(job: CampaignJob) -> DataFrame:
    totals = profiling.linked_totals(job.money, job.name_map)
    flagged = profiling.top_funded_flag(job.cand_keys, totals)
    labelled = profiling.primary_outcome(job.cand_attrs).select(
        *CAND,
        "outcome",
        party_lean("party_name").alias("party_lean"),
        flag_to_int("incumbent_flag").alias("incumbent_flag"),
    )
    return flagged.join(labelled, list(CAND))


def _advance_predictions(job: CampaignJob) -> DataFrame:
    rows = write_and_reload(_advance_rows(job), job.stage_path("advance_rows"))
    train = rows.filter(F.col("election_date") == F.lit(TRAIN_PRIMARY))
    model = models.fit_logistic(train, LOGISTIC_FEATURES, "outcome")
    models.save_model(model, job.stage_path("classifier"))
    apply_rows = rows.filter(F.col("election_date") == F.lit(APPLY_PRIMARY))
    return models.class_probability(models.predict(model, apply_rows))


def fit_advance_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression of advancing, trained on 2016 and applied to 2018 candidates."""
    pred = _advance_predictions(CampaignJob(spark, data_dir, "fit_advance_classifier"))
    return pred.select(*CAND, "probability", "predicted")


def advance_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of actual against predicted advancement for the 2018 candidates."""
    pred = _advance_predictions(CampaignJob(spark, data_dir, "advance_confusion_matrix"))
    return models.confusion_matrix(pred)


def train_script_forest(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The seven-feature forest with an election code: race-grouped CV, then refit and save."""
    job = CampaignJob(spark, data_dir, "train_script_forest")
    rows = (
        job.features()
        .withColumn("election_code", election_code("election_date"))
        .filter(F.col("election_code").isNotNull())
        .select(*CAND, "vote_share", *[c for c in SCRIPT_FEATURES])
    )
    with _folded(job, k, rows) as folded:
        scores = models.cross_validate(folded, k, SCRIPT_FEATURES)
        model = models.fit_forest(folded, SCRIPT_FEATURES)
    models.save_model(model, job.stage_path("model"))
    return models.cv_report(spark, scores, spread=False)


def score_candidates_model(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    """Score the scenario-window candidates with the forest saved at ``model_path``."""
    job = CampaignJob(spark, data_dir, "score_candidates_model")
    scorer = scenarios.model_scorer(models.load_model(model_path))
    scored = scenarios.score_candidates(job.scenario_features(), scorer)
    return scored.select(*CAND, "prediction", "pred_vote_pct", "rank", "wins")


def precompute_scenarios_model(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    """Scenario precomputation scored by the forest saved at ``model_path``."""
    job = CampaignJob(spark, data_dir, "precompute_scenarios_model")
    scorer = scenarios.model_scorer(models.load_model(model_path))
    scen, _leaders = job.precompute(scorer)
    return scen.select(*RACE, "favorite", "min_donation", "vote_pct_before", "vote_pct_after")


def encode_election(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each statewide race with its election date encoded as a model feature."""
    races = cleaning.race_table(CampaignJob(spark, data_dir).raw_results)
    return races.withColumn("election_code", election_code("election_date"))


# Labels, ids and summaries --------------------------------------------------


def primary_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 for the two highest statewide vote totals of each race, else 0."""
    rows = profiling.primary_outcome(CampaignJob(spark, data_dir).candidate_rows)
    return rows.select(*CAND, "vote_total", "outcome")


def top_funded_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two best-funded candidates of each contested legislative race."""
    job = CampaignJob(spark, data_dir, "top_funded_flag")
    return profiling.top_funded_flag(job.cand_keys, profiling.linked_totals(job.money, job.name_map))


def surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense integer ids for candidate names and races."""
    return profiling.surrogate_ids(CampaignJob(spark, data_dir).cand_keys)


def labelled_training_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id-keyed, outcome-labelled contested legislative candidates with their funding.

    Writes the candidate, race and inner-linked money tables of the
    older training layout; returns the candidate table.
    """
    job = CampaignJob(spark, data_dir, "labelled_training_tables")
    ids = profiling.surrogate_ids(job.cand_keys)
    labelled = profiling.primary_outcome(job.cand_attrs)
    legis = cleaning.legislative_races(labelled)
    contested = cleaning.contested_races(legis, 2).drop("candidate_count")
    cands = contested.join(ids, list(CAND)).select(
        "cid",
        "rid",
        *CAND,
        "party_name",
        party_lean("party_name").alias("party_lean"),
        flag_to_int("incumbent_flag").alias("incumbent_flag"),
        flag_to_int("write_in_flag").alias("write_in_flag"),
        "vote_total",
        "outcome",
    )
    cands = write_and_reload(cands, job.stage_path("candidates"))
    write_stage(cands.select("rid", *RACE).distinct(), job.stage_path("races"))
    resolved = linkage.resolve_names(job.money, job.name_map)
    money = linkage.link_contributions(resolved, cands.select(*CAND, "cid", "rid"), how="inner")
    write_stage(money, job.stage_path("money"), partition_by="election_date")
    return cands


def top_funded_win_rate(
    spark: SparkSession,
    data_dir: str,
    election: _dt.date = MONEY_ELECTION,
    as_of: _dt.date = MONEY_AS_OF,
) -> DataFrame:
    """How often the two best-funded names by money to date went on to advance."""
    job = CampaignJob(spark, data_dir, "top_funded_win_rate")
    return profiling.top_funded_win_rate(
        job.money, job.name_map, job.candidate_rows, job.calendar, election, as_of
    )


def race_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of races per candidate count."""
    return profiling.race_size_distribution(CampaignJob(spark, data_dir).candidate_rows)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct races, dates and candidates, and candidates per party."""
    return profiling.dataset_summary(CampaignJob(spark, data_dir).candidate_rows)


def describe_vote_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of statewide candidate vote totals."""
    out = profiling.describe_measure(CampaignJob(spark, data_dir).candidate_rows, "vote_total")
    return out.select(
        F.col("count").cast("long"),
        "mean",
        "std",
        F.col("min").cast("long"),
        "q25",
        "q50",
        "q75",
        F.col("max").cast("long"),
    )


def quarterly_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked money per candidate, calendar year and quarter."""
    job = CampaignJob(spark, data_dir, "quarterly_funding")
    d = F.col("transaction_date")
    totals = profiling.linked_totals(job.money, job.name_map, {"year": F.year(d), "quarter": F.quarter(d)})
    return profiling.quarterly_funding(totals, job.cand_keys)


def complete_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Races with no missing value in any statewide candidate row."""
    return cleaning.complete_races(CampaignJob(spark, data_dir).candidate_rows)


def election_year_slice(spark: SparkSession, data_dir: str, year: int = 2018) -> DataFrame:
    """One year's statewide candidates without vote results."""
    rows = cleaning.election_year_slice(CampaignJob(spark, data_dir).candidate_rows, year)
    return rows.select(*CAND, "party_name", "incumbent_flag", "write_in_flag")

