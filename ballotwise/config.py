"""Domain constants that queries take as parameter defaults."""

from __future__ import annotations

import datetime as _dt

# A race is a contest on an election day; a candidate adds the ballot name.
RACE = ("contest_name", "election_date")
CAND = ("contest_name", "election_date", "candidate_name")

# Seats that advance from a top-two primary.
SEATS = 2

# Text layouts accepted for dates: ISO, US numeric, and full English month name.
DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy", "MMMM d, yyyy")

# County value that marks a statewide results row.
STATEWIDE_COUNTY = "State Totals"

# Contest-name fragments that mark state legislative races (case-sensitive).
LEGISLATIVE_PATTERN = "State Assembly|State Senate"

# Party lean on the model scale, keyed by the exact printed party name.
# Every other party, and a missing one, is 0.
PARTY_LEAN = {
    "Democratic": -1,
    "Green": -1,
    "Republican": 1,
    "American Independent": 1,
}

# Ideology scale used to match donors with candidates, keyed by the
# lower-cased party name. Every other party, and a missing one, is 0.
IDEOLOGY = {
    "democratic": -0.7,
    "democrat": -0.7,
    "establishment democratic": -0.4,
    "green": -0.8,
    "republican": 0.7,
    "libertarian": 0.5,
}

# Donor sides a recommendation request may name.
DONOR_PARTIES = ("republican", "democrat")
PRIORITIES = ("impact", "ideology")

# What-if donation grids, in dollars: the served grid and the short default.
SERVED_GRID = (10000, 25000, 50000, 75000, 100000, 250000, 500000, 750000, 1000000)
DEFAULT_GRID = (1000, 10000, 100000)

# Feature windows (both bounds exclusive).
FEATURE_START = _dt.date(2015, 1, 1)
FEATURE_END = _dt.date(2018, 12, 31)
SCENARIO_START = _dt.date(2017, 1, 1)
DEFAULT_AS_OF = _dt.date(2018, 12, 31)

# The two primaries encoded as a numeric model feature.
ELECTION_CODES = {_dt.date(2016, 6, 7): 0, _dt.date(2018, 6, 5): 1}

# Formula scorer: baseline vote plus money, a stand-in for a fitted model.
FORMULA_BASE = 25000.0

# Fuzzy name matching keeps a ballot name only above this token-set score.
MATCH_THRESHOLD = 80

# Miles per degree of great-circle arc.
MILES_PER_DEGREE = 69.09

# Recommendation list length.
TOP_K = 10

# Default per-donation budget (the individual contribution limit), dollars.
DEFAULT_BUDGET = 4700

# Model feature sets, in assembly order.
SERVING_FEATURES = (
    "candidate_count",
    "race_total_raised",
    "race_vote_total",
    "party_lean",
    "write_in_flag",
    "party_favorite",
    "ind_donor_ratio",
    "random_variable",
    "cand_total_raised",
    "cand_share_of_money_raised",
    "num_ind_donors",
    "sum_ind_donations",
)
SCRIPT_FEATURES = (
    "election_code",
    "party_lean",
    "write_in_flag",
    "cand_total_raised",
    "candidate_count",
    "race_total_raised",
    "race_vote_total",
)
LINEAR_FEATURES = (
    "incumbent_flag",
    "party_lean",
    "cand_total_raised",
    "race_total_raised",
    "race_vote_total",
)
LOGISTIC_FEATURES = ("most_ind_dollars", "total_funds", "party_lean", "incumbent_flag")

# Forest settings of the served model.
FOREST_TREES = 20
FOREST_FEATURES_PER_SPLIT = "5"
FOREST_SEED = 14
FOREST_MAX_DEPTH = 12
FOREST_MAX_BINS = 128

# The constant stand-in feature of the serving set.
RANDOM_VARIABLE = 0.5

# Primaries used to train and apply the advance classifier.
TRAIN_PRIMARY = _dt.date(2016, 6, 7)
APPLY_PRIMARY = _dt.date(2018, 6, 5)

# Defaults for money raised since the previous election.
MONEY_ELECTION = _dt.date(2018, 6, 5)
MONEY_AS_OF = _dt.date(2018, 5, 1)
