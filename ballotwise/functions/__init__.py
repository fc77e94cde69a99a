"""Scalar column functions: dates, names, parties, geography, text."""

from ballotwise.functions.dates import parse_date_text
from ballotwise.functions.names import (
    ballot_order,
    lcs_length,
    name_tokens,
    token_set_score,
    token_set_score_of_tokens,
    upper_name,
)
from ballotwise.functions.parties import (
    election_code,
    flag_to_int,
    ideology_scale,
    ideology_sign,
    party_lean,
)
from ballotwise.functions.text import grouped_dollars, title_case, whole_percent

__all__ = [
    "ballot_order",
    "election_code",
    "flag_to_int",
    "grouped_dollars",
    "ideology_scale",
    "ideology_sign",
    "lcs_length",
    "name_tokens",
    "parse_date_text",
    "party_lean",
    "title_case",
    "token_set_score",
    "token_set_score_of_tokens",
    "upper_name",
    "whole_percent",
]
