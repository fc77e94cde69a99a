"""Column functions: dates, names, the similarity score, parties, distance, text."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ballotwise.functions import (
    ballot_order,
    flag_to_int,
    ideology_scale,
    lcs_length,
    name_tokens,
    parse_date_text,
    party_lean,
    title_case,
    token_set_score_of_tokens,
    whole_percent,
)


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2018-06-05", dt.date(2018, 6, 5)),
        ("6/5/2018", dt.date(2018, 6, 5)),
        ("06/05/2018", dt.date(2018, 6, 5)),
        ("June 5, 2018", dt.date(2018, 6, 5)),
        ("0000-00-00", None),
        ("2018-02-30", None),
        ("00/00/0000", None),
        ("n/a", None),
        ("", None),
        (" 2018-06-05", None),
        (None, None),
    ],
)
def test_parse_date_text(spark, text, expected):
    assert _one(spark, parse_date_text("v"), text) == expected


@pytest.mark.parametrize(
    "name, expected",
    [
        ("Doe, John, Jr.", "JR. DOE, JOHN"),
        ("Rivera, Ana M.", "ANA M. RIVERA"),
        ("SMITH JOHN", "SMITH JOHN"),
        (" Last,  First ", " FIRST   LAST"),
        ("Muñoz, José", "JOSÉ MUÑOZ"),
    ],
)
def test_ballot_order(spark, name, expected):
    assert _one(spark, ballot_order("v"), name) == expected


def _dp_lcs(a: str, b: str) -> int:
    m = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, ca in enumerate(a):
        for j, cb in enumerate(b):
            m[i + 1][j + 1] = m[i][j] + 1 if ca == cb else max(m[i][j + 1], m[i + 1][j])
    return m[-1][-1]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="abc d", max_size=40), st.text(alphabet="abcd e", max_size=40))
def test_lcs_matches_dynamic_programming(a, b):
    assert lcs_length(a, b) == _dp_lcs(a, b)


@pytest.mark.parametrize(
    "a, b, score",
    [
        ("JON SMYTH", "JOHN SMITH", 84),
        ("BENN OKAFOR", "BEN OKAFOR", 95),
        ("ABCDE", "ABCDX", 80),
        ("MARIA LOPEZ", "MARIO LOPEZ", 91),
        ("ANA M. RIVERA", "ANA RIVERA", 100),
        ("", "ANA", 0),
    ],
)
def test_token_set_score(spark, a, b, score):
    row = spark.createDataFrame([(a, b)], "a string, b string").select(
        name_tokens("a").alias("ta"), name_tokens("b").alias("tb")
    ).first()
    assert token_set_score_of_tokens(row.ta, row.tb) == score


def test_name_tokens_drop_latin1_accents(spark):
    # Characters with codes 128-255 are dropped, other non-alphanumerics split words.
    assert _one(spark, name_tokens("v"), "JOSÉ O'NEIL-SMITH") == ["jos", "neil", "o", "smith"]


def test_party_scales(spark):
    df = spark.createDataFrame(
        [("Democratic",), ("democratic",), ("Republican",), ("American Independent",), ("Green",), (None,), ("Libertarian",)],
        "p string",
    )
    rows = df.select(party_lean("p").alias("lean"), ideology_scale("p").alias("ideo")).collect()
    assert [r.lean for r in rows] == [-1, 0, 1, 1, -1, 0, 0]
    assert [r.ideo for r in rows] == pytest.approx([-0.7, -0.7, 0.7, 0.0, -0.8, 0.0, 0.5])


def test_flags(spark):
    df = spark.createDataFrame([("Y",), ("N",), ("y",), ("",), (None,)], "f string")
    assert [r.o for r in df.select(flag_to_int("f").alias("o")).collect()] == [1, 0, None, None, None]


def test_report_text(spark):
    assert _one(spark, title_case("v"), "CARA O'NEIL-SMITH") == "Cara O'Neil-Smith"
    assert _one(spark, whole_percent("v"), 0.125, "v double") == "12%"
    assert _one(spark, whole_percent("v"), 0.135, "v double") == "14%"
