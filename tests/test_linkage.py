"""Blocked fuzzy matching equals scoring every pair."""

from __future__ import annotations

import random

import pytest

from ballotwise.functions.names import token_set_score_of_tokens
from ballotwise.operators import linkage
from ballotwise.sources import CampaignTables


def _brute(spark, recipients, ballots):
    rt = {r[0]: r[1] for r in recipients.select("recipient_name", linkage.name_tokens("recipient_name")).collect()}
    bt = {r[0]: r[1] for r in ballots.select("ballot_name", linkage.name_tokens("ballot_name")).collect()}
    out = {}
    for rn, ta in rt.items():
        best = None
        for bn, tb in bt.items():
            s = token_set_score_of_tokens(ta, tb)
            if s > 80 and (best is None or (-s, bn) < (-best[1], best[0])):
                best = (bn, s)
        if best:
            out[rn] = best
    return out


def _blocked(recipients, ballots):
    return {r.recipient_name: (r.ballot_name, r.score) for r in linkage.match_names(recipients, ballots).collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_blocked_equals_all_pairs(spark, data_root, scale):
    t = CampaignTables(spark, f"{data_root}/{scale}")
    rec = linkage.recipient_names(t.contributions()).cache()
    bal = linkage.ballot_names(t.results()).cache()
    assert _blocked(rec, bal) == _brute(spark, rec, bal)


def test_hard_pairs(spark):
    # Made-up names: typos in every word, word-order swaps, subsets and near misses.
    recipients = ["JON SMYTH", "SMITH JOHN", "JOHN", "ABCDE", "MARIA LOPEZ", "XAVIER QUINTANILLA-RODRIGUEZ",
                  "X", "", "JOHNATHAN SMITHERS", "KATHRYN O'BRIEN"]
    ballots = ["JOHN SMITH", "ABCDX", "MARIO LOPEZ", "XAVIER QUINTANILLA RODRIGUES", "KATHRIN OBRIEN", "JO SMITH"]
    rec = spark.createDataFrame([(r,) for r in recipients], "recipient_name string")
    bal = spark.createDataFrame([(b,) for b in ballots], "ballot_name string")
    got = _blocked(rec, bal)
    assert got == _brute(spark, rec, bal)
    assert got["JON SMYTH"] == ("JOHN SMITH", 84)
    assert "ABCDE" not in got


def test_candidate_pairs_fewer_than_all(spark, data_root):
    t = CampaignTables(spark, f"{data_root}/sf0.01")
    rec = linkage.recipient_names(t.contributions())
    bal = linkage.ballot_names(t.results())
    assert linkage.candidate_pairs(rec, bal).count() < rec.count() * bal.count()


def test_names_in_several_blocks(spark, monkeypatch):
    # Made-up names: misspelt in every word, in another order, without spaces, with common words, and very long ones.
    rng = random.Random(5)
    parts = ["".join(rng.choices("aeioubdklmnrst", k=rng.randint(1, 9))) for _ in range(60)]
    ballots = sorted({" ".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(150)} | {"ab " * 3 + "xy" * 40, "Ārpad Čapek", "q" * 70})

    def misspelt(name):
        letters = list(name)
        for _ in range(rng.randint(0, 4)):
            letters[rng.randrange(len(letters))] = rng.choice(["", "a", "n", " ", "ee"])
        words = "".join(letters).split()
        rng.shuffle(words)
        return " ".join(words)

    recipients = sorted({misspelt(b) for b in ballots for _ in range(3)})
    rec = spark.createDataFrame([(r,) for r in recipients], "recipient_name string")
    bal = spark.createDataFrame([(b,) for b in ballots], "ballot_name string")
    monkeypatch.setattr(linkage, "NAMES_PER_BLOCK", 60)
    tokens = {n: t for df in (rec, bal) for n, t in df.select(df[0], linkage.name_tokens(df[0])).collect()}
    scores = {(r, b): token_set_score_of_tokens(tokens[r], tokens[b]) for r in recipients for b in ballots}
    found = {(p.recipient_name, p.ballot_name): p.score for p in linkage.similar_names(rec, bal).collect()}
    assert found == {pair: score for pair, score in scores.items() if score > 80}
    # Hardly a pair is formed that doesn't pass, so pairs don't grow with the product of the two name counts.
    assert linkage.candidate_pairs(rec, bal).count() < 1.2 * len(found)


def test_pairs_of_common_names_are_not_shuffled(spark):
    # Made-up names: all share a long first name, so there are far more pairs than names.
    names = [f"CHRISTOPHERSON {a}{b}" for a in "ABCDE" for b in "UVWXYZ"]
    rec = spark.createDataFrame([(f"{n} LEE",) for n in names], "recipient_name string")
    bal = spark.createDataFrame([(n,) for n in names], "ballot_name string")
    pairs = linkage.candidate_pairs(rec, bal)
    assert "hashpartitioning(recipient_name" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert pairs.count() == pairs.distinct().count() == len(names) ** 2
    assert {(r.recipient_name, r.ballot_name) for r in linkage.match_names(rec, bal).collect()} == {(f"{n} LEE", n) for n in names}


def test_names_in_all_parts_are_sent_once_for_each_core(spark):
    # Made-up names, the same in every part of the table.
    cores = spark.sparkContext.defaultParallelism
    filings = spark.range(0, 400 * cores, 1, 4 * cores).selectExpr("concat('Lee, Ann ', id % 5) AS recipient_candidate_name")
    names = linkage.recipient_names(filings)
    assert f"Coalesce {cores}" in names._jdf.queryExecution().executedPlan().toString()
    assert {r[0] for r in names.collect()} == {f"ANN {k} LEE" for k in range(5)}


def test_only_names_are_shuffled_to_find_pairs(spark):
    # Made-up names.
    rec = spark.createDataFrame([("LEE ANN",), ("BO RAY",)], "recipient_name string")
    bal = spark.createDataFrame([("ANN LEE",), ("BO RAYE",)], "ballot_name string")
    pairs = linkage.candidate_pairs(rec, bal)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange") == 2
    assert {tuple(p) for p in pairs.collect()} == {("LEE ANN", "ANN LEE"), ("BO RAY", "BO RAYE")}


def test_threshold_below_lossless_range_is_refused(spark):
    df = spark.createDataFrame([("A",)], "recipient_name string")
    with pytest.raises(ValueError):
        linkage.match_names(df, df.withColumnRenamed("recipient_name", "ballot_name"), threshold=70)


def test_match_changes_sum_the_money_that_moves(spark):
    # Made-up names.
    name_map = spark.createDataFrame([("ANN LEE", "ANN LEE"), ("ANN LEEE", "ANN LEE"), ("BO RAY", "BO RAY")], "recipient_name string, ballot_name string")
    earlier = [(1, "ANN LEE", 10), (2, "ANN LEE", -4), (3, "ANN LEE", 5), (4, "NOBODY", 7), (5, "NOBODY", 1), (6, "BO RAY", 2), (7, "BO RAY", 9)]
    later = [(1, "BO RAY"), (2, "BO RAY"), (3, "ANN LEEE"), (4, "NO ONE"), (5, "BO RAY"), (6, None), (8, "ANN LEE")]
    found = linkage.match_changes(
        spark.createDataFrame(earlier, "transaction_id long, recipient_name string, transaction_amount int"),
        spark.createDataFrame(later, "transaction_id long, recipient_name string"),
        name_map,
    )
    assert {(r[0], r[1], r[2], r[3], int(r[4])) for r in found.collect()} == {
        ("ANN LEE", "ANN LEE", "BO RAY", 2, 6),
        ("NOBODY", None, "BO RAY", 1, 1),
        ("BO RAY", "BO RAY", None, 1, 2),
    }
