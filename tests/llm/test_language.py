"""Predicted languages against a plain count of n-grams, and on held-out documents."""

from __future__ import annotations

from collections import Counter

import pytest

from ballotwise.llm.language import identify_languages, learn_profiles
from ballotwise.llm.queries import document_languages

SIZE = 60


def _ranked(texts) -> list[str]:
    found = Counter()
    for text in texts:
        for word in "".join(c if c.isalpha() else " " for c in text.lower()).split():
            padded = f" {word} "
            for n in range(1, 5):
                parts = [padded[k : k + n] for k in range(len(padded) - n + 1)]
                found.update(p for p in parts if p[0] != " " or p[-1] != " ")
    return sorted(found, key=lambda g: (-found[g], len(g), g))[:SIZE]


def _plain(text, profiles) -> tuple[str, float]:
    top = _ranked([text or ""])
    if not top:
        return "und", 0.0
    away = {}
    for lang, profile in profiles.items():
        places = {g: k for k, g in enumerate(profile)}
        away[lang] = sum(abs(places[g] - k) if g in places else SIZE for k, g in enumerate(top))
    best = min(sorted(away), key=away.get)
    return best, 1 - away[best] / (SIZE * len(top))


def test_equals_plain_ranks(spark):
    """Texts are made up; the last two languages have the same profile, so they tie."""
    taught = [
        (1, "The cat and the dog sat on the mat, then they ran.", "en"),
        (2, "Der Hund und die Katze saßen auf der Matte; dann liefen sie über die Straße.", "de"),
        (3, "Le chien et le chat étaient à la maison.", "fr"),
        (4, "Le chien et le chat étaient à la maison.", "fr2"),
        (5, None, "xx"),
        (6, "never learnt", None),
    ]
    texts = [t for _, t, _ in taught] + ["", " \n", "1234 --", "Q", "é", "The dog ran over the mat", "die Straße", "le chat", "the cat " * 200_000, "the cat " * 3, "le chat"]
    profiles = learn_profiles(spark.createDataFrame(taught, "doc_id long, text string, lang string"), SIZE)
    assert list(profiles) == ["de", "en", "fr", "fr2"]
    plain = {lang: _ranked([text]) for _, text, lang in taught if text and lang}
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, score string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(docs, profiles, SIZE).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        lang, score = _plain(text, plain)
        assert found[k] == (lang, pytest.approx(score)), text


def test_no_profiles_and_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert learn_profiles(empty) == {} and identify_languages(empty, {}).count() == 0
    assert identify_languages(spark.createDataFrame([("some text",)], "text string"), {}).first().lang_pred == "und"


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    rows = [r for r in document_languages(spark, folder).collect() if r.held_out and r.lang_pred != "und" and langs[r.doc_id]]
    assert len(rows) > 100
    assert sum(r.lang_pred == langs[r.doc_id] for r in rows) >= 0.98 * len(rows)
