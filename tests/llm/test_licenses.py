"""License notices in their official wording, and whole license texts."""

from __future__ import annotations

import random

import pytest

from ballotwise.llm.licenses import LicenseMatcher, Template, align, find_licenses, known_templates, longest_common

NOTICE = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU {} as published by
the Free Software Foundation, either version {} of the License, or
(at your option) any later version."""


@pytest.mark.parametrize(
    ("license_", "name", "version"),
    [
        ("GPL-2.0", "General Public License", "2"),
        ("GPL-3.0", "General Public License", "3"),
        ("LGPL-2.1", "Lesser General Public License", "2.1"),
        ("LGPL-3.0", "Lesser General Public License", "3"),
    ],
)
def test_official_notices(license_, name, version):
    found = LicenseMatcher(known_templates(), 0.8).find(f"Some words before. {NOTICE.format(name, version)} And after.")
    assert [f[:2] for f in found] == [(license_, 1.0)]


def test_words_between_do_not_end_a_notice():
    matcher = LicenseMatcher([Template("X", "licensed under the plain license, version 3")], 1.0)
    text = "licensed under the plain license as some people who wrote it have published it, in version 3"
    assert [f[0] for f in matcher.find(text)] == ["X"]


def test_whole_license_texts(spark):
    texts = {t.license: t.text for t in known_templates()}
    rows = [(k, f"A preface. {text} The end.") for k, text in enumerate(texts.values())]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found if r.coverage == 1) == list(enumerate(texts))


def test_no_start_is_missed():
    """Texts of few words, against an alignment at every word of the template. The words are made up."""
    rng = random.Random(5)
    words = "a b c d e f g h x y z".split()
    found = 0
    for _ in range(6000):
        template = rng.choices(words[:8], k=rng.randint(4, 8))
        text = rng.choices(words, k=rng.randint(4, 60))
        size, least = len(template), 0.8 * len(template)
        matcher = LicenseMatcher([Template("X", " ".join(template))], 0.8)
        links = [k for k in range(len(text) - 1) if tuple(text[k : k + 2]) in matcher.templates[0][3]]
        windows = [text[a:b] for a, word in enumerate(text) if word in template for b in (a + 2 * size, matcher._end(a, size, links)[0])]
        expected = any(len(align(w, template)) >= least for w in windows)
        assert bool(matcher.find(" ".join(text))) == expected
        found += expected
    assert found > 300


def test_longest_common_by_table():
    rng = random.Random(6)
    for _ in range(300):
        a, b = (rng.choices("abcde", k=rng.randint(0, 12)) for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for k, y in enumerate(b):
                best[i + 1][k + 1] = best[i][k] + 1 if x == y else max(best[i][k + 1], best[i + 1][k])
        assert longest_common(a, b) == best[-1][-1]


def test_odd_rows(spark):
    notice = "Released under the MIT License"
    rows = [(1, None, "x"), (2, "", "x"), (3, notice, "x"), (3, notice, "x"), (None, notice, "x"), (4, "word " * 200_000 + notice, "x")]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string, license string")).collect()
    expected = [(d, "MIT", 1.0, t.index(notice), len(t)) for d, t, _ in rows if t]
    assert sorted(map(repr, expected)) == sorted(repr(tuple(r)) for r in found)
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
