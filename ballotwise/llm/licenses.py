"""Recognise license notices by aligning texts with templates.

Words that occur once in both the text and the template anchor the
alignment; the longest run of anchors in the same order splits it into gaps,
which are aligned in the same way. Coverage is the share of the template's
words that find their place.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from math import ceil
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotwise.session import ship_package

_WORD = re.compile(r"[^\W_]+(?:\.\d+)*")


class Template(NamedTuple):
    """A notice that tells of a license, or the license itself."""

    license: str
    text: str


#: Notices that authors put into their works, as the licenses' publishers word them.
NOTICES = (
    Template("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    Template(
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License",
    ),
    Template("MIT", "Released under the MIT License"),
    Template("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    Template("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    Template("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    Template("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    Template("LGPL-2.1", "licensed under the GNU Lesser General Public License, version 2.1"),
    Template("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3"),
    *(
        Template(
            license_,
            f"under the terms of the GNU {name} as published by the Free Software Foundation, either version {version} of the License",
        )
        for license_, name, version in (
            ("GPL-2.0", "General Public License", "2"),
            ("GPL-3.0", "General Public License", "3"),
            ("LGPL-2.0", "Library General Public License", "2"),
            ("LGPL-2.1", "Lesser General Public License", "2.1"),
            ("LGPL-3.0", "Lesser General Public License", "3"),
            ("AGPL-3.0", "Affero General Public License", "3"),
        )
    ),
    Template("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    Template("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    Template("CC-BY-4.0", "Licensed under CC BY 4.0"),
    Template("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    Template("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    Template("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    Template("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    Template("none granted", "All rights reserved"),
)


def known_templates() -> tuple[Template, ...]:
    """All notices, and the whole text of each license in ``license_texts``."""
    texts = sorted((Path(__file__).parent / "license_texts").glob("*.txt"))
    return (*NOTICES, *(Template(p.stem, p.read_text(encoding="utf-8")) for p in texts))


def longest_increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of ``pairs``, ascending in the first place, that also ascends in the second."""
    ends: list[int] = []
    last: list[int] = []
    before: list[int] = []
    for k, (_, b) in enumerate(pairs):
        at = bisect_left(ends, b)
        before.append(last[at - 1] if at else -1)
        ends[at : at + 1] = [b]
        last[at : at + 1] = [k]
    chain, k = [], last[-1] if last else -1
    while k >= 0:
        chain.append(pairs[k])
        k = before[k]
    return chain[::-1]


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs of places of equal words, ascending in both."""
    matched: list[tuple[int, int]] = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and text[a] == template[b]:
            matched.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == template[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matched.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        own, other = Counter(text[a:a_end]), Counter(template[b:b_end])
        places = {w: k for k, w in enumerate(template[b:b_end], b) if other[w] == 1}
        anchors = longest_increasing([(k, places[w]) for k, w in enumerate(text[a:a_end], a) if own[w] == 1 and w in places])
        matched += anchors
        edges = [(a - 1, b - 1), *anchors, (a_end, b_end)]
        if anchors:
            gaps += [(p + 1, q, r + 1, s) for (p, r), (q, s) in zip(edges, edges[1:])]
    return sorted(matched)


def longest_common(text: list[str], template: list[str]) -> int:
    """The most words that any alignment could match: a bit for each template word, cleared once it is matched."""
    places: dict[str, int] = {}
    for k, word in enumerate(template):
        places[word] = places.get(word, 0) | 1 << k
    whole = (1 << len(template)) - 1
    free = whole
    for word in text:
        met = free & places.get(word, 0)
        free = (free + met | free - met) & whole
    return len(template) - free.bit_count()


class LicenseMatcher:
    """Finds notices in whole texts."""

    def __init__(self, templates: Iterable[Template], least_coverage: float):
        self.least = least_coverage
        self.templates = []
        for license_, text in templates:
            words = _WORD.findall(text.lower())
            self.templates.append((license_, words, Counter(words), set(zip(words, words[1:]))))

    def _end(self, at: int, size: int, links: list[int]) -> tuple[int, int | None]:
        """Where a notice that starts at ``at`` or soon after ends at the latest, and the next link after it.

        ``links`` are the places of the template's pairs of words; they carry a notice on.
        """
        last = at + size
        for k in range(bisect_left(links, at), len(links)):
            if links[k] >= last + 2 * size:
                return last + size, links[k]
            last = max(last, links[k] + 1)
        return last + size, None

    def find(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """License, coverage, start and end (code points) of the best notice at each place."""
        places = [(m[0], m.start(), m.end()) for m in _WORD.finditer((text or "").lower())]
        words = [p[0] for p in places]
        distinct = set(words)
        found = []
        for license_, template, counts, pairs in self.templates:
            size = len(template)
            least = self.least * size
            # A template's word that the text lacks is at least one word not covered.
            if len(words) < least or size - len(counts.keys() - distinct) < least:
                continue
            links = [k for k, pair in enumerate(zip(words, words[1:])) if pair in pairs]
            skip_to = 0
            for at, word in enumerate(words):
                if at < skip_to or word not in counts:
                    continue
                end, link = self._end(at, size, links)
                most = sum(min(n, counts[w]) for w, n in Counter(words[at:end]).items() if w in counts)
                if most >= least:
                    # Where notices follow each other, the shorter window holds fewer of them.
                    for window in (words[at : at + 2 * size], words[at:end]):
                        matched = align(window, template)
                        if len(matched) >= least:
                            break
                    if len(matched) >= least:
                        start, end = at + matched[0][0], at + matched[-1][0]
                        found.append((len(matched), len(matched) / size, license_, start, end))
                        skip_to = end + 1
                        continue
                    most = longest_common(words[at:end], template)
                # A later start adds one word for each place at most, until the next link comes into its reach.
                skip_to = at + ceil(least - most)
                if link is not None:
                    skip_to = min(skip_to, link - 3 * size + 1)
        best: list[tuple[str, float, int, int]] = []
        taken: list[tuple[int, int]] = []
        for _, coverage, license_, start, end in sorted(found, key=lambda f: (-f[0], -f[1], f[4] - f[3], f[3], f[2])):
            if all(end < a or start > b for a, b in taken):
                taken.append((start, end))
                best.append((license_, coverage, places[start][1], places[end][2]))
        return sorted(best, key=lambda f: f[2])


def find_licenses(docs: DataFrame, templates: Iterable[Template] | None = None, least_coverage: float = 0.8) -> DataFrame:
    """License notices in ``docs`` (doc_id, text).

    Returns doc_id, license, coverage, start and end (code points of the
    lower-cased text, end exclusive), a row per notice or license text. Where
    they overlap, the one with most words found counts, then the one with the
    greatest coverage. Without ``templates``, ``known_templates`` are used.
    Null and empty texts have none; repeated rows repeat theirs. Other
    columns are ignored.
    """
    ship_package(docs.sparkSession)
    matcher = LicenseMatcher(known_templates() if templates is None else templates, least_coverage)
    schema = pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc_id, *found)
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                for found in matcher.find(text.as_py())
            ]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, license string, coverage double, start long, end long")
