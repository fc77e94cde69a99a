"""Candidate-name normalisation and the token-set similarity score.

The score compares two names by their word sets: shared words first,
then each side's remaining words, each part sorted, and takes the best
of three longest-common-subsequence ratios. Word order, repeated words
and a missing middle name therefore barely matter, while a single
dropped letter costs a few points.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def upper_name(col: Column | str) -> Column:
    """Upper-case a name (full Unicode case mapping, accents kept)."""
    return F.upper(_c(col))


def ballot_order(col: Column | str) -> Column:
    """Upper-case a filed ``Last, First`` name and put it in ballot order.

    The part after the last ``", "`` moves to the front, followed by one
    space and the rest; nothing is trimmed. ``Doe, John, Jr.`` becomes
    ``JR. DOE, JOHN``; a name without ``", "`` is only upper-cased.
    """
    return F.regexp_replace(upper_name(col), r"(?s)^(.*), (.*)$", "$2 $1")


def name_tokens(col: Column | str) -> Column:
    """Sorted distinct word tokens of a name, as the similarity score sees them.

    Characters with codes 128 to 255 are dropped, every other character
    that is not a letter or digit becomes a space, the text is lower-cased
    and split on blanks.
    """
    s = F.regexp_replace(_c(col), "[\\x{80}-\\x{FF}]", "")
    s = F.regexp_replace(s, "[^\\p{L}\\p{N}]", " ")
    s = F.lower(s)
    toks = F.filter(F.split(F.trim(s), " +"), lambda t: t != "")
    return F.array_sort(F.array_distinct(toks))


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence, bit-parallel over ``a``.

    Each character of ``b`` updates a bit vector with one addition and a
    few logical operations; the LCS length is the number of cleared bits.
    """
    if not a or not b:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


def _ratio(x: str, y: str) -> int:
    """round(200 * LCS / (len x + len y)), halves to even, in exact integers."""
    total = len(x) + len(y)
    if total == 0 or not x or not y:
        return 0
    q, r = divmod(200 * lcs_length(x, y), total)
    if 2 * r > total or (2 * r == total and q % 2 == 1):
        q += 1
    return q


def token_set_score_of_tokens(ta, tb) -> int:
    """Token-set score of two token collections (see :func:`name_tokens`)."""
    if ta is None or tb is None:
        return 0
    sa, sb = set(ta), set(tb)
    if not sa or not sb:
        return 0
    t0 = " ".join(sorted(sa & sb))
    t1 = (t0 + " " + " ".join(sorted(sa - sb))).strip()
    t2 = (t0 + " " + " ".join(sorted(sb - sa))).strip()
    return max(_ratio(t0, t1), _ratio(t0, t2), _ratio(t1, t2))


def _token_set_scores(ta: pd.Series, tb: pd.Series) -> pd.Series:
    """Vectorised token-set score of two token-array columns."""
    return pd.Series([token_set_score_of_tokens(a, b) for a, b in zip(ta, tb)], dtype="int32")


# The score is a pure function, but it is declared non-deterministic so the
# optimizer never copies it below a distinct or a union (scoring every
# duplicate join row) nor evaluates it once for a filter and again for
# the projection.
token_set_score = F.pandas_udf(_token_set_scores, T.IntegerType()).asNondeterministic()
