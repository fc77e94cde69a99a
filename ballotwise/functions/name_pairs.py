"""Which pairs of two blocks of names could score above 80, found with a few operations a pair.

A name is given as its word string: the sorted words of
:func:`~ballotwise.functions.names.name_tokens`, joined by spaces. Two
strings pass 80 as a whole only if their longest common subsequence (LCS)
has more than 161/400 of their characters together. The characters outside
it are then too few to tell the letter counts of the two strings far apart,
which 64 bits a name are enough to check. Pairs that pass by the words they
share are found through their rare words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

from ballotwise.functions.names import token_set_score_of_tokens

#: Pairs whose letters are compared at once, so that they stay in a processor's cache.
_AT_ONCE = 1 << 17

#: Longest string whose LCS fits one machine word, and the longest partner that it can pass with.
_SHORT, _PARTNER = 64, 96


def min_lcs(total):
    """Smallest LCS for which round(200 LCS / total), halves to even, exceeds 80: 400 LCS > 161 total."""
    return total * 161 // 400 + 1


def _letter_bits(s: str) -> int:
    """A bit for each character and its occurrence number, folded into 64; one character more or less flips one bit."""
    bits, seen = 0, {}
    for ch in s:
        k = seen[ch] = seen.get(ch, -1) + 1
        bits ^= 1 << (ord(ch) + 26 * k) % 64
    return bits


def _close_letters(x: pd.DataFrame, y: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the pairs whose lengths and letters allow the LCS; both blocks are sorted by length."""
    xl, yl = x["slen"].to_numpy(), y["slen"].to_numpy()
    xb, yb = (np.fromiter(map(_letter_bits, d["s"]), np.uint64, len(d)) for d in (x, y))
    for n in np.unique(xl):
        fits = np.flatnonzero(np.minimum(n, yl) >= min_lcs(n + yl))
        if not len(fits):
            continue
        part = slice(fits[0], fits[-1] + 1)
        spare = np.minimum(n + yl[part] - 2 * min_lcs(n + yl[part]), 64).astype(np.int16)
        first, last = np.searchsorted(xl, [n, n + 1])
        step = max(1, _AT_ONCE // len(spare))
        for at in range(first, last, step):
            rows = xb[at : min(at + step, last), None]
            i, j = np.nonzero(np.bitwise_count(rows ^ yb[part]) <= spare)
            yield i + at, j + part.start


def _characters(strings: pd.Series, width: int) -> np.ndarray:
    """The first characters of each string as numbers from 1 to 127, then zeros. Rare ones may share a number."""
    codes = np.array(strings.to_list(), dtype=f"<U{width}").view(np.uint32).reshape(-1, width)
    return np.where(codes, codes % 127 + 1, 0).astype(np.uint8)


def _places(strings: pd.Series) -> np.ndarray:
    """For each string and character, the bits of the places where it stands."""
    codes = _characters(strings, _SHORT)
    places = np.zeros((len(codes), 128), np.uint64)
    for k in range(_SHORT):
        places[np.arange(len(codes)), codes[:, k]] |= np.uint64(1 << k)
    places[:, 0] = 0
    return places


def _most_lcs(places: np.ndarray, i: np.ndarray, characters: np.ndarray) -> np.ndarray:
    """LCS of each pair, or more where characters share a number; see :func:`~ballotwise.functions.names.lcs_length`."""
    v = np.full(len(i), ~np.uint64(0))
    for column in characters.T:
        u = v & places[i, column]
        v = (v + u) | (v - u)
    return 64 - np.bitwise_count(v).astype(np.int64)


def alike(x: pd.DataFrame, y: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``x`` and ``y`` of all pairs that could pass as whole strings.

    Both hold word strings ``s`` and their lengths ``slen``, in order of
    length. Words that both names have go first when they are scored,
    so a pair with such words that fails in sorted order is scored in full.
    """
    places, characters = _places(x["s"]), _characters(y["s"], _PARTNER)
    xl, yl = x["slen"].to_numpy(), y["slen"].to_numpy()
    xw, yw = ([frozenset(s.split(" ")) for s in d["s"]] for d in (x, y))

    def passing(i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        short = xl[i] <= _SHORT
        keep = short & (_most_lcs(places, i, characters[j, : yl[j].max()]) >= min_lcs(xl[i] + yl[j]))
        for k in np.flatnonzero(~keep):
            a, b = xw[i[k]], yw[j[k]]
            if not (short[k] and a.isdisjoint(b)):
                keep[k] = token_set_score_of_tokens(a, b) > 80
        return i[keep], j[keep]

    found, waiting, size = [], [], 0
    for pair in _close_letters(x, y):
        waiting.append(pair)
        size += len(pair[0])
        if size >= _AT_ONCE // 8:
            found.append(passing(*map(np.concatenate, zip(*waiting))))
            waiting, size = [], 0
    if size:
        found.append(passing(*map(np.concatenate, zip(*waiting))))
    none = np.zeros(0, np.int64)
    i, j = zip((none, none), *found)
    return np.concatenate(i), np.concatenate(j)


def share_words(x: pd.DataFrame, y: pd.DataFrame, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Whether the shared words of each pair pass against the whole word string of either side."""
    xw, yw = ([frozenset(s.split(" ")) for s in d["s"]] for d in (x, y))
    shared = np.array([len(" ".join(xw[a] & yw[b])) for a, b in zip(i.tolist(), j.tolist())], dtype=np.int64)
    return shared >= min_lcs(shared + np.minimum(x["slen"].to_numpy()[i], y["slen"].to_numpy()[j]))


def _words(x: pd.DataFrame, y: pd.DataFrame) -> tuple[list[pd.DataFrame], np.ndarray]:
    """The words of each name of both blocks, from rare to common, and the length of every word with a space.

    Words are numbered from the rarest on. ``rare`` marks the first words of
    a name, up to the one that takes them past a third of its length.
    """
    names = pd.concat([x, y], ignore_index=True)
    split = names["s"].str.split(" ").explode()
    codes, words = pd.factorize(split)
    order = np.argsort(np.bincount(codes), kind="stable")
    number = np.argsort(order)
    cost = np.array([len(w) + 1 for w in words], dtype=np.int64)[order]
    table = pd.DataFrame({"name": split.index, "word": number[codes]}).sort_values(["name", "word"], ignore_index=True)
    before = pd.Series(cost[table["word"]]).groupby(table["name"]).cumsum() - cost[table["word"]]
    table["rare"] = before * 3 <= names["slen"].to_numpy()[table["name"]]
    ours = table["name"] < len(x)
    return [table[ours], table[~ours].assign(name=table["name"] - len(x)).reset_index(drop=True)], cost


def _meetings(a: pd.DataFrame, b: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Names of ``a`` and ``b`` that have a word in common, with that word, a part at a time."""
    b = b.sort_values("word")
    first, last = (np.searchsorted(b["word"], a["word"], side) for side in ("left", "right"))
    times = last - first
    upto = np.cumsum(times)
    cuts = np.flatnonzero(np.diff(upto // _AT_ONCE)) + 1
    for rows in np.split(np.arange(len(a)), cuts):
        n = times[rows]
        at = np.arange(n.sum()) + np.repeat(first[rows] - np.cumsum(n) + n, n)
        yield np.repeat(a["name"].to_numpy()[rows], n), b["name"].to_numpy()[at], np.repeat(a["word"].to_numpy()[rows], n)


def with_shared_words(x: pd.DataFrame, y: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``x`` and ``y`` of all pairs that :func:`share_words` holds for.

    The shared words of such a pair make up about two thirds of one side's
    text, so that side's other words cost at most a third of its length, and
    one of its ``rare`` words is shared. Then so is the rarest word that
    both have, and each pair is kept at that word alone.
    """
    (a, b), cost = _words(x, y)
    xl, yl = x["slen"].to_numpy(), y["slen"].to_numpy()
    words, held = a["word"].to_numpy(), b["name"].to_numpy() * len(cost) + b["word"].to_numpy()
    start, size = np.searchsorted(a["name"], np.arange(len(x))), np.bincount(a["name"], minlength=len(x))
    found = [(np.zeros(0, np.int64),) * 2]
    for ours, theirs in ((a[a["rare"]], b), (a[~a["rare"]], b[b["rare"]])):
        for i, j, met in _meetings(ours, theirs):
            if not len(i):
                continue
            n = size[i]
            begin = np.cumsum(n) - n
            word = words[np.arange(n.sum()) + np.repeat(start[i] - begin, n)]
            key = np.repeat(j, n) * len(cost) + word
            both = held[np.minimum(np.searchsorted(held, key), len(held) - 1)] == key
            shared = np.add.reduceat(both * cost[word], begin) - 1
            rarer = np.add.reduceat(both & (word < np.repeat(met, n)), begin, dtype=np.int64)
            keep = (rarer == 0) & (shared >= min_lcs(shared + np.minimum(xl[i], yl[j])))
            found.append((i[keep], j[keep]))
    i, j = zip(*found)
    return np.concatenate(i), np.concatenate(j)
