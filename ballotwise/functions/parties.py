"""Party, flag and election encodings as column expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ballotwise.config import ELECTION_CODES, IDEOLOGY, PARTY_LEAN


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _lookup(mapping: dict, key: Column, default) -> Column:
    """Literal map lookup; a key outside the map (or null) gives ``default``."""
    pairs = []
    for k, v in mapping.items():
        pairs.extend([F.lit(k), F.lit(v)])
    return F.coalesce(F.try_element_at(F.create_map(*pairs), key), F.lit(default))


def party_lean(col: Column | str) -> Column:
    """Model-scale lean -1, 0 or 1 of an exact, case-sensitive party name."""
    return _lookup(PARTY_LEAN, F.coalesce(_c(col), F.lit("")), 0).cast("int")


def ideology_scale(col: Column | str) -> Column:
    """Ideology-scale value of a party name, looked up lower-cased."""
    return _lookup(IDEOLOGY, F.coalesce(F.lower(_c(col)), F.lit("")), 0.0).cast("double")


def ideology_sign(col: Column | str) -> Column:
    """Sign (-1, 0, 1) of a party's ideology value; zero is its own sign."""
    return F.signum(ideology_scale(col)).cast("int")


def flag_to_int(col: Column | str) -> Column:
    """``Y`` to 1 and ``N`` to 0; any other value is null."""
    c = _c(col)
    return F.when(c == "Y", 1).when(c == "N", 0).cast("int")


def election_code(col: Column | str, codes: dict[_dt.date, int] = ELECTION_CODES) -> Column:
    """Numeric code of an election date; dates outside ``codes`` are null."""
    pairs = []
    for k, v in codes.items():
        pairs.extend([F.lit(k), F.lit(v)])
    return F.try_element_at(F.create_map(*pairs), _c(col)).cast("int")
