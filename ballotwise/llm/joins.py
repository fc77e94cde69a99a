"""Joins from rows to groups of which a few may be very large."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group is large when it holds over one in this many rows, so at most this many are.
LARGE_SHARE = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of ``rows`` with one row per group, however uneven the groups.

    ``groups`` has every ``key`` of ``rows`` once, and in ``size`` its number
    of rows. At most 1000 groups can each hold over a thousandth of all rows:
    those are broadcast, so that their rows stay where they are. All others
    meet in a shuffled join.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) * LARGE_SHARE > total
    of_large = F.broadcast(groups.where(large))
    others = rows.join(of_large.select(key), key, "left_anti")
    return rows.join(of_large, key).unionByName(others.join(groups.where(~large), key))
