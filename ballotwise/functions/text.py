"""Report formatting as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def title_case(col: Column | str) -> Column:
    """Title case with a capital after any non-letter: ``O'NEIL-SMITH`` to ``O'Neil-Smith``.

    The text is cut after every non-letter, each piece gets ``initcap``
    and the pieces are joined again.
    """
    c = F.col(col) if isinstance(col, str) else col
    pieces = F.split(c, "(?<=\\P{L})")
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def whole_percent(col: Column | str) -> Column:
    """A share as a whole percent, halves to even: 0.125 gives ``12%``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.bround(c * 100, 0).cast("long").cast("string"), F.lit("%"))


def grouped_dollars(col: Column | str) -> Column:
    """Whole dollars with comma groups: 1000000 gives ``1,000,000``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.format_number(c, 0)
