"""Date columns from mixed-format filing text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ballotwise.config import DATE_FORMATS


def parse_date_text(col: Column | str, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """Parse text in any of ``formats`` to a date; anything else is null.

    Impossible days (``2018-02-30``, ``0000-00-00``), surrounding blanks
    and free text give null rather than an error, so one bad filing
    never fails a job.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(*[F.try_to_date(c, fmt) for fmt in formats])
