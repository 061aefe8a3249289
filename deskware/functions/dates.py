"""Day texts of the feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FORMAT = "dd/MM/yyyy"


def parse_day(c) -> Column:
    """Parse a day-first ``dd/MM/yyyy`` text; NULL when missing or not a real day.

    The parse is strict: two-digit day and month, four-digit year, no
    surrounding text, and impossible days such as 31/02 give NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.try_to_date(col, DAY_FORMAT)
