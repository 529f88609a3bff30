"""Date expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def parse_strict_date(col_name: str) -> Column:
    """Parse a string column strictly as yyyy-MM-dd, returning null for other formats and invalid dates."""
    column = F.col(col_name)
    return F.when(
        column.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), column.try_cast("date")
    )


def to_utc_date(timestamp_col: str) -> Column:
    """Convert a timestamp column to its UTC date."""
    return F.expr(
        f"date_from_unix_date(INT(floor(unix_seconds(`{timestamp_col}`) / {_SECONDS_PER_DAY})))"
    )


def year_month(date_col: str) -> Column:
    """Format a date column as yyyy-MM."""
    return F.substring(F.col(date_col).cast("string"), 1, 7)
