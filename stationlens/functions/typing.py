"""Typing of landed text cells.

Landed cells are text exactly as written in the CSV files. Typing never
fails a row: an unusable cell becomes NULL and the row is kept. All casts
use `try_cast` / `try_to_date`, so results do not depend on the session's
ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MEASURE_TYPE = "decimal(10,2)"
DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(c: Column | str) -> Column:
    """Strict `yyyy-MM-dd` text to DATE; anything else (impossible days such as
    2019-02-30, a time part, blanks) gives NULL."""
    c = _col(c)
    # The pattern admits only the strict form; the cast then rejects impossible days.
    return F.when(c.rlike(DAY_PATTERN), c.try_cast("date"))


def to_measure(c: Column | str) -> Column:
    """Numeric text to DECIMAL(10,2), rounding half up; surrounding blanks are
    ignored, and empty, non-numeric, NaN, infinite or overflowing text is NULL."""
    return F.trim(_col(c)).try_cast(MEASURE_TYPE)


def to_whole(c: Column | str) -> Column:
    """Numeric text to INT, dropping any fraction toward zero (94.9 gives 94).

    A direct text-to-int cast rejects `87.0`, so the text goes through a wide
    decimal first."""
    return F.trim(_col(c)).try_cast("decimal(38,18)").try_cast("int")


def typed_measure(name: str, c: Column | str | None = None) -> Column:
    """The typing rule of measure `name`: humidity is a whole number, the rest decimals."""
    src = _col(c if c is not None else name)
    return (to_whole(src) if name == "rhum" else to_measure(src)).alias(name)


def text_double(c: Column | str) -> Column:
    """Numeric text to DOUBLE, NULL when empty or unparsable."""
    return F.trim(_col(c)).try_cast("double")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))
