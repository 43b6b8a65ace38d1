"""Column expressions for clock times within a service day.

Times are stored as seconds since 00:00:00 and never wrap, so 25:10:00 sorts after 23:50:00. Hours
have at most two digits. A group of *distinct* times therefore has at most `MAX_CLOCK_SECS` rows
regardless of feed size, which keeps many of the library's window partitions bounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

DAY_SECS = 24 * 3600
MAX_CLOCK_SECS = 100 * 3600

_TIME_PATTERN = r"\A[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]\z"
_DATE_PATTERN = r"\A[0-9]{8}\z"


def parse_time_secs(text: str) -> Column:
    """Parse a strict ``H:MM:SS`` or ``HH:MM:SS`` string into seconds, or null if invalid."""
    return expr(f"""CASE WHEN {text} RLIKE r'{_TIME_PATTERN}' THEN
              int(substring_index({text}, ':', 1)) * 3600
              + int(substring({text}, -5, 2)) * 60
              + int(substring({text}, -2, 2))
            END""")


def format_time_secs(secs: str) -> Column:
    """Format seconds below `MAX_CLOCK_SECS` as ``HH:MM:SS``, preserving nulls."""
    return expr(f"""concat(lpad(string(({secs}) DIV 3600), 2, '0'), ':',
                   lpad(string(({secs}) DIV 60 % 60), 2, '0'), ':',
                   lpad(string(({secs}) % 60), 2, '0'))""")


def to_local_timestamp(date: str, secs: str) -> Column:
    """Return the ``TIMESTAMP_NTZ`` that is ``secs`` seconds after the start of ``date``."""
    return expr(f"CAST({date} AS TIMESTAMP_NTZ) + make_dt_interval(0, 0, 0, {secs})")


def parse_calendar_date(text: str) -> Column:
    """Parse a strict eight-digit ``YYYYMMDD`` string into a date, or null if invalid."""
    return expr(
        f"CASE WHEN {text} RLIKE r'{_DATE_PATTERN}' THEN try_to_date({text}, 'yyyyMMdd') END"
    )
