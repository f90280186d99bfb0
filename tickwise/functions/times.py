"""Date and time expressions.

Market wall-clock times are naive text and become ``TIMESTAMP_NTZ``; landing
times are instants (``TIMESTAMP``). Nothing here depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwise.functions.text import blank_to_null

WALL_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"
# A wall-clock stamp: a date, then 'T' or a blank, then a time of day.
WALL_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}$"


def _with_t_separator(col: Column) -> Column:
    # A valid stamp holds exactly one blank, the date-time separator, so a
    # character translation is enough; any other blank still fails the parse.
    return F.translate(col, " ", "T")


def parse_wall_time(col: Column) -> Column:
    """'YYYY-MM-DD' + 'T' or blank + 'HH:MM:SS' to TIMESTAMP_NTZ; blank is NULL.

    Malformed text fails the job (ANSI), as a bad feed must not load silently.
    """
    return F.to_timestamp_ntz(_with_t_separator(blank_to_null(col)), F.lit(WALL_TIME_FORMAT))


def try_parse_wall_time(col: Column) -> Column:
    """As ``parse_wall_time`` but NULL for text that is not a valid wall-clock stamp."""
    return F.when(
        col.rlike(WALL_TIME_PATTERN),
        F.try_to_timestamp(_with_t_separator(col), F.lit(WALL_TIME_FORMAT)).cast("timestamp_ntz"),
    )


def try_wall_time(col: Column) -> Column:
    """As ``parse_wall_time`` but NULL for malformed text, whatever the session time zone."""
    return F.when(col.rlike(WALL_TIME_PATTERN), col.try_cast("timestamp_ntz"))


def parse_trade_date(col: Column) -> Column:
    """'YYYY-MM-DD' to DATE; blank or NULL is NULL."""
    return F.to_date(blank_to_null(col), DATE_FORMAT)


def parse_scrape_time(col: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS' with an optional fraction to TIMESTAMP_NTZ."""
    return F.to_timestamp_ntz(blank_to_null(col))


def utc_date(col: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / F.lit(86400)).cast("int"))


def iso_week(col: Column) -> Column:
    """ISO-8601 week number (weeks start on Monday; 2021-01-01 is week 53)."""
    return F.weekofyear(col).cast("int")


def trading_day_name(col: Column) -> Column:
    """English day name for Sunday to Friday; Saturday and NULL are 'Weekend/Holiday'.

    The exchange trades Sunday to Thursday, and Friday loads carry the repeated
    Thursday snapshot, so only Saturday is a non-trading weekday name here.
    """
    dow = F.dayofweek(col)  # 1 = Sunday ... 7 = Saturday
    return (
        F.when(dow == 1, "Sunday")
        .when(dow == 2, "Monday")
        .when(dow == 3, "Tuesday")
        .when(dow == 4, "Wednesday")
        .when(dow == 5, "Thursday")
        .when(dow == 6, "Friday")
        .otherwise("Weekend/Holiday")
    )


def back_to_friday(col: Column) -> Column:
    """Move a Saturday back one day and a Sunday back two; other days unchanged."""
    dow = F.dayofweek(col)
    return F.when(dow == 7, F.date_sub(col, 1)).when(dow == 1, F.date_sub(col, 2)).otherwise(col)


def period_bounds(col: Column) -> tuple[Column, Column]:
    """Start and end dates of a 'YYYY-MM-DD to YYYY-MM-DD' trading-week label."""
    pattern = r"^\s*(\d{4}-\d{2}-\d{2})\s+to\s+(\d{4}-\d{2}-\d{2})\s*$"
    start = F.try_to_date(F.nullif(F.regexp_extract(col, pattern, 1), F.lit("")), DATE_FORMAT)
    end = F.try_to_date(F.nullif(F.regexp_extract(col, pattern, 2), F.lit("")), DATE_FORMAT)
    return start, end
