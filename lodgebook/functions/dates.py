"""Date formats and date arithmetic for stays."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two date formats used in documents and exports.
ISO_FORMAT = "yyyy-MM-dd"
DAY_FIRST_FORMAT = "dd/MM/yyyy"

_FIRST_DAY, _LAST_DAY = (
    (day - datetime.date(1970, 1, 1)).days
    for day in (datetime.date.min, datetime.date.max)
)
_MILLIS_PER_DAY = 86_400_000


def parse_date_strict(text: Column, date_format: str) -> Column:
    """Parse `text` as a date. Return null unless it is a valid date that exactly matches `date_format`."""
    pattern = (
        date_format.replace("dd", "[0-9]{2}")
        .replace("MM", "[0-9]{2}")
        .replace("yyyy", "(?!0000)[0-9]{4}")
    )
    year, month, day = (
        text.substr(date_format.index(part) + 1, len(part))
        for part in ("yyyy", "MM", "dd")
    )
    return F.when(
        text.rlike(rf"\A{pattern}\z"),
        F.concat_ws("-", year, month, day).try_cast("date"),
    )


def leaving_day(
    arrival_col: str = "arrival_date", nights_col: str = "duration_days"
) -> Column:
    """Return the check-out day as bigint epoch days, so no stay length can cause an overflow error."""
    return F.expr(f"try_add(bigint(unix_date({arrival_col})), {nights_col})")


def epoch_day_to_date(epoch_day: Column) -> Column:
    """Convert an epoch day to a date, or null outside years 1 to 9999, the range that formats and clients support."""
    return F.when(
        epoch_day.between(_FIRST_DAY, _LAST_DAY),
        F.date_from_unix_date(epoch_day.cast("int")),
    )


def check_out(
    arrival_col: str = "arrival_date", nights_col: str = "duration_days"
) -> Column:
    """Return the check-out date, or null if an input is null or the date is outside years 1 to 9999."""
    return epoch_day_to_date(leaving_day(arrival_col, nights_col))


def clamp_end_date(epoch_day: Column) -> Column:
    """Convert an interval's end to a date, capped at the day after 9999-12-31. The cap does not affect overlaps."""
    return F.date_from_unix_date(F.least(epoch_day, F.lit(_LAST_DAY + 1)).cast("int"))


def age_in_years(birth_col: str, as_of_col: str) -> Column:
    """Return the age in whole years. A 29 February birthday falls on 1 March in non-leap years."""
    before_birthday = f"100 * month({as_of_col}) + day({as_of_col}) < 100 * month({birth_col}) + day({birth_col})"
    return F.expr(f"year({as_of_col}) - year({birth_col}) - int({before_birthday})")


def epoch_millis(date: Column) -> Column:
    """Return midnight UTC on `date` as epoch milliseconds, regardless of the session time zone."""
    return F.unix_date(date).cast("bigint") * _MILLIS_PER_DAY


def truncate_to_hour(ts_col: str) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour. Avoids `date_trunc`, which converts through the session time zone."""
    return F.expr(
        f"make_timestamp_ntz(year({ts_col}), month({ts_col}), day({ts_col}), hour({ts_col}), 0, 0)"
    )
