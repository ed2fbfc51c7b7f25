"""Date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    concat,
    date_add,
    date_format,
    date_sub,
    datediff,
    dayofweek,
    lit,
    month,
    sequence,
    transform,
    trunc,
    weekday,
    when,
    year,
)

from tallyforge.functions import ColumnLike, as_column

_TIME_OF_DAY_PATTERN = r"\A([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def month_start(day: ColumnLike) -> Column:
    """Truncate the date to the first day of its month."""
    return trunc(day, "month")


def week_start_sunday(day: ColumnLike) -> Column:
    """Return the latest Sunday on or before the date."""
    return date_sub(day, dayofweek(day) - 1)


def week_start_monday(day: ColumnLike) -> Column:
    """Return the latest Monday on or before the date."""
    return date_sub(day, weekday(day))


def add_weeks(day: ColumnLike, weeks: ColumnLike) -> Column:
    """Add the given number of weeks to the date."""
    return date_add(day, as_column(weeks) * 7)


def calendar_month_diff(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of month."""
    return 12 * (year(end) - year(start)) + month(end) - month(start)


def is_weekday(day: ColumnLike) -> Column:
    """Check whether the date falls on Monday to Friday."""
    return weekday(day) < 5


def sortable_day_name(day: ColumnLike) -> Column:
    """Return a label from '0-Sunday' to '6-Saturday' that sorts in day-of-week order."""
    return concat(
        (dayofweek(day) - 1).cast("string"), lit("-"), date_format(day, "EEEE")
    )


def at_time_of_day(day: ColumnLike, time: ColumnLike) -> Column:
    """Combine a date and an `HH:mm:ss` string into a `timestamp_ntz`, or return null if the time is invalid."""
    time = as_column(time)
    timestamp_str = concat(as_column(day).cast("string"), lit(" "), time)
    return when(
        time.rlike(_TIME_OF_DAY_PATTERN), timestamp_str.try_cast("timestamp_ntz")
    )


def day_sequence(first: ColumnLike, last: ColumnLike, step: int = 1) -> Column:
    """Return an array of dates from `first` to `last`, `step` days apart, or null if `last` is earlier."""
    day_diff = datediff(last, first)
    offsets = when(day_diff >= 0, sequence(lit(0), day_diff, lit(step)))
    return transform(offsets, lambda offset: date_add(first, offset))


def month_sequence(first: ColumnLike, last: ColumnLike) -> Column:
    """Return an array of monthly dates from `first` to `last`, or null if `last` is in an earlier month."""
    month_diff = calendar_month_diff(first, last)
    offsets = when(month_diff >= 0, sequence(lit(0), month_diff))
    return transform(offsets, lambda offset: add_months(first, offset))


def week_sequence(first: ColumnLike, last: ColumnLike) -> Column:
    """Return an array of weekly dates from `first` to `last`, or null if `last` is earlier."""
    return day_sequence(first, last, step=7)
