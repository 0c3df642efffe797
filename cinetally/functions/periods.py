"""Expressions that convert epoch seconds to UTC calendar periods.

Periods are encoded as integers for cheap grouping and subtraction. They use only date arithmetic,
so they are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    unix_seconds,
    weekday,
    when,
    year,
)

SECONDS_PER_DAY = 86_400

# 2100-01-01 UTC (exclusive). Limits date ranges to 1,560 months, 6,784 weeks or 47,482 days.
MAX_VALID_EPOCH_SECONDS = 4_102_444_800


def has_plausible_time() -> Column:
    """Check that `rated_at` is in range, rejecting sentinels such as 0 and epoch milliseconds."""
    return (col("rated_at") > 0) & (col("rated_at") < MAX_VALID_EPOCH_SECONDS)


def rating_day() -> Column:
    """Return `rated_at` as days since 1970-01-01, or null if the timestamp is invalid."""
    return when(has_plausible_time(), floor(col("rated_at") / SECONDS_PER_DAY)).cast(
        "int"
    )


def received_day() -> Column:
    """Return an update's `received_at` as days since 1970-01-01."""
    return floor(unix_seconds("received_at") / SECONDS_PER_DAY).cast("int")


def rating_week() -> Column:
    """Truncate `rating_day` to the Monday that starts its week."""
    return rating_day() - weekday(date_from_unix_date(rating_day()))


def rating_month() -> Column:
    """Return `rated_at` as months since January of year 0, or null if the timestamp is invalid."""
    date = date_from_unix_date(rating_day())
    return year(date) * 12 + F.month(date) - 1


def year_label(month: Column) -> Column:
    """Format the year of a `rating_month` as 'yyyy'."""
    return floor(month / 12).cast("string")


def month_label(month: Column) -> Column:
    """Format a `rating_month` as 'yyyy-MM'."""
    return concat(
        year_label(month), lit("-"), lpad((month % 12 + 1).cast("string"), 2, "0")
    )


def month_label_or_unknown(month: Column) -> Column:
    """Format a `rating_month` as 'yyyy-MM', or 'unknown' if it is null."""
    return coalesce(month_label(month), lit("unknown"))
