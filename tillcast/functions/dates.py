"""Column functions for order times: parsing, calendar parts and period labels.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and needs no Python at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# month/day/year hour:minute with one- or two-digit month, day and hour.
_US_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"
# year-month-day hour:minute:second, all zero padded.
_ISO_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"


def parse_order_ts(text: Column | str) -> Column:
    """Order date text to ``timestamp_ntz``; unreadable text gives NULL.

    Accepts ``M/d/yyyy H:mm`` and ``yyyy-MM-dd HH:mm:ss`` exactly: no
    surrounding white space, no impossible dates such as month 13 or day 0.
    The first layout is put in the order of the second, which Spark's cast reads.
    The cast gives NULL for any text with a slash that early, so that the first
    layout needn't be matched twice.
    """
    c = F.col(text) if isinstance(text, str) else text
    us = F.regexp_replace(c, _US_PATTERN, "$3-$1-$2 $4:$5:00")
    return F.when(F.instr(c, "/").between(1, 3), us).when(c.rlike(_ISO_PATTERN), c).try_cast("timestamp_ntz")


def day_of_week(ts: Column) -> Column:
    """Monday = 0 ... Sunday = 6 (not Spark's ``dayofweek``, where Sunday = 1)."""
    return F.weekday(ts)


def weekend_flag(ts: Column) -> Column:
    """1 on Saturday or Sunday, else 0; a missing time gives 0."""
    return F.when(F.weekday(ts).isin(5, 6), 1).otherwise(0)


def holiday_flag(ts: Column, holidays: Sequence[str]) -> Column:
    """1 when the time equals midnight of a listed date, else 0.

    09:30 on a holiday gives 0, as whole timestamps are compared.
    """
    midnights = [F.lit(f"{d} 00:00:00").cast("timestamp_ntz") for d in holidays]
    return F.when(ts.isin(*midnights), 1).otherwise(0)


def calendar_columns(ts: Column, holidays: Sequence[str] | None = None) -> dict[str, Column]:
    """The calendar features of one order time, by name, in model order."""
    cols = {
        "day_of_week": day_of_week(ts),
        "day_of_month": F.dayofmonth(ts),
        "month": F.month(ts),
        "quarter": F.quarter(ts),
        "year": F.year(ts),
        "is_weekend": weekend_flag(ts),
    }
    if holidays is not None:
        cols["is_holiday"] = holiday_flag(ts, holidays)
    return cols


def week_end(ts: Column) -> Column:
    """The Sunday that closes the Monday-to-Sunday week holding ``ts``."""
    d = F.to_date(ts)
    return F.date_add(d, 6 - F.weekday(d))


def month_end(ts: Column) -> Column:
    return F.last_day(F.to_date(ts))
