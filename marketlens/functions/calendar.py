"""Calendar expressions on wall-clock TIMESTAMP_NTZ values.

Spark's ``date_format`` and ``timestampdiff`` route even zone-less values
through the session time zone, which moves times inside a daylight-saving
gap.  These helpers only use zone-free operations: the NTZ to DATE cast,
year/month extraction from dates, and interval subtraction.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January to December, for report labels.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug",
                       "Sep", "Oct", "Nov", "Dec"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_of(ts: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(_col(ts))


def month_key(ts_or_date: Column | str) -> Column:
    """The month as text 'yyyy-MM-01'; NULL for NULL input."""
    d = F.to_date(_col(ts_or_date))
    return F.when(d.isNotNull(), F.format_string("%04d-%02d-01", F.year(d), F.month(d)))


def _month_of_key(key: Column) -> Column:
    return F.substring(key, 6, 2).cast("int")


def month_label_short(key: Column | str) -> Column:
    """'2018 Jan' from a month key '2018-01-01'."""
    key = _col(key)
    names = F.array(*[F.lit(n) for n in MONTH_ABBREVIATIONS])
    return F.concat_ws(" ", F.substring(key, 1, 4), F.element_at(names, _month_of_key(key)))


def month_label_long(key: Column | str) -> Column:
    """'2018 January' from a month key '2018-01-01'."""
    key = _col(key)
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.concat_ws(" ", F.substring(key, 1, 4), F.element_at(names, _month_of_key(key)))


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Complete 24-hour periods from start to end, truncated toward zero.

    3 days 23:59:59 gives 3; a reversed pair gives a negative count.
    """
    return F.extract(F.lit("DAY"), _col(end) - _col(start)).cast("bigint")


def whole_hours(start: Column | str, end: Column | str) -> Column:
    """Complete hours from start to end, truncated toward zero."""
    delta = _col(end) - _col(start)
    return (F.extract(F.lit("DAY"), delta).cast("bigint") * 24
            + F.extract(F.lit("HOUR"), delta).cast("bigint"))


def months_between_keys(start_key: Column | str, end_key: Column | str) -> Column:
    """Whole calendar months between two month keys ('yyyy-MM-01')."""
    s, e = _col(start_key), _col(end_key)
    return ((F.substring(e, 1, 4).cast("int") - F.substring(s, 1, 4).cast("int")) * 12
            + _month_of_key(e) - _month_of_key(s)).cast("int")


def day_span(start: Column | str, end: Column | str) -> Column:
    """Calendar days from start date to end date."""
    return F.datediff(_col(end), _col(start))
