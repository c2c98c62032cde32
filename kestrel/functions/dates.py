"""Date and time columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January first, indexed by month number - 1.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def weekday(col) -> Column:
    """Day of week with Monday = 0 through Sunday = 6."""
    return F.weekday(_c(col))


def month_name(month) -> Column:
    """English name of a month number 1-12; NULL otherwise."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    m = _c(month).cast("int")
    return F.when(m.between(1, 12), F.element_at(names, m))


def month_start(col) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(_c(col)), "month")


def add_days(date, days) -> Column:
    """Date plus a (possibly fractional) number of days, truncated to the date."""
    seconds = (_c(days).cast("double") * 86400.0).cast("long")
    return F.to_date(F.timestamp_add("SECOND", seconds, F.to_timestamp_ntz(_c(date))))


def combine_date_time(date_text, time_text) -> Column:
    """Local timestamp from 'YYYY-MM-DD' and 'HH:MM:SS' text; NULL if either does not parse."""
    text = F.concat_ws(" ", _c(date_text), _c(time_text))
    # straight to local time: a detour through the session's zone moves times that a clock change skips
    return F.when(text.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$"), text.try_cast("timestamp_ntz"))


def hours_between(earlier, later) -> Column:
    """Fractional hours from ``earlier`` to ``later`` timestamps."""
    micros = F.timestamp_diff("MICROSECOND", _c(earlier), _c(later))
    return micros.cast("double") / 3.6e9


def days_between(earlier, later) -> Column:
    """Whole days from date ``earlier`` to date ``later``."""
    return F.datediff(_c(later), _c(earlier))


def age_years(birth, as_of) -> Column:
    """Completed years from ``birth`` to ``as_of``."""
    return F.timestamp_diff("YEAR", F.to_timestamp_ntz(_c(birth)), F.to_timestamp_ntz(_c(as_of)))


def season_of(month) -> Column:
    """Meteorological season of a month number; NULL stays NULL."""
    m = _c(month)
    return (F.when(m.isin(12, 1, 2), "winter")
            .when(m.isin(3, 4, 5), "spring")
            .when(m.isin(6, 7, 8), "summer")
            .when(m.isin(9, 10, 11), "autumn"))
