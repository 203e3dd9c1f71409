"""Calendar rules for report periods and their labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CADENCES = ("daily", "weekly", "monthly")


def period_start(cadence: Column, as_of: Column) -> Column:
    """First day of the period a report run on ``as_of`` covers.

    daily: the day before; weekly: the Monday of the Monday-to-Sunday week
    before the one holding ``as_of``; monthly: the first of the previous month.
    """
    monday = F.to_date(F.date_trunc("week", as_of))
    return (F.when(cadence == "daily", F.date_sub(as_of, 1))
            .when(cadence == "weekly", F.date_sub(monday, 7))
            .when(cadence == "monthly", F.add_months(F.trunc(as_of, "month"), -1)))


def period_end(cadence: Column, start: Column) -> Column:
    """Last day (inclusive) of the period that begins on ``start``."""
    return (F.when(cadence == "daily", start)
            .when(cadence == "weekly", F.date_add(start, 6))
            .when(cadence == "monthly", F.last_day(start)))


def iso_week(d: Column) -> Column:
    """Two-digit ISO week number."""
    return F.lpad(F.weekofyear(d).cast("string"), 2, "0")


def period_label(cadence: Column, start: Column, scope: Column) -> Column:
    """File stem of a report: ``dd_MMMM_yyyy``, ``ww_yyyy`` or ``MMMMyyyy``, then ``_scope``.

    The weekly label pairs the ISO week with the calendar year of the start.
    """
    stem = (F.when(cadence == "daily", F.date_format(start, "dd_MMMM_yyyy"))
            .when(cadence == "weekly", F.concat(iso_week(start), F.lit("_"), F.year(start).cast("string")))
            .when(cadence == "monthly", F.date_format(start, "MMMMyyyy")))
    return F.concat(stem, F.lit("_"), scope)


def month_start(c: Column) -> Column:
    return F.trunc(F.to_date(c), "month")


def hour_start(name: str) -> Column:
    """The full hour of a timestamp without zone, whatever the session's zone and its clock changes."""
    return F.to_date(name).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(name))
