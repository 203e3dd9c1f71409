"""Service downloads and the lock codes found in their device logs.

A service download is a ``Details`` upload whose comment is present and is
not a server-side removal notice.  Its lock code is the text of the last
``2D`` line of its device log.  The log is reduced to that short text inside
the scan, before any shuffle, so the large ``raw_report`` column never moves
between executors.  Redelivered copies of an upload are dropped after the
filters, on the narrow remaining columns.

The section queries take an optional ``dealer`` name that narrows them to
that dealer's drivers, compared ignoring case and trailing spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetreport.functions.logs import has_lock_line, lock_text
from fleetreport.functions.text import is_service_download, one_line
from fleetreport.operators.periods import imported_window, in_periods, period_bounds, report_periods
from fleetreport.operators.scopes import dealer_only, scoped_drivers
from fleetreport.session import materialize
from fleetreport.sources.tables import Tables

DOWNLOAD_COLUMNS = ["scope", "period_start", "period_end", "company_name", "dealer_id", "driver_id",
                    "report_id", "full_name", "license_number", "download_date", "sub_dealer", "comment"]
LOCK_CODE_COLUMNS = ["scope", "period_start", "period_end", "company_name", "dealer_id", "driver_id",
                     "report_id", "full_name", "license_number", "service_date", "lock_code"]


def service_downloads(uploads: DataFrame, window=None, with_lock: bool = False) -> DataFrame:
    """Distinct service downloads: report_id, driver_id, imported, download_date, comment[, lock_code].

    ``window`` is an optional literal filter on ``imported``; ``comment`` is
    shown on one line.  With ``with_lock`` the log is parsed into
    ``lock_code`` (NULL when the log has no lock line).
    """
    rows = uploads.where(is_service_download())
    if window is not None:
        rows = rows.where(window)
    cols = [F.col("report_id"), F.col("driver_id"), F.col("imported"),
            F.to_date("imported").alias("download_date"), one_line("comment").alias("comment")]
    if with_lock:
        cols.append(lock_text(F.col("raw_report")).alias("lock_code"))
    return rows.select(*cols).dropDuplicates(["report_id"])


def scoped_service_downloads(t: Tables, periods: DataFrame, with_lock: bool = False) -> DataFrame:
    """Service downloads of in-scope drivers inside a requested period of their scope."""
    window = imported_window(period_bounds(periods))
    rows = service_downloads(t.device_reports, window, with_lock).join(scoped_drivers(t), "driver_id")
    return in_periods(rows, periods, "download_date")


def downloads_from(rows: DataFrame) -> DataFrame:
    return rows.select(*DOWNLOAD_COLUMNS[:-2], F.col("employer_name").alias("sub_dealer"), "comment")


def lock_codes_from(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("lock_code").isNotNull()).select(
        *LOCK_CODE_COLUMNS[:-2], F.col("download_date").alias("service_date"), "lock_code")


def downloads(t: Tables, periods: DataFrame | None = None, dealer: str | None = None) -> DataFrame:
    """Every service download of an in-scope driver uploaded in a requested period."""
    periods = materialize(report_periods(t)) if periods is None else periods
    t = dealer_only(t, dealer)
    return downloads_from(scoped_service_downloads(t, periods))


def _locked_downloads(t: Tables, periods: DataFrame) -> DataFrame:
    """Distinct service downloads with a lock line, imported in the range of all ``periods``."""
    return (
        t.device_reports.where(is_service_download()).where(imported_window(period_bounds(periods)))
        .where(has_lock_line(F.col("raw_report")))
        .select("report_id", "driver_id", "imported", F.to_date("imported").alias("download_date"),
                lock_text(F.col("raw_report")).alias("lock_code"))
        .dropDuplicates(["report_id"])
    )


def lock_codes(t: Tables, periods: DataFrame | None = None, dealer: str | None = None) -> DataFrame:
    """The downloads whose device log holds a lock line, with the last such line's text."""
    periods = materialize(report_periods(t)) if periods is None else periods
    t = dealer_only(t, dealer)
    rows = _locked_downloads(t, periods).join(scoped_drivers(t), "driver_id")
    return lock_codes_from(in_periods(rows, periods, "download_date"))


REPEAT_LOCKOUT_COLUMNS = ["scope", "period_start", "period_end", "company_name", "dealer_id", "driver_id",
                          "full_name", "license_number", "lock_downloads", "first_service_date", "last_service_date"]


def repeat_lockouts(t: Tables, periods: DataFrame | None = None, min_downloads: int = 2,
                    dealer: str | None = None) -> DataFrame:
    """Per scope and period, drivers whose lock codes appear in ``min_downloads`` or more downloads.

    A driver locked out again and again needs a technician's visit.  The
    downloads of the lock-code section are counted per driver and day before
    the join with the scopes, so a very busy driver is one row per day there.
    """
    periods = materialize(report_periods(t)) if periods is None else periods
    t = dealer_only(t, dealer)
    days = (_locked_downloads(t, periods).groupBy("driver_id", F.col("download_date").alias("service_date"))
            .agg(F.count("*").alias("downloads")))
    rows = in_periods(days.join(scoped_drivers(t), "driver_id"), periods, "service_date")
    keys = ["scope", "period_start", "period_end", "company_name", "dealer_id", "driver_id", "full_name",
            "license_number"]
    return (
        rows.groupBy(*keys)
        .agg(F.sum("downloads").alias("lock_downloads"),
             F.min("service_date").alias("first_service_date"), F.max("service_date").alias("last_service_date"))
        .where(F.col("lock_downloads") >= min_downloads)
        .select(REPEAT_LOCKOUT_COLUMNS)
    )
