"""Installs and removals, derived from each driver's first and last upload.

A driver's install is its first-ever upload and its removal its last-ever
upload, of any type, over the whole history.  The per-driver aggregate reads
only ``driver_id`` and ``imported`` and is computed with partial (map-side)
aggregation, so a driver that sends a large share of all uploads costs one
row per input partition in the shuffle.  Dimensions are joined after the
aggregate, never before it.

The section queries take an optional ``dealer`` name that narrows them to
that dealer's drivers, compared ignoring case and trailing spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetreport.operators.periods import imported_window, in_periods, period_bounds, report_periods
from fleetreport.operators.scopes import dealer_only, scoped_drivers
from fleetreport.session import materialize
from fleetreport.sources.tables import Tables

INSTALL_COLUMNS = ["scope", "period_start", "period_end", "company_name", "dealer_id", "driver_id",
                   "full_name", "license_number", "install_date", "sub_dealer"]
REMOVAL_COLUMNS = [c if c != "install_date" else "removal_date" for c in INSTALL_COLUMNS]


def first_last_dates(uploads: DataFrame) -> DataFrame:
    """Per driver, the calendar dates of the first and last non-null ``imported``."""
    return (
        uploads.where(F.col("imported").isNotNull())
        .groupBy("driver_id")
        .agg(F.min("imported").alias("first_imported"), F.max("imported").alias("last_imported"))
        .select("driver_id", F.to_date("first_imported").alias("first_date"),
                F.to_date("last_imported").alias("last_date"))
    )


def driver_upload_span(t: Tables) -> DataFrame:
    """First and last upload of every driver over the whole history, with the upload count.

    The distinct count is planned by Spark as a two-level aggregate whose
    first shuffle is keyed by (driver_id, report_id), so one busy driver does
    not land in one task.
    """
    return (
        t.device_reports.where(F.col("imported").isNotNull())
        .groupBy("driver_id")
        .agg(F.min("imported").alias("first_imported"), F.max("imported").alias("last_imported"),
             F.count_distinct("report_id").alias("upload_count"))
        .select("driver_id", "first_imported", "last_imported",
                F.to_date("first_imported").alias("first_date"),
                F.to_date("last_imported").alias("last_date"), "upload_count")
    )


def device_holders(t: Tables) -> DataFrame:
    """Driver ids holding at least one product-1 item (the interlock device)."""
    return t.driver_items.where((F.col("product_id") == 1) & F.col("driver_id").isNotNull()).select("driver_id")


def _scoped_dates(t: Tables, spans: DataFrame) -> DataFrame:
    return spans.join(scoped_drivers(t), "driver_id")


def installs_from(t: Tables, spans: DataFrame, periods: DataFrame) -> DataFrame:
    rows = in_periods(_scoped_dates(t, spans), periods, "first_date")
    return rows.select(*INSTALL_COLUMNS[:-2], F.col("first_date").alias("install_date"),
                       F.col("employer_name").alias("sub_dealer"))


def removals_from(t: Tables, spans: DataFrame, periods: DataFrame) -> DataFrame:
    rows = in_periods(_scoped_dates(t, spans), periods, "last_date")
    rows = rows.join(device_holders(t), "driver_id", "left_anti")
    return rows.select(*REMOVAL_COLUMNS[:-2], F.col("last_date").alias("removal_date"),
                       F.col("employer_name").alias("sub_dealer"))


def installs(t: Tables, periods: DataFrame | None = None, dealer: str | None = None) -> DataFrame:
    """Drivers whose first-ever upload falls in a requested period of their scope.

    Uploads after the latest period end cannot change a first upload that is
    inside a period, so they are filtered out at the scan.
    """
    periods = materialize(report_periods(t)) if periods is None else periods
    t = dealer_only(t, dealer)
    uploads = t.device_reports.where(imported_window(period_bounds(periods), lower=False))
    return installs_from(t, first_last_dates(uploads), periods)


def removals(t: Tables, periods: DataFrame | None = None, dealer: str | None = None) -> DataFrame:
    """Drivers whose last-ever upload falls in a requested period and who hold no device.

    Uploads before the earliest period start cannot change a last upload that
    is inside a period, so they are filtered out at the scan.
    """
    periods = materialize(report_periods(t)) if periods is None else periods
    t = dealer_only(t, dealer)
    uploads = t.device_reports.where(imported_window(period_bounds(periods), upper=False))
    return removals_from(t, first_last_dates(uploads), periods)


def blocked_removals(t: Tables, periods: DataFrame | None = None, dealer: str | None = None) -> DataFrame:
    """Drivers removals would list but drops because they still hold a product-1 item."""
    periods = materialize(report_periods(t)) if periods is None else periods
    t = dealer_only(t, dealer)
    uploads = t.device_reports.where(imported_window(period_bounds(periods), upper=False))
    rows = in_periods(_scoped_dates(t, first_last_dates(uploads)), periods, "last_date")
    held = (
        t.driver_items.where((F.col("product_id") == 1) & F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(F.count("*").alias("items"),
             F.array_sort(F.collect_set("serial_number")).alias("serial_numbers"))
    )
    return rows.join(held, "driver_id").select(
        "scope", "period_start", "period_end", "driver_id", "company_name",
        F.col("last_date"), "items", "serial_numbers")


SPANS_CTE = """
spans AS (
    SELECT driver_id, CAST(min(imported) AS DATE) AS first_date, CAST(max(imported) AS DATE) AS last_date
    FROM device_reports WHERE imported IS NOT NULL GROUP BY driver_id
),
holders AS (SELECT DISTINCT driver_id FROM driver_items WHERE product_id = 1 AND driver_id IS NOT NULL)"""

DRIVER_UPLOAD_SPAN_SQL = """
SELECT driver_id, min(imported) AS first_imported, max(imported) AS last_imported,
       CAST(min(imported) AS DATE) AS first_date, CAST(max(imported) AS DATE) AS last_date,
       count(DISTINCT report_id) AS upload_count
FROM device_reports WHERE imported IS NOT NULL GROUP BY driver_id
"""
