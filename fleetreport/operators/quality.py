"""Data-quality checks: references that reports silently drop, repeated and late uploads.

Checks that must compare whole uploads (including the device log) compare
fingerprints instead of shuffling the text: two 64- and 32-bit hashes over
every column together with its null flag, so rows that differ anywhere,
including NULL against empty, get different fingerprints except with
negligible probability.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetreport.functions.text import is_details, is_removal_notice
from fleetreport.operators.ordering import running_max_before
from fleetreport.sources.tables import Tables

UPLOAD_VALUE_COLUMNS = ["driver_id", "imported", "report_type", "comment", "raw_report"]


def fingerprint(cols: list[str]) -> F.Column:
    """A 96-bit fingerprint of the given columns, NULLs distinguished from every value."""
    parts = []
    for c in cols:
        parts += [F.col(c), F.col(c).isNull()]
    return F.struct(F.xxhash64(*parts).alias("h64"), F.hash(*parts).alias("h32"))


def orphan_references(t: Tables) -> DataFrame:
    """Counts of rows dropped by reports for a missing or null reference, one row per check."""
    uploads = t.device_reports.select("report_id", "driver_id", "imported")
    drivers = t.drivers.select("driver_id")
    checks = [
        ("upload_driver_missing",
         uploads.join(drivers, "driver_id", "left_anti").agg(
             F.count_distinct("report_id").alias("offending_rows"), F.min("report_id").alias("example_id"))),
        ("driver_dealer_missing",
         t.drivers.join(t.dealers.select("dealer_id"), "dealer_id", "left_anti").agg(
             F.count("*").alias("offending_rows"), F.min("driver_id").alias("example_id"))),
        ("dealer_distributor_missing",
         t.dealers.join(t.distributors.select("distributor_id"), "distributor_id", "left_anti").agg(
             F.count("*").alias("offending_rows"), F.min("dealer_id").alias("example_id"))),
        ("driver_territory_null",
         t.drivers.where(F.col("territory_id").isNull()).agg(
             F.count("*").alias("offending_rows"), F.min("driver_id").alias("example_id"))),
        ("item_driver_missing",
         t.driver_items.join(drivers, "driver_id", "left_anti").agg(
             F.count("*").alias("offending_rows"), F.min("item_id").alias("example_id"))),
        ("upload_imported_null",
         uploads.where(F.col("imported").isNull()).agg(
             F.count_distinct("report_id").alias("offending_rows"), F.min("report_id").alias("example_id"))),
    ]
    out = None
    for name, df in checks:
        row = df.select(F.lit(name).alias("check_name"), F.col("offending_rows").cast("bigint"),
                        F.col("example_id").cast("bigint"))
        out = row if out is None else out.unionByName(row)
    return out


def duplicate_uploads(t: Tables) -> DataFrame:
    """Uploads delivered more than once (``redelivered``) and distinct uploads that look alike (``twin``)."""
    prints = t.device_reports.select("report_id", "driver_id", "imported",
                                     fingerprint(UPLOAD_VALUE_COLUMNS).alias("fp"))
    redelivered = (
        prints.groupBy("report_id")
        .agg(F.count("*").alias("copies"), F.count_distinct("fp").alias("variants"))
        .where(F.col("copies") > 1)
        .select("report_id", F.lit("redelivered").alias("kind"), "copies",
                (F.col("variants") == 1).alias("identical"))
    )
    distinct_uploads = prints.where(F.col("imported").isNotNull()).dropDuplicates(["report_id"])
    groups = (
        distinct_uploads.groupBy("driver_id", "imported", "fp")
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    twins = distinct_uploads.join(groups, ["driver_id", "imported", "fp"]).select(
        "report_id", F.lit("twin").alias("kind"), "copies", F.lit(True).alias("identical"))
    return redelivered.unionByName(twins)


def late_arrivals(t: Tables, min_lateness_seconds: int = 24 * 3600) -> DataFrame:
    """Uploads whose time lies more than a day before that of an upload that arrived earlier.

    Arrival order is report_id order; ``high_water`` is the latest time among
    uploads with a smaller report_id.
    """
    uploads = (
        t.device_reports.where(F.col("imported").isNotNull())
        .select("report_id", "driver_id", "imported").dropDuplicates(["report_id"])
    )
    rows = running_max_before(uploads, "report_id", "imported", "high_water")
    limit = F.expr(f"INTERVAL {int(min_lateness_seconds)} SECONDS")
    return rows.where(F.col("high_water") > F.col("imported") + limit).select(
        "report_id", "driver_id", "imported", "high_water",
        F.timestamp_diff("SECOND", "imported", "high_water").cast("bigint").alias("lateness_seconds"))


def report_type_profile(t: Tables) -> DataFrame:
    """Upload counts per stored report_type, with which variants count as service downloads."""
    uploads = t.device_reports.select(
        "report_id", "report_type", F.coalesce(is_removal_notice(), F.lit(False)).alias("notice"),
        F.col("comment").isNull().alias("null_comment")).dropDuplicates(["report_id"])
    return uploads.groupBy("report_type").agg(
        F.count("*").alias("uploads"), F.count_if("notice").alias("removal_notices"),
        F.count_if("null_comment").alias("null_comments"),
    ).select("report_type", "uploads", F.coalesce(is_details(), F.lit(False)).alias("is_download_type"),
             "removal_notices", "null_comments")


def removal_notice_check(t: Tables, grace_hours: int = 24) -> DataFrame:
    """Drivers who kept uploading more than ``grace_hours`` after their latest removal notice.

    Uploads are first counted per driver and day, in all and after the day's last notice, so that a driver with a
    large share of all uploads reaches the join as one row per day.
    """
    uploads = (
        t.device_reports.where(F.col("imported").isNotNull())
        .select("report_id", "driver_id", "imported",
                F.coalesce(is_removal_notice(), F.lit(False)).alias("notice"))
        .dropDuplicates(["report_id"]).withColumn("day", F.to_date("imported"))
    )
    last_notice = F.max(F.when(F.col("notice"), F.struct("imported", "report_id")))
    days = (
        uploads.withColumn("day_notice", last_notice.over(Window.partitionBy("driver_id", "day")))
        .groupBy("driver_id", "day")
        .agg(F.count("*").alias("uploads"), F.max("imported").alias("last_imported"),
             F.count_if(F.col("imported") > F.col("day_notice.imported")).alias("after_notice"),
             F.max("day_notice").alias("day_notice"))
    )
    notices = (
        days.groupBy("driver_id").agg(F.max("day_notice").alias("n")).where(F.col("n").isNotNull())
        .select("driver_id", F.col("n.report_id").alias("notice_report_id"),
                F.col("n.imported").alias("notice_imported"))
    )
    notice_day = F.to_date("notice_imported")
    grace = F.expr(f"INTERVAL {int(grace_hours)} HOURS")
    return (
        days.join(notices, "driver_id").where(F.col("day") >= notice_day)
        .groupBy("driver_id", "notice_report_id", "notice_imported")
        .agg(F.sum(F.when(F.col("day") > notice_day, F.col("uploads")).otherwise(F.col("after_notice")))
             .alias("later_uploads"), F.max("last_imported").alias("last_imported"))
        .where(F.col("last_imported") > F.col("notice_imported") + grace)
    )


# Reference SQL of the data-quality queries (DuckDB dialect).
ORPHAN_REFERENCES_SQL = """
SELECT 'upload_driver_missing' AS check_name, count(DISTINCT report_id) AS offending_rows, min(report_id) AS example_id
FROM device_reports WHERE driver_id NOT IN (SELECT driver_id FROM drivers)
UNION ALL
SELECT 'driver_dealer_missing', count(*), min(driver_id) FROM drivers
WHERE dealer_id IS NULL OR dealer_id NOT IN (SELECT dealer_id FROM dealers)
UNION ALL
SELECT 'dealer_distributor_missing', count(*), min(dealer_id) FROM dealers
WHERE distributor_id IS NULL OR distributor_id NOT IN (SELECT distributor_id FROM distributors)
UNION ALL
SELECT 'driver_territory_null', count(*), min(driver_id) FROM drivers WHERE territory_id IS NULL
UNION ALL
SELECT 'item_driver_missing', count(*), min(item_id) FROM driver_items
WHERE driver_id IS NULL OR driver_id NOT IN (SELECT driver_id FROM drivers)
UNION ALL
SELECT 'upload_imported_null', count(DISTINCT report_id), min(report_id) FROM device_reports WHERE imported IS NULL"""

DUPLICATE_UPLOADS_SQL = """
SELECT report_id, 'redelivered' AS kind, count(*) AS copies,
       count(DISTINCT (driver_id, imported, report_type, comment, raw_report)) = 1 AS identical
FROM device_reports GROUP BY report_id HAVING count(*) > 1
UNION ALL
SELECT report_id, 'twin', copies, true FROM (
    SELECT report_id, count(*) OVER (PARTITION BY driver_id, imported, report_type, comment, raw_report) AS copies
    FROM (SELECT DISTINCT * FROM device_reports WHERE imported IS NOT NULL) u
) WHERE copies > 1"""

LATE_ARRIVALS_SQL = """
SELECT report_id, driver_id, imported, high_water,
       CAST(date_diff('second', imported, high_water) AS BIGINT) AS lateness_seconds
FROM (
    SELECT *, max(imported) OVER (ORDER BY report_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
    FROM (SELECT DISTINCT report_id, driver_id, imported FROM device_reports WHERE imported IS NOT NULL) u
) WHERE high_water > imported + INTERVAL 24 HOUR"""

REPORT_TYPE_PROFILE_SQL = """
SELECT report_type, count(*) AS uploads, coalesce(lower(rtrim(report_type)) = 'details', false) AS is_download_type,
       count(*) FILTER (WHERE contains(lower(comment), 'server side removal detected')) AS removal_notices,
       count(*) FILTER (WHERE comment IS NULL) AS null_comments
FROM (SELECT DISTINCT report_id, report_type, comment FROM device_reports) u GROUP BY report_type"""

REMOVAL_NOTICE_CHECK_SQL = """
WITH u AS (SELECT DISTINCT report_id, driver_id, imported, comment FROM device_reports WHERE imported IS NOT NULL),
n AS (
    SELECT driver_id, arg_max(report_id, (imported, report_id)) AS notice_report_id, max(imported) AS notice_imported
    FROM u WHERE contains(lower(comment), 'server side removal detected') GROUP BY driver_id
)
SELECT n.driver_id, n.notice_report_id, n.notice_imported,
       count(*) FILTER (WHERE u.imported > n.notice_imported) AS later_uploads, max(u.imported) AS last_imported
FROM n JOIN u ON u.driver_id = n.driver_id
GROUP BY ALL HAVING max(u.imported) > n.notice_imported + INTERVAL 24 HOUR"""
