"""All four report sections for many scopes and periods in one plan.

``report_activity`` reads the upload table for the per-driver first and
last dates (two columns, whole history, one partial aggregate shared by
installs and removals) and, restricted to the requested date range, for
service downloads with their lock code.  Every scope and period of the run
is answered from those scans; their number does not grow with scopes,
dealers or downloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetreport.functions.text import name_key
from fleetreport.operators.downloads import downloads_from, lock_codes_from, scoped_service_downloads
from fleetreport.operators.lifecycle import device_holders, first_last_dates
from fleetreport.operators.periods import PERIOD_KEY, in_periods, report_periods
from fleetreport.operators.scopes import scoped_drivers
from fleetreport.sources.tables import Tables

SECTIONS = ("installs", "removals", "downloads", "lock_codes")

ACTIVITY_COLUMNS = ["scope", "period_start", "period_end", "section", "company_name", "dealer_id", "driver_id",
                    "report_id", "full_name", "license_number", "activity_date", "sub_dealer", "detail"]


def report_activity(t: Tables, periods: DataFrame | None = None, spans: DataFrame | None = None) -> DataFrame:
    """Union of installs, removals, downloads and lock codes over all valid requests.

    ``spans`` may pass in ``first_last_dates`` of the uploads when the caller
    has computed it already.
    """
    periods = report_periods(t) if periods is None else periods
    service = scoped_service_downloads(t, periods, with_lock=True)
    null_text = F.lit(None).cast("string")
    dl = downloads_from(service).select(
        *PERIOD_KEY, F.lit("downloads").alias("section"), "company_name", "dealer_id", "driver_id",
        "report_id", "full_name", "license_number", F.col("download_date").alias("activity_date"),
        "sub_dealer", F.col("comment").alias("detail"))
    lc = lock_codes_from(service).select(
        *PERIOD_KEY, F.lit("lock_codes").alias("section"), "company_name", "dealer_id", "driver_id",
        "report_id", "full_name", "license_number", F.col("service_date").alias("activity_date"),
        null_text.alias("sub_dealer"), F.col("lock_code").alias("detail"))
    return lifecycle_rows(t, periods, spans).unionByName(dl).unionByName(lc)


def lifecycle_rows(t: Tables, periods: DataFrame, spans: DataFrame | None = None) -> DataFrame:
    """Installs and removals as activity rows, from one aggregate of the whole upload history.

    Each driver's first and last upload dates become two events, which are
    joined to the driver's scopes and to the periods once.  Installs keep
    every event; removals keep only drivers holding no device.  Computing
    both sections in one branch keeps a single scan and shuffle of
    ``(driver_id, imported)``: as two branches each would keep only the
    aggregate it needs, and the two aggregates could not be shared.
    """
    spans = first_last_dates(t.device_reports) if spans is None else spans
    events = spans.select(
        "driver_id",
        F.explode(F.array(
            F.struct(F.lit("installs").alias("section"), F.col("first_date").alias("activity_date")),
            F.struct(F.lit("removals").alias("section"), F.col("last_date").alias("activity_date")),
        )).alias("event"),
    ).select("driver_id", "event.section", "event.activity_date")
    holders = device_holders(t).distinct().withColumn("holds_device", F.lit(True))
    members = scoped_drivers(t).join(holders, "driver_id", "left")
    rows = in_periods(events.join(members, "driver_id"), periods, "activity_date")
    rows = rows.where((F.col("section") == "installs") | F.col("holds_device").isNull())
    return rows.select(
        *PERIOD_KEY, "section", "company_name", "dealer_id", "driver_id", F.lit(None).cast("bigint").alias("report_id"),
        "full_name", "license_number", "activity_date", F.col("employer_name").alias("sub_dealer"),
        F.lit(None).cast("string").alias("detail"))


def section_counts(activity: DataFrame) -> DataFrame:
    """Rows per section for each scope, period and dealer name group."""
    return (
        activity.withColumn("name_key", name_key("company_name"))
        .groupBy(*PERIOD_KEY, "name_key")
        .agg(*[F.count_if(F.col("section") == s).alias(s) for s in SECTIONS])
    )


def active_groups(activity: DataFrame) -> DataFrame:
    """Name groups with an install, removal or download, numbered in first-seen order.

    ``first_section`` is the first of installs, removals, downloads holding a
    row of the group; ``dealer_ord`` orders groups by it, then by name key.
    The window runs over one row per group, not over activity rows.
    """
    rank = F.when(F.col("section") == "installs", 1).when(F.col("section") == "removals", 2).otherwise(3)
    groups = (
        activity.where(F.col("company_name").isNotNull() & F.col("section").isin("installs", "removals", "downloads"))
        .withColumn("name_key", name_key("company_name"))
        .groupBy(*PERIOD_KEY, "name_key")
        .agg(F.min(rank).alias("first_rank"), F.min("company_name").alias("company_name"))
    )
    first_section = F.element_at(F.array(*[F.lit(s) for s in SECTIONS[:3]]), F.col("first_rank"))
    w = Window.partitionBy(*PERIOD_KEY).orderBy("first_rank", "name_key")
    return groups.select(*PERIOD_KEY, "name_key", "company_name", first_section.alias("first_section"),
                         F.row_number().over(w).cast("int").alias("dealer_ord"), "first_rank")


def active_dealers(activity: DataFrame) -> DataFrame:
    return active_groups(activity).drop("first_rank")


ACTIVITY_CTE = """
service AS (
    SELECT DISTINCT report_id, driver_id, imported, CAST(imported AS DATE) AS download_date,
           replace(comment, chr(10), ' ') AS comment
    FROM device_reports
    WHERE imported IS NOT NULL AND lower(rtrim(report_type)) = 'details'
      AND comment IS NOT NULL AND NOT contains(lower(comment), 'server side removal detected')
),
installs AS (
    SELECT p.scope, p.period_start, p.period_end, sd.company_name, sd.dealer_id, sd.driver_id,
           sd.full_name, sd.license_number, s.first_date AS install_date, sd.employer_name AS sub_dealer
    FROM spans s JOIN scoped_drivers sd ON sd.driver_id = s.driver_id
    JOIN periods p ON p.scope = sd.scope AND s.first_date BETWEEN p.period_start AND p.period_end
),
removals AS (
    SELECT p.scope, p.period_start, p.period_end, sd.company_name, sd.dealer_id, sd.driver_id,
           sd.full_name, sd.license_number, s.last_date AS removal_date, sd.employer_name AS sub_dealer
    FROM spans s JOIN scoped_drivers sd ON sd.driver_id = s.driver_id
    JOIN periods p ON p.scope = sd.scope AND s.last_date BETWEEN p.period_start AND p.period_end
    WHERE s.driver_id NOT IN (SELECT driver_id FROM holders)
),
downloads AS (
    SELECT p.scope, p.period_start, p.period_end, sd.company_name, sd.dealer_id, sd.driver_id, v.report_id,
           sd.full_name, sd.license_number, v.download_date, sd.employer_name AS sub_dealer, v.comment
    FROM service v JOIN scoped_drivers sd ON sd.driver_id = v.driver_id
    JOIN periods p ON p.scope = sd.scope AND v.download_date BETWEEN p.period_start AND p.period_end
),
lock_codes AS (
    SELECT d.scope, d.period_start, d.period_end, d.company_name, d.dealer_id, d.driver_id, d.report_id,
           d.full_name, d.license_number, d.download_date AS service_date, l.lock_text AS lock_code
    FROM downloads d JOIN (
        SELECT report_id, concat_ws(' ', coalesce(fields[2], ''), coalesce(fields[3], ''), coalesce(fields[4], ''),
               coalesce(fields[5], ''), coalesce(fields[6], ''), coalesce(fields[7], ''), coalesce(fields[8], '')) AS lock_text
        FROM last_lock) l ON l.report_id = d.report_id
),
activity AS (
    SELECT scope, period_start, period_end, 'installs' AS section, company_name, dealer_id, driver_id,
           CAST(NULL AS BIGINT) AS report_id, full_name, license_number, install_date AS activity_date,
           sub_dealer, CAST(NULL AS VARCHAR) AS detail FROM installs
    UNION ALL
    SELECT scope, period_start, period_end, 'removals', company_name, dealer_id, driver_id, NULL, full_name,
           license_number, removal_date, sub_dealer, NULL FROM removals
    UNION ALL
    SELECT scope, period_start, period_end, 'downloads', company_name, dealer_id, driver_id, report_id, full_name,
           license_number, download_date, sub_dealer, comment FROM downloads
    UNION ALL
    SELECT scope, period_start, period_end, 'lock_codes', company_name, dealer_id, driver_id, report_id, full_name,
           license_number, service_date, NULL, lock_code FROM lock_codes
),
active AS (
    SELECT scope, period_start, period_end, name_key, min(company_name) AS company_name,
           min(CASE section WHEN 'installs' THEN 1 WHEN 'removals' THEN 2 ELSE 3 END) AS first_rank
    FROM (SELECT *, lower(rtrim(company_name)) AS name_key FROM activity) a
    WHERE company_name IS NOT NULL AND section <> 'lock_codes'
    GROUP BY scope, period_start, period_end, name_key
)"""
