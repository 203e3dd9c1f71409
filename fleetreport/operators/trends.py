"""History and trend queries over the whole upload table.

These answer questions across all months rather than for requested periods:
backfilled monthly counts, the installed base, program durations, service
cadence and cohorts.  Per-driver facts come from one partial aggregate of
(driver_id, imported); per-month series are generated per driver with
``sequence`` and then aggregated, so no step ever holds a whole group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetreport.functions.text import is_service_download, name_key, type_class
from fleetreport.operators.activity import SECTIONS, report_activity
from fleetreport.operators.downloads import downloads as scoped_downloads
from fleetreport.operators.lifecycle import device_holders, first_last_dates
from fleetreport.operators.ordering import previous_in_sequence
from fleetreport.operators.periods import PERIOD_KEY, report_periods
from fleetreport.session import materialize
from fleetreport.sources.tables import Tables


def history_months(spans: DataFrame) -> tuple[dt.date, dt.date] | None:
    """First days of the months of the earliest and latest upload, from per-driver first and last dates.

    ``spans`` is ``first_last_dates`` of the uploads (one row per driver), so
    the range costs an aggregate over drivers, not another scan of the uploads.
    """
    row = spans.agg(F.min("first_date").alias("lo"), F.max("last_date").alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return row["lo"].replace(day=1), row["hi"].replace(day=1)


def _month_series(lo: dt.date, hi: dt.date) -> F.Column:
    return F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 MONTH"))


def monthly_history(t: Tables) -> DataFrame:
    """Install, removal, download and lock-code counts per scope and calendar month, zeros included."""
    spans = materialize(first_last_dates(t.device_reports))
    months = history_months(spans)
    keys = t.scopes.select("scope").distinct()
    if months is None:
        return keys.select("scope", F.lit(None).cast("date").alias("month_start"),
                           *[F.lit(0).cast("bigint").alias(s) for s in SECTIONS]).where(F.lit(False))
    periods = (
        keys.select("scope", F.explode(_month_series(*months)).alias("period_start"))
        .withColumn("period_end", F.last_day("period_start"))
    )
    counts = (
        report_activity(t, periods, spans=spans).groupBy("scope", "period_start")
        .agg(*[F.count_if(F.col("section") == s).alias(s) for s in SECTIONS])
    )
    return (
        periods.join(counts, ["scope", "period_start"], "left")
        .select("scope", F.col("period_start").alias("month_start"),
                *[F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias(s) for s in SECTIONS])
    )


def registered_spans(t: Tables, spans: DataFrame | None = None) -> DataFrame:
    """First and last upload dates of drivers present in ``drivers``, with their dealer and territory."""
    spans = first_last_dates(t.device_reports) if spans is None else spans
    return spans.join(
        t.drivers.select("driver_id", "dealer_id", "territory_id"), "driver_id")


def installed_base_by_month(t: Tables) -> DataFrame:
    """Drivers in service at each month end (first upload on or before it, last on or after), per dealer."""
    spans = registered_spans(t)
    first_end = F.last_day("first_date")
    last_end = F.when(F.col("last_date") == F.last_day("last_date"), F.col("last_date")) \
        .otherwise(F.date_sub(F.trunc("last_date", "month"), 1))
    ends = spans.where(first_end <= last_end).select(
        "dealer_id",
        F.explode(F.sequence(F.trunc(first_end, "month"), F.trunc(last_end, "month"),
                             F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return ends.groupBy("dealer_id", F.last_day("month").alias("month_end")).agg(
        F.count("*").alias("drivers_in_service"))


def program_durations(t: Tables) -> DataFrame:
    """Per dealer: drivers, mean and longest days from first to last upload, and drivers without a device."""
    holders = device_holders(t).distinct().withColumn("holds_device", F.lit(True))
    spans = registered_spans(t).join(holders, "driver_id", "left")
    days = F.datediff("last_date", "first_date")
    return spans.groupBy("dealer_id").agg(
        F.count("*").alias("drivers"), F.avg(days).cast("double").alias("mean_days"),
        F.max(days).cast("bigint").alias("max_days"),
        F.count_if(F.col("holds_device").isNull()).alias("completed"))


def service_download_ids(t: Tables) -> DataFrame:
    """Distinct service downloads: report_id, driver_id, imported, download_date."""
    return (
        t.device_reports.where(is_service_download())
        .select("report_id", "driver_id", "imported", F.to_date("imported").alias("download_date"))
        .dropDuplicates(["report_id"])
    )


def service_intervals(t: Tables) -> DataFrame:
    """Days between each service download and the driver's previous one."""
    rows = previous_in_sequence(service_download_ids(t), "driver_id", "download_date",
                                ["imported", "report_id"], ["report_id", "download_date"])
    return rows.where(F.col("previous_report_id").isNotNull()).select(
        "driver_id", "report_id", "download_date", "previous_report_id",
        F.datediff("download_date", "previous_download_date").cast("int").alias("gap_days"))


def upload_gaps(t: Tables, min_gap_days: int = 30) -> DataFrame:
    """Pauses of more than ``min_gap_days`` calendar days between a driver's consecutive uploads.

    Uploads of any type count, as for installs and removals; a driver whose
    uploads stop and later resume is neither removed nor installed again by
    the first/last-upload rule, so these pauses are listed for review.  Each
    row is the upload that ends a pause, with the one before it; the dealer
    is the driver's (null for drivers missing from ``drivers``).
    """
    uploads = (
        t.device_reports.where(F.col("imported").isNotNull())
        .select("report_id", "driver_id", "imported", F.to_date("imported").alias("upload_date"))
        .dropDuplicates(["report_id"])
    )
    rows = previous_in_sequence(uploads, "driver_id", "upload_date", ["imported", "report_id"],
                                ["report_id", "imported", "upload_date"])
    gap = F.datediff("upload_date", "previous_upload_date")
    return (
        rows.where(gap > min_gap_days)
        .join(t.drivers.select("driver_id", "dealer_id"), "driver_id", "left")
        .select("driver_id", "dealer_id", "previous_report_id", F.col("previous_imported").alias("paused_at"),
                "report_id", F.col("imported").alias("resumed_at"), gap.cast("int").alias("gap_days"))
    )


def overdue_services(t: Tables, as_of: dt.date | None = None, max_gap_days: int = 60) -> DataFrame:
    """Device holders whose last service download on or before ``as_of`` is over ``max_gap_days`` old.

    Without ``as_of`` the date of the latest upload is used.
    """
    if as_of is None:
        months = t.device_reports.agg(F.max("imported").alias("hi")).first()
        as_of = months["hi"].date() if months and months["hi"] else dt.date.today()
    last = (
        service_download_ids(t).where(F.col("download_date") <= F.lit(as_of))
        .groupBy("driver_id").agg(F.max("download_date").alias("last_download_date"))
    )
    holders = device_holders(t).distinct()
    days = F.datediff(F.lit(as_of), F.col("last_download_date"))
    return (
        last.join(holders, "driver_id", "left_semi")
        .join(t.drivers.select("driver_id", "dealer_id"), "driver_id")
        .where(days > max_gap_days)
        .select("driver_id", "dealer_id", "last_download_date", days.cast("int").alias("days_since"))
    )


def dealer_activity_ranking(t: Tables, top: int = 10) -> DataFrame:
    """Per requested scope and period, the ``top`` dealer names by service downloads."""
    periods = report_periods(t)
    counts = (
        scoped_downloads(t, periods).where(F.col("company_name").isNotNull())
        .groupBy(*PERIOD_KEY, name_key("company_name").alias("name_key"))
        .agg(F.count("*").alias("downloads"))
    )
    w = Window.partitionBy(*PERIOD_KEY).orderBy(F.col("downloads").desc(), F.col("name_key"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)


def upload_volume_daily(t: Tables) -> DataFrame:
    """Uploads and distinct drivers per day, dealer and type class."""
    uploads = (
        t.device_reports.where(F.col("imported").isNotNull())
        .select("report_id", "driver_id", F.to_date("imported").alias("upload_date"),
                type_class().alias("type_class"))
        .dropDuplicates(["report_id"])
        .join(t.drivers.select("driver_id", "dealer_id"), "driver_id", "left")
    )
    return uploads.groupBy("upload_date", "dealer_id", "type_class").agg(
        F.count("*").alias("uploads"), F.count_distinct("driver_id").alias("drivers"))


# Sketch size for approximate distinct counts: 2^14 registers, about 0.8%
# relative standard error; small sets are counted exactly in list mode.
HLL_LG_K = 14


def approx_active_drivers(t: Tables) -> DataFrame:
    """Per dealer and month: exact uploads and an HLL estimate of distinct uploading drivers."""
    uploads = (
        t.device_reports.where(F.col("imported").isNotNull())
        .select("report_id", "driver_id", F.trunc(F.to_date("imported"), "month").alias("month_start"))
        .dropDuplicates(["report_id"])
        .join(t.drivers.select("driver_id", "dealer_id"), "driver_id")
    )
    return uploads.groupBy("dealer_id", "month_start").agg(
        F.count("*").alias("uploads"),
        F.hll_sketch_estimate(F.hll_sketch_agg("driver_id", HLL_LG_K)).alias("active_drivers"))


# Relative rank accuracy of percentile_approx is 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def approx_service_interval_quantiles(t: Tables) -> DataFrame:
    """Per dealer: number of service gaps and approximate median and 90th percentile of gap days."""
    gaps = service_intervals(t).join(t.drivers.select("driver_id", "dealer_id"), "driver_id")
    q = F.percentile_approx("gap_days", [0.5, 0.9], PERCENTILE_ACCURACY)
    return gaps.groupBy("dealer_id").agg(F.count("*").alias("intervals"), q.alias("q")).select(
        "dealer_id", "intervals", F.col("q")[0].cast("int").alias("p50_gap"),
        F.col("q")[1].cast("int").alias("p90_gap"))


def install_cohort_retention(t: Tables) -> DataFrame:
    """Per install month and months since: cohort size and drivers still uploading then."""
    all_spans = materialize(first_last_dates(t.device_reports))
    months = history_months(all_spans)
    spans = registered_spans(t, all_spans).select(
        F.trunc("first_date", "month").alias("install_month"), F.trunc("last_date", "month").alias("last_month"))
    if months is None:
        return spans.select("install_month", F.lit(0).alias("months_after"), F.lit(0).cast("bigint").alias(
            "cohort_size"), F.lit(0).cast("bigint").alias("retained")).where(F.lit(False))
    latest = F.lit(months[1])
    span_months = F.months_between("last_month", "install_month").cast("int")
    retained = (
        spans.select("install_month", F.explode(F.sequence(F.lit(0), span_months)).alias("months_after"))
        .groupBy("install_month", "months_after").agg(F.count("*").alias("retained"))
    )
    cohorts = spans.groupBy("install_month").agg(F.count("*").alias("cohort_size"))
    grid = cohorts.select(
        "install_month", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.months_between(latest, "install_month").cast("int"))).alias("months_after"))
    return grid.join(retained, ["install_month", "months_after"], "left").select(
        "install_month", "months_after", "cohort_size",
        F.coalesce("retained", F.lit(0)).cast("bigint").alias("retained"))


def territory_monthly_activity(t: Tables) -> DataFrame:
    """Installs, removals and downloads per territory and month, for drivers in ``drivers``."""
    spans = registered_spans(t).join(
        device_holders(t).distinct().withColumn("holds", F.lit(True)), "driver_id", "left")
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    inst = spans.select("territory_id", F.trunc("first_date", "month").alias("month_start"),
                        one.alias("installs"), zero.alias("removals"), zero.alias("downloads"))
    rem = spans.where(F.col("holds").isNull()).select(
        "territory_id", F.trunc("last_date", "month").alias("month_start"),
        zero.alias("installs"), one.alias("removals"), zero.alias("downloads"))
    dls = service_download_ids(t).join(t.drivers.select("driver_id", "territory_id"), "driver_id").select(
        "territory_id", F.trunc("download_date", "month").alias("month_start"),
        zero.alias("installs"), zero.alias("removals"), one.alias("downloads"))
    return inst.unionByName(rem).unionByName(dls).groupBy("territory_id", "month_start").agg(
        F.sum("installs").alias("installs"), F.sum("removals").alias("removals"),
        F.sum("downloads").alias("downloads"))


SERVICE_CTE = """
service AS (
    SELECT DISTINCT report_id, driver_id, imported, CAST(imported AS DATE) AS download_date
    FROM device_reports
    WHERE imported IS NOT NULL AND lower(rtrim(report_type)) = 'details'
      AND comment IS NOT NULL AND NOT contains(lower(comment), 'server side removal detected')
),
reg AS (
    SELECT d.driver_id, d.dealer_id, d.territory_id, s.first_date, s.last_date
    FROM drivers d JOIN (
        SELECT driver_id, CAST(min(imported) AS DATE) AS first_date, CAST(max(imported) AS DATE) AS last_date
        FROM device_reports WHERE imported IS NOT NULL GROUP BY driver_id) s ON s.driver_id = d.driver_id
),
holders AS (SELECT DISTINCT driver_id FROM driver_items WHERE product_id = 1 AND driver_id IS NOT NULL),
bounds AS (
    SELECT CAST(date_trunc('month', min(imported)) AS DATE) AS lo, CAST(date_trunc('month', max(imported)) AS DATE) AS hi
    FROM device_reports
),
intervals AS (
    SELECT driver_id, report_id, download_date,
           lag(report_id) OVER w AS previous_report_id,
           CAST(download_date - lag(download_date) OVER w AS INTEGER) AS gap_days
    FROM service WINDOW w AS (PARTITION BY driver_id ORDER BY imported, report_id)
)"""

# Reference SQL of the history and trend queries (DuckDB dialect).
INSTALLED_BASE_BY_MONTH_SQL = f"""WITH {SERVICE_CTE},
month_ends AS (SELECT CAST(last_day(m) AS DATE) AS month_end
               FROM bounds, unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS g(m))
SELECT r.dealer_id, e.month_end, count(*) AS drivers_in_service
FROM reg r JOIN month_ends e ON r.first_date <= e.month_end AND r.last_date >= e.month_end
GROUP BY ALL"""

PROGRAM_DURATIONS_SQL = f"""WITH {SERVICE_CTE}
SELECT dealer_id, count(*) AS drivers, avg(last_date - first_date) AS mean_days,
       CAST(max(last_date - first_date) AS BIGINT) AS max_days,
       count(*) FILTER (WHERE driver_id NOT IN (SELECT driver_id FROM holders)) AS completed
FROM reg GROUP BY dealer_id"""

SERVICE_INTERVALS_SQL = f"""WITH {SERVICE_CTE}
SELECT * FROM intervals WHERE previous_report_id IS NOT NULL"""

OVERDUE_SERVICES_SQL = f"""WITH {SERVICE_CTE},
as_of_day AS (SELECT CAST(max(imported) AS DATE) AS d FROM device_reports)
SELECT s.driver_id, d.dealer_id, max(s.download_date) AS last_download_date,
       CAST((SELECT d FROM as_of_day) - max(s.download_date) AS INTEGER) AS days_since
FROM service s JOIN drivers d ON d.driver_id = s.driver_id
WHERE s.download_date <= (SELECT d FROM as_of_day) AND s.driver_id IN (SELECT driver_id FROM holders)
GROUP BY s.driver_id, d.dealer_id
HAVING (SELECT d FROM as_of_day) - max(s.download_date) > 60"""

UPLOAD_VOLUME_DAILY_SQL = """
SELECT CAST(u.imported AS DATE) AS upload_date, d.dealer_id,
       CASE WHEN u.report_type IS NULL THEN NULL
            WHEN lower(rtrim(u.report_type)) = 'details' THEN 'details'
            WHEN lower(rtrim(u.report_type)) = 'summary' THEN 'summary' ELSE 'other' END AS type_class,
       count(DISTINCT u.report_id) AS uploads, count(DISTINCT u.driver_id) AS drivers
FROM device_reports u LEFT JOIN drivers d ON d.driver_id = u.driver_id
WHERE u.imported IS NOT NULL GROUP BY ALL"""

INSTALL_COHORT_RETENTION_SQL = f"""WITH {SERVICE_CTE},
c AS (SELECT CAST(date_trunc('month', first_date) AS DATE) AS install_month, last_date FROM reg),
grid AS (
    SELECT install_month, CAST(k AS INTEGER) AS months_after
    FROM (SELECT DISTINCT install_month FROM c) m, bounds,
         unnest(range(0, CAST(datediff('month', install_month, hi) AS BIGINT) + 1)) AS g(k)
)
SELECT g.install_month, g.months_after,
       (SELECT count(*) FROM c WHERE c.install_month = g.install_month) AS cohort_size,
       (SELECT count(*) FROM c WHERE c.install_month = g.install_month
          AND c.last_date >= g.install_month + to_months(g.months_after)) AS retained
FROM grid g"""

TERRITORY_MONTHLY_ACTIVITY_SQL = f"""WITH {SERVICE_CTE},
ev AS (
    SELECT territory_id, CAST(date_trunc('month', first_date) AS DATE) AS m, 1 AS i, 0 AS r, 0 AS d FROM reg
    UNION ALL
    SELECT territory_id, CAST(date_trunc('month', last_date) AS DATE), 0, 1, 0 FROM reg
    WHERE driver_id NOT IN (SELECT driver_id FROM holders)
    UNION ALL
    SELECT dr.territory_id, CAST(date_trunc('month', s.download_date) AS DATE), 0, 0, 1
    FROM service s JOIN drivers dr ON dr.driver_id = s.driver_id
)
SELECT territory_id, m AS month_start, sum(i) AS installs, sum(r) AS removals, sum(d) AS downloads
FROM ev GROUP BY ALL"""


UPLOAD_GAPS_SQL = """
WITH u AS (SELECT DISTINCT report_id, driver_id, imported FROM device_reports WHERE imported IS NOT NULL),
seq AS (
    SELECT *, lag(report_id) OVER w AS previous_report_id, lag(imported) OVER w AS paused_at
    FROM u WINDOW w AS (PARTITION BY driver_id ORDER BY imported, report_id)
)
SELECT s.driver_id, d.dealer_id, s.previous_report_id, s.paused_at, s.report_id, s.imported AS resumed_at,
       CAST(datediff('day', CAST(s.paused_at AS DATE), CAST(s.imported AS DATE)) AS INTEGER) AS gap_days
FROM seq s LEFT JOIN drivers d ON d.driver_id = s.driver_id
WHERE datediff('day', CAST(s.paused_at AS DATE), CAST(s.imported AS DATE)) > 30
"""
