"""Why a report looks different today: its run on the request date against a run over all that is known now.

Uploads may arrive up to weeks after they were made, later uploads move a driver's last upload, and devices change
hands.  So a report run again shows other rows than the first time.  The first run is rebuilt from when each upload was
received and from the assignment history; both runs are compared for all requests in one plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetreport.operators.devices import DEVICES_CTE, device_assignments
from fleetreport.operators.device_logs import LOCK_EVENTS_CTE
from fleetreport.operators.downloads import scoped_service_downloads
from fleetreport.operators.joins import small_lookup
from fleetreport.operators.lifecycle import device_holders
from fleetreport.operators.periods import PERIOD_KEY, VALID_REQUESTS_CTE, report_periods
from fleetreport.operators.scopes import SCOPED_DRIVERS_CTE, scoped_drivers
from fleetreport.session import materialize
from fleetreport.sources.tables import History, Tables

REQUEST = ["scope", "cadence", "as_of", "period_start", "period_end"]
DIFF_COLUMNS = [*REQUEST, "section", "change", "cause", "driver_id", "report_id", "activity_date", "company_name", "full_name"]


def _received_on(uploads: DataFrame, h: History) -> DataFrame:
    """``uploads`` with ``received_on``, the date they reached the database; without a receipt, that of the upload."""
    receipts = h.upload_receipts.select("report_id", F.to_date("received").alias("_received"))
    return uploads.join(receipts, "report_id", "left").withColumn(
        "received_on", F.coalesce("_received", F.to_date("imported"))).drop("_received")


def _spans_by_run(t: Tables, h: History, run_dates: Column) -> DataFrame:
    """Per driver and run date, first and last upload dates as known then (``_then``) and as known now (``_now``).

    Uploads are reduced to one row for each driver and the first run that could know them, so a driver's rows
    are no more than the run dates.
    """
    uploads = _received_on(t.device_reports.where("imported IS NOT NULL").select("report_id", "driver_id", "imported"), h)
    first_run = F.array_min(F.filter(run_dates, lambda day: day > F.col("received_on")))
    known = uploads.groupBy("driver_id", first_run.alias("run")).agg(
        F.to_date(F.min("imported")).alias("first"), F.to_date(F.max("imported")).alias("last"))
    drivers = known.groupBy("driver_id").agg(
        F.collect_list(F.struct("run", "first", "last")).alias("parts"), F.min("first").alias("first_now"),
        F.max("last").alias("last_now")).withColumn("as_of", F.explode(run_dates))
    then = F.filter("parts", lambda part: part["run"] <= F.col("as_of"))
    return drivers.select("driver_id", "as_of", "first_now", "last_now", F.array_min(then["first"]).alias("first_then"),
                          F.array_max(then["last"]).alias("last_then"))


def _lifecycle_changes(t: Tables, h: History, periods: DataFrame, run_dates: Column) -> DataFrame:
    """Installs and removals that only one of the two runs shows."""
    midnight = lambda day: day.cast("timestamp_ntz")
    held_then = (device_assignments(t, h)
                 .select("driver_id", F.explode(F.filter(run_dates, lambda day: (F.col("assigned") < midnight(day)) & (
                     F.col("returned").isNull() | (F.col("returned") >= midnight(day))))).alias("as_of"))
                 .distinct().withColumn("held_then", F.lit(True)))
    held_now = device_holders(t).distinct().withColumn("held_now", F.lit(True))
    rows = (_spans_by_run(t, h, run_dates).join(held_then, ["driver_id", "as_of"], "left").join(held_now, "driver_id", "left")
            .join(scoped_drivers(t).select("scope", "driver_id", "company_name", "full_name"), "driver_id")
            .join(small_lookup(periods.select(REQUEST), bounded_by=periods), ["scope", "as_of"]))

    def changed(section: str, then: str, now: str, free_then: Column, free_now: Column) -> Column:
        shown = lambda day, free: F.coalesce(F.col(day).between(F.col("period_start"), F.col("period_end")) & free, F.lit(False))
        same = shown(then, free_then) & shown(now, free_now) & (F.col(then) == F.col(now))
        cause = F.when((F.lit(section) == "removals") & F.col(then).eqNullSafe(F.col(now)), "items").otherwise("uploads")
        change = lambda name, day, free: F.when(shown(day, free) & ~same, F.struct(
            F.lit(section).alias("section"), F.lit(name).alias("change"), cause.alias("cause"), F.col(day).alias("activity_date")))
        return F.array(change("dropped", then, free_then), change("added", now, free_now))

    changes = F.concat(changed("installs", "first_then", "first_now", F.lit(True), F.lit(True)),
                       changed("removals", "last_then", "last_now", F.col("held_then").isNull(), F.col("held_now").isNull()))
    return (rows.withColumn("found", F.explode(F.array_compact(changes))).select("*", "found.*")
            .withColumn("report_id", F.lit(None).cast("long")).select(DIFF_COLUMNS))


def _late_downloads(t: Tables, h: History, periods: DataFrame) -> DataFrame:
    """Downloads and lock codes whose uploads the first run could not know yet."""
    rows = _received_on(scoped_service_downloads(t, periods, with_lock=True), h)
    late = rows.join(small_lookup(periods.select(REQUEST), bounded_by=periods), PERIOD_KEY).where("received_on >= as_of")
    sections = F.array_compact(F.array(F.lit("downloads"), F.when(F.col("lock_code").isNotNull(), "lock_codes")))
    return late.select("*", F.explode(sections).alias("section"), F.lit("added").alias("change"), F.lit("uploads").alias("cause"),
                       F.col("download_date").alias("activity_date")).select(DIFF_COLUMNS)


def report_run_diff(t: Tables, h: History) -> DataFrame:
    """Rows of every requested report that only its run on the request date or only a run today shows.

    ``change`` is ``dropped`` or ``added``; ``cause`` is ``items`` for a removal that a change of device holders
    alone brings or takes away, else ``uploads``.
    """
    periods = materialize(report_periods(t))
    run_dates = [row["as_of"] for row in periods.select("as_of").distinct().collect()]  # at most one for each calendar day
    run_dates = F.array(*map(F.lit, sorted(run_dates))).cast("array<date>")
    return _lifecycle_changes(t, h, periods, run_dates).unionByName(_late_downloads(t, h, periods))


# Both runs of every request in full, then the rows without a partner in the other.
REPORT_RUN_DIFF_SQL = f"""WITH {VALID_REQUESTS_CTE}, {SCOPED_DRIVERS_CTE}, {DEVICES_CTE}, {LOCK_EVENTS_CTE},
known AS (
    SELECT DISTINCT u.report_id, u.driver_id, u.imported, u.report_type, u.comment, coalesce(r.received, u.imported) AS received
    FROM device_reports u LEFT JOIN upload_receipts r ON r.report_id = u.report_id WHERE u.imported IS NOT NULL
),
runs AS (SELECT *, unnest(['then', 'now']) AS run FROM report_periods),
run_uploads AS (
    SELECT r.as_of, r.run, k.* FROM (SELECT DISTINCT as_of, run FROM runs) r
    JOIN known k ON r.run = 'now' OR k.received < r.as_of
),
run_spans AS (
    SELECT as_of, run, driver_id, CAST(min(imported) AS DATE) AS first_date, CAST(max(imported) AS DATE) AS last_date
    FROM run_uploads GROUP BY ALL
),
run_holders AS (
    SELECT r.as_of, 'then' AS run, h.driver_id FROM (SELECT DISTINCT as_of FROM runs) r
    JOIN handed h ON h.assigned < r.as_of AND (h.returned IS NULL OR h.returned >= r.as_of)
    UNION SELECT r.as_of, 'now', i.driver_id FROM runs r, driver_items i WHERE i.product_id = 1 AND i.driver_id IS NOT NULL
),
run_downloads AS (
    SELECT * FROM run_uploads WHERE lower(rtrim(report_type)) = 'details' AND comment IS NOT NULL
       AND NOT contains(lower(comment), 'server side removal detected')
),
dated AS (
    SELECT as_of, run, 'installs' AS section, driver_id, NULL AS report_id, first_date AS activity_date FROM run_spans
    UNION ALL
    SELECT as_of, run, 'removals', driver_id, NULL, last_date FROM run_spans s
    WHERE NOT EXISTS (SELECT 1 FROM run_holders h WHERE h.as_of = s.as_of AND h.run = s.run AND h.driver_id = s.driver_id)
    UNION ALL
    SELECT as_of, run, 'downloads', driver_id, report_id, CAST(imported AS DATE) FROM run_downloads
    UNION ALL
    SELECT as_of, run, 'lock_codes', driver_id, report_id, CAST(imported AS DATE) FROM run_downloads
    WHERE report_id IN (SELECT report_id FROM last_lock)
),
shown AS (
    SELECT r.scope, r.cadence, r.as_of, r.period_start, r.period_end, r.run, d.section, d.driver_id,
           CAST(d.report_id AS BIGINT) AS report_id, d.activity_date, sd.company_name, sd.full_name
    FROM runs r JOIN dated d ON d.as_of = r.as_of AND d.run = r.run AND d.activity_date BETWEEN r.period_start AND r.period_end
    JOIN scoped_drivers sd ON sd.scope = r.scope AND sd.driver_id = d.driver_id
)
SELECT a.scope, a.cadence, a.as_of, a.period_start, a.period_end, a.section,
       CASE a.run WHEN 'then' THEN 'dropped' ELSE 'added' END AS change,
       CASE WHEN a.section = 'removals' AND
                 (SELECT count(DISTINCT last_date) = 1 AND count(*) = 2 FROM run_spans s
                  WHERE s.driver_id = a.driver_id AND s.as_of = a.as_of)
            THEN 'items' ELSE 'uploads' END AS cause,
       a.driver_id, a.report_id, a.activity_date, a.company_name, a.full_name
FROM shown a LEFT JOIN shown b ON b.run <> a.run AND b.scope = a.scope AND b.cadence = a.cadence AND b.as_of = a.as_of
     AND b.section = a.section AND b.driver_id = a.driver_id AND b.report_id IS NOT DISTINCT FROM a.report_id
     AND b.activity_date = a.activity_date
WHERE b.run IS NULL"""
