"""Report requests turned into periods, and the checks that reject bad requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetreport.functions.dates import CADENCES, period_end, period_label, period_start
from fleetreport.operators.joins import BROADCAST_MAX_ROWS, fits_broadcast, remember_rows, small_lookup
from fleetreport.sources.tables import Tables

PERIOD_KEY = ["scope", "period_start", "period_end"]


class InvalidRequests(ValueError):
    """Raised in strict mode when any report request cannot run."""


def _requests_with_scope_flag(t: Tables) -> DataFrame:
    keys = t.scopes.select("scope").distinct().withColumn("scope_known", F.lit(True))
    requests = t.report_requests.select("scope", "cadence", "as_of").distinct()
    return requests.join(small_lookup(keys, bounded_by=t.scopes), "scope", "left")


def request_validation(t: Tables) -> DataFrame:
    """Every distinct request that cannot run, with the first reason that applies.

    Reasons, in order: ``null_as_of``, ``unknown_cadence`` (not exactly daily,
    weekly or monthly), ``unknown_scope`` (not exactly a scope key).
    """
    r = _requests_with_scope_flag(t)
    reason = (F.when(F.col("as_of").isNull(), F.lit("null_as_of"))
              .when(~F.coalesce(F.col("cadence").isin(*CADENCES), F.lit(False)), F.lit("unknown_cadence"))
              .when(F.col("scope_known").isNull(), F.lit("unknown_scope")))
    return r.select("scope", "cadence", "as_of", reason.alias("reason")).where(F.col("reason").isNotNull())


def check_requests(t: Tables, strict: bool = False, shown: int = 10) -> int:
    """Count the invalid requests before any report runs.

    In strict mode any invalid request stops the whole run, with up to ``shown`` examples.
    """
    invalid = request_validation(t)
    bad = invalid.count()
    if bad and strict:
        examples = [tuple(row) for row in invalid.limit(shown).collect()]
        raise InvalidRequests(f"{bad} invalid report request(s), such as {examples}")
    return bad


def report_periods(t: Tables) -> DataFrame:
    """One row per distinct valid request with its period bounds and label."""
    # a semi-join keeps each request once however many rows its scope key has
    r = (t.report_requests.select("scope", "cadence", "as_of").distinct()
         .where(F.col("as_of").isNotNull() & F.col("cadence").isin(*CADENCES))
         .join(small_lookup(t.scopes.select("scope"), bounded_by=t.scopes), "scope", "left_semi"))
    start = period_start(F.col("cadence"), F.col("as_of"))
    return (
        r.select("scope", "cadence", "as_of", start.alias("period_start"))
        .withColumn("period_end", period_end(F.col("cadence"), F.col("period_start")))
        .withColumn("period_label", period_label(F.col("cadence"), F.col("period_start"), F.col("scope")))
    )


def distinct_periods(periods: DataFrame) -> DataFrame:
    """Distinct (scope, period_start, period_end): requests with equal periods count once."""
    return periods.select(*PERIOD_KEY).distinct()


def period_bounds(periods: DataFrame) -> tuple[dt.date, dt.date] | None:
    """Earliest start and latest end over all periods (one aggregated row).

    Used to add a literal date range to fact scans so that Parquet row groups
    and import-date partitions outside every period are skipped.  The same
    job counts the periods, which later decides their broadcast.
    """
    row = periods.agg(F.min("period_start").alias("lo"), F.max("period_end").alias("hi"),
                      F.count("*").alias("n")).first()
    remember_rows(periods, row["n"])
    if row["lo"] is None:
        return None
    return row["lo"], row["hi"]


def in_periods(df: DataFrame, periods: DataFrame, date_col: str, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Attach every period of the row's scope that contains ``date_col``.

    The period table holds one row per request, so it is normally broadcast
    (after a bounded size check) and the join is a hash join on scope with a
    range condition; the fact side is never shuffled for it.  Beyond
    ``max_rows`` periods, each period is expanded into its days and joined
    on (scope, day), a shuffle join whose key spreads the rows of a scope
    over many tasks.
    """
    p = distinct_periods(periods)
    if fits_broadcast(periods, max_rows):
        p = F.broadcast(p)
        cond = (df["scope"] == p["scope"]) & df[date_col].between(p["period_start"], p["period_end"])
        return df.join(p, cond).drop(p["scope"])
    days = p.select("scope", "period_start", "period_end",
                    F.explode(F.sequence("period_start", "period_end")).alias("_day"))
    cond = (df["scope"] == days["scope"]) & (df[date_col] == days["_day"])
    return df.join(days, cond).drop(days["scope"], days["_day"])


def imported_window(bounds: tuple[dt.date, dt.date] | None, lower: bool = True, upper: bool = True):
    """Literal filter on ``imported`` covering the given date range (pushed to the scan)."""
    if bounds is None:
        return F.lit(False)
    lo, hi = bounds
    cond = F.lit(True)
    if lower:
        cond = cond & (F.col("imported") >= F.lit(dt.datetime.combine(lo, dt.time())).cast("timestamp_ntz"))
    if upper:
        nxt = dt.datetime.combine(hi + dt.timedelta(days=1), dt.time())
        cond = cond & (F.col("imported") < F.lit(nxt).cast("timestamp_ntz"))
    return cond


VALID_REQUESTS_CTE = """
valid_requests AS (
    SELECT DISTINCT scope, cadence, as_of FROM report_requests
    WHERE as_of IS NOT NULL AND cadence IN ('daily', 'weekly', 'monthly')
      AND scope IN (SELECT scope FROM scopes)
),
report_periods AS (
    SELECT scope, cadence, as_of, period_start,
           CASE cadence WHEN 'daily' THEN period_start
                        WHEN 'weekly' THEN CAST(period_start + INTERVAL 6 DAY AS DATE)
                        ELSE CAST(last_day(period_start) AS DATE) END AS period_end,
           CASE cadence WHEN 'daily' THEN strftime(period_start, '%d_%B_%Y')
                        WHEN 'weekly' THEN lpad(CAST(weekofyear(period_start) AS VARCHAR), 2, '0')
                                            || '_' || CAST(year(period_start) AS VARCHAR)
                        ELSE strftime(period_start, '%B%Y') END || '_' || scope AS period_label
    FROM (
        SELECT *, CASE cadence
                    WHEN 'daily' THEN CAST(as_of - INTERVAL 1 DAY AS DATE)
                    WHEN 'weekly' THEN CAST(date_trunc('week', as_of) - INTERVAL 7 DAY AS DATE)
                    ELSE CAST(date_trunc('month', as_of) - INTERVAL 1 MONTH AS DATE) END AS period_start
        FROM valid_requests
    ) v
),
periods AS (SELECT DISTINCT scope, period_start, period_end FROM report_periods)"""

# Periods of the valid requests, for comparison in tests.
REPORT_PERIODS_SQL = f"WITH {VALID_REQUESTS_CTE}\nSELECT * FROM report_periods"

REQUEST_VALIDATION_SQL = """
SELECT scope, cadence, as_of,
       CASE WHEN as_of IS NULL THEN 'null_as_of'
            WHEN cadence IS NULL OR cadence NOT IN ('daily', 'weekly', 'monthly') THEN 'unknown_cadence'
            ELSE 'unknown_scope' END AS reason
FROM (SELECT DISTINCT scope, cadence, as_of FROM report_requests) r
WHERE as_of IS NULL OR cadence IS NULL OR cadence NOT IN ('daily', 'weekly', 'monthly')
   OR scope IS NULL OR scope NOT IN (SELECT scope FROM scopes)
"""
