"""Per dealer group, a report period's section counts next to the period before it.

The summary line of a report mail compares a dealer's installs, removals,
downloads and lock codes with the previous day, week or month.  Both periods
of every request are answered by one activity plan (the upload table is
scanned as for a single run), then counted per dealer name group and paired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetreport.functions.dates import period_end, period_start
from fleetreport.functions.text import name_key
from fleetreport.operators.activity import ACTIVITY_CTE, SECTIONS, report_activity
from fleetreport.operators.periods import PERIOD_KEY, VALID_REQUESTS_CTE, report_periods
from fleetreport.operators.device_logs import LOCK_EVENTS_CTE
from fleetreport.operators.lifecycle import SPANS_CTE
from fleetreport.operators.scopes import SCOPED_DRIVERS_CTE
from fleetreport.session import materialize
from fleetreport.sources.tables import Tables

REQUEST_KEY = ["scope", "cadence", "as_of"]
SUMMARY_COLUMNS = (REQUEST_KEY + ["period_start", "period_end", "previous_start", "previous_end", "name_key",
                                  "company_name"]
                   + list(SECTIONS) + [f"previous_{s}" for s in SECTIONS])


def with_previous_period(periods: DataFrame) -> DataFrame:
    """Each request's period with the period of the same cadence just before it."""
    previous = period_start(F.col("cadence"), F.col("period_start"))
    return (periods.select(*REQUEST_KEY, "period_start", "period_end", previous.alias("previous_start"))
            .withColumn("previous_end", period_end(F.col("cadence"), F.col("previous_start"))))


def dealer_period_summary(t: Tables, periods: DataFrame | None = None) -> DataFrame:
    """One row per request and dealer name group active in its period or the one before.

    Counts are rows of each section (as in the reports); a group absent from
    one of the two periods has zeros there.  Dealers without a name are left
    out, as in the dealer layout.
    """
    requests = materialize(with_previous_period(report_periods(t) if periods is None else periods))
    both = (requests.select(*PERIOD_KEY)
            .unionByName(requests.select("scope", F.col("previous_start").alias("period_start"),
                                         F.col("previous_end").alias("period_end")))
            .distinct())
    counts = (
        report_activity(t, both).where(F.col("company_name").isNotNull())
        .groupBy(*PERIOD_KEY, name_key("company_name").alias("name_key"))
        .agg(F.min("company_name").alias("company_name"),
             *[F.count_if(F.col("section") == s).alias(s) for s in SECTIONS])
    )
    current = requests.join(counts, PERIOD_KEY)
    before = counts.select(
        "scope", F.col("period_start").alias("previous_start"), F.col("period_end").alias("previous_end"),
        "name_key", F.col("company_name").alias("previous_name"), *[F.col(s).alias(f"previous_{s}") for s in SECTIONS])
    previous = requests.join(before, ["scope", "previous_start", "previous_end"])
    keys = REQUEST_KEY + ["period_start", "period_end", "previous_start", "previous_end", "name_key"]
    paired = current.join(previous, keys, "full")
    zero = F.lit(0).cast("bigint")
    return paired.select(
        *keys[:-1], "name_key", F.least("company_name", "previous_name").alias("company_name"),
        *[F.coalesce(F.col(s), zero).alias(s) for s in SECTIONS],
        *[F.coalesce(F.col(f"previous_{s}"), zero).alias(f"previous_{s}") for s in SECTIONS],
    ).select(SUMMARY_COLUMNS)


_PERIODS_DEF = "periods AS (SELECT DISTINCT scope, period_start, period_end FROM report_periods)"
if _PERIODS_DEF not in VALID_REQUESTS_CTE:
    raise ImportError("the request SQL no longer defines the period table this SQL replaces")

# The requested periods and the ones before them (DuckDB dialect), replacing the period table.
_SUMMARY_PERIODS_CTE = VALID_REQUESTS_CTE.replace(_PERIODS_DEF, """paired AS (
    SELECT scope, cadence, as_of, period_start, period_end, previous_start,
           CASE cadence WHEN 'daily' THEN previous_start
                        WHEN 'weekly' THEN CAST(previous_start + INTERVAL 6 DAY AS DATE)
                        ELSE CAST(last_day(previous_start) AS DATE) END AS previous_end
    FROM (SELECT *, CASE cadence
                      WHEN 'daily' THEN CAST(period_start - INTERVAL 1 DAY AS DATE)
                      WHEN 'weekly' THEN CAST(date_trunc('week', period_start) - INTERVAL 7 DAY AS DATE)
                      ELSE CAST(date_trunc('month', period_start) - INTERVAL 1 MONTH AS DATE) END AS previous_start
          FROM report_periods) r
),
periods AS (
    SELECT scope, period_start, period_end FROM paired
    UNION SELECT scope, previous_start, previous_end FROM paired
)""")

# Section counts per request and dealer group, this period and the one before (DuckDB dialect).
DEALER_PERIOD_SUMMARY_SQL = "WITH " + ",".join(
    [_SUMMARY_PERIODS_CTE, SCOPED_DRIVERS_CTE, SPANS_CTE, LOCK_EVENTS_CTE, ACTIVITY_CTE]) + """,
counts AS (
    SELECT scope, period_start, period_end, lower(rtrim(company_name)) AS name_key, min(company_name) AS company_name,
           count(*) FILTER (WHERE section = 'installs') AS installs,
           count(*) FILTER (WHERE section = 'removals') AS removals,
           count(*) FILTER (WHERE section = 'downloads') AS downloads,
           count(*) FILTER (WHERE section = 'lock_codes') AS lock_codes
    FROM activity WHERE company_name IS NOT NULL GROUP BY ALL
),
cur AS (SELECT p.*, c.name_key, c.company_name, c.installs, c.removals, c.downloads, c.lock_codes
        FROM paired p JOIN counts c
          ON c.scope = p.scope AND c.period_start = p.period_start AND c.period_end = p.period_end),
prev AS (SELECT p.*, c.name_key, c.company_name, c.installs, c.removals, c.downloads, c.lock_codes
         FROM paired p JOIN counts c
           ON c.scope = p.scope AND c.period_start = p.previous_start AND c.period_end = p.previous_end)
SELECT coalesce(cur.scope, prev.scope) AS scope, coalesce(cur.cadence, prev.cadence) AS cadence,
       coalesce(cur.as_of, prev.as_of) AS as_of, coalesce(cur.period_start, prev.period_start) AS period_start,
       coalesce(cur.period_end, prev.period_end) AS period_end,
       coalesce(cur.previous_start, prev.previous_start) AS previous_start,
       coalesce(cur.previous_end, prev.previous_end) AS previous_end,
       coalesce(cur.name_key, prev.name_key) AS name_key, least(cur.company_name, prev.company_name) AS company_name,
       coalesce(cur.installs, 0) AS installs, coalesce(cur.removals, 0) AS removals,
       coalesce(cur.downloads, 0) AS downloads, coalesce(cur.lock_codes, 0) AS lock_codes,
       coalesce(prev.installs, 0) AS previous_installs, coalesce(prev.removals, 0) AS previous_removals,
       coalesce(prev.downloads, 0) AS previous_downloads, coalesce(prev.lock_codes, 0) AS previous_lock_codes
FROM cur FULL JOIN prev
  ON cur.scope = prev.scope AND cur.cadence = prev.cadence AND cur.as_of = prev.as_of
 AND cur.name_key = prev.name_key"""
