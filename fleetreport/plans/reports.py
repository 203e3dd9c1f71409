"""The three report layouts as long tables with ordinal columns.

A workbook of sheets, sections and rows becomes rows carrying
``dealer_ord``, ``section_ord`` and ``row_ord``; a writer or a reader sorts
by them.  Row numbers are computed with ``numbered``, bucketed down to one
customer name on one day, so a section or a dealer that holds a large share
of all rows is still numbered by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetreport.functions.text import name_key
from fleetreport.operators.activity import active_groups, report_activity
from fleetreport.operators.ordering import numbered
from fleetreport.operators.joins import small_lookup
from fleetreport.operators.periods import PERIOD_KEY, report_periods
from fleetreport.operators.report_sql import REPORT_CTES
from fleetreport.session import materialize
from fleetreport.sources.tables import Tables

# Maximum length of a dealer label (a sheet or folder name).
LABEL_LENGTH = 31

DEALER_SECTION_ORDER = {"installs": 1, "removals": 2, "lock_codes": 3, "downloads": 4}
FLAT_SECTION_ORDER = {"installs": 1, "removals": 2, "downloads": 3, "lock_codes": 4}
DISTRIBUTOR_SECTION_ORDER = {"installs": 1, "removals": 2, "downloads": 3}

ROW_ORDER = ["activity_date", "full_name", "driver_id", "report_id"]

DEALER_REPORT_COLUMNS = ["scope", "period_start", "period_end", "name_key", "company_name", "dealer_label",
                         "dealer_ord", "section", "section_ord", "row_ord", "driver_id", "report_id", "full_name",
                         "license_number", "activity_date", "sub_dealer", "detail", "is_placeholder"]
FLAT_REPORT_COLUMNS = ["scope", "period_start", "period_end", "company_name", "section", "section_ord", "row_ord",
                       "driver_id", "report_id", "full_name", "license_number", "activity_date", "sub_dealer",
                       "detail", "is_placeholder"]
DISTRIBUTOR_REPORT_COLUMNS = ["scope", "period_start", "period_end", "name_key", "company_name", "dealer_ord",
                              "section", "section_ord", "row_ord", "driver_id", "report_id", "full_name",
                              "license_number", "activity_date", "sub_dealer", "detail", "is_placeholder"]


def _section_ord(order: dict[str, int]):
    expr = None
    for section, pos in order.items():
        expr = (F.when(F.col("section") == section, F.lit(pos)) if expr is None
                else expr.when(F.col("section") == section, F.lit(pos)))
    return expr.cast("int")


def territory_scopes(t: Tables) -> DataFrame:
    return t.scopes.where(F.col("territory_id").isNotNull()).select("scope").distinct()


def distributor_scopes(t: Tables) -> DataFrame:
    return t.scopes.where(F.col("distributor_id").isNotNull()).select("scope").distinct()


def state_periods(t: Tables, periods: DataFrame | None = None) -> DataFrame:
    periods = report_periods(t) if periods is None else periods
    return periods.join(small_lookup(territory_scopes(t), bounded_by=t.scopes), "scope", "left_semi")


def distributor_periods(t: Tables, periods: DataFrame | None = None) -> DataFrame:
    periods = report_periods(t) if periods is None else periods
    return periods.join(small_lookup(distributor_scopes(t), bounded_by=t.scopes), "scope", "left_semi")


def dealer_report_rows(activity: DataFrame) -> DataFrame:
    """Dealer layout from activity rows that belong to state scopes."""
    groups = active_groups(activity).select(*PERIOD_KEY, "name_key", "company_name", "dealer_ord")
    rows = (
        activity.where(F.col("company_name").isNotNull())
        .withColumn("name_key", name_key("company_name")).drop("company_name", "dealer_id")
        .join(groups, PERIOD_KEY + ["name_key"])
        .withColumn("section_ord", _section_ord(DEALER_SECTION_ORDER))
    )
    rows = numbered(rows, PERIOD_KEY + ["name_key", "section"], ROW_ORDER, "row_ord", bucket_depth=2)
    return rows.select(
        *PERIOD_KEY, "name_key", "company_name",
        F.substring("company_name", 1, LABEL_LENGTH).alias("dealer_label"),
        "dealer_ord", "section", "section_ord", "row_ord", "driver_id", "report_id", "full_name",
        "license_number", "activity_date", "sub_dealer", "detail", F.lit(False).alias("is_placeholder"))


def flat_report_rows(activity: DataFrame) -> DataFrame:
    """Flat layout: all dealers, NULL names included, numbered per section."""
    rows = activity.withColumn("name_key", name_key("company_name")) \
        .withColumn("section_ord", _section_ord(FLAT_SECTION_ORDER))
    rows = numbered(rows, PERIOD_KEY + ["section"], ["name_key"] + ROW_ORDER, "row_ord", bucket_depth=3)
    return rows.select(
        *PERIOD_KEY, "company_name", "section", "section_ord", "row_ord", "driver_id", "report_id", "full_name",
        "license_number", "activity_date", "sub_dealer", "detail", F.lit(False).alias("is_placeholder"))


def dealer_roster(t: Tables) -> DataFrame:
    """Every dealer name group of each distributor scope, active or not, numbered by name key."""
    by_distributor = t.scopes.where(F.col("distributor_id").isNotNull()).select("scope", "distributor_id").distinct()
    dealers = t.dealers.where(F.col("company_name").isNotNull())
    w = Window.partitionBy("scope").orderBy("name_key")
    return (
        dealers.join(small_lookup(by_distributor, bounded_by=t.scopes), "distributor_id")
        .withColumn("name_key", name_key("company_name"))
        .groupBy("scope", "name_key")
        .agg(F.min("company_name").alias("company_name"), F.count_distinct("dealer_id").alias("dealer_count"))
        .withColumn("roster_ord", F.row_number().over(w).cast("int"))
    )


def distributor_report_rows(t: Tables, activity: DataFrame, periods: DataFrame) -> DataFrame:
    """Distributor layout: every roster group, with a placeholder in each empty section."""
    roster = dealer_roster(t).select("scope", "name_key", "company_name", F.col("roster_ord").alias("dealer_ord"))
    requested = periods.select(*PERIOD_KEY).distinct().join(roster, "scope")
    rows = (
        activity.where(F.col("section").isin(*DISTRIBUTOR_SECTION_ORDER) & F.col("company_name").isNotNull())
        .withColumn("name_key", name_key("company_name")).drop("company_name", "dealer_id")
        .join(requested, PERIOD_KEY + ["name_key"])
    )
    rows = numbered(rows, PERIOD_KEY + ["name_key", "section"], ROW_ORDER, "row_ord", bucket_depth=2).withColumn(
        "is_placeholder", F.lit(False))
    slots = requested.withColumn("section", F.explode(F.array(*[F.lit(s) for s in DISTRIBUTOR_SECTION_ORDER])))
    empty = slots.join(rows.select(*PERIOD_KEY, "name_key", "section").distinct(),
                       PERIOD_KEY + ["name_key", "section"], "left_anti")
    null_id = F.lit(None).cast("bigint")
    null_text = F.lit(None).cast("string")
    placeholders = empty.select(
        *PERIOD_KEY, "name_key", "company_name", "dealer_ord", "section", F.lit(1).alias("row_ord"),
        null_id.alias("driver_id"), null_id.alias("report_id"), F.lit("No data").alias("full_name"),
        null_text.alias("license_number"), F.lit(None).cast("date").alias("activity_date"),
        null_text.alias("sub_dealer"), null_text.alias("detail"), F.lit(True).alias("is_placeholder"))
    filled = rows.select(*[c for c in DISTRIBUTOR_REPORT_COLUMNS if c != "section_ord"])
    return filled.unionByName(placeholders).withColumn(
        "section_ord", _section_ord(DISTRIBUTOR_SECTION_ORDER)).select(DISTRIBUTOR_REPORT_COLUMNS)


def state_dealer_report(t: Tables, periods: DataFrame | None = None) -> DataFrame:
    """Per state scope and period, rows grouped by dealer name: installs, removals, lock codes, downloads."""
    sp = materialize(state_periods(t, periods))
    return dealer_report_rows(materialize(report_activity(t, sp)))


def state_flat_report(t: Tables, periods: DataFrame | None = None) -> DataFrame:
    """Per state scope and period, one flat report across all dealers."""
    sp = materialize(state_periods(t, periods))
    return flat_report_rows(materialize(report_activity(t, sp)))


def distributor_daily_report(t: Tables, periods: DataFrame | None = None) -> DataFrame:
    """Per distributor scope and period, the full dealer roster with placeholders."""
    dp = materialize(distributor_periods(t, periods))
    return distributor_report_rows(t, materialize(report_activity(t, dp)), dp)


# Reference SQL of the three layouts (DuckDB dialect), built on the report sections.
_LAYOUT_CTES = REPORT_CTES + """,
state_scopes AS (SELECT DISTINCT scope FROM scopes WHERE territory_id IS NOT NULL),
distributor_scopes AS (SELECT DISTINCT scope FROM scopes WHERE distributor_id IS NOT NULL),
ranked AS (
    SELECT scope, period_start, period_end, name_key, company_name AS group_name,
           CAST(row_number() OVER (PARTITION BY scope, period_start, period_end ORDER BY first_rank, name_key)
                AS INTEGER) AS dealer_ord
    FROM active
),
roster AS (
    SELECT scope, name_key, min(company_name) AS company_name,
           CAST(row_number() OVER (PARTITION BY scope ORDER BY name_key) AS INTEGER) AS dealer_ord
    FROM (SELECT DISTINCT s.scope, d.dealer_id, d.company_name, lower(rtrim(d.company_name)) AS name_key
          FROM dealers d JOIN scopes s ON s.distributor_id = d.distributor_id
          WHERE d.company_name IS NOT NULL) r
    GROUP BY scope, name_key
)"""

STATE_DEALER_REPORT_SQL = _LAYOUT_CTES + """
SELECT a.scope, a.period_start, a.period_end, g.name_key, g.group_name AS company_name,
       substring(g.group_name, 1, 31) AS dealer_label, g.dealer_ord, a.section,
       CASE a.section WHEN 'installs' THEN 1 WHEN 'removals' THEN 2 WHEN 'lock_codes' THEN 3 ELSE 4 END AS section_ord,
       CAST(row_number() OVER (PARTITION BY a.scope, a.period_start, a.period_end, g.name_key, a.section
            ORDER BY a.activity_date NULLS FIRST, a.full_name NULLS FIRST, a.driver_id NULLS FIRST,
                     a.report_id NULLS FIRST) AS INTEGER) AS row_ord,
       a.driver_id, a.report_id, a.full_name, a.license_number, a.activity_date, a.sub_dealer, a.detail,
       false AS is_placeholder
FROM activity a JOIN ranked g
  ON g.scope = a.scope AND g.period_start = a.period_start AND g.period_end = a.period_end
 AND g.name_key = lower(rtrim(a.company_name))
WHERE a.scope IN (SELECT scope FROM state_scopes)"""

STATE_FLAT_REPORT_SQL = _LAYOUT_CTES + """
SELECT scope, period_start, period_end, company_name, section,
       CASE section WHEN 'installs' THEN 1 WHEN 'removals' THEN 2 WHEN 'downloads' THEN 3 ELSE 4 END AS section_ord,
       CAST(row_number() OVER (PARTITION BY scope, period_start, period_end, section
            ORDER BY lower(rtrim(company_name)) NULLS FIRST, activity_date NULLS FIRST, full_name NULLS FIRST,
                     driver_id NULLS FIRST, report_id NULLS FIRST) AS INTEGER) AS row_ord,
       driver_id, report_id, full_name, license_number, activity_date, sub_dealer, detail, false AS is_placeholder
FROM activity WHERE scope IN (SELECT scope FROM state_scopes)"""

DISTRIBUTOR_DAILY_REPORT_SQL = _LAYOUT_CTES + """,
req AS (
    SELECT p.scope, p.period_start, p.period_end, r.name_key, r.company_name, r.dealer_ord
    FROM periods p JOIN roster r ON r.scope = p.scope
    WHERE p.scope IN (SELECT scope FROM distributor_scopes)
),
filled AS (
    SELECT q.scope, q.period_start, q.period_end, q.name_key, q.company_name, q.dealer_ord, a.section,
           CAST(row_number() OVER (PARTITION BY q.scope, q.period_start, q.period_end, q.name_key, a.section
                ORDER BY a.activity_date NULLS FIRST, a.full_name NULLS FIRST, a.driver_id NULLS FIRST,
                         a.report_id NULLS FIRST) AS INTEGER) AS row_ord,
           a.driver_id, a.report_id, a.full_name, a.license_number, a.activity_date, a.sub_dealer, a.detail,
           false AS is_placeholder
    FROM activity a JOIN req q
      ON q.scope = a.scope AND q.period_start = a.period_start AND q.period_end = a.period_end
     AND q.name_key = lower(rtrim(a.company_name))
    WHERE a.section IN ('installs', 'removals', 'downloads')
),
slots AS (SELECT q.*, s.section FROM req q, (VALUES ('installs'), ('removals'), ('downloads')) s(section)),
rows AS (
    SELECT * FROM filled
    UNION ALL
    SELECT scope, period_start, period_end, name_key, company_name, dealer_ord, section, 1, NULL, NULL,
           'No data', NULL, NULL, NULL, NULL, true
    FROM slots s WHERE NOT EXISTS (
        SELECT 1 FROM filled f WHERE f.scope = s.scope AND f.period_start = s.period_start
          AND f.period_end = s.period_end AND f.name_key = s.name_key AND f.section = s.section)
)
SELECT scope, period_start, period_end, name_key, company_name, dealer_ord, section,
       CASE section WHEN 'installs' THEN 1 WHEN 'removals' THEN 2 ELSE 3 END AS section_ord, row_ord,
       driver_id, report_id, full_name, license_number, activity_date, sub_dealer, detail, is_placeholder
FROM rows"""
