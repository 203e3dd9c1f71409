"""One manifest row per report to deliver: layout, period, file stem, summary, has_data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetreport.functions.dates import iso_week
from fleetreport.operators.periods import PERIOD_KEY
from fleetreport.operators.joins import small_lookup
from fleetreport.operators.report_sql import REPORT_CTES
from fleetreport.plans.reports import dealer_roster
from fleetreport.sources.tables import Tables

MANIFEST_COLUMNS = ["layout", "scope", "cadence", "as_of", "period_start", "period_end", "file_stem", "subject",
                    "summary", "has_data"]

# Default wording of mail subjects and distributor report titles; {brand},
# {cadence}, {ST} (upper-cased scope) and {name} (distributor name) are filled in.
DEFAULT_BRAND = "Interlock"
DEFAULT_SUBJECT = "{brand} {cadence} {ST} report"
DEFAULT_FLAT_SUBJECT = "{brand} {cadence} old style {ST} report"
DEFAULT_TITLE = "{name} Daily Activity Report"


def _fill(template: str, brand: str) -> F.Column:
    """Turn a wording template into a column expression over cadence, scope and name."""
    parts = []
    rest = template
    tokens = {"{brand}": F.lit(brand), "{cadence}": F.col("cadence"), "{ST}": F.upper(F.col("scope")),
              "{name}": F.coalesce(F.col("distributor_name"), F.upper(F.col("scope")))}
    while rest:
        pos = [(rest.find(k), k) for k in tokens if rest.find(k) >= 0]
        if not pos:
            parts.append(F.lit(rest))
            break
        i, k = min(pos)
        if i:
            parts.append(F.lit(rest[:i]))
        parts.append(tokens[k])
        rest = rest[i + len(k):]
    return F.concat(*parts) if parts else F.lit("")


def _us_date(c: str) -> F.Column:
    return F.date_format(F.col(c), "MM/dd/yyyy")


def _state_summary(old_style: bool) -> F.Column:
    kind = F.initcap(F.col("cadence"))
    if old_style:
        kind = F.concat(kind, F.lit(" Old Style"))
    st = F.upper(F.col("scope"))
    start, end = _us_date("period_start"), _us_date("period_end")
    year = F.year("period_start").cast("string")
    daily = F.concat(F.lit("Report Type: "), kind, F.lit(" | Date: "), start, F.lit(" | State: "), st)
    weekly = F.concat(F.lit("Report Type: "), kind, F.lit(" | Date: "), start, F.lit(" to "), end,
                      F.lit(" | Week: "), iso_week(F.col("period_start")), F.lit(" | Year: "), year,
                      F.lit(" | State: "), st)
    monthly = F.concat(F.lit("Report Type: "), kind, F.lit(" | Date: "), start, F.lit(" to "), end,
                       F.lit(" | Month: "), F.date_format("period_start", "MMMM"), F.lit(" | Year: "), year,
                       F.lit(" | State: "), st)
    return (F.when(F.col("cadence") == "daily", daily).when(F.col("cadence") == "weekly", weekly)
            .otherwise(monthly))


def report_manifest(t: Tables, periods: DataFrame, activity: DataFrame, brand: str = DEFAULT_BRAND,
                    subject: str = DEFAULT_SUBJECT, flat_subject: str = DEFAULT_FLAT_SUBJECT,
                    title: str = DEFAULT_TITLE) -> DataFrame:
    """Manifest rows for every valid request and each layout its scope supports.

    has_data: dealer layout, some named group with an install, removal or
    download; flat layout, any such row; distributor layout, a non-empty
    roster.  Lock codes never count.
    """
    kinds = t.scopes.groupBy("scope").agg(
        F.max(F.col("territory_id").isNotNull()).alias("is_state"),
        F.max(F.col("distributor_id").isNotNull()).alias("is_distributor"))
    names = (
        t.scopes.where(F.col("distributor_id").isNotNull()).join(t.distributors, "distributor_id")
        .groupBy("scope").agg(F.min("distributor_name").alias("distributor_name"))
    )
    facts = (
        activity.where(F.col("section") != "lock_codes")
        .groupBy(*PERIOD_KEY)
        .agg(F.lit(True).alias("any_rows"), F.max(F.col("company_name").isNotNull()).alias("named_rows"))
    )
    roster = dealer_roster(t).groupBy("scope").agg(F.lit(True).alias("has_roster"))
    base = (
        periods.join(small_lookup(kinds, bounded_by=t.scopes), "scope")
        .join(small_lookup(names, bounded_by=t.scopes), "scope", "left")
        .join(facts, PERIOD_KEY, "left")
        .join(small_lookup(roster, bounded_by=t.scopes), "scope", "left")
    )
    common = ["scope", "cadence", "as_of", "period_start", "period_end", F.col("period_label").alias("file_stem")]
    dealer = base.where("is_state").select(
        F.lit("dealer").alias("layout"), *common, _fill(subject, brand).alias("subject"),
        _state_summary(False).alias("summary"), F.coalesce("named_rows", F.lit(False)).alias("has_data"))
    flat = base.where("is_state").select(
        F.lit("flat").alias("layout"), *common, _fill(flat_subject, brand).alias("subject"),
        _state_summary(True).alias("summary"), F.coalesce("any_rows", F.lit(False)).alias("has_data"))
    title_col = _fill(title, brand)
    distributor = base.where("is_distributor").select(
        F.lit("distributor").alias("layout"), *common, title_col.alias("subject"),
        F.concat(F.lit("Report Type: "), title_col, F.lit(" | Date: "), _us_date("period_start")).alias("summary"),
        F.coalesce("has_roster", F.lit(False)).alias("has_data"))
    return dealer.unionByName(flat).unionByName(distributor).select(MANIFEST_COLUMNS)


_CADENCE_WORD = "CASE cadence WHEN 'daily' THEN 'Daily' WHEN 'weekly' THEN 'Weekly' ELSE 'Monthly' END"
_US = "strftime({}, '%m/%d/%Y')"


def _summary_sql(kind: str) -> str:
    start, end = _US.format("period_start"), _US.format("period_end")
    head = f"'Report Type: ' || {kind} || ' | Date: ' || {start}"
    return (f"CASE cadence WHEN 'daily' THEN {head} || ' | State: ' || upper(scope) "
            f"WHEN 'weekly' THEN {head} || ' to ' || {end} || ' | Week: ' "
            f"|| lpad(CAST(weekofyear(period_start) AS VARCHAR), 2, '0') || ' | Year: ' "
            f"|| CAST(year(period_start) AS VARCHAR) || ' | State: ' || upper(scope) "
            f"ELSE {head} || ' to ' || {end} || ' | Month: ' || strftime(period_start, '%B') || ' | Year: ' "
            f"|| CAST(year(period_start) AS VARCHAR) || ' | State: ' || upper(scope) END")


# Reference SQL of the manifest with the default wording (DuckDB dialect).
REPORT_MANIFEST_SQL = REPORT_CTES + f""",
kinds AS (SELECT scope, bool_or(territory_id IS NOT NULL) AS is_state,
                 bool_or(distributor_id IS NOT NULL) AS is_distributor FROM scopes GROUP BY scope),
names AS (SELECT s.scope, min(d.distributor_name) AS distributor_name
          FROM scopes s JOIN distributors d ON d.distributor_id = s.distributor_id GROUP BY s.scope),
facts AS (SELECT scope, period_start, period_end, bool_or(company_name IS NOT NULL) AS named_rows
          FROM activity WHERE section <> 'lock_codes' GROUP BY ALL),
rostered AS (SELECT DISTINCT s.scope FROM dealers d JOIN scopes s ON s.distributor_id = d.distributor_id
             WHERE d.company_name IS NOT NULL),
base AS (
    SELECT rp.*, k.is_state, k.is_distributor, n.distributor_name, f.named_rows IS NOT NULL AS any_rows,
           coalesce(f.named_rows, false) AS named_rows, ro.scope IS NOT NULL AS has_roster
    FROM report_periods rp JOIN kinds k ON k.scope = rp.scope
    LEFT JOIN names n ON n.scope = rp.scope
    LEFT JOIN facts f ON f.scope = rp.scope AND f.period_start = rp.period_start AND f.period_end = rp.period_end
    LEFT JOIN rostered ro ON ro.scope = rp.scope
)
SELECT 'dealer' AS layout, scope, cadence, as_of, period_start, period_end, period_label AS file_stem,
       'Interlock ' || cadence || ' ' || upper(scope) || ' report' AS subject,
       {_summary_sql(_CADENCE_WORD)} AS summary, named_rows AS has_data
FROM base WHERE is_state
UNION ALL
SELECT 'flat', scope, cadence, as_of, period_start, period_end, period_label,
       'Interlock ' || cadence || ' old style ' || upper(scope) || ' report',
       {_summary_sql(_CADENCE_WORD + " || ' Old Style'")}, any_rows
FROM base WHERE is_state
UNION ALL
SELECT 'distributor', scope, cadence, as_of, period_start, period_end, period_label,
       coalesce(distributor_name, upper(scope)) || ' Daily Activity Report',
       'Report Type: ' || coalesce(distributor_name, upper(scope)) || ' Daily Activity Report | Date: '
       || {_US.format("period_start")}, has_roster
FROM base WHERE is_distributor"""
