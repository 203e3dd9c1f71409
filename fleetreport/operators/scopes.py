"""Scope membership: which drivers and uploads a scope key covers.

A scope key (a state such as ``tn`` or a distributor such as ``ads60``) is
stored as rows of ``scopes``.  A territory row covers the drivers registered
in that territory, optionally only those of one dealer; a distributor row
covers the drivers of every dealer of that distributor.  Drivers whose
dealer is unknown, or whose dealer's distributor is unknown, are in no scope.

The rule tables built from ``scopes`` hold tens of rows, so both membership
joins are broadcast hash joins against the driver table, which is then never
shuffled for them; the broadcast is hinted only after a bounded row count
confirms the rule table is small (``small_lookup``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetreport.functions.text import name_key
from fleetreport.operators.joins import small_lookup
from fleetreport.sources.tables import Tables

# A distributor rule carries the territory rules of its scope, so the rules sent to every task can hold as many ids as
# the square of the rows of ``scopes``: a quarter of a million at this bound.
MAX_RULES = 500

SCOPED_DRIVER_COLUMNS = ["scope", "driver_id", "dealer_id", "distributor_id", "territory_id",
                         "company_name", "full_name", "license_number", "employer_name"]


def known_dealers(t: Tables) -> DataFrame:
    """Dealers whose distributor exists: the only dealers reports can show."""
    return t.dealers.join(t.distributors.select("distributor_id"), "distributor_id", "left_semi")


def drivers_with_dealer(t: Tables) -> DataFrame:
    """Drivers joined to their (known) dealer; drivers without one are dropped."""
    dealers = known_dealers(t).select("dealer_id", "company_name", "distributor_id")
    return t.drivers.join(dealers, "dealer_id")


def dealer_only(t: Tables, dealer_name: str | None) -> Tables:
    """The bundle narrowed to dealers named ``dealer_name``, ignoring case and trailing spaces.

    Every report section reaches drivers through their dealer, so narrowing
    the (small) dealer table narrows all of them; the upload scans are
    unchanged.  ``None`` leaves the bundle as it is.
    """
    if dealer_name is None:
        return t
    return t.replace(dealers=t.dealers.where(name_key("company_name") == name_key(F.lit(dealer_name))))


def scoped_drivers(t: Tables) -> DataFrame:
    """One row per (scope, driver) the scope covers, with dealer and distributor.

    The rules of a scope are folded into one row per (scope, territory) and
    one per (scope, distributor), and a distributor rule skips drivers that
    a territory rule of the same scope already covers.  Each driver therefore
    meets each scope at most once and no de-duplicating shuffle is needed;
    both joins broadcast the small rule table once its size is checked.
    """
    drivers = drivers_with_dealer(t)
    territory_rules = t.scopes.where(F.col("territory_id").isNotNull())
    by_territory = territory_rules.groupBy("scope", "territory_id").agg(
        F.max(F.col("dealer_id").isNull()).alias("any_dealer"),
        F.collect_set("dealer_id").alias("only_dealers"))
    territory_members = drivers.join(
        small_lookup(by_territory, MAX_RULES, t.scopes),
        (drivers["territory_id"] == by_territory["territory_id"])
        & (by_territory["any_dealer"] | F.array_contains(by_territory["only_dealers"], drivers["dealer_id"])),
    ).select("scope", *[drivers[c] for c in SCOPED_DRIVER_COLUMNS[1:]])

    scope_territories = territory_rules.groupBy("scope").agg(
        F.collect_list(F.struct("territory_id", "dealer_id")).alias("territory_rules"))
    by_distributor = (
        t.scopes.where(F.col("distributor_id").isNotNull()).select("scope", "distributor_id").distinct()
        .join(scope_territories, "scope", "left")
    )
    covered = F.exists(
        F.coalesce(by_distributor["territory_rules"], F.array().cast(scope_territories.schema["territory_rules"].dataType)),
        lambda r: (r["territory_id"] == drivers["territory_id"])
        & (r["dealer_id"].isNull() | (r["dealer_id"] == drivers["dealer_id"])))
    distributor_members = drivers.join(
        small_lookup(by_distributor, MAX_RULES, t.scopes),
        (drivers["distributor_id"] == by_distributor["distributor_id"]) & ~F.coalesce(covered, F.lit(False)),
    ).select("scope", *[drivers[c] for c in SCOPED_DRIVER_COLUMNS[1:]])
    return territory_members.unionByName(distributor_members)


def scoped_uploads(t: Tables) -> DataFrame:
    """Every upload of an in-scope driver, once per (scope, report_id); the log is not carried."""
    uploads = (
        t.device_reports.select("report_id", "driver_id", "imported", "report_type", "comment")
        .dropDuplicates(["report_id"])
    )
    members = scoped_drivers(t).select("scope", "driver_id", "dealer_id", "company_name")
    return uploads.join(members, "driver_id").select(
        "scope", "report_id", "driver_id", "dealer_id", "company_name", "imported",
        F.to_date("imported").alias("upload_date"), "report_type", "comment",
    )


def scope_overlap(t: Tables) -> DataFrame:
    """Drivers that belong to two or more scope keys, with the keys in binary order."""
    return (
        scoped_drivers(t).groupBy("driver_id")
        .agg(F.array_sort(F.collect_set("scope")).alias("scopes"))
        .select("driver_id", "scopes", F.size("scopes").alias("scope_count"))
        .where(F.col("scope_count") >= 2)
    )


SCOPED_DRIVERS_CTE = """
scoped_drivers AS (
    SELECT DISTINCT s.scope, d.driver_id, d.dealer_id, dl.distributor_id, d.territory_id,
           dl.company_name, d.full_name, d.license_number, d.employer_name
    FROM drivers d
    JOIN dealers dl ON dl.dealer_id = d.dealer_id
    JOIN distributors di ON di.distributor_id = dl.distributor_id
    JOIN scopes s
      ON (s.territory_id IS NOT NULL AND s.territory_id = d.territory_id
          AND (s.dealer_id IS NULL OR s.dealer_id = d.dealer_id))
      OR (s.distributor_id IS NOT NULL AND s.distributor_id = dl.distributor_id)
)"""

# Scope membership over the stored tables, for comparison in tests.
SCOPED_DRIVERS_SQL = f"WITH {SCOPED_DRIVERS_CTE}\nSELECT * FROM scoped_drivers"

SCOPED_UPLOADS_SQL = f"""
WITH {SCOPED_DRIVERS_CTE},
uploads AS (SELECT DISTINCT report_id, driver_id, imported, report_type, comment FROM device_reports)
SELECT sd.scope, u.report_id, u.driver_id, sd.dealer_id, sd.company_name, u.imported,
       CAST(u.imported AS DATE) AS upload_date, u.report_type, u.comment
FROM uploads u JOIN scoped_drivers sd ON sd.driver_id = u.driver_id
"""

SCOPE_OVERLAP_SQL = f"""
WITH {SCOPED_DRIVERS_CTE}
SELECT driver_id, list_sort(list(DISTINCT scope)) AS scopes, CAST(count(DISTINCT scope) AS INTEGER) AS scope_count
FROM scoped_drivers GROUP BY driver_id HAVING count(DISTINCT scope) >= 2
"""
