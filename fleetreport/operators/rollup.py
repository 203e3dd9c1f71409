"""Activity totals for a management overview, with subtotals by territory, dealer and sub-dealer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetreport.functions.text import name_key
from fleetreport.operators.activity import SECTIONS
from fleetreport.operators.periods import PERIOD_KEY
from fleetreport.operators.report_sql import REPORT_CTES
from fleetreport.sources.tables import Tables

LEVELS = ("territory_id", "name_key", "sub_key")


def activity_rollup(t: Tables, activity: DataFrame) -> DataFrame:
    """Rows of each section and drivers at the levels ``scope, territory, dealer, sub_dealer``.

    Columns finer than a row's ``level`` are null; a null territory, name or employer is a group of its own.  Activity is
    counted per driver first, so that each driver is one row when it meets its territory and employer and when the
    four levels are added up in one pass.
    """
    per_driver = activity.groupBy(*PERIOD_KEY, "driver_id", name_key("company_name").alias("name_key")).agg(
        *[F.count_if(F.col("section") == section).alias(section) for section in SECTIONS])
    rows = per_driver.join(t.drivers.select("driver_id", "territory_id", name_key("employer_name").alias("sub_key")), "driver_id")
    level = (F.when(F.grouping("territory_id") == 1, "scope").when(F.grouping("name_key") == 1, "territory")
             .when(F.grouping("sub_key") == 1, "dealer").otherwise("sub_dealer"))
    sets = [[*PERIOD_KEY, *LEVELS[:depth]] for depth in range(len(LEVELS) + 1)]
    return (rows.groupingSets(sets, *PERIOD_KEY, *LEVELS)
            .agg(level.alias("level"), *[F.sum(section).alias(section) for section in SECTIONS], F.count("*").alias("drivers"))
            .select(*PERIOD_KEY, "level", *LEVELS, *SECTIONS, "drivers"))


# Each level counted by itself from the activity rows.
ACTIVITY_ROLLUP_SQL = REPORT_CTES + """,
placed AS (
    SELECT a.*, d.territory_id, lower(rtrim(a.company_name)) AS name_key, lower(rtrim(d.employer_name)) AS sub_key
    FROM activity a JOIN drivers d ON d.driver_id = a.driver_id
)
""" + "\nUNION ALL\n".join(f"""SELECT scope, period_start, period_end, '{level}' AS level, {columns},
       count(*) FILTER (WHERE section = 'installs') AS installs, count(*) FILTER (WHERE section = 'removals') AS removals,
       count(*) FILTER (WHERE section = 'downloads') AS downloads, count(*) FILTER (WHERE section = 'lock_codes') AS lock_codes,
       count(DISTINCT driver_id) AS drivers
FROM placed GROUP BY ALL""" for level, columns in {
    "scope": "NULL AS territory_id, NULL AS name_key, NULL AS sub_key",
    "territory": "territory_id, NULL AS name_key, NULL AS sub_key",
    "dealer": "territory_id, name_key, NULL AS sub_key",
    "sub_dealer": "territory_id, name_key, sub_key"}.items())
