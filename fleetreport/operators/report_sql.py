"""Reference SQL (DuckDB dialect) for the report sections, used by the tests.

Each constant states what one query returns, over views named like the
input tables.  The SQL is a plain specification: it recomputes everything
from the tables and makes no attempt to be efficient.
"""

from fleetreport.operators.activity import ACTIVITY_CTE
from fleetreport.operators.device_logs import LOCK_EVENTS_CTE
from fleetreport.operators.lifecycle import SPANS_CTE
from fleetreport.operators.periods import VALID_REQUESTS_CTE
from fleetreport.operators.scopes import SCOPED_DRIVERS_CTE

REPORT_CTES = "WITH " + ",".join([VALID_REQUESTS_CTE, SCOPED_DRIVERS_CTE, SPANS_CTE, LOCK_EVENTS_CTE, ACTIVITY_CTE])

INSTALLS_SQL = REPORT_CTES + "\nSELECT * FROM installs"
REMOVALS_SQL = REPORT_CTES + "\nSELECT * FROM removals"
DOWNLOADS_SQL = REPORT_CTES + "\nSELECT * FROM downloads"
LOCK_CODES_SQL = REPORT_CTES + "\nSELECT * FROM lock_codes"
REPORT_ACTIVITY_SQL = REPORT_CTES + "\nSELECT * FROM activity"

# Drivers with lock codes in two or more downloads of one scope and period.
REPEAT_LOCKOUTS_SQL = REPORT_CTES + """
SELECT scope, period_start, period_end, company_name, dealer_id, driver_id, full_name, license_number,
       count(DISTINCT report_id) AS lock_downloads, min(service_date) AS first_service_date,
       max(service_date) AS last_service_date
FROM lock_codes
GROUP BY scope, period_start, period_end, company_name, dealer_id, driver_id, full_name, license_number
HAVING count(DISTINCT report_id) >= 2"""

SECTION_COUNTS_SQL = REPORT_CTES + """
SELECT scope, period_start, period_end, lower(rtrim(company_name)) AS name_key,
       count(*) FILTER (WHERE section = 'installs') AS installs,
       count(*) FILTER (WHERE section = 'removals') AS removals,
       count(*) FILTER (WHERE section = 'downloads') AS downloads,
       count(*) FILTER (WHERE section = 'lock_codes') AS lock_codes
FROM activity GROUP BY ALL"""

ACTIVE_DEALERS_SQL = REPORT_CTES + """
SELECT scope, period_start, period_end, name_key, company_name,
       CASE first_rank WHEN 1 THEN 'installs' WHEN 2 THEN 'removals' ELSE 'downloads' END AS first_section,
       CAST(row_number() OVER (PARTITION BY scope, period_start, period_end ORDER BY first_rank, name_key) AS INTEGER)
           AS dealer_ord
FROM active"""

BLOCKED_REMOVALS_SQL = REPORT_CTES + """
SELECT p.scope, p.period_start, p.period_end, sd.driver_id, sd.company_name, s.last_date,
       h.items, h.serial_numbers
FROM spans s JOIN scoped_drivers sd ON sd.driver_id = s.driver_id
JOIN periods p ON p.scope = sd.scope AND s.last_date BETWEEN p.period_start AND p.period_end
JOIN (SELECT driver_id, count(*) AS items,
             list_sort(list(DISTINCT serial_number) FILTER (WHERE serial_number IS NOT NULL)) AS serial_numbers
      FROM driver_items WHERE product_id = 1 AND driver_id IS NOT NULL GROUP BY driver_id) h
  ON h.driver_id = s.driver_id"""

DEALER_ROSTER_SQL = """
SELECT scope, name_key, min(company_name) AS company_name, count(DISTINCT dealer_id) AS dealer_count,
       CAST(row_number() OVER (PARTITION BY scope ORDER BY name_key) AS INTEGER) AS roster_ord
FROM (SELECT DISTINCT s.scope, d.dealer_id, d.company_name, lower(rtrim(d.company_name)) AS name_key
      FROM dealers d JOIN scopes s ON s.distributor_id = d.distributor_id
      WHERE d.company_name IS NOT NULL) r
GROUP BY scope, name_key"""

DEALER_ACTIVITY_RANKING_SQL = REPORT_CTES + """
SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY scope, period_start, period_end
                                      ORDER BY downloads DESC, name_key) AS INTEGER) AS rank
    FROM (SELECT scope, period_start, period_end, lower(rtrim(company_name)) AS name_key, count(*) AS downloads
          FROM downloads WHERE company_name IS NOT NULL GROUP BY 1, 2, 3, 4) c
) WHERE rank <= 10"""

# Every scope key over every month of the upload history, instead of requested periods.
HISTORY_PERIODS_CTE = """
periods AS (
    SELECT s.scope, CAST(g.m AS DATE) AS period_start, CAST(last_day(g.m) AS DATE) AS period_end
    FROM (SELECT DISTINCT scope FROM scopes) s,
         (SELECT unnest(generate_series(CAST(date_trunc('month', min(imported)) AS DATE),
                                        CAST(date_trunc('month', max(imported)) AS DATE), INTERVAL 1 MONTH)) AS m
          FROM device_reports) g
)"""

MONTHLY_HISTORY_SQL = "WITH " + ",".join(
    [HISTORY_PERIODS_CTE, SCOPED_DRIVERS_CTE, SPANS_CTE, LOCK_EVENTS_CTE, ACTIVITY_CTE]) + """
SELECT p.scope, p.period_start AS month_start,
       count(a.section) FILTER (WHERE a.section = 'installs') AS installs,
       count(a.section) FILTER (WHERE a.section = 'removals') AS removals,
       count(a.section) FILTER (WHERE a.section = 'downloads') AS downloads,
       count(a.section) FILTER (WHERE a.section = 'lock_codes') AS lock_codes
FROM periods p LEFT JOIN activity a ON a.scope = p.scope AND a.period_start = p.period_start
GROUP BY ALL"""

LOCK_RATE_BY_DEALER_SQL = "WITH " + LOCK_EVENTS_CTE + """,
service AS (
    SELECT DISTINCT report_id, driver_id, CAST(date_trunc('month', imported) AS DATE) AS month_start
    FROM device_reports
    WHERE imported IS NOT NULL AND lower(rtrim(report_type)) = 'details'
      AND comment IS NOT NULL AND NOT contains(lower(comment), 'server side removal detected')
)
SELECT d.dealer_id, s.month_start, count(*) AS downloads, count(l.report_id) AS locked,
       count(l.report_id) / count(*) AS lock_share
FROM service s JOIN drivers d ON d.driver_id = s.driver_id
LEFT JOIN last_lock l ON l.report_id = s.report_id
GROUP BY ALL"""
