"""Each report operator on the hand-written tables, with results worked out by hand."""

import datetime as dt

from fleetreport.operators.activity import active_dealers, report_activity, section_counts
from fleetreport.operators.downloads import downloads, lock_codes
from fleetreport.operators.lifecycle import blocked_removals, installs, removals
from fleetreport.operators.periods import report_periods
from fleetreport.operators.scopes import scoped_drivers
from fleetreport.plans.manifest import report_manifest
from fleetreport.plans.reports import dealer_roster, distributor_daily_report, state_dealer_report, state_flat_report
from tests.fixtures import AS_OF, golden_tables

D = dt.date


def monthly(spark, scope="tn"):
    return golden_tables(spark, [(scope, "monthly", AS_OF)])


def test_scope_membership(spark):
    t = golden_tables(spark, [])
    got = {(r.scope, r.driver_id) for r in scoped_drivers(t).collect()}
    # driver 5's dealer has no distributor; driver 7 is in il's territory but not its dealer
    assert got == {("tn", 1), ("tn", 2), ("tn", 3), ("tn", 4), ("il", 6),
                   ("ads60", 1), ("ads60", 2), ("ads60", 3), ("ads60", 4), ("ads60", 7), ("ads30", 6)}


def test_installs(spark):
    rows = installs(monthly(spark)).orderBy("company_name", "install_date", "full_name").collect()
    assert [(r.company_name, r.full_name, r.install_date, r.sub_dealer) for r in rows] == [
        ("Zenith", "D1", D(2024, 2, 1), "North"), ("Zenith", "D4", D(2024, 2, 10), "North")]


def test_installs_dealer_restricted_scope(spark):
    rows = installs(monthly(spark, "il")).collect()
    assert [(r.company_name, r.full_name, r.install_date) for r in rows] == [("Lakeside", "D6", D(2024, 2, 20))]


def test_removals(spark):
    rows = removals(monthly(spark)).orderBy("company_name", "removal_date").collect()
    assert [(r.company_name, r.full_name, r.removal_date) for r in rows] == [
        ("Birch", "D2", D(2024, 2, 29)), ("Zenith", "D4", D(2024, 2, 10))]


def test_blocked_removals(spark):
    t = golden_tables(spark, [("ads60", "monthly", AS_OF)])
    rows = blocked_removals(t).orderBy("driver_id").collect()
    # drivers 1 and 7 last uploaded in February but still hold devices; driver 3 uploads in March
    assert [(r.driver_id, r.items, r.serial_numbers) for r in rows] == [(1, 2, ["S1", "S2"]), (7, 1, ["S6"])]


def test_downloads(spark):
    rows = downloads(monthly(spark)).orderBy("company_name", "download_date", "report_id").collect()
    assert [(r.company_name, r.full_name, r.report_id, r.comment) for r in rows] == [
        ("Alder", "D3", 31, ""), ("Alder", "D3", 32, ""), ("Zenith", "D1", 10, "a b")]


def test_lock_codes(spark):
    rows = lock_codes(monthly(spark)).orderBy("company_name").collect()
    assert [(r.company_name, r.report_id, r.service_date, r.lock_code) for r in rows] == [
        ("Alder", 31, D(2024, 2, 15), "      "), ("Zenith", 10, D(2024, 2, 1), "Unlock d0 t0 E2 x,y z w")]


def test_active_dealers_and_counts(spark):
    t = monthly(spark)
    activity = report_activity(t)
    got = [(r.company_name, r.first_section, r.dealer_ord)
           for r in active_dealers(activity).orderBy("dealer_ord").collect()]
    assert got == [("Zenith", "installs", 1), ("Birch", "removals", 2), ("Alder", "downloads", 3)]
    counts = {r.name_key: (r.installs, r.removals, r.downloads, r.lock_codes)
              for r in section_counts(activity).collect()}
    assert counts == {"zenith": (2, 1, 1, 1), "birch": (0, 1, 0, 0), "alder": (0, 0, 2, 1)}


def test_dealer_report_order(spark):
    rows = state_dealer_report(monthly(spark)).orderBy("dealer_ord", "section_ord", "row_ord").collect()
    got = [(r.dealer_label, r.dealer_ord, r.section, r.row_ord, r.full_name) for r in rows]
    assert got == [
        ("Zenith", 1, "installs", 1, "D1"), ("Zenith", 1, "installs", 2, "D4"),
        ("Zenith", 1, "removals", 1, "D4"), ("Zenith", 1, "lock_codes", 1, "D1"),
        ("Zenith", 1, "downloads", 1, "D1"),
        ("Birch", 2, "removals", 1, "D2"),
        ("Alder", 3, "lock_codes", 1, "D3"), ("Alder", 3, "downloads", 1, "D3"), ("Alder", 3, "downloads", 2, "D3"),
    ]


def test_flat_report_sections(spark):
    rows = state_flat_report(monthly(spark)).orderBy("section_ord", "row_ord").collect()
    got = [(r.section, r.row_ord, r.company_name, r.full_name) for r in rows]
    assert got == [
        ("installs", 1, "Zenith", "D1"), ("installs", 2, "Zenith", "D4"),
        ("removals", 1, "Birch", "D2"), ("removals", 2, "Zenith", "D4"),
        ("downloads", 1, "Alder", "D3"), ("downloads", 2, "Alder", "D3"), ("downloads", 3, "Zenith", "D1"),
        ("lock_codes", 1, "Alder", "D3"), ("lock_codes", 2, "Zenith", "D1"),
    ]


def test_distributor_report_placeholders(spark):
    t = golden_tables(spark, [("ads60", "daily", AS_OF), ("ads30", "daily", AS_OF)])
    assert [r.company_name for r in dealer_roster(t).where("scope = 'ads60'").orderBy("roster_ord").collect()] == [
        "Alder", "Birch", "Idle", "Zenith"]
    rows = distributor_daily_report(t).collect()
    ads60 = [r for r in rows if r.scope == "ads60"]
    assert len(ads60) == 12
    real = [(r.company_name, r.section, r.full_name) for r in ads60 if not r.is_placeholder]
    assert real == [("Birch", "removals", "D2")]
    assert all(r.full_name == "No data" and r.driver_id is None and r.row_ord == 1 for r in ads60 if r.is_placeholder)
    ads30 = [r for r in rows if r.scope == "ads30"]
    assert len(ads30) == 3 and all(r.is_placeholder for r in ads30)


def test_manifest_has_data_rules(spark):
    t = golden_tables(spark, [("az", "monthly", AS_OF), ("ads30", "daily", AS_OF), ("tn", "weekly", AS_OF)])
    periods = report_periods(t)
    rows = {(r.layout, r.scope): r for r in report_manifest(t, periods, report_activity(t, periods)).collect()}
    assert set(rows) == {("dealer", "az"), ("flat", "az"), ("distributor", "ads30"), ("dealer", "tn"), ("flat", "tn")}
    assert not rows[("dealer", "az")].has_data and not rows[("flat", "az")].has_data
    assert rows[("distributor", "ads30")].has_data
    tn = rows[("dealer", "tn")]
    assert tn.file_stem == "08_2024_tn"
    assert tn.summary == "Report Type: Weekly | Date: 02/19/2024 to 02/25/2024 | Week: 08 | Year: 2024 | State: TN"
    assert rows[("flat", "tn")].summary.startswith("Report Type: Weekly Old Style | ")
    assert rows[("distributor", "ads30")].summary == "Report Type: South Distribution Daily Activity Report | Date: 02/29/2024"
    assert rows[("flat", "az")].summary.startswith("Report Type: Monthly Old Style | Date: 02/01/2024 to 02/29/2024 | Month: February")
