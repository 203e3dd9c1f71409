"""History and data-quality queries on a few made-up rows, with results worked out by hand."""

import datetime as dt

import pytest

from fleetreport.operators import dealers, device_logs, lifecycle, quality, trends
from fleetreport.sources.tables import tables_from_rows


def _day(month, day, hour=9):
    return dt.datetime(2024, month, day, hour)


UPLOADS = [
    (1, 1, _day(1, 1), "Details", "ok", None),
    (1, 1, _day(1, 1), "Details", "ok", None),     # delivered twice
    (2, 1, _day(1, 1), "Details", "ok", None),     # equal to upload 1 but for its id
    (3, 2, _day(1, 10), "Summary", "Server side removal detected", None),
    (4, 2, _day(1, 12), "details ", None, None),   # two days after the notice
    (5, 1, _day(1, 5), None, "ok", None),          # a week older than the upload before it
    (6, 9, _day(3, 31), "Summary", None, None),    # unknown driver
    (7, 3, None, "Details", "ok", None),
]
DRIVERS = [(1, 10, 100, "A", "1", None), (2, 10, None, "B", "2", None), (3, 77, 100, "C", "3", None)]
DEALERS = [(10, "Birch", 5), (11, "Alder", 99)]
ITEMS = [(1, 1, 1, "S1", _day(1, 1)), (2, 8, 1, "S2", _day(1, 1)), (3, None, 1, "S3", _day(1, 1))]

EXPECTED = {
    lifecycle.driver_upload_span: ("driver_id first_date last_date upload_count", [
        (1, dt.date(2024, 1, 1), dt.date(2024, 1, 5), 3),
        (2, dt.date(2024, 1, 10), dt.date(2024, 1, 12), 2),
        (9, dt.date(2024, 3, 31), dt.date(2024, 3, 31), 1)]),
    trends.program_durations: ("dealer_id drivers mean_days max_days completed", [(10, 2, 3.0, 4, 1)]),
    trends.overdue_services: ("driver_id dealer_id last_download_date days_since", [(1, 10, dt.date(2024, 1, 1), 90)]),
    trends.upload_volume_daily: ("upload_date dealer_id uploads drivers", [
        (dt.date(2024, 1, 1), 10, 2, 1), (dt.date(2024, 1, 5), 10, 1, 1), (dt.date(2024, 1, 10), 10, 1, 1),
        (dt.date(2024, 1, 12), 10, 1, 1), (dt.date(2024, 3, 31), None, 1, 1)]),
    quality.orphan_references: ("check_name offending_rows example_id", [
        ("dealer_distributor_missing", 1, 11), ("driver_dealer_missing", 1, 3), ("driver_territory_null", 1, 2),
        ("item_driver_missing", 2, 2), ("upload_driver_missing", 1, 6), ("upload_imported_null", 1, 7)]),
    quality.duplicate_uploads: ("report_id kind copies identical", [
        (1, "redelivered", 2, True), (1, "twin", 2, True), (2, "twin", 2, True)]),
    quality.late_arrivals: ("report_id high_water lateness_seconds", [(5, _day(1, 12), 7 * 24 * 3600)]),
    quality.report_type_profile: ("report_type uploads is_download_type removal_notices null_comments", [
        ("Details", 3, True, 0, 0), ("Summary", 2, False, 1, 1), ("details ", 1, True, 0, 1), (None, 1, False, 0, 0)]),
    quality.removal_notice_check: ("driver_id notice_report_id later_uploads", [(2, 3, 1)]),
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_worked_example(spark, query):
    tables = tables_from_rows(spark, device_reports=UPLOADS, drivers=DRIVERS, dealers=DEALERS,
                              distributors=[(5, "North")], driver_items=ITEMS)
    columns, want = EXPECTED[query]
    assert sorted(map(tuple, query(tables).select(*columns.split()).collect()), key=str) == sorted(want, key=str)


LOG = "2D,Lock,d,t,E,a,b,c\n2D,Unlock\n1A,Start,d,t,E,a,b,c,extra"
HISTORY = [
    (1, 1, _day(1, 10), "Details", "ok", LOG),
    (1, 1, _day(1, 10), "Details", "ok", LOG),     # delivered twice
    (2, 2, _day(2, 5), "Summary", "ok", None),
    (3, 2, _day(2, 29), "Summary", "ok", None),    # last day of its month
    (4, 1, _day(3, 31), "Summary", "ok", None),
]
SIMILAR_DEALERS = [(10, "Birch", 5), (12, "BIRCH ", 6), (13, "A" * 31 + "x", 5), (14, "A" * 31 + "y", 5), (15, None, 5)]
JANUARY, FEBRUARY = dt.date(2024, 1, 1), dt.date(2024, 2, 1)

EXPECTED_OF_HISTORY = {
    trends.installed_base_by_month: ("dealer_id month_end drivers_in_service", [
        (10, dt.date(2024, 1, 31), 1), (10, dt.date(2024, 2, 29), 2), (10, dt.date(2024, 3, 31), 1)]),
    trends.install_cohort_retention: ("install_month months_after cohort_size retained", [
        (JANUARY, 0, 1, 1), (JANUARY, 1, 1, 1), (JANUARY, 2, 1, 1), (FEBRUARY, 0, 1, 1), (FEBRUARY, 1, 1, 0)]),
    trends.territory_monthly_activity: ("territory_id month_start installs removals downloads", [
        (100, JANUARY, 1, 0, 1), (None, FEBRUARY, 1, 1, 0)]),
    device_logs.log_code_profile: ("code line_count upload_count short_lines long_lines", [
        ("1A", 1, 1, 0, 1), ("2D", 2, 1, 1, 0)]),
    device_logs.lock_event_trend: ("month_start event lock_lines uploads drivers", [
        (JANUARY, "Lock", 1, 1, 1), (JANUARY, "Unlock", 1, 1, 1)]),
    dealers.dealer_name_groups: ("name_key dealer_ids names distributor_count", [
        ("birch", [10, 12], ["BIRCH ", "Birch"], 2)]),
    dealers.dealer_labels: ("dealer_id dealer_label label_collides", [
        (10, "Birch", False), (12, "BIRCH ", False), (13, "A" * 31, True), (14, "A" * 31, True)]),
}


@pytest.mark.parametrize("query", EXPECTED_OF_HISTORY, ids=lambda query: query.__name__)
def test_worked_example_of_history(spark, query):
    tables = tables_from_rows(spark, device_reports=HISTORY, drivers=DRIVERS, dealers=SIMILAR_DEALERS,
                              driver_items=ITEMS)
    columns, want = EXPECTED_OF_HISTORY[query]
    assert sorted(map(tuple, query(tables).select(*columns.split()).collect()), key=str) == sorted(want, key=str)
