"""A report's first run against a rerun, on a few made-up rows with results worked out by hand."""

import datetime as dt

from fleetreport.plans.run_diff import report_run_diff
from fleetreport.sources.tables import history_from_rows, tables_from_rows


def at(month, day, hour=9):
    return dt.datetime(2024, month, day, hour)


LOCK = "2D,Lock,d,t,E,a,b,c"
UPLOADS = [
    (1, 1, at(2, 10), "Details", "ok", None), (2, 1, at(2, 5), "Details", "ok", LOCK),  # 2 arrives in March
    (3, 2, at(2, 20), "Summary", None, None), (4, 2, at(3, 9), "Summary", None, None),  # no removal after all
    (5, 3, at(2, 21), "Summary", None, None),  # removal either way
    (6, 4, at(2, 22), "Summary", None, None),  # gave the device back only in March
    (7, 5, at(2, 23), "Summary", None, None),  # got a device in March
    (8, 6, at(2, 24), "Summary", None, None),  # all that is known of the driver came late
]
RECEIPTS = [(1, at(2, 10), None), (2, at(3, 1, 0), None), (3, at(2, 20), None), (5, at(2, 29, 23), None),
            (6, at(2, 22), None), (7, at(2, 23), None), (8, at(3, 2), None)]


def test_rows_that_came_and_went(spark):
    t = tables_from_rows(
        spark, device_reports=UPLOADS + UPLOADS[:2],
        drivers=[(i, 10, 100, f"D{i}", str(i), None) for i in range(1, 7)], dealers=[(10, "Birch", 5)],
        distributors=[(5, "North")], scopes=[("tn", 100, None, None)],
        driver_items=[(1, 1, 1, "S1", at(1, 1)), (2, None, 1, "S2", at(1, 1)), (3, 5, 1, "S3", at(3, 5))],
        report_requests=[("tn", "monthly", dt.date(2024, 3, 1))] * 2 + [("no", "monthly", dt.date(2024, 3, 1))])
    h = history_from_rows(spark, upload_receipts=RECEIPTS, item_assignments=[
        (1, 1, 1, at(1, 1), None), (2, 2, 4, at(1, 1), at(3, 1, 0)), (3, 3, 5, at(3, 5), None)])
    rows = report_run_diff(t, h).select("section", "change", "cause", "driver_id", "report_id", "activity_date").collect()
    day = lambda d: dt.date(2024, 2, d)
    assert sorted(map(tuple, rows), key=str) == sorted([
        ("installs", "dropped", "uploads", 1, None, day(10)), ("installs", "added", "uploads", 1, None, day(5)),
        ("downloads", "added", "uploads", 1, 2, day(5)), ("lock_codes", "added", "uploads", 1, 2, day(5)),
        ("removals", "dropped", "uploads", 2, None, day(20)),
        ("removals", "added", "items", 4, None, day(22)), ("removals", "dropped", "items", 5, None, day(23)),
        ("installs", "added", "uploads", 6, None, day(24)), ("removals", "added", "uploads", 6, None, day(24))], key=str)
