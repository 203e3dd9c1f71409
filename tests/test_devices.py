"""Devices over time on a few made-up rows, with results worked out by hand."""

import datetime as dt

import pytest

from fleetreport.operators import devices
from fleetreport.sources.tables import history_from_rows, tables_from_rows


def day(month, day, hour=9):
    return dt.datetime(2024, month, day, hour)


@pytest.fixture(scope="module")
def tables(spark):
    t = tables_from_rows(
        spark,
        drivers=[(1, 10, 1, "A", "1", None), (2, 10, 1, "B", "2", None), (3, None, 1, "C", "3", None),
                 (4, 10, 1, "D", "4", None), (5, 10, 1, "E", "5", None), (6, 10, 1, "F", "6", None)],
        driver_items=[(100, 1, 1, "S1", day(1, 1)), (101, 1, 1, "S1", day(1, 1)),  # one device entered twice
                      (200, 1, 1, "S2", day(3, 1)), (300, None, 1, "S3", day(1, 1)), (400, 1, 2, "CAM", day(1, 1))],
        device_reports=[
            (1, 1, day(1, 5), "Details", None, None),
            (2, 1, day(3, 1, 8), "Details", None, None),    # from the new device an hour before it was handed out
            (3, 1, day(3, 1, 10), "Details", None, None), (3, 1, day(3, 1, 10), "Details", None, None),
            (4, 2, day(3, 2), "Details", None, None),       # driver 2 sends with driver 1's device
            (5, 2, day(3, 5), "Details", None, None),
            (6, 2, day(6, 1), "Details", None, None),       # after it came back
            (7, 2, day(6, 2), "Details", None, None),       # no such device
            (8, 3, None, "Details", None, None), (9, 5, day(2, 1), "Details", None, None)])
    h = history_from_rows(
        spark,
        item_assignments=[(1, 100, 1, day(1, 1), day(2, 20)), (2, 101, 1, day(1, 1), day(2, 20)),
                          (3, 200, 1, day(3, 1), day(5, 1)), (4, 400, 4, day(1, 1), None),
                          (5, 300, 5, day(1, 1), day(1, 20)), (6, 300, 6, day(4, 1), None),
                          (7, 300, 4, day(4, 1), day(3, 1))],  # ends before it begins
        upload_receipts=[(1, day(1, 5), "S1"), (2, day(3, 1), "S2"), (3, day(3, 1), "S2"), (4, day(3, 2), "S2"),
                         (5, day(3, 5), "S2"), (6, day(6, 1), "S2"), (7, day(6, 2), "s2"), (9, day(2, 1), None)])
    return t, h


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_mismatches(tables):
    assert rows(devices.device_mismatches(*tables)) == [
        (1, "S2", "unassigned", 1, day(3, 1, 8), day(3, 1, 8), []),
        (2, "S2", "other_driver", 2, day(3, 2), day(3, 5), [1]),
        (2, "S2", "unassigned", 1, day(6, 1), day(6, 1), []),
        (2, "s2", "unknown_device", 1, day(6, 2), day(6, 2), [])]


def test_swaps(tables):
    assert rows(devices.device_swaps(*tables)) == [(3, 1, dt.date(2024, 3, 1), "S1", "S2", 10, day(3, 1, 10))]


def test_swaps_to_a_device_that_comes_back(spark):
    # made up: driver 1 goes from A to B and back, twice on one day; nothing is sent between some of the swaps
    items = [(1, None, 1, "A", day(1, 1)), (2, None, 1, "B", day(1, 1))]
    handed = [(1, 1, 1, day(1, 1), None), (2, 2, 1, day(2, 1), None), (3, 1, 1, day(3, 1), None),
              (4, 2, 1, day(4, 1, 8), None), (5, 1, 1, day(4, 1, 10), None), (6, 2, 1, day(4, 1, 12), None),
              (7, 1, 1, day(5, 1), None), (8, 2, None, day(5, 1), None), (9, 2, 1, None, None)]
    sent = [(1, 1, day(4, 1, 7), "B"), (2, 1, day(4, 1, 12), "B"), (3, 1, day(4, 1, 13), "B"), (4, 1, day(3, 1, 8), "A"),
            (5, 1, day(4, 1, 11), "A"), (6, 2, day(5, 2), "A"), (7, 1, None, "A"), (8, None, day(5, 2), "A")]
    t = tables_from_rows(spark, driver_items=items,
                         device_reports=2 * [(i, driver, when, "Details", None, None) for i, driver, when, _ in sent])
    h = history_from_rows(spark, item_assignments=handed, upload_receipts=[(i, day(6, 1), device) for i, _, _, device in sent])
    found = {r.assignment_id: r.first_upload for r in devices.device_swaps(t, h).collect()}
    # the hand-over without a time counts as the first, with B
    assert found == {1: day(3, 1, 8), 2: day(4, 1, 7), 3: day(4, 1, 11), 4: day(4, 1, 12), 5: day(4, 1, 11),
                     6: day(4, 1, 12), 7: None}


def test_audit(tables):
    d = lambda month, day: dt.date(2024, month, day)
    assert rows(devices.lifecycle_audit(*tables)) == [
        (1, 10, d(1, 5), d(3, 1), d(1, 1), d(5, 1), 4, 61, "closed"),
        (2, 10, d(3, 2), d(6, 2), None, None, None, None, "no_device"),
        (5, 10, d(2, 1), d(2, 1), d(1, 1), d(1, 20), 31, -12, "sent_after_return"),
        (6, 10, None, None, d(4, 1), None, None, None, "no_upload")]
