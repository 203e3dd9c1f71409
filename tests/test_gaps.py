"""Pauses between a driver's consecutive uploads, on hand-built rows."""

import datetime as dt

from fleetreport.operators.trends import upload_gaps
from fleetreport.sources.tables import tables_from_rows


def _u(report_id, driver_id, day, hour=9):
    ts = None if day is None else dt.datetime(2024, 1, 1, hour) + dt.timedelta(days=day)
    return (report_id, driver_id, ts, "Summary", None, None)


UPLOADS = [
    _u(1, 7, 0), _u(2, 7, 1), _u(2, 7, 1),        # a redelivered copy counts once
    _u(3, 7, 40),                                   # 39 days after the previous upload: a pause
    _u(4, 7, 70),                                   # exactly 30 days: not over the limit
    _u(5, 7, None),                                 # no time: ignored
    _u(6, 7, 110, 8), _u(7, 7, 110, 8),             # 40 days; equal times, ordered by report id
    _u(8, 9, 0), _u(9, 9, 100),                     # a driver missing from the driver table
]
DRIVERS = [(7, 50, 1, "A", "1", None)]


def test_pauses_over_the_limit(spark):
    t = tables_from_rows(spark, device_reports=UPLOADS, drivers=DRIVERS)
    rows = sorted((r.driver_id, r.dealer_id, r.previous_report_id, r.report_id, r.gap_days)
                  for r in upload_gaps(t, min_gap_days=30).collect())
    assert rows == [(7, 50, 2, 3, 39), (7, 50, 4, 6, 40), (9, None, 8, 9, 100)]
