"""Hand-written tables in which each row exercises one rule of the reports.

All names, licence numbers and logs are made up for the tests.
"""

import datetime as dt

from fleetreport.sources.tables import tables_from_rows


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


DISTRIBUTORS = [(106, "North Distribution"), (117, "South Distribution")]
DEALERS = [
    (1, "Zenith", 106),
    (2, "Birch", 106),
    (3, "Alder", 106),
    (4, "Idle", 106),        # no drivers
    (5, "Orphan", 999),      # no distributor row
    (553, "Lakeside", 117),
]
DRIVERS = [
    (1, 1, 107, "D1", "0001", "North"),
    (2, 2, 107, "D2", "0002", None),
    (3, 3, 107, "D3", "0003", "East"),
    (4, 1, 107, "D4", "0004", "North"),
    (5, 5, 107, "D5", "0005", None),
    (6, 553, 21, "D6", "0006", None),
    (7, 2, 21, "D7", "0007", None),
]
ITEMS = [
    (1, 1, 1, "S1", ts("2023-01-01 00:00:00")),
    (2, 1, 1, "S2", ts("2023-01-01 00:00:00")),
    (3, 2, 2, "S3", ts("2023-01-01 00:00:00")),
    (4, None, 1, "S4", ts("2023-01-01 00:00:00")),
    (5, 6, 1, "S5", ts("2023-01-01 00:00:00")),
    (6, 7, 1, "S6", ts("2023-01-01 00:00:00")),
]
UPLOADS = [
    # first instant of the period; the later of two lock lines wins
    (10, 1, ts("2024-02-01 00:00:00"), "Details", "a\nb",
     '2D,Lock,d1,t1,E1,p,q,r\n 2 D,Unlock,d0,t0,E2,"x,y",z,w'),
    # last second of the period; a removal notice is not a download
    (20, 2, ts("2024-01-10 09:00:00"), "Details", "ok", None),
    (21, 2, ts("2024-02-29 23:59:59"), "Details", "Server side removal detected", "2D,Lock,d,t,E,a,b,c"),
    # active before and after the period; two identical downloads inside it
    (30, 3, ts("2024-01-31 23:59:59"), "Details", "ok", None),
    (31, 3, ts("2024-02-15 10:00:00"), "details", "", "2D"),
    (32, 3, ts("2024-02-15 11:00:00"), "Details", "", "2d,Lock"),
    (33, 3, ts("2024-03-01 00:00:00"), "Summary", "ok", None),
    # both an install and a removal; the NULL comment rules out a download
    (40, 4, ts("2024-02-10 12:00:00"), "Details", None, "2D,Lock,d,t,E,a,b,c"),
    (50, 5, ts("2024-02-12 12:00:00"), "Details", "ok", None),
    (60, 6, ts("2024-02-20 12:00:00"), "Summary", "ok", None),
    (70, 7, ts("2024-02-21 12:00:00"), "Summary", "ok", None),
]
SCOPES = [
    ("tn", 107, None, None),
    ("az", 17, None, None),
    ("il", 21, 553, None),
    ("ads60", None, None, 106),
    ("ads30", None, None, 117),
]
AS_OF = dt.date(2024, 3, 1)


def golden_tables(spark, requests):
    return tables_from_rows(
        spark, device_reports=UPLOADS, drivers=DRIVERS, dealers=DEALERS, distributors=DISTRIBUTORS,
        driver_items=ITEMS, scopes=SCOPES, report_requests=requests)
