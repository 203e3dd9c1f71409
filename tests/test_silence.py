"""Alerts for silent drivers as uploads arrive file by file, restarts included."""

import datetime as dt
import os

from fleetreport.sources.tables import UPLOAD_SCHEMA, tables_from_rows
from fleetreport.streaming import silence


def at(day, minute=0):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day, minutes=minute)


# made-up uploads: (report, driver, day) of each arriving file
FILES = [
    [(1, 1, at(0)), (2, 2, at(0)), (3, 9, at(5)), (4, 3, None)],
    [(5, 9, at(60))],                    # exactly the limit: nobody is silent yet
    [(6, 9, at(60, 59))],                 # drivers 1 and 2 fall silent without sending anything
    [(7, 2, at(0, 58)), (8, 2, at(0, 58))],    # late, and still silent: the alert tells the newer upload
    [(9, 1, at(50)), (5, 9, at(60))],    # driver 1 is back
    [(10, 5, at(130))],                  # driver 1 again; 5 holds no device, 9 neither
]
EXPECTED = [[], [], [(1, at(0), 1), (2, at(0), 2)], [(1, at(0), 1), (2, at(0, 58), 8)], [(2, at(0, 58), 8)],
            [(1, at(50), 9), (2, at(0, 58), 8)]]


def test_alerts_rise_and_clear(spark, scratch):
    t = tables_from_rows(spark, driver_items=[(i, i, 1, f"S{i}", at(0)) for i in (1, 2, 3)] + [(9, 9, 2, "CAM", at(0))])
    for i, (rows, expected) in enumerate(zip(FILES, EXPECTED)):
        uploads = [(*row, "Summary", None, None) for row in rows]
        spark.createDataFrame(uploads, UPLOAD_SCHEMA).coalesce(1).write.parquet(f"{scratch}/incoming/part{i}")
        silence.stream_silent_drivers(spark, f"{scratch}/incoming/*", t, f"{scratch}/sink", f"{scratch}/ck")
        found = sorted(map(tuple, silence.read_silent_drivers(spark, f"{scratch}/sink").collect()))
        assert found == expected, i

    # all files in two batches, from the start
    silence.stream_silent_drivers(spark, f"{scratch}/incoming/*", t, f"{scratch}/again", f"{scratch}/ck2", max_files_per_trigger=4)
    found = sorted(map(tuple, silence.read_silent_drivers(spark, f"{scratch}/again").collect()))
    assert found == EXPECTED[-1]
    assert os.path.isdir(f"{scratch}/again/alerts/batch_id=1")
