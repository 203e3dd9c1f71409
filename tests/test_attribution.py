"""Uploads under the right driver and events from many logs, on a few made-up rows with results worked out by hand."""

import datetime as dt

from fleetreport.operators import attribution, event_history
from fleetreport.session import materialize
from fleetreport.sources.tables import UPLOAD_SCHEMA, history_from_rows, tables_from_rows


def day(month, day, hour=9):
    return dt.datetime(2024, month, day, hour)


def test_uploads_go_to_the_holder(spark, scratch):
    uploads = [(1, 1, day(1, 5)), (2, 1, day(2, 5)), (2, 1, day(2, 5)), (3, 1, day(3, 5)), (4, 1, day(4, 5)), (5, 1, None),
               (6, 1, day(1, 5)), (7, 1, day(1, 5)), (8, 1, day(1, 5)), (9, 9, day(2, 1)), (10, 1, day(1, 5))]
    source = f"{scratch}/uploads"
    spark.createDataFrame([(*row, "Details", "note", "log") for row in uploads], UPLOAD_SCHEMA).write.parquet(source)
    t = tables_from_rows(spark, driver_items=[(100, 1, 1, "S1", day(1, 1)), (101, 1, 1, "S1", day(1, 1)), (102, 1, 2, "CAM", day(1, 1))])
    t = t.replace(device_reports=spark.read.schema(UPLOAD_SCHEMA).parquet(source))
    h = history_from_rows(
        spark,
        item_assignments=[(1, 100, 1, day(1, 1), day(2, 1)), (2, 100, 2, day(2, 1), day(4, 1)), (3, 101, 2, day(2, 1), day(4, 1)),
                          (4, 101, 3, day(3, 1), day(4, 1)), (5, 102, 5, day(1, 1), None)],
        upload_receipts=[(1, day(1, 5), "S1"), (2, day(2, 5), "S1"), (3, day(3, 5), "S1"), (4, day(4, 5), "S1"), (5, day(4, 5), "S1"),
                         (6, day(1, 5), None), (7, day(1, 5), "s1"), (8, day(1, 5), "CAM"), (9, day(2, 1), "S1")])
    attributed = materialize(attribution.upload_reattribution(t, h))
    found = {row["report_id"]: (row["sent_driver_id"], row["driver_id"], row["basis"]) for row in attributed.collect()}
    assert found == {1: (1, 1, "confirmed"), 2: (1, 2, "moved"), 3: (1, 1, "ambiguous"), 4: (1, 1, "unassigned"),
                     5: (1, 1, "unknown"), 6: (1, 1, "unknown"), 7: (1, 1, "unknown"), 8: (1, 1, "unknown"),
                     9: (9, 2, "moved"), 10: (1, 1, "unknown")}

    attribution.write_corrected_uploads(t, attributed, f"{scratch}/corrected")
    corrected = spark.read.parquet(f"{scratch}/corrected")
    assert corrected.columns == UPLOAD_SCHEMA.fieldNames()
    drivers = {1: 1, 2: 2, 9: 2}
    want = {(report, drivers.get(report, 1), imported, "Details", "note", "log") for report, _, imported in uploads}
    rows = [tuple(row) for row in corrected.collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_an_event_in_several_logs_is_one(spark):
    ignition = "1A,Start,02/29/24, 23:59:59 ,7,a,,c"
    t = tables_from_rows(spark, device_reports=[
        (5, 1, day(3, 1), None, None, f"{ignition}\r\n{ignition}\n1A,start,02/29/24,23:59:59,7,a,,c"),
        (3, 1, None, None, None, ignition), (3, 1, None, None, None, ignition), (4, 2, day(3, 1), None, None, ignition),
        (6, 1, day(3, 1), None, None, "1A,Start,02/29/24,23:59:59,7,a\n1A,Start,02/29/24,23:59:59,7,a,,"),
        (7, 1, day(3, 1), None, None, "X,e,02/29/23,10:00:00\nX,e,2/28/23,10:00:00\nX,e,02/28/23,24:00:00\n"
                                      "X,e,02/28/23,10:00:60\nX,e\n,,2023-02-28,10:00:00\nX,e,02/28/23 10:00:00,"),
        (8, 1, day(3, 1), None, None, None), (9, 1, day(3, 1), None, None, "")])
    found = {tuple(row) for row in event_history.device_event_history(t).drop("event_time", "event_code").collect()}
    assert found == {(1, "1A", "Start", "a", "", "c", 3, 2), (1, "1A", "start", "a", "", "c", 5, 1),
                     (2, "1A", "Start", "a", "", "c", 4, 1), (1, "1A", "Start", "a", None, None, 6, 1),
                     (1, "1A", "Start", "a", "", "", 6, 1)}
    times = event_history.device_event_history(t).select("event_time").distinct().collect()
    assert [row[0] for row in times] == [dt.datetime(2024, 2, 29, 23, 59, 59)]
    undated = event_history.undated_events(t).select("report_id", "line_no").collect()
    assert sorted(map(tuple, undated)) == [(7, line) for line in range(1, 8)]
