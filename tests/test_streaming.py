"""Streaming jobs: restart without loss or repeats, late and redelivered uploads, idempotent merges."""

import datetime as dt
import os

from pyspark.sql import types as T

from fleetreport.sources import ingest
from fleetreport.sources.tables import UPLOAD_SCHEMA
from fleetreport.streaming import downloads as sd
from fleetreport.streaming import hourly, upsert
from tests.fixtures import DEALERS, DRIVERS


def ts(s):
    return dt.datetime.fromisoformat(s)


# Uploads arriving in three files, made up for the test.  File 2 redelivers
# report 2 and brings a late upload (4) timed before everything else; file 3
# redelivers report 1 again.
FILES = [
    [(1, 1, ts("2024-02-01 10:00:00"), "Details", "ok", "2D,Lock"),
     (2, 2, ts("2024-02-01 10:30:00"), "details ", "a\nb", None),
     (3, 3, ts("2024-02-01 11:00:00"), "Summary", "ok", "2D,x")],
    [(2, 2, ts("2024-02-01 10:30:00"), "details ", "a\nb", None),
     (4, 1, ts("2024-01-15 08:00:00"), "DETAILS", "late", "1A\n2D,Late,d\n"),
     (5, 99, ts("2024-02-02 09:00:00"), "Details", "unknown driver", "2D,u")],
    [(1, 1, ts("2024-02-01 10:00:00"), "Details", "ok", "2D,Lock"),
     (6, 2, ts("2024-02-01 10:45:00"), "Details", "Server side removal detected", "2D,r")],
]


def _write_file(spark, folder, i, rows):
    spark.createDataFrame(rows, UPLOAD_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def _source(spark, scratch, files):
    src = os.path.join(scratch, "incoming")
    for i, rows in files:
        _write_file(spark, src, i, rows)
    return src + "/*"


def test_downloads_stream_restarts_without_repeats(spark, scratch):
    drivers = spark.createDataFrame(DRIVERS, "driver_id long, dealer_id long, territory_id long, full_name string, "
                                             "license_number string, employer_name string")
    dealers = spark.createDataFrame(DEALERS, "dealer_id long, company_name string, distributor_id long")
    sink, ck = os.path.join(scratch, "sink"), os.path.join(scratch, "ck")
    src = _source(spark, scratch, [(0, FILES[0]), (1, FILES[1])])
    sd.stream_downloads(spark, src, drivers, dealers, sink, ck, max_files_per_trigger=1)
    _write_file(spark, os.path.join(scratch, "incoming"), 2, FILES[2])
    sd.stream_downloads(spark, src, drivers, dealers, sink, ck, max_files_per_trigger=1)
    sd.stream_downloads(spark, src, drivers, dealers, sink, ck, max_files_per_trigger=1)
    rows = sorted((r.report_id, r.company_name, r.comment) for r in sd.read_downloads(spark, sink).collect())
    assert rows == [(1, "Zenith", "ok"), (2, "Birch", "a b"), (4, "Zenith", "late")]


def test_lock_alerts_stream(spark, scratch):
    sink, ck = os.path.join(scratch, "sink"), os.path.join(scratch, "ck")
    src = _source(spark, scratch, list(enumerate(FILES)))
    sd.stream_lock_alerts(spark, src, sink, ck, max_files_per_trigger=1)
    rows = sorted((r.report_id, r.lock_text) for r in sd.read_alerts(spark, sink).collect())
    assert rows == [(1, "Lock      "), (4, "Late d     "), (5, "u      ")]


def test_hourly_counts_take_late_uploads(spark, scratch):
    sink, ck = os.path.join(scratch, "sink"), os.path.join(scratch, "ck")
    src = _source(spark, scratch, list(enumerate(FILES)))
    hourly.stream_hourly_uploads(spark, src, sink, ck, max_files_per_trigger=1)
    rows = sorted((r.hour_start, r.type_class, r.uploads) for r in hourly.read_hourly_uploads(spark, sink).collect())
    assert rows == [
        (ts("2024-01-15 08:00:00"), "details", 1),
        (ts("2024-02-01 10:00:00"), "details", 3),
        (ts("2024-02-01 11:00:00"), "summary", 1),
        (ts("2024-02-02 09:00:00"), "details", 1),
    ]


def test_upsert_is_idempotent_and_order_free(spark, scratch):
    def final(order, repeat):
        table = os.path.join(scratch, f"table-{'-'.join(map(str, order))}-{repeat}")
        batch_id = 0
        for i in order:
            for _ in range(repeat):
                upsert.merge_batch(spark, table, spark.createDataFrame(FILES[i], UPLOAD_SCHEMA), batch_id)
                batch_id += 1
        return sorted(map(tuple, upsert.read_last_seen(spark, table).collect()))

    expected = [(1, ts("2024-01-15 08:00:00"), ts("2024-02-01 10:00:00"), 1, 2),
                (2, ts("2024-02-01 10:30:00"), ts("2024-02-01 10:45:00"), 6, 2),
                (3, ts("2024-02-01 11:00:00"), ts("2024-02-01 11:00:00"), 3, 1),
                (99, ts("2024-02-02 09:00:00"), ts("2024-02-02 09:00:00"), 5, 1)]
    assert final([0, 1, 2], 1) == expected
    assert final([2, 1, 0], 2) == expected


def test_upsert_replayed_batch_changes_nothing(spark, scratch):
    table = os.path.join(scratch, "table")
    upsert.merge_batch(spark, table, spark.createDataFrame(FILES[0], UPLOAD_SCHEMA), 0)
    upsert.merge_batch(spark, table, spark.createDataFrame(FILES[1], UPLOAD_SCHEMA), 1)
    before = sorted(map(tuple, upsert.read_last_seen(spark, table).collect()))
    upsert.merge_batch(spark, table, spark.createDataFrame(FILES[1], UPLOAD_SCHEMA), 1)
    assert sorted(map(tuple, upsert.read_last_seen(spark, table).collect())) == before


def test_upsert_rewrites_only_the_parts_of_its_drivers(spark, scratch):
    table = os.path.join(scratch, "table")
    many = [(i, i, ts("2024-02-01 10:00:00"), "Details", "ok", None) for i in range(1, 400)]
    upsert.merge_batch(spark, table, spark.createDataFrame(many, UPLOAD_SCHEMA), 0)
    one = [(1000, 7, ts("2024-02-05 10:00:00"), "Details", "ok", None)]
    upsert.merge_batch(spark, table, spark.createDataFrame(one, UPLOAD_SCHEMA), 1)
    folders = lambda batch: [f for f in os.listdir(f"{table}/state/batch_id={batch}") if f.startswith("part=")]
    assert len(folders(0)) == upsert.PARTS and len(folders(1)) == 1
    rows = {r.driver_id: (r.last_report_id, r.uploads) for r in upsert.read_last_seen(spark, table).collect()}
    assert rows == {i: (i, 1) for i in range(1, 400)} | {7: (1000, 2)}


def test_ingest_quarantines_and_collapses(spark, scratch):
    target, ck = os.path.join(scratch, "target"), os.path.join(scratch, "ck")
    first = [(1, 1, ts("2024-02-01 10:00:00"), "Details", "ok", "x"),
             (1, 1, ts("2024-02-01 10:00:00"), "Details", "ok", "x"),
             (2, None, ts("2024-02-01 10:00:00"), "Details", "ok", "x"),
             (3, 1, ts("2024-02-01 10:00:00"), "Details", "a", None),
             (3, 1, ts("2024-02-01 10:00:00"), "Details", "b", None),
             (4, 2, ts("2024-02-03 10:00:00"), "Details", " padded ", "keep\r\n")]
    # a later file brings a different version of report 4, which was accepted before
    second = [(4, 2, ts("2024-02-03 10:00:00"), "Details", "changed", "keep\r\n"),
              (5, 2, ts("2024-02-04 10:00:00"), "Summary", None, None),
              (1, 1, ts("2024-02-01 10:00:00"), "Details", "ok", "x")]
    src = _source(spark, scratch, [(0, first)])
    ingest.ingest_uploads(spark, src, target, ck, max_files_per_trigger=1)
    clean = {r.report_id: r for r in ingest.read_clean_uploads(spark, target).collect()}
    assert sorted(clean) == [1, 4] and clean[4].comment == " padded " and clean[4].raw_report == "keep\r\n"
    _write_file(spark, os.path.join(scratch, "incoming"), 1, second)
    ingest.ingest_uploads(spark, src, target, ck, max_files_per_trigger=1)
    ingest.ingest_uploads(spark, src, target, ck, max_files_per_trigger=1)
    clean = sorted((r.report_id, r.import_date) for r in ingest.read_clean_uploads(spark, target).collect())
    assert clean == [(1, dt.date(2024, 2, 1)), (5, dt.date(2024, 2, 4))]
    bad = sorted((r.report_id, r.reason, r.comment) for r in ingest.read_quarantine(spark, target).collect()
                 if r.report_id is not None)
    assert bad == [(2, "null_key", "ok"), (3, "conflicting_duplicate", "a"), (3, "conflicting_duplicate", "b"),
                   (4, "conflicting_duplicate", " padded "), (4, "conflicting_duplicate", "changed")]


def test_ingest_reads_a_batch_twice(spark, scratch):
    # made-up uploads: 1 comes twice, 2 once with and once without its driver, 3 without a time, 4 once
    when = ts("2024-02-01 10:00:00")
    uploads = [(1, 1, when, "Details", "ok", "x"), (1, 1, when, "Details", "ok", "x"), (2, 1, when, "Details", "ok", None),
               (2, None, when, "Details", "no driver", "y"), (3, 1, None, "Details", "no time", None),
               (3, 1, None, "Details", "no time", None), (None, None, None, None, None, None), (4, 2, when, None, None, None)]
    reads = spark.sparkContext.accumulator(0)

    def counted(row):
        reads.add(1)
        return row

    placed = spark.sparkContext.parallelize([(*row, (0, i)) for i, row in enumerate(uploads)], 2).map(counted)
    batch = spark.createDataFrame(placed, T.StructType([*UPLOAD_SCHEMA.fields, T.StructField(
        "place", T.StructType([T.StructField("file", T.LongType()), T.StructField("row", T.LongType())]))]))
    ingest.ingest_batch(spark, scratch, batch, 0)
    assert reads.value == 2 * len(uploads)
    assert sorted(r.report_id for r in ingest.read_clean_uploads(spark, scratch).collect()) == [1, 2, 4]
    assert sorted(map(tuple, ingest.read_quarantine(spark, scratch).collect()), key=str) == [
        (2, None, when, "Details", "no driver", "y", "null_key"), (3, 1, None, "Details", "no time", None, "null_key"),
        (None, None, None, None, None, None, "null_key")]


def test_ingest_compares_ids_with_earlier_batches(spark, scratch):
    target, ck = os.path.join(scratch, "target"), os.path.join(scratch, "ck")
    row = lambda report_id, comment: (report_id, 1, ts("2024-02-01 10:00:00"), "Details", comment, None)
    files = [[row(1, "a"), row(2, "a"), row(3, "a"), row(3, "b"), row(4, "a")],
             [row(1, "a"), row(2, "b"), row(3, "c"), row(5, "a")],
             [row(2, "a"), row(2, "c"), row(1, "a"), row(1, "a"), row(5, "a"), row(6, "a")]]
    ingest.ingest_uploads(spark, _source(spark, scratch, list(enumerate(files))), target, ck, max_files_per_trigger=1)
    assert sorted(r.report_id for r in ingest.read_clean_uploads(spark, target).collect()) == [1, 4, 5, 6]
    assert sorted((r.report_id, r.comment) for r in ingest.read_quarantine(spark, target).collect()) == [
        (2, "a"), (2, "b"), (2, "c"), (3, "a"), (3, "b"), (3, "c")]


def test_quarantine_holds_each_row_once(spark, scratch):
    target, ck = os.path.join(scratch, "target"), os.path.join(scratch, "ck")
    when = ts("2024-02-01 10:00:00")
    rows = [(None, 1, when, "Details", "no id", None), (2, None, when, "Details", "no driver", None),
            (3, 1, when, "Details", "a", None), (3, 1, when, "Details", "b", None)]
    ingest.ingest_uploads(spark, _source(spark, scratch, [(0, rows), (1, rows), (2, rows)]), target, ck,
                          max_files_per_trigger=1)
    assert sorted(r.comment for r in ingest.read_quarantine(spark, target).collect()) == [
        "a", "b", "no driver", "no id"]
    assert ingest.read_clean_uploads(spark, target).count() == 0


def test_sinks_without_rows_are_empty_tables(spark, scratch):
    rows = [(1, 1, None, "Summary", "ok", None)]
    src = _source(spark, scratch, [(0, rows), (1, rows)])
    at = lambda name: os.path.join(scratch, name)
    sd.stream_lock_alerts(spark, src, at("alerts"), at("ck1"), max_files_per_trigger=1)
    assert sd.read_alerts(spark, at("alerts")).count() == 0
    hourly.stream_hourly_uploads(spark, src, at("hourly"), at("ck2"), max_files_per_trigger=1)
    assert hourly.read_hourly_uploads(spark, at("hourly")).count() == 0
    upsert.stream_last_seen(spark, src, at("seen"), at("ck3"), max_files_per_trigger=1)
    assert upsert.read_last_seen(spark, at("seen")).count() == 0


def test_hours_do_not_depend_on_the_session_time_zone(spark, scratch):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:  # no clock there showed 2 o'clock on that day
        src = _source(spark, scratch, [(0, [(1, 1, ts("2024-03-10 02:30:00"), "Summary", None, None)])])
        hourly.stream_hourly_uploads(spark, src, os.path.join(scratch, "sink"), os.path.join(scratch, "ck"))
        counts = hourly.read_hourly_uploads(spark, os.path.join(scratch, "sink"))
        assert dict(counts.dtypes)["hour_start"] == "timestamp_ntz"
        assert [tuple(r) for r in counts.collect()] == [(ts("2024-03-10 02:00:00"), "summary", 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
