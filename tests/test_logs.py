"""Device log parsing: lock lines, quoting, line ends and per-line fields."""

import pytest
from pyspark.sql import functions as F

from fleetreport.functions.logs import csv_fields, drop_final_cr, lock_text
from fleetreport.operators.device_logs import device_log_events, last_lock_event, malformed_log_lines
from fleetreport.sources.tables import load_tables, tables_from_rows

# (raw_report, expected last lock text) pairs; the logs are made up for the test.
LOCK_CASES = [
    (None, None),
    ("", None),
    ("2D,e,d,t,c,x,y,z", "e d t c x y z"),
    ("2D,e,d,t,c,x,y,z,extra", "e d t c x y z"),
    (" 2 D ,e,d,t,c,x,y,z\r\n", "e d t c x y z"),
    ("2D,first,d,t,c,x,y,z\n2D,last,d,t,c,x,y,z\n1A,other", "last d t c x y z"),
    ('2D,e,d,t,c,"x,1","y""2",z', 'e d t c x,1 y"2 z'),
    ("2D,e,,t,c,x,y,z", "e  t c x y z"),
    ("2D", "      "),
    ("2d,e,d,t,c,x,y,z", None),
    ("1A,2D,d,t,c,x,y,z", None),
    ('"2D",quoted,d,t,c,x,y,z', "quoted d t c x y z"),
    ("2D,a,b\r\r\n", "a b\r     "),
    ("2D\r\r", None),
    ("x\r\n2D,crlf,d,t,c,x,y,z\r\n1A,after", "crlf d t c x y z"),
    ("2D ,tail,d,t,c,x,y,z\n\n", "tail d t c x y z"),
]


@pytest.mark.parametrize("raw,expected", LOCK_CASES)
def test_lock_text(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "raw string")
    assert df.select(lock_text(F.col("raw"))).first()[0] == expected


def test_last_lock_text_positions(spark):
    df = spark.createDataFrame([("2D,e,d,t,c,x,y,z",), ("2D,e,d,t,c",), ("2D",)], "raw string")
    got = [r[0] for r in df.select(lock_text(F.col("raw"), (6, 7, 8))).collect()]
    assert got == ["x y z", "  ", "  "]


def _uploads(spark, rows):
    return tables_from_rows(spark, device_reports=rows)


def test_device_log_events_lines(spark):
    import datetime as dt

    when = dt.datetime(2024, 1, 2, 3, 4, 5)
    log = '1A,Start\r\n\n 2 d ,"a,b","say ""hi""",t,c,1,2,3,4\n2D'
    rows = [(1, 9, when, "Details", "ok", log), (1, 9, when, "Details", "ok", log), (2, 9, None, "x", None, None),
            (3, 9, when, "x", None, "")]
    events = device_log_events(_uploads(spark, rows)).orderBy("report_id", "line_no").collect()
    assert [(e.report_id, e.line_no, e.code, e.field_count) for e in events] == [
        (1, 1, "1A", 2), (1, 3, "2d", 9), (1, 4, "2D", 1)]
    third = events[1]
    assert (third.event, third.date_stamp, third.text3) == ("a,b", 'say "hi"', "3")
    assert events[0].date_stamp is None and events[0].upload_date == dt.date(2024, 1, 2)


def test_malformed_lines_keep_text(spark):
    import datetime as dt

    when = dt.datetime(2024, 1, 2)
    rows = [(5, 1, when, "Details", "ok", "1A,a,b,c,d,e,f,g\r\n2D,short\r\n3C,a,b,c,d,e,f,g,h")]
    bad = malformed_log_lines(_uploads(spark, rows)).orderBy("line_no").collect()
    assert [(b.line_no, b.field_count, b.problem, b.line) for b in bad] == [
        (2, 2, "short", "2D,short"), (3, 9, "long", "3C,a,b,c,d,e,f,g,h")]


def test_last_lock_event_once_per_upload(spark):
    import datetime as dt

    when = dt.datetime(2024, 1, 2)
    row = (7, 1, when, "Details", "ok", "2D,e")
    got = last_lock_event(_uploads(spark, [row, row])).collect()
    assert [(r.report_id, r.lock_text) for r in got] == [(7, "e      ")]


def test_lookup_by_report_id(spark, small_dir):
    t = load_tables(spark, small_dir)
    full = last_lock_event(t)
    ids = [r.report_id for r in full.orderBy("report_id").limit(5).collect()] + [-1]
    wanted = spark.createDataFrame([(i,) for i in ids], "report_id bigint")
    got = last_lock_event(t, wanted)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, full.where(F.col("report_id").isin(ids)).collect()))
    lines = device_log_events(t, wanted)
    assert lines.select("report_id").distinct().count() == 5


def test_fields_of_any_length_and_a_doubled_final_return(spark):
    long, quotes = "x" * 200_000, '""' * 100_000
    lines = spark.createDataFrame([(f'2D,"{long},y",b',), (f'2D,"{quotes}",b',), ('2D,"z"\r\r',)], "line string")
    fields = [r[0] for r in lines.select(csv_fields(drop_final_cr(lines.line))).collect()]
    assert fields == [["2D", f"{long},y", "b"], ["2D", '"' * 100_000, "b"], ["2D", '"z"\r']]
