"""Bringing stored reports up to date: what is written, what stays, and what readers see."""

import datetime as dt
import os

from fleetreport.plans import refresh, sinks
from fleetreport.plans.jobs import ReportPaths, run_reports
from fleetreport.sources.tables import history_from_rows, load_history, load_tables, tables_from_rows
from tests.fixtures import AS_OF, UPLOADS, golden_tables

REQUESTS = [("tn", "monthly", AS_OF), ("ads60", "monthly", AS_OF), ("az", "monthly", AS_OF)]


def rows_of(spark, root, layout):
    paths = ReportPaths(root)
    rows = sinks.read_report(spark, getattr(paths, layout), paths.manifest, layout).drop("run_id")
    return sorted(map(str, rows.collect()))


def files_under(root):
    return {os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names if name.endswith(".parquet")}


def outcomes(df):
    return {(row["layout"], row["scope"]): (row["outcome"], row["rows_before"], row["rows_after"]) for row in df.collect()}


def test_refresh_after_new_uploads(spark, scratch):
    t = golden_tables(spark, REQUESTS)
    fewer = t.replace(device_reports=spark.createDataFrame([u for u in UPLOADS if u[0] not in (31, 32)], t.device_reports.schema))
    run_reports(spark, fewer, f"{scratch}/store")
    run_reports(spark, t, f"{scratch}/whole")
    found = outcomes(refresh.refresh_reports(spark, t, f"{scratch}/store"))
    assert found[("dealer", "tn")][0] == found[("flat", "tn")][0] == "changed"
    assert found[("dealer", "az")] == ("absent", 0, 0)
    for layout in sinks.LAYOUTS:
        assert rows_of(spark, f"{scratch}/store", layout) == rows_of(spark, f"{scratch}/whole", layout)

    stored = files_under(f"{scratch}/store")
    again = outcomes(refresh.refresh_reports(spark, t, f"{scratch}/store"))
    assert {outcome for outcome, _, _ in again.values()} == {"kept", "absent"}
    assert files_under(f"{scratch}/store") == stored


def test_report_without_data_is_dropped(spark, scratch):
    t = golden_tables(spark, REQUESTS)
    run_reports(spark, t, scratch)
    none = t.replace(device_reports=t.device_reports.limit(0))
    found = outcomes(refresh.refresh_reports(spark, none, scratch))
    assert found[("flat", "tn")][0] == "dropped" and found[("flat", "tn")][2] == 0
    assert rows_of(spark, scratch, "dealer") == rows_of(spark, scratch, "flat") == []
    assert found[("distributor", "ads60")][2] > 0  # its placeholders
    assert outcomes(refresh.refresh_reports(spark, t, scratch))[("flat", "tn")][0] == "new"


def test_empty_store_is_filled(spark, scratch):
    t = golden_tables(spark, REQUESTS)
    assert {outcome for outcome, _, _ in outcomes(refresh.refresh_reports(spark, t, scratch)).values()} == {"new", "absent"}


def test_known_before_a_moment(spark):
    day = lambda n: dt.datetime(2024, 6, n)
    t = tables_from_rows(spark, device_reports=[(i, 1, when, "Details", "", None) for i, when in
                                                enumerate([day(1), day(1), day(1), day(9), None, None, day(5)])])
    h = history_from_rows(spark, upload_receipts=[(0, day(2), None), (1, day(7), None), (4, day(2), None)])
    known = refresh.known_before(t, h, day(5)).device_reports
    assert sorted(row["report_id"] for row in known.collect()) == [0, 2, 4]


def test_given_tables(spark, data_root, scratch):
    """Every report of the dirty tables ends up as a run over all uploads stores it."""
    folder = os.path.join(data_root, "odd")
    t = load_tables(spark, folder)
    run_reports(spark, refresh.known_before(t, load_history(spark, folder), dt.datetime(2024, 7, 1)), f"{scratch}/store")
    found = outcomes(refresh.refresh_reports(spark, t, f"{scratch}/store"))
    run_reports(spark, t, f"{scratch}/whole")
    assert found
    for layout in sinks.LAYOUTS:
        after, whole = (sinks.read_report(spark, getattr(paths, layout), paths.manifest, layout).drop("run_id", *refresh.SPELLINGS)
                        for paths in (ReportPaths(f"{scratch}/store"), ReportPaths(f"{scratch}/whole")))
        assert after.exceptAll(whole).isEmpty() and whole.exceptAll(after).isEmpty()
