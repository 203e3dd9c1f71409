"""Writing reports: partitioned output, reruns replace a report, readers keep the current run."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetreport.operators.activity import report_activity
from fleetreport.plans import sinks
from fleetreport.plans.jobs import ReportPaths, report_run, run_reports
from fleetreport.plans.reports import dealer_report_rows
from tests.fixtures import AS_OF, UPLOADS, golden_tables


def test_run_and_rerun(spark, scratch):
    requests = [("tn", "monthly", AS_OF), ("ads60", "daily", AS_OF), ("az", "monthly", AS_OF)]
    t = golden_tables(spark, requests)
    paths = ReportPaths(scratch)
    first = run_reports(spark, t, scratch, run_id="run-1")
    dealer = sinks.read_report(spark, paths.dealer, paths.manifest, "dealer")
    assert dealer.count() == 9
    assert {r.name_key for r in dealer.select("name_key").distinct().collect()} == {"zenith", "birch", "alder"}
    assert sinks.read_report(spark, paths.flat, paths.manifest, "flat").count() == 9
    assert sinks.read_report(spark, paths.distributor, paths.manifest, "distributor").count() == 12

    # A rerun after Alder's downloads vanished: Alder's old partition stays on disk but is not current.
    fewer = [u for u in UPLOADS if u[0] not in (31, 32)]
    t2 = golden_tables(spark, requests).replace(
        device_reports=spark.createDataFrame(fewer, t.device_reports.schema))
    second = run_reports(spark, t2, scratch, run_id="run-2")
    assert first != second
    dealer = sinks.read_report(spark, paths.dealer, paths.manifest, "dealer")
    assert {r.name_key for r in dealer.select("name_key").distinct().collect()} == {"zenith", "birch"}
    assert dealer.where(F.col("run_id") != "run-2").count() == 0
    on_disk = spark.read.parquet(paths.dealer)
    assert on_disk.where(F.col("name_key") == "alder").count() == 3
    current = sinks.current_manifest(spark, paths.manifest)
    assert current.count() == 5 and {r.run_id for r in current.collect()} == {"run-2"}
    az = current.where("scope = 'az' AND layout = 'dealer'").first()
    assert az.has_data is False and az.period_start == dt.date(2024, 2, 1)


def test_changes_between_report_versions(spark, scratch):
    requests = [("tn", "monthly", AS_OF)]
    t = golden_tables(spark, requests)
    run_reports(spark, t, scratch, run_id="run-1")
    paths = ReportPaths(scratch)
    stored = sinks.read_report(spark, paths.dealer, paths.manifest, "dealer")
    before = spark.createDataFrame(stored.collect(), stored.schema)  # kept apart from the files a rerun replaces

    fewer = [u for u in UPLOADS if u[0] not in (31, 32)]
    t2 = t.replace(device_reports=spark.createDataFrame(fewer, t.device_reports.schema))
    fresh = dealer_report_rows(report_activity(t2))

    changes = sinks.report_changes(before, fresh).collect()
    assert changes and {r.change for r in changes} == {"dropped"}
    assert {r.name_key for r in changes} == {"alder"}
    assert sinks.report_changes(before, before).count() == 0


def test_latest_written_run_is_current_whatever_its_name_and_date(spark, scratch):
    t = golden_tables(spark, [("tn", "monthly", AS_OF)])
    paths = ReportPaths(scratch)
    run_reports(spark, t, scratch, run_id="run-9")
    # the same month asked for on another day, after one dealer's downloads vanished
    later = golden_tables(spark, [("tn", "monthly", AS_OF + dt.timedelta(days=1))]).replace(
        device_reports=spark.createDataFrame([u for u in UPLOADS if u[0] not in (31, 32)], t.device_reports.schema))
    run_reports(spark, later, scratch, run_id="run-10")
    rows = sinks.read_report(spark, paths.dealer, paths.manifest, "dealer")
    assert {r.run_id for r in rows.collect()} == {"run-10"} and rows.where("name_key = 'alder'").count() == 0

    # a run that stops before its manifest is written changes nothing
    sinks.write_report(rows.drop("run_id").limit(1), paths.dealer, "dealer", "run-11")
    again = sinks.read_report(spark, paths.dealer, paths.manifest, "dealer")
    assert {r.run_id for r in again.collect()} == {"run-10"}


def test_names_are_read_back_as_stored(spark, scratch):
    t = golden_tables(spark, [("tn", "monthly", AS_OF)])
    run_reports(spark, t, scratch, run_id="1")
    paths = ReportPaths(scratch)
    row = sinks.read_report(spark, paths.dealer, paths.manifest, "dealer").drop("run_id").limit(1)
    named = row.withColumn("name_key", F.explode(F.array(F.lit("007"), F.lit(""), F.lit("a/b=c"))))
    sinks.write_report(named, paths.dealer, "dealer", "1")
    assert {r.name_key for r in sinks.read_report(spark, paths.dealer, paths.manifest, "dealer").collect()} == {"007", "", "a/b=c"}


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_a_run_id_used_again_leaves_only_the_new_rows(spark, scratch, monkeypatch, mode):
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        t = golden_tables(spark, [("tn", "monthly", AS_OF)])
        paths = ReportPaths(scratch)
        run_reports(spark, t, scratch, run_id="march")
        fewer = t.replace(device_reports=spark.createDataFrame([u for u in UPLOADS if u[0] not in (31, 32)],
                                                               t.device_reports.schema))
        names = lambda: {r.name_key for r in sinks.read_report(spark, paths.dealer, paths.manifest, "dealer").collect()}

        # an attempt that stops before its manifest leaves the report as it was
        with monkeypatch.context() as patch:
            patch.setattr(sinks, "write_manifest", lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                run_reports(spark, fewer, scratch, run_id="march")
        assert names() == {"zenith", "birch", "alder"}
        run_reports(spark, fewer, scratch, run_id="march")
        assert names() == {"zenith", "birch"}

        # what a stopped attempt left in the same place goes, folders of other dealers included
        rows = sinks.read_report(spark, paths.dealer, paths.manifest, "dealer").drop("run_id")
        rows = spark.createDataFrame(rows.collect(), rows.schema)
        for name in ("zenith", "birch"):
            sinks.write_report(rows.where(F.col("name_key") == name), paths.dealer, "dealer", "april")
        left = spark.read.parquet(f"{paths.dealer}/run_id=april")
        assert {r.name_key for r in left.collect()} == {"birch"}
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def test_nothing_stored_reads_as_no_rows(spark, scratch):
    paths = ReportPaths(scratch)
    assert sinks.read_report(spark, paths.dealer, paths.manifest, "dealer").count() == 0
    t = golden_tables(spark, [("tn", "monthly", dt.date(1999, 1, 5))])
    run_reports(spark, t, scratch)
    assert sinks.read_report(spark, paths.flat, paths.manifest, "flat").count() == 0
    runs = report_run(spark, golden_tables(spark, [("tn", "monthly", AS_OF), ("tn", "monthly", dt.date(1999, 1, 5))]), scratch)
    assert {(r.layout, r.stored, r.downloads > 0) for r in runs.collect()} == {
        ("dealer", True, True), ("flat", True, True), ("dealer", False, False), ("flat", False, False)}
