"""Physical plans: no Python in the hot path, pruned scans and pushed filters."""

import re

from fleetreport import queries as q


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation(spark, small_dir):
    for query in (q.report_activity, q.device_log_events, q.state_flat_report, q.service_intervals):
        plan = _plan(query(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, query.__name__


def test_lifecycle_scans_skip_the_log(spark, small_dir):
    for query in (q.installs, q.removals, q.driver_upload_span):
        plan = _plan(query(spark, small_dir))
        scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "device_reports" in line]
        assert scans and all("raw_report" not in s for s in scans), query.__name__


def test_download_scan_pushes_the_date_range(spark, small_dir):
    plan = _plan(q.downloads(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "device_reports" in line]
    assert scans and all("imported" in s.split("PushedFilters")[1] for s in scans)
    assert all("raw_report" not in s for s in scans)


def _windows(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "Window [" in line]


def test_windows_are_partitioned(spark, small_dir):
    # A window without a partition key sorts all of its input in one task.
    for query in (q.state_dealer_report, q.state_flat_report, q.distributor_daily_report,
                  q.service_intervals, q.dealer_activity_ranking, q.active_dealers, q.dealer_roster):
        windows = _windows(_plan(query(spark, small_dir)))
        assert windows, query.__name__
        assert all(re.search(r"Window \[.*\], \[.*\], \[", w) for w in windows), query.__name__


def test_activity_scans_the_history_once(spark, small_dir):
    # Installs and removals share one aggregate of (driver_id, imported) over the whole history.
    plan = _plan(q.report_activity(spark, small_dir))
    history = [line for line in plan.splitlines() if "FileScan parquet" in line and "device_reports" in line
               and "ReadSchema: struct<driver_id:bigint,imported:timestamp_ntz>" in line]
    assert len(history) == 1


def _exchanged(df) -> str:
    """The output columns of every exchange in the plan."""
    text = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode
                                                  .fromString("formatted"))
    return "\n".join(re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", text))


def test_log_profiles_never_shuffle_the_log(spark, small_dir):
    for query in (q.log_code_profile, q.malformed_log_lines, q.lock_event_trend, q.lock_codes, q.last_lock_event):
        columns = _exchanged(query(spark, small_dir))
        assert "report_id" in columns and "raw_report" not in columns, query.__name__


def test_busy_drivers_are_counted_per_day_before_joins(spark, small_dir):
    plan = _plan(q.removal_notice_check(spark, small_dir))
    below = plan[plan.index("Join"):]
    assert re.search(r"HashAggregate\(keys=\[driver_id#\d+L?, day#\d+\]", below)
    plan = _plan(q.repeat_lockouts(spark, small_dir))
    below = plan[plan.index("Join"):]
    assert re.search(r"HashAggregate\(keys=\[driver_id#\d+L?, (service_date|download_date)#\d+\]", below)


def test_device_swaps_meet_the_uploads_once(spark, small_dir):
    plan = _plan(q.device_swaps(spark, small_dir))
    for table in ("device_reports", "upload_receipts"):
        assert len([line for line in plan.splitlines() if "FileScan parquet" in line and table in line]) == 1, table


def test_log_events_leave_the_logs_where_they_are(spark, small_dir):
    events = q.device_log_events(spark, small_dir)
    events.count()
    plan = _plan(events)
    assert "raw_report" in plan and "hashpartitioning" not in plan and "SortMergeJoin" not in plan
