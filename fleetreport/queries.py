"""Named queries: each reads the tables in a folder and returns a lazy DataFrame.

Every function takes ``(spark, tables_dir)`` where ``tables_dir`` holds one
``{table}.parquet`` dataset per input table, and runs one job of the package
over the whole of those tables.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetreport.operators import activity as act
from fleetreport.operators import (attribution, dealers, device_logs, devices, downloads as dl, event_history, forecast,
                                   inventory, lifecycle, name_matches, periods as per, quality, rollup, scopes, trends, volumes)
from fleetreport.plans import jobs, manifest, refresh, reports, run_diff, sinks, summary
from fleetreport.session import checkpoint_root, materialize
from fleetreport.sources import ingest
from fleetreport.sources.tables import load_history, load_tables
from fleetreport.streaming import downloads as stream_dl
from fleetreport.streaming import hourly, silence, upsert
from fleetreport.streaming.common import table_glob


def report_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid request `(scope, cadence, as_of)` with its period start, end and label."""
    return per.report_periods(load_tables(spark, tables_dir))


def request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request that cannot run (null date, unknown cadence, unknown scope) and why."""
    return per.request_validation(load_tables(spark, tables_dir))


def scoped_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The drivers each scope key covers, with dealer and distributor."""
    return scopes.scoped_drivers(load_tables(spark, tables_dir))


def scoped_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every upload of an in-scope driver, with its scope, driver and dealer."""
    return scopes.scoped_uploads(load_tables(spark, tables_dir))


def scope_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers counted in two or more scopes."""
    return scopes.scope_overlap(load_tables(spark, tables_dir))


def driver_upload_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each driver's first and last upload over the whole history, and upload count."""
    return lifecycle.driver_upload_span(load_tables(spark, tables_dir))


def installs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested scope and period, the in-scope drivers whose first-ever upload falls in the period."""
    return lifecycle.installs(load_tables(spark, tables_dir))


def removals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested scope and period, drivers whose last-ever upload falls in the period and who hold no device."""
    return lifecycle.removals(load_tables(spark, tables_dir))


def blocked_removals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers whose last upload is in the period but who still hold a device, with the serials."""
    return lifecycle.blocked_removals(load_tables(spark, tables_dir))


def downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested scope and period, the service downloads uploaded in the period, removal notices excepted."""
    return dl.downloads(load_tables(spark, tables_dir))


def lock_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested scope and period, the downloads whose device log has a lock line, with its text."""
    return dl.lock_codes(load_tables(spark, tables_dir))


def repeat_lockouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers with lock codes in two or more downloads of one requested scope and period."""
    return dl.repeat_lockouts(load_tables(spark, tables_dir), min_downloads=2)


def last_lock_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload, the fields of the last lock line of its device log, joined by spaces."""
    return device_logs.last_lock_event(load_tables(spark, tables_dir))


def last_lock_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload, only the three free-text fields of the last lock line of its device log."""
    return device_logs.last_lock_text(load_tables(spark, tables_dir))


def device_log_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per log line with its eight positional fields."""
    return device_logs.device_log_events(load_tables(spark, tables_dir))


def log_code_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and uploads per record code, with short and long line counts."""
    return device_logs.log_code_profile(load_tables(spark, tables_dir))


def malformed_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines that do not have exactly eight fields."""
    return device_logs.malformed_log_lines(load_tables(spark, tables_dir))


def lock_event_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly counts of all lock lines by event name."""
    return device_logs.lock_event_trend(load_tables(spark, tables_dir))


def lock_rate_by_dealer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly share of service downloads that carry a lock event, per dealer."""
    return device_logs.lock_rate_by_dealer(load_tables(spark, tables_dir))


def report_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four sections in one long table, computed in one plan."""
    t = load_tables(spark, tables_dir)
    return act.report_activity(t, materialize(per.report_periods(t))).select(act.ACTIVITY_COLUMNS)


def section_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per section for each scope, period and dealer name."""
    t = load_tables(spark, tables_dir)
    return act.section_counts(act.report_activity(t, materialize(per.report_periods(t))))


def active_dealers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dealer names with any install, removal or download, in first-seen order."""
    t = load_tables(spark, tables_dir)
    return act.active_dealers(act.report_activity(t, materialize(per.report_periods(t))))


def dealer_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All dealer names of each distributor scope, sorted."""
    return reports.dealer_roster(load_tables(spark, tables_dir))


def state_dealer_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state scope and period, rows grouped by dealer with dealer, section and row ordinals."""
    return jobs.stored_report(spark, load_tables(spark, tables_dir), _run_folder(spark, "state_dealer_report"), "dealer")


def state_flat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state scope and period, one flat report across dealers."""
    return jobs.stored_report(spark, load_tables(spark, tables_dir), _run_folder(spark, "state_flat_report"), "flat")


def distributor_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distributor scope, the whole roster with a `No data` row in each empty section."""
    return jobs.stored_report(spark, load_tables(spark, tables_dir), _run_folder(spark, "distributor_daily_report"), "distributor")


def report_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per report: layout, period, file stem, subject, summary and whether it has data."""
    t = load_tables(spark, tables_dir)
    periods = materialize(per.report_periods(t))
    path = _run_folder(spark, "report_manifest")
    sinks.write_manifest(manifest.report_manifest(t, periods, act.report_activity(t, periods)), path, sinks.new_run_id())
    return sinks.current_manifest(spark, path).select(manifest.MANIFEST_COLUMNS)


def report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every requested report in each layout and count what the store then holds."""
    return jobs.report_run(spark, load_tables(spark, tables_dir), _run_folder(spark, "report_run"))


def dealer_period_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request and dealer name group, section counts of the period next to the period before it."""
    return summary.dealer_period_summary(load_tables(spark, tables_dir))


def report_run_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows added to or dropped from each requested report since its run on the request date, with the cause."""
    return run_diff.report_run_diff(load_tables(spark, tables_dir), load_history(spark, tables_dir))


def report_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports stored as known on 1 July 2024, then brought up to date with all uploads: what became of each."""
    t, path = load_tables(spark, tables_dir), _run_folder(spark, "report_refresh")
    jobs.run_reports(spark, refresh.known_before(t, load_history(spark, tables_dir), dt.datetime(2024, 7, 1)), path)
    return refresh.refresh_reports(spark, t, path)


def monthly_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Install, removal, download and lock-code counts per scope and month over the whole history."""
    return trends.monthly_history(load_tables(spark, tables_dir))


def installed_base_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers with a device in service at each month end, per dealer."""
    return trends.installed_base_by_month(load_tables(spark, tables_dir))


def program_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dealer, how long drivers stay in the program."""
    return trends.program_durations(load_tables(spark, tables_dir))


def service_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between consecutive service downloads of each driver."""
    return trends.service_intervals(load_tables(spark, tables_dir))


def overdue_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overdue device holders as of the latest upload date, allowing 60 days between services."""
    return trends.overdue_services(load_tables(spark, tables_dir), max_gap_days=60)


def upload_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pauses of more than 30 days between a driver's consecutive uploads."""
    return trends.upload_gaps(load_tables(spark, tables_dir), min_gap_days=30)


def dealer_activity_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scope and period, the ten dealer names with the most downloads."""
    return trends.dealer_activity_ranking(load_tables(spark, tables_dir))


def upload_volume_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily uploads per dealer and type class."""
    return trends.upload_volume_daily(load_tables(spark, tables_dir))


def approx_active_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dealer and month, exact uploads and a sketch estimate of distinct uploading drivers."""
    return trends.approx_active_drivers(load_tables(spark, tables_dir))


def approx_service_interval_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dealer, approximate median and 90th percentile of days between service downloads."""
    return trends.approx_service_interval_quantiles(load_tables(spark, tables_dir))


def install_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers by install month still uploading N months later."""
    return trends.install_cohort_retention(load_tables(spark, tables_dir))


def territory_monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same counts per territory and month, independent of scope presets."""
    return trends.territory_monthly_activity(load_tables(spark, tables_dir))


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows reports drop because a driver, dealer or distributor reference is missing."""
    return quality.orphan_references(load_tables(spark, tables_dir))


def duplicate_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads delivered more than once, and distinct uploads that look identical."""
    return quality.duplicate_uploads(load_tables(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads that arrived after later-timed uploads, with how late."""
    return quality.late_arrivals(load_tables(spark, tables_dir))


def report_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload types as stored and which variants count as service downloads."""
    return quality.report_type_profile(load_tables(spark, tables_dir))


def removal_notice_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers with a server-side removal notice who kept uploading."""
    return quality.removal_notice_check(load_tables(spark, tables_dir))


def dealer_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """31-character dealer labels, flagging labels shared by different dealers."""
    return dealers.dealer_labels(load_tables(spark, tables_dir))


def dealer_name_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dealer ids whose names merge in reports (differ only in case or trailing spaces)."""
    return dealers.dealer_name_groups(load_tables(spark, tables_dir))


def duplicate_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory items entered more than once under new ids, with the first id and copies."""
    return inventory.duplicate_items(load_tables(spark, tables_dir))


def inventory_by_dealer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items per holder's dealer and product, with distinct serials, holders and unassigned stock."""
    return inventory.inventory_by_dealer(load_tables(spark, tables_dir))


def license_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers whose licence numbers agree once case, spaces and punctuation are ignored."""
    return inventory.license_collisions(load_tables(spark, tables_dir))


def activity_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Section counts of every requested report by territory, dealer and sub-dealer, with all subtotals."""
    t = load_tables(spark, tables_dir)
    return rollup.activity_rollup(t, act.report_activity(t, materialize(per.report_periods(t))))


def upload_volume_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a dealer's upload volume is far from that of the four weeks before."""
    return volumes.upload_volume_outliers(load_tables(spark, tables_dir))


def active_drivers_any_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About how many drivers uploaded per dealer in the 30, 90 and 365 days up to each month end, from daily summaries."""
    t, path = load_tables(spark, tables_dir), _run_folder(spark, "daily_drivers")
    volumes.store_daily_drivers(t, path)
    return volumes.active_drivers(spark, path, volumes.trailing_ranges(t))


def dealer_name_near_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of dealer names that differ only by accents or up to two slips of the pen."""
    return name_matches.dealer_name_near_matches(load_tables(spark, tables_dir))


def dealer_accent_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dealer names that differ only by accents, which a database may merge but reports keep apart."""
    return name_matches.dealer_accent_variants(load_tables(spark, tables_dir))


def device_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads sent by a device that their driver didn't hold at the time, by driver, device and problem."""
    return devices.device_mismatches(load_tables(spark, tables_dir), load_history(spark, tables_dir))


def device_swaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every replacement of a driver's device by another, with the gap and the new device's first upload."""
    return devices.device_swaps(load_tables(spark, tables_dir), load_history(spark, tables_dir))


def lifecycle_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each driver's first and last upload against the dates devices were handed out and returned."""
    return devices.lifecycle_audit(load_tables(spark, tables_dir), load_history(spark, tables_dir))


def service_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected and actual service downloads per dealer in the four weeks from 2 December 2024."""
    return forecast.service_demand_forecast(load_tables(spark, tables_dir), dt.date(2024, 12, 2))


def upload_reattribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each upload with the driver who held its device at the time; the corrected upload table is stored as well."""
    t = load_tables(spark, tables_dir)
    attributed = materialize(attribution.upload_reattribution(t, load_history(spark, tables_dir)))
    attribution.write_corrected_uploads(t, attributed, f"{_run_folder(spark, 'upload_reattribution')}/device_reports.parquet")
    return attributed


def device_event_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each driver's device events once, by the device's clock; lines without a valid time are stored apart."""
    t = load_tables(spark, tables_dir)
    event_history.undated_events(t).write.parquet(f"{_run_folder(spark, 'device_event_history')}/undated")
    return event_history.device_event_history(t)


def _run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the session's shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def streaming_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each service download emitted once, with driver and dealer, as upload files arrive."""
    t = load_tables(spark, tables_dir)
    run = _run_folder(spark, "streaming_downloads")
    stream_dl.stream_downloads(spark, table_glob(tables_dir, "device_reports"), t.drivers, t.dealers,
                               f"{run}/sink", f"{run}/checkpoint")
    return stream_dl.read_downloads(spark, f"{run}/sink")


def streaming_lock_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per service download whose device log has a lock line, as upload files arrive."""
    run = _run_folder(spark, "streaming_lock_alerts")
    stream_dl.stream_lock_alerts(spark, table_glob(tables_dir, "device_reports"), f"{run}/sink",
                                 f"{run}/checkpoint")
    return stream_dl.read_alerts(spark, f"{run}/sink")


def streaming_hourly_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly upload counts per type class, updated when late uploads arrive."""
    run = _run_folder(spark, "streaming_hourly_uploads")
    hourly.stream_hourly_uploads(spark, table_glob(tables_dir, "device_reports"), f"{run}/sink",
                                 f"{run}/checkpoint")
    return hourly.read_hourly_uploads(spark, f"{run}/sink")


def streaming_silent_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device holders without an upload in the 60 days before the stream's latest one."""
    run = _run_folder(spark, "streaming_silent_drivers")
    silence.stream_silent_drivers(spark, table_glob(tables_dir, "device_reports"), load_tables(spark, tables_dir),
                                  f"{run}/sink", f"{run}/checkpoint")
    return silence.read_silent_drivers(spark, f"{run}/sink")


def driver_last_seen_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A per-driver first/last-upload table merged batch by batch."""
    run = _run_folder(spark, "driver_last_seen_upsert")
    upsert.stream_last_seen(spark, table_glob(tables_dir, "device_reports"), f"{run}/table", f"{run}/checkpoint")
    return upsert.read_last_seen(spark, f"{run}/table")


def upload_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingests the upload table as raw files and returns the clean, de-duplicated result."""
    run = _run_folder(spark, "upload_ingest")
    ingest.ingest_uploads(spark, table_glob(tables_dir, "device_reports"), f"{run}/target", f"{run}/checkpoint")
    return ingest.read_clean_uploads(spark, f"{run}/target")
