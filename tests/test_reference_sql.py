"""Every query against its reference SQL, run by DuckDB over the same Parquet tables."""

import os

import pytest

from fleetreport import queries as q
from fleetreport.operators import (attribution, dealers, device_logs, devices, event_history, inventory, lifecycle,
                                   name_matches, periods, quality, report_sql, rollup, scopes, trends, volumes)
from fleetreport.plans import manifest, reports, run_diff, summary
from fleetreport.sources import ingest
from fleetreport.sources.tables import load_tables
from fleetreport.streaming import downloads as stream_dl
from fleetreport.streaming import hourly, silence, upsert
from fleetreport.testing.compare import diff

CASES = {
    "report_periods": (q.report_periods, periods.REPORT_PERIODS_SQL),
    "request_validation": (q.request_validation, periods.REQUEST_VALIDATION_SQL),
    "scoped_drivers": (q.scoped_drivers, scopes.SCOPED_DRIVERS_SQL),
    "scoped_uploads": (q.scoped_uploads, scopes.SCOPED_UPLOADS_SQL),
    "scope_overlap": (q.scope_overlap, scopes.SCOPE_OVERLAP_SQL),
    "driver_upload_span": (q.driver_upload_span, lifecycle.DRIVER_UPLOAD_SPAN_SQL),
    "installs": (q.installs, report_sql.INSTALLS_SQL),
    "removals": (q.removals, report_sql.REMOVALS_SQL),
    "blocked_removals": (q.blocked_removals, report_sql.BLOCKED_REMOVALS_SQL),
    "downloads": (q.downloads, report_sql.DOWNLOADS_SQL),
    "lock_codes": (q.lock_codes, report_sql.LOCK_CODES_SQL),
    "repeat_lockouts": (q.repeat_lockouts, report_sql.REPEAT_LOCKOUTS_SQL),
    "last_lock_event": (q.last_lock_event, device_logs.LAST_LOCK_EVENT_SQL),
    "last_lock_text": (q.last_lock_text, device_logs.LAST_LOCK_TEXT_SQL),
    "device_log_events": (q.device_log_events, device_logs.DEVICE_LOG_EVENTS_SQL),
    "log_code_profile": (q.log_code_profile, device_logs.LOG_CODE_PROFILE_SQL),
    "malformed_log_lines": (q.malformed_log_lines, device_logs.MALFORMED_LOG_LINES_SQL),
    "lock_event_trend": (q.lock_event_trend, device_logs.LOCK_EVENT_TREND_SQL),
    "lock_rate_by_dealer": (q.lock_rate_by_dealer, report_sql.LOCK_RATE_BY_DEALER_SQL),
    "report_activity": (q.report_activity, report_sql.REPORT_ACTIVITY_SQL),
    "section_counts": (q.section_counts, report_sql.SECTION_COUNTS_SQL),
    "active_dealers": (q.active_dealers, report_sql.ACTIVE_DEALERS_SQL),
    "dealer_roster": (q.dealer_roster, report_sql.DEALER_ROSTER_SQL),
    "dealer_activity_ranking": (q.dealer_activity_ranking, report_sql.DEALER_ACTIVITY_RANKING_SQL),
    "monthly_history": (q.monthly_history, report_sql.MONTHLY_HISTORY_SQL),
    "state_dealer_report": (q.state_dealer_report, reports.STATE_DEALER_REPORT_SQL),
    "state_flat_report": (q.state_flat_report, reports.STATE_FLAT_REPORT_SQL),
    "distributor_daily_report": (q.distributor_daily_report, reports.DISTRIBUTOR_DAILY_REPORT_SQL),
    "report_manifest": (q.report_manifest, manifest.REPORT_MANIFEST_SQL),
    "dealer_period_summary": (q.dealer_period_summary, summary.DEALER_PERIOD_SUMMARY_SQL),
    "installed_base_by_month": (q.installed_base_by_month, trends.INSTALLED_BASE_BY_MONTH_SQL),
    "program_durations": (q.program_durations, trends.PROGRAM_DURATIONS_SQL),
    "service_intervals": (q.service_intervals, trends.SERVICE_INTERVALS_SQL),
    "overdue_services": (q.overdue_services, trends.OVERDUE_SERVICES_SQL),
    "upload_gaps": (q.upload_gaps, trends.UPLOAD_GAPS_SQL),
    "upload_volume_daily": (q.upload_volume_daily, trends.UPLOAD_VOLUME_DAILY_SQL),
    "install_cohort_retention": (q.install_cohort_retention, trends.INSTALL_COHORT_RETENTION_SQL),
    "territory_monthly_activity": (q.territory_monthly_activity, trends.TERRITORY_MONTHLY_ACTIVITY_SQL),
    "orphan_references": (q.orphan_references, quality.ORPHAN_REFERENCES_SQL),
    "duplicate_uploads": (q.duplicate_uploads, quality.DUPLICATE_UPLOADS_SQL),
    "late_arrivals": (q.late_arrivals, quality.LATE_ARRIVALS_SQL),
    "report_type_profile": (q.report_type_profile, quality.REPORT_TYPE_PROFILE_SQL),
    "removal_notice_check": (q.removal_notice_check, quality.REMOVAL_NOTICE_CHECK_SQL),
    "dealer_labels": (q.dealer_labels, dealers.DEALER_LABELS_SQL),
    "dealer_name_groups": (q.dealer_name_groups, dealers.DEALER_NAME_GROUPS_SQL),
    "duplicate_items": (q.duplicate_items, inventory.DUPLICATE_ITEMS_SQL),
    "inventory_by_dealer": (q.inventory_by_dealer, inventory.INVENTORY_BY_DEALER_SQL),
    "license_collisions": (q.license_collisions, inventory.LICENSE_COLLISIONS_SQL),
    "activity_rollup": (q.activity_rollup, rollup.ACTIVITY_ROLLUP_SQL),
    "upload_volume_outliers": (q.upload_volume_outliers, volumes.UPLOAD_VOLUME_OUTLIERS_SQL),
    "dealer_name_near_matches": (q.dealer_name_near_matches, name_matches.DEALER_NAME_NEAR_MATCHES_SQL),
    "dealer_accent_variants": (q.dealer_accent_variants, name_matches.DEALER_ACCENT_VARIANTS_SQL),
    "report_run_diff": (q.report_run_diff, run_diff.REPORT_RUN_DIFF_SQL),
    "device_mismatches": (q.device_mismatches, devices.DEVICE_MISMATCHES_SQL),
    "device_swaps": (q.device_swaps, devices.DEVICE_SWAPS_SQL),
    "lifecycle_audit": (q.lifecycle_audit, devices.LIFECYCLE_AUDIT_SQL),
    "upload_reattribution": (q.upload_reattribution, attribution.UPLOAD_REATTRIBUTION_SQL),
    "device_event_history": (q.device_event_history, event_history.DEVICE_EVENT_HISTORY_SQL),
    "undated_events": (lambda spark, folder: event_history.undated_events(load_tables(spark, folder)),
                       event_history.UNDATED_EVENTS_SQL),
    "streaming_downloads": (q.streaming_downloads, stream_dl.STREAMING_DOWNLOADS_SQL),
    "streaming_lock_alerts": (q.streaming_lock_alerts, stream_dl.STREAMING_LOCK_ALERTS_SQL),
    "streaming_hourly_uploads": (q.streaming_hourly_uploads, hourly.STREAMING_HOURLY_UPLOADS_SQL),
    "streaming_silent_drivers": (q.streaming_silent_drivers, silence.STREAMING_SILENT_DRIVERS_SQL),
    "driver_last_seen_upsert": (q.driver_last_seen_upsert, upsert.DRIVER_LAST_SEEN_UPSERT_SQL),
    "upload_ingest": (q.upload_ingest, ingest.UPLOAD_INGEST_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, small_dir, name):
    query, sql = CASES[name]
    assert diff(query(spark, small_dir), sql, small_dir) is None


# The dirty copy of the tables (nulls, repeated rows and keys) sits beside the scale folders.
ODD_NAMES = ["installs", "removals", "downloads", "lock_codes", "report_activity", "device_log_events",
             "state_dealer_report", "state_flat_report", "distributor_daily_report", "report_manifest",
             "duplicate_uploads", "late_arrivals", "upload_ingest", "request_validation", "duplicate_items",
             "inventory_by_dealer", "license_collisions", "upload_gaps", "repeat_lockouts",
             "dealer_period_summary", "device_mismatches", "device_swaps", "lifecycle_audit",
             "report_run_diff", "streaming_silent_drivers", "activity_rollup", "upload_volume_outliers",
             "dealer_name_near_matches", "dealer_accent_variants", "upload_reattribution", "device_event_history",
             "undated_events"]


@pytest.mark.parametrize("name", ODD_NAMES)
def test_dirty_tables_match_reference_sql(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no dirty copy of the tables")
    query, sql = CASES[name]
    assert diff(query(spark, odd), sql, odd) is None
