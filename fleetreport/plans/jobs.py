"""The report job: validate requests, compute the sections once, write every layout and the manifest.

The activity table feeds three layouts and the manifest, so it is
checkpointed to the session's shared checkpoint folder: the writes that
follow read it back instead of recomputing the upload scans, and losing an
executor afterwards costs a re-read rather than a re-run of the lineage.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetreport.operators.activity import report_activity
from fleetreport.operators.periods import check_requests, report_periods
from fleetreport.plans import manifest as mf
from fleetreport.plans import reports, sinks
from fleetreport.session import materialize
from fleetreport.sources.tables import Tables


@dataclass(frozen=True)
class ReportPaths:
    """Output roots: one per layout, plus the manifest."""

    root: str

    @property
    def dealer(self) -> str:
        return f"{self.root}/dealer_report"

    @property
    def flat(self) -> str:
        return f"{self.root}/flat_report"

    @property
    def distributor(self) -> str:
        return f"{self.root}/distributor_report"

    @property
    def manifest(self) -> str:
        return f"{self.root}/manifest"


def layout_rows(t: Tables, periods: DataFrame, activity: DataFrame, layout: str) -> DataFrame:
    """The rows of one layout for every report of ``periods`` that it covers."""
    if layout == "distributor":
        scopes = reports.distributor_scopes(t)
        return reports.distributor_report_rows(t, activity.join(scopes, "scope", "left_semi"),
                                               periods.join(scopes, "scope", "left_semi"))
    state = activity.join(reports.territory_scopes(t), "scope", "left_semi")
    return reports.dealer_report_rows(state) if layout == "dealer" else reports.flat_report_rows(state)


def run_reports(spark: SparkSession, t: Tables, out_root: str, run_id: str | None = None,
                strict: bool = False, layouts: tuple[str, ...] = tuple(sinks.LAYOUTS), **wording: str) -> str:
    """Build and store every report the requests ask for, in the given layouts; returns the run id.

    Invalid requests stop the run in strict mode, before anything is stored.  The manifest is written
    last: until then readers keep seeing the earlier reports, also when ``run_id`` was used before.
    """
    if strict:
        check_requests(t, strict=True)
    run_id = run_id or sinks.new_run_id()
    periods = report_periods(t)
    if "distributor" not in layouts:
        periods = reports.state_periods(t, periods)
    elif len(layouts) == 1:
        periods = reports.distributor_periods(t, periods)
    periods = materialize(periods)
    activity = materialize(report_activity(t, periods))
    paths = ReportPaths(out_root.rstrip("/"))
    attempt = sinks.next_attempt(spark, paths.manifest, run_id)

    for layout in layouts:
        sinks.write_report(layout_rows(t, periods, activity, layout), getattr(paths, layout), layout, run_id, attempt)
    manifest = mf.report_manifest(t, periods, activity, **wording).where(F.col("layout").isin(*layouts))
    sinks.write_manifest(manifest, paths.manifest, run_id, attempt)
    return run_id


def stored_report(spark: SparkSession, t: Tables, out_root: str, layout: str) -> DataFrame:
    """Store one layout of every requested report under ``out_root`` and return the rows read back."""
    run_reports(spark, t, out_root, layouts=(layout,))
    paths = ReportPaths(out_root.rstrip("/"))
    return sinks.read_report(spark, getattr(paths, layout), paths.manifest, layout).drop("run_id")


def report_run(spark: SparkSession, t: Tables, out_root: str) -> DataFrame:
    """Store every requested report in each layout, then count what the store holds for each."""
    run_reports(spark, t, out_root)
    paths = ReportPaths(out_root.rstrip("/"))
    key = sinks.REPORT_KEY
    reports_run = (sinks.current_manifest(spark, paths.manifest).groupBy(*key)
                   .agg(F.max("has_data").alias("stored")))
    in_section = lambda name: F.count_if((F.col("section") == name) & ~F.col("is_placeholder")).alias(name)
    counted = [
        sinks.read_report(spark, getattr(paths, layout), paths.manifest, layout)
        .groupBy(F.lit(layout).alias("layout"), *key[1:])
        .agg(F.count_distinct(F.lower(F.rtrim("company_name"))).alias("dealers"), in_section("installs"),
             in_section("removals"), in_section("lock_codes"), in_section("downloads"),
             F.count_if("is_placeholder").alias("placeholders"))
        for layout in sinks.LAYOUTS]
    counts = reduce(DataFrame.unionByName, counted)
    return reports_run.join(counts, key, "left").fillna(0).select(*key, "stored", *counts.columns[len(key):])
