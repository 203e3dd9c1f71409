"""Stored reports brought up to date after further uploads, leaving alone those whose rows stay the same.

Late uploads belong to past periods, and any later upload can undo a past removal.  So every requested report is computed
again and compared with the stored one by a digest of its rows.  Only reports that differ are written, as a run of their
own whose manifest rows come last: a refresh that stops midway changes nothing that readers see, and one that finds
nothing new writes nothing.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetreport.operators.activity import report_activity
from fleetreport.operators.joins import small_lookup
from fleetreport.operators.periods import report_periods
from fleetreport.operators.quality import fingerprint
from fleetreport.plans import manifest as mf
from fleetreport.plans import sinks
from fleetreport.plans.jobs import ReportPaths, layout_rows
from fleetreport.session import materialize
from fleetreport.sources.tables import History, Tables

# A dealer's name may be spelt in several ways, any of which may stand for the group.
SPELLINGS = ["company_name", "dealer_label"]


def known_before(t: Tables, h: History, moment: dt.datetime) -> Tables:
    """The tables with only the uploads received before ``moment``; those without a receipt count by their own time."""
    received = t.device_reports.select("report_id", "imported").join(h.upload_receipts, "report_id", "left")
    known = received.where(F.coalesce("received", "imported") < F.lit(moment).cast("timestamp_ntz")).select("report_id")
    return t.replace(device_reports=t.device_reports.join(known, "report_id", "left_semi"))


def _digests(rows: DataFrame, layout: str, name: str) -> DataFrame:
    """Per report its number of rows, and sums of row fingerprints, which do not depend on the rows' order."""
    compared = sorted(set(rows.columns) - {*SPELLINGS, "run_id"})
    marked = rows.select(*sinks.REPORT_KEY[1:], fingerprint(compared).alias("print"))
    return marked.groupBy(F.lit(layout).alias("layout"), *sinks.REPORT_KEY[1:]).agg(
        F.count("*").alias(f"rows_{name}"),
        F.struct(F.sum(F.col("print.h64").cast("decimal(20,0)")), F.sum(F.col("print.h32").cast("long"))).alias(f"print_{name}"))


def refresh_reports(spark: SparkSession, t: Tables, out_root: str) -> DataFrame:
    """Bring the reports stored under ``out_root`` up to date and say what became of each.

    ``outcome`` is ``new``, ``dropped`` (no rows any more), ``changed``, ``kept`` or ``absent`` (no rows before or after);
    ``rows_before`` and ``rows_after`` count the stored rows.  Kept reports stay in the files they are in.
    """
    paths = ReportPaths(out_root.rstrip("/"))
    key = sinks.REPORT_KEY
    periods = materialize(report_periods(t))
    activity = materialize(report_activity(t, periods))
    fresh = {layout: materialize(layout_rows(t, periods, activity, layout)) for layout in sinks.LAYOUTS}
    manifest = materialize(mf.report_manifest(t, periods, activity))

    stored = {layout: sinks.read_report(spark, getattr(paths, layout), paths.manifest, layout) for layout in sinks.LAYOUTS}
    before, after = (reduce(DataFrame.unionByName, [_digests(rows, layout, name) for layout, rows in side.items()])
                     for name, side in (("before", stored), ("after", fresh)))
    listed = sinks.current_manifest(spark, paths.manifest).select(*key).distinct().withColumn("listed", F.lit(True))
    outcome = (F.when((F.col("rows_before") == 0) & (F.col("rows_after") == 0), "absent").when(F.col("rows_before") == 0, "new")
               .when(F.col("rows_after") == 0, "dropped").when(F.col("print_before") == F.col("print_after"), "kept")
               .otherwise("changed"))
    reports = materialize(
        manifest.select(*key).distinct().join(before, key, "left").join(after, key, "left").join(listed, key, "left")
        .fillna(0, ["rows_before", "rows_after"]).withColumn("outcome", outcome))

    run_id = sinks.new_run_id()
    written = reports.where(F.col("outcome").isin("new", "changed"))
    for layout in [row["layout"] for row in written.select("layout").distinct().collect()]:  # at most one for each layout
        these = written.where(F.col("layout") == layout).select(*key[1:])
        sinks.write_report(fresh[layout].join(small_lookup(these), key[1:], "left_semi"), getattr(paths, layout), layout, run_id)
    renewed = reports.where(F.col("outcome").isin("new", "changed", "dropped") | F.col("listed").isNull()).select(*key)
    if not renewed.isEmpty():
        sinks.write_manifest(manifest.join(small_lookup(renewed), key, "left_semi").select(mf.MANIFEST_COLUMNS), paths.manifest, run_id)
    return reports.select(*key, "outcome", "rows_before", "rows_after")
