"""Alerts for drivers who hold a device but stopped uploading, kept up to date as uploads arrive.

The stream's own clock is the latest upload time read so far.  A driver is silent while its last upload lies more than the
limit before that clock, so alerts also rise for drivers that never send anything again: other drivers' uploads move the
clock on.

Each batch writes three small tables under its batch id: the last upload of the drivers it holds, the clock, and the
alerts that change.  To find these it reads only drivers that could fall silent now (their last upload is younger than the
limit before the old clock), those with a standing alert, and its own.  A replayed batch replaces what it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetreport.operators.lifecycle import device_holders
from fleetreport.sources.tables import Tables
from fleetreport.streaming.common import earlier_batches, read_sink, run_available, upload_stream, write_batch

LIMIT_DAYS = 60  # above the 40 days by which uploads may be late
_LAST = "driver_id long, last_imported timestamp_ntz, last_report_id long"
LAST_SINK, ALERT_SINK, CLOCK_SINK = f"{_LAST}, last_date date", f"{_LAST}, silent boolean", "latest timestamp_ntz"


def _latest(rows: DataFrame) -> DataFrame:
    """The last upload of each driver; of several at one instant, that of the largest id."""
    last = F.max(F.struct("last_imported", "last_report_id")).alias("last")
    return rows.groupBy("driver_id").agg(last).select("driver_id", "last.*")


def _standing(alerts: DataFrame) -> DataFrame:
    """The alerts that no later batch cleared."""
    state = F.max_by(F.struct("last_imported", "last_report_id", "silent"), "batch_id").alias("state")
    return alerts.groupBy("driver_id").agg(state).select("driver_id", "state.*").where("silent").drop("silent")


def stream_silent_drivers(spark: SparkSession, source: str, t: Tables, sink: str, checkpoint: str,
                          limit_days: int = LIMIT_DAYS, max_files_per_trigger: int | None = None) -> None:
    """Read every upload file available under ``source`` and bring the alerts under ``sink`` up to date."""
    limit = dt.timedelta(days=limit_days)
    holders = device_holders(t).distinct()

    def handle(batch: DataFrame, batch_id: int) -> None:
        uploads = batch.where("imported IS NOT NULL").select(
            "driver_id", F.col("imported").alias("last_imported"), F.col("report_id").alias("last_report_id"))
        last, clocks, alerts = (earlier_batches(spark, f"{sink}/{name}", schema, batch_id) for name, schema in (
            ("last_uploads", LAST_SINK), ("clock", CLOCK_SINK), ("alerts", ALERT_SINK)))
        before = clocks.agg(F.max("latest")).first()[0] if clocks is not None else None
        newest = uploads.agg(F.max("last_imported")).first()[0]
        clock = max((moment for moment in (before, newest) if moment), default=None)

        seen = _latest(uploads.join(holders, "driver_id", "left_semi")).persist()
        try:
            write_batch(seen.withColumn("last_date", F.to_date("last_imported")), f"{sink}/last_uploads", batch_id, ["last_date"])
            write_batch(spark.createDataFrame([(clock,)], CLOCK_SINK), f"{sink}/clock", batch_id)
            known, standing = seen, spark.createDataFrame([], _LAST) if alerts is None else _standing(alerts)
            if before:
                known = known.unionByName(last.where(F.col("last_date") >= (before - limit).date()).select(seen.columns))
            standing = standing.withColumnsRenamed({"driver_id": "alerted", "last_imported": "alerted_for"})
            known = known.unionByName(standing.select(
                F.col("alerted").alias("driver_id"), F.col("alerted_for").alias("last_imported"), "last_report_id"))
            now = _latest(known).withColumn("silent", F.col("last_imported") < F.lit(clock and clock - limit).cast("timestamp_ntz"))
            changed = (now.join(standing.drop("last_report_id"), F.col("driver_id") == F.col("alerted"), "left")
                       .where("(silent AND (alerted IS NULL OR alerted_for < last_imported)) OR (NOT silent AND alerted IS NOT NULL)"))
            write_batch(changed.select("driver_id", "last_imported", "last_report_id", "silent"), f"{sink}/alerts", batch_id)
        finally:
            seen.unpersist()

    run_available(upload_stream(spark, source, max_files_per_trigger), handle, checkpoint)


def read_silent_drivers(spark: SparkSession, sink: str) -> DataFrame:
    """The standing alerts: ``driver_id`` and its last upload."""
    return _standing(read_sink(spark, f"{sink}/alerts", ALERT_SINK))


# Silence at the end of the whole upload table (DuckDB dialect).
STREAMING_SILENT_DRIVERS_SQL = """
SELECT driver_id, max(imported) AS last_imported, max_by(report_id, (imported, report_id)) AS last_report_id
FROM device_reports
WHERE imported IS NOT NULL AND driver_id IN (SELECT driver_id FROM driver_items WHERE product_id = 1)
GROUP BY driver_id
HAVING max(imported) < (SELECT max(imported) FROM device_reports) - INTERVAL 60 DAY"""
