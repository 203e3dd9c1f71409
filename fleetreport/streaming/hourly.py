"""Hourly upload counts per type class from the upload stream, late uploads included.

Each batch records the report ids it counts (partitioned by upload date) and
writes the counts it adds as increments; the table of hourly counts is the
sum of all increments.  An hour's count therefore changes whenever a late
upload for it arrives, and a replayed batch replaces its own increments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetreport.functions.dates import hour_start
from fleetreport.functions.text import type_class
from fleetreport.streaming.common import earlier_batches, read_sink, run_available, upload_stream, write_batch

SEEN_SINK = "report_id long, upload_date date"
COUNT_SINK = "hour_start timestamp_ntz, type_class string, uploads long"


def _unseen(spark: SparkSession, batch: DataFrame, seen_path: str, batch_id: int) -> DataFrame:
    batch = batch.dropDuplicates(["report_id"])
    seen = earlier_batches(spark, seen_path, SEEN_SINK, batch_id)
    if seen is None:
        return batch
    dates = [r[0] for r in batch.select("upload_date").distinct().collect()]
    return batch.join(seen.where(F.col("upload_date").isin(dates)).select("report_id"), "report_id", "left_anti")


def stream_hourly_uploads(spark: SparkSession, source: str, sink: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Maintain hourly counts of distinct uploads per type class under ``sink``."""
    stream = upload_stream(spark, source, max_files_per_trigger)
    seen_path, counts_path = f"{sink}/seen", f"{sink}/increments"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("imported").isNotNull()).select(
            "report_id", F.to_date("imported").alias("upload_date"),
            hour_start("imported").alias("hour_start"), type_class().alias("type_class"))
        new = _unseen(spark, rows, seen_path, batch_id).persist()
        try:
            write_batch(new.select("report_id", "upload_date"), seen_path, batch_id, ["upload_date"])
            increments = new.groupBy("hour_start", "type_class").agg(F.count("*").alias("uploads"))
            write_batch(increments, counts_path, batch_id)
        finally:
            new.unpersist()

    run_available(stream, handle, checkpoint)


def read_hourly_uploads(spark: SparkSession, sink: str) -> DataFrame:
    """Current hourly counts: the sum of every batch's increments."""
    return (read_sink(spark, f"{sink}/increments", COUNT_SINK).groupBy("hour_start", "type_class")
            .agg(F.sum("uploads").cast("bigint").alias("uploads")))


# Final hourly counts over the whole upload table (DuckDB dialect).
STREAMING_HOURLY_UPLOADS_SQL = """
SELECT date_trunc('hour', imported) AS hour_start,
       CASE WHEN report_type IS NULL THEN NULL
            WHEN lower(rtrim(report_type)) = 'details' THEN 'details'
            WHEN lower(rtrim(report_type)) = 'summary' THEN 'summary' ELSE 'other' END AS type_class,
       count(DISTINCT report_id) AS uploads
FROM device_reports WHERE imported IS NOT NULL GROUP BY ALL"""
