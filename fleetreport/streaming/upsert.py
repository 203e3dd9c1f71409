"""A per-driver table of first and last upload, merged batch by batch.

Each merge counts only report ids not seen in earlier batches, so applying
the same uploads twice changes nothing, and combines them with the previous
version of the table by min, max and sum, so the result does not depend on
how uploads are split into batches or in which order the batches come.

The table is cut into parts by a hash of the driver.  A batch writes new
versions of the parts that hold its drivers, under ``state/batch_id=<n>/part=<p>``,
then lists them under ``versions``; the other parts are neither read nor
written.  A replayed batch rewrites its own versions from those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetreport.streaming.common import (earlier_batches, path_exists, read_sink, run_available, upload_stream,
                                          write_batch)

LAST_SEEN_COLUMNS = ["driver_id", "first_imported", "last_imported", "last_report_id", "uploads"]
SEEN_SINK = "report_id long, upload_date date"
STATE_SINK = ("driver_id long, first_imported timestamp_ntz, last_imported timestamp_ntz, last_report_id long, "
              "uploads long, part int")
VERSION_SINK = "part int"
PARTS = 64


def _summarise(rows: DataFrame) -> DataFrame:
    return rows.groupBy("driver_id").agg(
        F.min("imported").alias("first_imported"),
        F.max(F.struct("imported", "report_id")).alias("last"),
        F.count("*").alias("uploads"),
    ).select("driver_id", "first_imported", F.col("last.imported").alias("last_imported"),
             F.col("last.report_id").alias("last_report_id"), "uploads")


def _combined(versions: DataFrame) -> DataFrame:
    return versions.groupBy("driver_id").agg(
        F.min("first_imported").alias("first_imported"),
        F.max(F.struct("last_imported", "last_report_id")).alias("last"),
        F.sum("uploads").alias("uploads"),
    ).select("driver_id", "first_imported", F.col("last.last_imported").alias("last_imported"),
             F.col("last.last_report_id").alias("last_report_id"), F.col("uploads").cast("bigint"))


def _current(spark: SparkSession, table: str, before: int | None = None, parts: list[int] | None = None) -> DataFrame:
    """The newest version of every part, or of some ``parts``, as the batches ``before`` one left them."""
    if not path_exists(spark, f"{table}/versions"):
        return spark.createDataFrame([], STATE_SINK).select(LAST_SEEN_COLUMNS)
    versions = read_sink(spark, f"{table}/versions", VERSION_SINK)
    if before is not None:
        versions = versions.where(F.col("batch_id") < before)
    newest = versions.groupBy("part").agg(F.max("batch_id").alias("batch_id")).collect()  # at most PARTS rows
    chosen = [f"{row['part']}/{row['batch_id']}" for row in newest if parts is None or row["part"] in parts]
    return (read_sink(spark, f"{table}/state", STATE_SINK)
            .where(F.concat_ws("/", "part", "batch_id").isin(chosen)).select(LAST_SEEN_COLUMNS))


def merge_batch(spark: SparkSession, table: str, batch: DataFrame, batch_id: int) -> None:
    """Merge one batch of uploads into the per-driver table at ``table``."""
    seen_path = f"{table}/seen"
    rows = (batch.where(F.col("imported").isNotNull())
            .select("report_id", "driver_id", "imported", F.to_date("imported").alias("upload_date"))
            .dropDuplicates(["report_id"]))
    seen = earlier_batches(spark, seen_path, SEEN_SINK, batch_id)
    if seen is not None:
        dates = [r[0] for r in rows.select("upload_date").distinct().collect()]
        rows = rows.join(seen.where(F.col("upload_date").isin(dates)).select("report_id"), "report_id", "left_anti")
    rows = rows.persist()
    part = F.pmod(F.xxhash64("driver_id"), F.lit(PARTS)).cast("int").alias("part")
    try:
        write_batch(rows.select("report_id", "upload_date"), seen_path, batch_id, ["upload_date"])
        touched = sorted(row["part"] for row in rows.select(part).distinct().collect())
        merged = _combined(_current(spark, table, batch_id, touched).unionByName(_summarise(rows)))
        write_batch(merged.select("*", part), f"{table}/state", batch_id, ["part"])
        write_batch(spark.createDataFrame([(p,) for p in touched], VERSION_SINK), f"{table}/versions", batch_id)
    finally:
        rows.unpersist()


def stream_last_seen(spark: SparkSession, source: str, table: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Merge every upload file under ``source`` into the per-driver table, batch by batch."""
    stream = upload_stream(spark, source, max_files_per_trigger)
    run_available(stream, lambda batch, batch_id: merge_batch(spark, table, batch, batch_id), checkpoint)


def read_last_seen(spark: SparkSession, table: str) -> DataFrame:
    """The per-driver table as the last batch left it."""
    return _current(spark, table)


# Final per-driver table over the whole upload table (DuckDB dialect).
DRIVER_LAST_SEEN_UPSERT_SQL = """
SELECT driver_id, min(imported) AS first_imported, max(imported) AS last_imported,
       arg_max(report_id, (imported, report_id)) AS last_report_id, count(DISTINCT report_id) AS uploads
FROM device_reports WHERE imported IS NOT NULL GROUP BY driver_id"""
