"""Streaming service downloads and lock alerts.

Both jobs emit each qualifying upload once, whenever it arrives.  A batch
first drops repeats within itself, then drops report ids already in the
sink.  Copies of an upload are identical, so they share their import date;
the sink is partitioned by that date and the check reads only the dates the
batch holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetreport.functions.logs import lock_text
from fleetreport.operators.device_logs import LOCK_EVENTS_CTE
from fleetreport.functions.text import is_service_download, one_line
from fleetreport.streaming.common import earlier_batches, read_sink, run_available, upload_stream, write_batch

DOWNLOAD_COLUMNS = ["report_id", "driver_id", "dealer_id", "company_name", "imported", "download_date", "comment"]
ALERT_COLUMNS = ["report_id", "driver_id", "imported", "lock_text"]
DOWNLOAD_SINK = ("report_id long, driver_id long, dealer_id long, company_name string, imported timestamp_ntz, "
                 "download_date date, comment string")
ALERT_SINK = "report_id long, driver_id long, imported timestamp_ntz, lock_text string, alert_date date"


def _new_rows(spark: SparkSession, batch: DataFrame, sink: str, schema: str, batch_id: int,
              date_col: str) -> DataFrame:
    """Rows of the batch whose report_id is not in the sink yet, one per report_id."""
    batch = batch.dropDuplicates(["report_id"])
    done = earlier_batches(spark, sink, schema, batch_id)
    if done is None:
        return batch
    dates = [r[0] for r in batch.select(date_col).distinct().collect()]
    done = done.where(F.col(date_col).isin(dates)).select("report_id")
    return batch.join(done, "report_id", "left_anti")


def service_download_rows(uploads: DataFrame, drivers: DataFrame, dealers: DataFrame) -> DataFrame:
    """Service downloads of known drivers with their dealer attached; comment on one line."""
    rows = uploads.where(is_service_download()).select(
        "report_id", "driver_id", "imported", F.to_date("imported").alias("download_date"),
        one_line("comment").alias("comment"))
    rows = rows.join(drivers.select("driver_id", "dealer_id"), "driver_id")
    return rows.join(dealers.select("dealer_id", "company_name"), "dealer_id", "left").select(DOWNLOAD_COLUMNS)


def lock_alert_rows(uploads: DataFrame) -> DataFrame:
    """Service downloads whose log has a lock line, with that line's text."""
    rows = uploads.where(is_service_download()).select(
        "report_id", "driver_id", "imported", lock_text(F.col("raw_report")).alias("lock_text"))
    return rows.where(F.col("lock_text").isNotNull()).withColumn("alert_date", F.to_date("imported"))


def stream_downloads(spark: SparkSession, source: str, drivers: DataFrame, dealers: DataFrame,
                     sink: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Emit every service download in files under ``source`` into ``sink``, once per report_id."""
    stream = upload_stream(spark, source, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = service_download_rows(batch, drivers, dealers)
        new = _new_rows(spark, rows, sink, DOWNLOAD_SINK, batch_id, "download_date")
        write_batch(new, sink, batch_id, ["download_date"])

    run_available(stream, handle, checkpoint)


def stream_lock_alerts(spark: SparkSession, source: str, sink: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Raise one alert per service download with a lock line, once per report_id."""
    stream = upload_stream(spark, source, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = lock_alert_rows(batch)
        write_batch(_new_rows(spark, rows, sink, ALERT_SINK, batch_id, "alert_date"), sink, batch_id, ["alert_date"])

    run_available(stream, handle, checkpoint)


def read_downloads(spark: SparkSession, sink: str) -> DataFrame:
    return read_sink(spark, sink, DOWNLOAD_SINK).select(DOWNLOAD_COLUMNS)


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    return read_sink(spark, sink, ALERT_SINK).select(ALERT_COLUMNS)


_SERVICE_FILTER = """imported IS NOT NULL AND lower(rtrim(report_type)) = 'details'
      AND comment IS NOT NULL AND NOT contains(lower(comment), 'server side removal detected')"""

# Final content of the download stream over the whole upload table (DuckDB dialect).
STREAMING_DOWNLOADS_SQL = f"""
SELECT DISTINCT u.report_id, u.driver_id, d.dealer_id, dl.company_name, u.imported,
       CAST(u.imported AS DATE) AS download_date, replace(u.comment, chr(10), ' ') AS comment
FROM device_reports u JOIN drivers d ON d.driver_id = u.driver_id
LEFT JOIN dealers dl ON dl.dealer_id = d.dealer_id
WHERE {_SERVICE_FILTER}"""

STREAMING_LOCK_ALERTS_SQL = "WITH " + LOCK_EVENTS_CTE + f"""
SELECT DISTINCT u.report_id, u.driver_id, u.imported,
       concat_ws(' ', coalesce(l.fields[2], ''), coalesce(l.fields[3], ''), coalesce(l.fields[4], ''),
                 coalesce(l.fields[5], ''), coalesce(l.fields[6], ''), coalesce(l.fields[7], ''),
                 coalesce(l.fields[8], '')) AS lock_text
FROM device_reports u JOIN last_lock l ON l.report_id = u.report_id
WHERE {_SERVICE_FILTER}"""
