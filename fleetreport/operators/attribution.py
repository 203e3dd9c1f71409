"""Uploads credited to whoever held the sending device, in place of the driver that the upload names.

Devices change hands, and the database may learn of it late.  Uploads are then stored under the wrong driver, and so
are the installs, removals and lock codes that reports derive from them.  The serial number in an upload's receipt and
the assignment history tell who had the device at the time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetreport.operators.copies import without_copies
from fleetreport.operators.devices import device_assignments, devices, held_at
from fleetreport.operators.joins import small_lookup
from fleetreport.sources.tables import UPLOAD_SCHEMA, History, Tables

# Uploads with another driver that are broadcast, 16 bytes each; more are left to the planner.
MAX_MOVED = 1_000_000


def upload_reattribution(t: Tables, h: History) -> DataFrame:
    """Each upload once, with the driver it names (``sent_driver_id``) and the one it belongs to (``driver_id``).

    ``basis`` is the first that applies: ``unknown`` (no time, receipt or serial number, or no such device in
    inventory), ``unassigned`` (nobody held it), ``confirmed`` (the named driver did), ``moved`` (one other driver did),
    ``ambiguous`` (several did).  Only ``moved`` changes the driver.
    """
    uploads = t.device_reports.select("report_id", F.col("driver_id").alias("sent_driver_id"), "imported").dropDuplicates(["report_id"])
    sent = uploads.join(h.upload_receipts.select("report_id", "serial_number"), "report_id", "left")
    # Besides its holders each device has one row without a holder, which tells known devices from unknown ones.
    held = device_assignments(t, h).select(F.col("serial_number").alias("held_serial"), F.col("driver_id").alias("holder_id"),
                                           "assigned", "returned").distinct()
    known = devices(t).select(F.col("serial_number").alias("held_serial")).distinct()
    found = sent.join(
        known.unionByName(held, allowMissingColumns=True),
        (F.col("serial_number") == F.col("held_serial")) & F.col("imported").isNotNull()
        & (F.col("holder_id").isNull() | held_at(F.col("imported"))), "left")
    holders = found.groupBy("report_id", "imported", "sent_driver_id").agg(
        F.max("held_serial").alias("device"), F.min("holder_id").alias("least"), F.max("holder_id").alias("greatest"),
        F.max(F.col("holder_id") == F.col("sent_driver_id")).alias("own"))
    basis = (F.when(F.col("device").isNull(), "unknown").when(F.col("least").isNull(), "unassigned")
             .when(F.col("own"), "confirmed").when(F.col("least") == F.col("greatest"), "moved").otherwise("ambiguous"))
    return holders.withColumn("basis", basis).select(
        "report_id", "imported", "sent_driver_id",
        F.when(F.col("basis") == "moved", F.col("least")).otherwise(F.col("sent_driver_id")).alias("driver_id"), "basis")


def write_corrected_uploads(t: Tables, attributed: DataFrame, path: str) -> None:
    """Write the upload table with the drivers of ``attributed``, each upload once, for report jobs to read instead.

    The uploads stay where they are: only the few that moved are looked up, and no log is shuffled.
    """
    moved = attributed.where("basis = 'moved'").select("report_id", F.col("driver_id").alias("holder_id"))
    uploads = without_copies(t.device_reports).join(small_lookup(moved, MAX_MOVED), "report_id", "left")
    (uploads.withColumn("driver_id", F.coalesce("holder_id", "driver_id")).select(UPLOAD_SCHEMA.fieldNames())
     .write.mode("overwrite").parquet(path))


# All holders of each upload's device, gathered in a list.
UPLOAD_REATTRIBUTION_SQL = """
WITH sent AS (
    SELECT DISTINCT u.report_id, u.imported, u.driver_id AS sent_driver_id, r.serial_number
    FROM device_reports u LEFT JOIN upload_receipts r ON r.report_id = u.report_id
),
device_items AS (SELECT item_id, serial_number FROM driver_items WHERE product_id = 1),
holders AS (
    SELECT s.report_id, list(DISTINCT a.driver_id) AS ids
    FROM sent s JOIN device_items i ON i.serial_number = s.serial_number JOIN item_assignments a ON a.item_id = i.item_id
    WHERE a.assigned <= s.imported AND (a.returned IS NULL OR a.returned > s.imported) GROUP BY s.report_id
),
judged AS (
    SELECT s.*, h.ids,
           CASE WHEN s.imported IS NULL OR s.serial_number IS NULL
                     OR s.serial_number NOT IN (SELECT serial_number FROM device_items) THEN 'unknown'
                WHEN h.ids IS NULL THEN 'unassigned' WHEN list_contains(h.ids, s.sent_driver_id) THEN 'confirmed'
                WHEN len(h.ids) = 1 THEN 'moved' ELSE 'ambiguous' END AS basis
    FROM sent s LEFT JOIN holders h ON h.report_id = s.report_id
)
SELECT report_id, imported, sent_driver_id, CASE basis WHEN 'moved' THEN ids[1] ELSE sent_driver_id END AS driver_id, basis
FROM judged"""
