"""Interlock devices over time: who held which, which sent each upload, and how that agrees with the uploads.

Reports take the driver named in an upload as the sender, and a driver's first and last upload as install and removal.
The assignment history and the serial numbers in the receipts tell whether that is right.

A device is known by its serial number.  Inventory may list one device under several item ids, so assignments are
looked at by serial.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetreport.operators.lifecycle import first_last_dates
from fleetreport.operators.ordering import previous_in_sequence
from fleetreport.session import materialize
from fleetreport.sources.tables import History, Tables


def devices(t: Tables) -> DataFrame:
    """The inventory items that are interlock devices: ``item_id, serial_number``."""
    return t.driver_items.where("product_id = 1").select("item_id", "serial_number")


def device_assignments(t: Tables, h: History) -> DataFrame:
    """Every time a driver was handed a device: ``assignment_id, driver_id, serial_number, assigned, returned``."""
    return h.item_assignments.join(devices(t), "item_id").select(
        "assignment_id", "driver_id", "serial_number", "assigned", "returned")


def sent_uploads(t: Tables, h: History) -> DataFrame:
    """Uploads with a time and a device: ``report_id, driver_id, imported, serial_number``, each once."""
    uploads = (t.device_reports.where("imported IS NOT NULL").select("report_id", "driver_id", "imported")
               .dropDuplicates(["report_id"]))
    receipts = h.upload_receipts.where("serial_number IS NOT NULL").select("report_id", "serial_number")
    return uploads.join(receipts, "report_id")


def held_at(moment: Column) -> Column:
    """Whether an assignment was running at ``moment``."""
    return (F.col("assigned") <= moment) & (F.col("returned").isNull() | (F.col("returned") > moment))


def device_mismatches(t: Tables, h: History) -> DataFrame:
    """Uploads from a device that their driver didn't hold then, counted by driver, device and problem.

    ``unknown_device``: inventory has no such device; ``unassigned``: nobody held it; ``other_driver``: those in
    ``holder_ids`` did.  Uploads of the right driver, nearly all, are left out first, by driver and device.
    """
    held = device_assignments(t, h).select("serial_number", "assigned", "returned", "driver_id").distinct()
    own = held.withColumnsRenamed({"driver_id": "own_id", "serial_number": "own_serial"})
    wrong = sent_uploads(t, h).join(
        own, (F.col("driver_id") == F.col("own_id")) & (F.col("serial_number") == F.col("own_serial"))
        & held_at(F.col("imported")), "left_anti")
    known = devices(t).select("serial_number").distinct().withColumn("known", F.lit(True))
    holders = held.withColumnsRenamed({"driver_id": "holder_id", "serial_number": "held_serial"})
    found = wrong.join(known, "serial_number", "left").join(
        holders, (F.col("serial_number") == F.col("held_serial")) & held_at(F.col("imported")), "left")
    problem = (F.when(F.col("known").isNull(), F.lit("unknown_device")).when(F.col("holder_id").isNull(), F.lit("unassigned"))
               .otherwise(F.lit("other_driver")))
    return (found.groupBy("driver_id", "serial_number", problem.alias("problem"))
            .agg(F.count_distinct("report_id").alias("uploads"), F.min("imported").alias("first_imported"),
                 F.max("imported").alias("last_imported"), F.array_sort(F.collect_set("holder_id")).alias("holder_ids")))


def device_swaps(t: Tables, h: History) -> DataFrame:
    """Every replacement of a driver's device by another, with the gap between them and the new one's first upload.

    A driver may get the same device back many times.  Each upload goes only to the last such swap before it, so the
    join never multiplies the uploads of a busy driver; a swap then takes the earliest upload of its own and later ones.
    """
    handed = device_assignments(t, h).withColumn("swap_date", F.to_date("assigned"))
    handed = previous_in_sequence(handed, "driver_id", "swap_date", ["assigned", "assignment_id"],
                                  ["serial_number", "returned"])
    same_device = Window.partitionBy("driver_id", "new_serial").orderBy("assigned", "assignment_id")
    swaps = materialize(handed.where("serial_number != previous_serial_number").select(
        "assignment_id", "driver_id", "swap_date", F.col("previous_serial_number").alias("old_serial"),
        F.col("serial_number").alias("new_serial"),
        F.date_diff("swap_date", F.to_date("previous_returned")).alias("gap_days"), "assigned")
        .withColumn("next_assigned", F.lead("assigned").over(same_device)))

    sent = sent_uploads(t, h).select("driver_id", F.col("serial_number").alias("new_serial"), "imported")
    first = (sent.join(swaps, ["driver_id", "new_serial"])
             .where("imported >= assigned AND (next_assigned IS NULL OR imported < next_assigned)")
             .groupBy("assignment_id").agg(F.min("imported").alias("first_upload")))
    onwards = same_device.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (swaps.join(first, "assignment_id", "left").withColumn("first_upload", F.min("first_upload").over(onwards))
            .drop("assigned", "next_assigned"))


def lifecycle_audit(t: Tables, h: History) -> DataFrame:
    """Each driver's first and last upload beside the dates on which devices were handed out and returned.

    ``status`` is the first that applies: ``no_device``, ``no_upload``, ``held`` (a device is still out),
    ``sent_after_return``, ``closed``.  Assignments that end before they begin are left out.
    """
    handed = device_assignments(t, h).where("returned IS NULL OR returned >= assigned").groupBy("driver_id").agg(
        F.to_date(F.min("assigned")).alias("first_assigned"), F.max(F.col("returned").isNull()).alias("held"),
        F.to_date(F.max("returned")).alias("returned"))
    spans = first_last_dates(t.device_reports).withColumnsRenamed({"first_date": "first_upload", "last_date": "last_upload"})
    both = (t.drivers.select("driver_id", "dealer_id").join(spans, "driver_id", "left").join(handed, "driver_id", "left")
            .where("first_upload IS NOT NULL OR first_assigned IS NOT NULL")
            .withColumn("last_returned", F.when(~F.col("held"), F.col("returned"))))
    status = (F.when(F.col("first_assigned").isNull(), "no_device").when(F.col("first_upload").isNull(), "no_upload")
              .when(F.col("held"), "held").when(F.col("last_upload") > F.col("last_returned"), "sent_after_return")
              .otherwise("closed"))
    return both.select(
        "driver_id", "dealer_id", "first_upload", "last_upload", "first_assigned", "last_returned",
        F.date_diff("first_upload", "first_assigned").alias("install_lag"),
        F.date_diff("last_returned", "last_upload").alias("removal_lag"), status.alias("status"))


DEVICES_CTE = """
handed AS (
    SELECT a.*, i.serial_number FROM item_assignments a JOIN driver_items i ON i.item_id = a.item_id WHERE i.product_id = 1
),
sent AS (
    SELECT DISTINCT u.report_id, u.driver_id, u.imported, r.serial_number
    FROM device_reports u JOIN upload_receipts r ON r.report_id = u.report_id
    WHERE u.imported IS NOT NULL AND r.serial_number IS NOT NULL
)"""

# The holders of each upload's device, looked up one upload at a time.
DEVICE_MISMATCHES_SQL = f"""WITH {DEVICES_CTE},
held AS (
    SELECT s.*, (SELECT list(DISTINCT h.driver_id) FROM handed h
                 WHERE h.serial_number = s.serial_number AND h.assigned <= s.imported
                   AND (h.returned IS NULL OR h.returned > s.imported)) AS holders,
           s.serial_number IN (SELECT serial_number FROM driver_items WHERE product_id = 1) AS known
    FROM sent s
)
SELECT driver_id, serial_number,
       CASE WHEN NOT known THEN 'unknown_device' WHEN holders IS NULL THEN 'unassigned' ELSE 'other_driver' END AS problem,
       count(*) AS uploads, min(imported) AS first_imported, max(imported) AS last_imported,
       coalesce(list_sort(list_distinct(flatten(list(holders) FILTER (WHERE holders IS NOT NULL)))), []) AS holder_ids
FROM held WHERE NOT coalesce(list_contains(holders, driver_id), false) GROUP BY ALL"""

DEVICE_SWAPS_SQL = f"""WITH {DEVICES_CTE},
pairs AS (
    SELECT *, lag(serial_number) OVER w AS old_serial, lag(returned) OVER w AS old_returned
    FROM handed WINDOW w AS (PARTITION BY driver_id ORDER BY assigned, assignment_id)
)
SELECT assignment_id, driver_id, CAST(assigned AS DATE) AS swap_date, old_serial, serial_number AS new_serial,
       CAST(CAST(assigned AS DATE) - CAST(old_returned AS DATE) AS INTEGER) AS gap_days,
       (SELECT min(imported) FROM sent s WHERE s.driver_id = p.driver_id AND s.serial_number = p.serial_number
                                           AND s.imported >= p.assigned) AS first_upload
FROM pairs p WHERE serial_number <> old_serial"""

LIFECYCLE_AUDIT_SQL = f"""WITH {DEVICES_CTE},
spans AS (SELECT driver_id, CAST(min(imported) AS DATE) AS first_upload, CAST(max(imported) AS DATE) AS last_upload
          FROM device_reports WHERE imported IS NOT NULL GROUP BY driver_id),
out AS (SELECT driver_id, CAST(min(assigned) AS DATE) AS first_assigned,
               CASE WHEN count(*) = count(returned) THEN CAST(max(returned) AS DATE) END AS last_returned
        FROM handed WHERE returned IS NULL OR returned >= assigned GROUP BY driver_id)
SELECT d.driver_id, d.dealer_id, first_upload, last_upload, first_assigned, last_returned,
       CAST(first_upload - first_assigned AS INTEGER) AS install_lag,
       CAST(last_returned - last_upload AS INTEGER) AS removal_lag,
       CASE WHEN first_assigned IS NULL THEN 'no_device' WHEN first_upload IS NULL THEN 'no_upload'
            WHEN last_returned IS NULL THEN 'held' WHEN last_upload > last_returned THEN 'sent_after_return'
            ELSE 'closed' END AS status
FROM drivers d LEFT JOIN spans s ON s.driver_id = d.driver_id LEFT JOIN out o ON o.driver_id = d.driver_id
WHERE first_upload IS NOT NULL OR first_assigned IS NOT NULL"""
