"""Incremental ingest of raw upload files into a clean, de-duplicated table.

Files are read as a stream with the declared upload schema and handled in
batches through ``foreachBatch``.  Per batch:

* rows missing report_id, driver_id or imported go to quarantine (``null_key``);
* exact repeats collapse to one row (compared by a 96-bit fingerprint of
  every column);
* a report_id seen with two different contents, in this batch or against an
  earlier one, is quarantined (``conflicting_duplicate``) with every variant,
  including a variant that an earlier batch had accepted;
* a row that is in quarantine already is not added again;
* everything else is appended to the clean table, partitioned by import date.

A batch is read twice: once for ids, fingerprints and row positions, and once to
write the clean table.  Most ids come once, and their rows are accepted as they are;
only the other ids are compared further.  Rows without a key are kept from the first
reading, so the files are read a third time only where ids conflict.

Each batch writes only under its own ``batch_id``, with dynamic overwrite, so
a batch replayed after a stop replaces its earlier attempt, and the stream
checkpoint keeps files from being read twice.  Readers of the clean table
leave out report ids that were later quarantined as conflicting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetreport.operators.joins import small_lookup
from fleetreport.operators.quality import UPLOAD_VALUE_COLUMNS, fingerprint
from fleetreport.session import materialize
from fleetreport.sources.tables import UPLOAD_SCHEMA
from fleetreport.streaming.common import earlier_batches, path_exists, read_sink, run_available, upload_stream, write_batch

UPLOAD_COLUMNS = [f.name for f in UPLOAD_SCHEMA.fields]
CLEAN_COLUMNS = UPLOAD_COLUMNS + ["import_date"]
QUARANTINE_COLUMNS = UPLOAD_COLUMNS + ["reason"]
KEY_COLUMNS = ["report_id", "driver_id", "imported"]
UPLOAD_SINK = ("report_id long, driver_id long, imported timestamp_ntz, report_type string, comment string, "
               "raw_report string, row_fp struct<h64: long, h32: int>")
CLEAN_SINK = f"{UPLOAD_SINK}, import_date date"
QUARANTINE_SINK = f"{UPLOAD_SINK}, reason string"
FILES_PER_BATCH = 1000
# Rejected rows that are broadcast with their position, 16 bytes each; more are left to the planner.
MAX_REJECTED = 1_000_000


def ingest_batch(spark: SparkSession, target: str, batch: DataFrame, batch_id: int) -> None:
    """Apply one batch of raw upload rows to the clean and quarantine tables under ``target``.

    ``batch`` has the upload columns and ``place``, which tells its rows apart.
    """
    clean_path, quarantine_path = f"{target}/uploads", f"{target}/quarantine"
    rows = batch.select(*UPLOAD_COLUMNS, fingerprint(UPLOAD_VALUE_COLUMNS).alias("row_fp"), "place")
    valid = F.col("report_id").isNotNull() & F.col("driver_id").isNotNull() & F.col("imported").isNotNull()
    marks = materialize(rows.select("report_id", "row_fp", "place",
                                    F.when(~valid, F.struct(*UPLOAD_VALUE_COLUMNS)).alias("unkeyed")))
    keyed, unkeyed = marks.where("unkeyed IS NULL").drop("unkeyed"), marks.where("unkeyed IS NOT NULL")

    earlier_clean = earlier_batches(spark, clean_path, CLEAN_SINK, batch_id)
    earlier_bad = earlier_batches(spark, quarantine_path, QUARANTINE_SINK, batch_id)
    ids = keyed.select("report_id", F.lit(True).alias("here"))
    if earlier_clean is not None:
        ids = ids.unionByName(earlier_clean.select("report_id", F.lit(False).alias("here")))
    if earlier_bad is not None:
        earlier_conflicts = earlier_bad.where(F.col("reason") == "conflicting_duplicate").select("report_id")
        ids = ids.unionByName(earlier_conflicts.withColumn("here", F.lit(False)))
    repeated = small_lookup(materialize(
        ids.groupBy("report_id").agg(F.count("*").alias("rows"), F.max("here").alias("here"))
        .where("rows > 1 AND here").select("report_id")))

    doubtful = materialize(keyed.join(repeated, "report_id", "left_semi"))
    contents = doubtful.groupBy("report_id", "row_fp").agg(F.min("place").alias("place"))
    known = contents.select("report_id", "row_fp")
    if earlier_clean is not None:
        previous = materialize(earlier_clean.select("report_id", "row_fp").join(repeated, "report_id", "left_semi"))
        known = known.unionByName(previous).distinct()
    conflicted = known.groupBy("report_id").agg(F.count("*").alias("variants")).where("variants > 1").select("report_id")
    if earlier_bad is not None:
        conflicted = conflicted.unionByName(earlier_conflicts.join(repeated, "report_id", "left_semi")).distinct()
    conflicted = materialize(conflicted)

    new = contents.join(conflicted.withColumn("conflict", F.lit(True)), "report_id", "left")
    if earlier_clean is not None:
        new = new.join(previous, ["report_id", "row_fp"], "left_anti")
    new = materialize(new.select("place", "conflict"))

    rejected = materialize(doubtful.select("place").join(new.where("conflict IS NULL"), "place", "left_anti"))
    clean = (rows.where(valid).join(small_lookup(rejected, MAX_REJECTED), "place", "left_anti")
             .withColumn("import_date", F.to_date("imported")))

    quarantine = unkeyed.dropDuplicates(["report_id", "row_fp"]).select(
        "report_id", "unkeyed.*", "row_fp", F.lit("null_key").alias("reason"))
    conflicting = small_lookup(new.where("conflict").select("place"), MAX_REJECTED, rejected)
    quarantine = quarantine.unionByName(rows.join(conflicting, "place", "left_semi").select(
        *UPLOAD_COLUMNS, "row_fp", F.lit("conflicting_duplicate").alias("reason")))
    if earlier_clean is not None:
        retracted = earlier_clean.join(small_lookup(conflicted), "report_id", "left_semi")
        quarantine = quarantine.unionByName(
            retracted.select(*UPLOAD_COLUMNS, "row_fp", F.lit("conflicting_duplicate").alias("reason")))
    if earlier_bad is not None:
        there = earlier_bad.select(F.col("report_id").alias("old_id"), F.col("row_fp").alias("old_fp"))
        quarantine = quarantine.join(there, F.col("report_id").eqNullSafe(F.col("old_id"))
                                     & (F.col("row_fp") == F.col("old_fp")), "left_anti")
    write_batch(quarantine, quarantine_path, batch_id)
    (clean.select(*CLEAN_COLUMNS, "row_fp").withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("import_date", "batch_id").parquet(clean_path))


def ingest_uploads(spark: SparkSession, source: str, target: str, checkpoint: str,
                   max_files_per_trigger: int | None = FILES_PER_BATCH) -> None:
    """Ingest every upload file available under ``source``, in batches of files; rerun to pick up new files."""
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    stream = upload_stream(spark, source, max_files_per_trigger).select("*", place.alias("place"))
    run_available(stream, lambda batch, batch_id: ingest_batch(spark, target, batch, batch_id), checkpoint)


def read_clean_uploads(spark: SparkSession, target: str) -> DataFrame:
    """The clean uploads table, without report ids quarantined as conflicting after acceptance."""
    clean = read_sink(spark, f"{target}/uploads", CLEAN_SINK)
    if path_exists(spark, f"{target}/quarantine"):
        bad = read_sink(spark, f"{target}/quarantine", QUARANTINE_SINK)
        clean = clean.join(bad.where(F.col("reason") == "conflicting_duplicate").select("report_id").distinct(),
                           "report_id", "left_anti")
    return clean.select(CLEAN_COLUMNS)


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    return read_sink(spark, f"{target}/quarantine", QUARANTINE_SINK).select(QUARANTINE_COLUMNS)


# Clean uploads after ingesting the whole upload table (DuckDB dialect).
UPLOAD_INGEST_SQL = """
WITH v AS (SELECT DISTINCT * FROM device_reports
           WHERE report_id IS NOT NULL AND driver_id IS NOT NULL AND imported IS NOT NULL)
SELECT *, CAST(imported AS DATE) AS import_date FROM v
WHERE report_id IN (SELECT report_id FROM v GROUP BY report_id HAVING count(*) = 1)"""
