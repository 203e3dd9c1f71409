"""Stored reports: every run keeps its rows apart, and the manifest says which run is current.

A run writes its rows under its own ``run_id`` folder and its manifest rows last.  Readers take, for each layout,
scope and period, the run whose manifest was written last.  So a rerun replaces the whole report at once, whatever
dealers vanished since, and a run that stops midway changes nothing that readers see.  A run id may be used again: each
finished attempt keeps its folder, so the last report stays readable until the next attempt is complete.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetreport.streaming.common import path_exists

_REQUEST = "scope string, period_start date, period_end date"
_DRIVER = ("section string, section_ord int, row_ord int, driver_id bigint, report_id bigint, full_name string, "
           "license_number string, activity_date date, sub_dealer string, detail string, is_placeholder boolean")
# The columns of each layout, and those that name the folders its rows are written to.
LAYOUTS = {
    "dealer": (f"{_REQUEST}, name_key string, company_name string, dealer_label string, dealer_ord int, {_DRIVER}",
               ["scope", "period_start", "name_key"]),
    "flat": (f"{_REQUEST}, company_name string, {_DRIVER}", ["scope", "period_start", "section"]),
    "distributor": (f"{_REQUEST}, name_key string, company_name string, dealer_ord int, {_DRIVER}",
                    ["scope", "period_start", "name_key"]),
}
MANIFEST_SCHEMA = ("layout string, scope string, cadence string, as_of date, period_start date, period_end date, "
                   "file_stem string, subject string, summary string, has_data boolean, run_id string, "
                   "attempt int, written_at timestamp")
REPORT_KEY = ["layout", "scope", "period_start", "period_end"]


def new_run_id() -> str:
    """A unique run id: UTC time then a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def next_attempt(spark: SparkSession, manifest_path: str, run_id: str) -> int:
    """The number of the next attempt of a run: one more than the last that was finished."""
    if not path_exists(spark, manifest_path):
        return 1
    done = spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path).where(F.col("run_id") == run_id)
    return (done.agg(F.max("attempt")).first()[0] or 0) + 1


def write_report(rows: DataFrame, path: str, layout: str, run_id: str, attempt: int = 1) -> None:
    """Write one attempt's rows of a layout, in place of any that the same attempt left before it stopped.

    Folder names come from copies of the columns (``in_...``), so names such as ``007`` or a blank one are read back
    as stored.  Rows are rebalanced by folder: few tasks write each, and a large one is split.
    """
    schema, folders = LAYOUTS[layout]
    copies = [f"in_{name}" for name in folders]
    (rows.withColumns({copy: F.col(name).cast("string") for copy, name in zip(copies, folders)})
     .hint("rebalance", *copies)
     .sortWithinPartitions(*copies, *[c for c in rows.columns if c.endswith("_ord")])
     .write.mode("overwrite").option("partitionOverwriteMode", "static")  # else folders of vanished dealers would stay
     .partitionBy(*copies).parquet(f"{path}/run_id={run_id}/attempt={attempt}"))


def write_manifest(manifest: DataFrame, path: str, run_id: str, attempt: int = 1) -> None:
    """Append this run's manifest rows, which makes the run current; earlier ones stay for audit."""
    (manifest.withColumns({"run_id": F.lit(run_id), "attempt": F.lit(attempt), "written_at": F.current_timestamp()})
     .coalesce(1).write.mode("append").parquet(path))


def current_manifest(spark: SparkSession, path: str) -> DataFrame:
    """The manifest rows of the current run of every layout, scope and period."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    newest = Window.partitionBy(*REPORT_KEY).orderBy(F.desc("written_at"), F.desc("run_id"), F.desc("attempt"))
    return (spark.read.schema(MANIFEST_SCHEMA).parquet(path)
            .withColumn("_latest", F.first(F.struct("run_id", "attempt")).over(newest))
            .where("struct(run_id, attempt) = _latest").drop("_latest"))


def read_report(spark: SparkSession, report_path: str, manifest_path: str, layout: str) -> DataFrame:
    """The current rows of a layout, with their ``run_id``; none when nothing was stored."""
    schema, folders = LAYOUTS[layout]
    if not path_exists(spark, report_path):
        return spark.createDataFrame([], f"{schema}, run_id string")
    stored = f"{schema}, run_id string, attempt int, " + ", ".join(f"in_{name} string" for name in folders)
    current = (current_manifest(spark, manifest_path).where(F.col("layout") == layout)
               .select("scope", "period_start", "period_end", "run_id", "attempt").distinct())
    rows = spark.read.schema(stored).parquet(report_path).drop(*[f"in_{name}" for name in folders])
    return rows.join(current, ["scope", "period_start", "period_end", "run_id", "attempt"], "left_semi").drop("attempt")


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows a report gained (``added``) and lost (``dropped``) between two versions of it.

    Typical use: the current stored rows of a report against freshly computed
    ones, to explain a rerun (a later upload or a newly assigned device
    erases a past removal).  Ordinal columns and the run id are left out of
    the comparison, since ordinals move whenever rows come or go; repeated
    rows are compared by their number of copies.
    """
    cols = [c for c in after.columns if c != "run_id" and not c.endswith("_ord")]
    old, new = before.select(cols), after.select(cols)
    return (new.exceptAll(old).withColumn("change", F.lit("added"))
            .unionByName(old.exceptAll(new).withColumn("change", F.lit("dropped"))))
