"""The input tables, read as lazy DataFrames: seven for the reports, and two more on the history of devices.

Each table is one Parquet dataset (a file or a folder of files).  Reading is
lazy: an operator that touches two columns of ``device_reports`` scans only
those two, and filters on ``imported`` reach the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

UPLOAD_SCHEMA = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("driver_id", T.LongType()),
    T.StructField("imported", T.TimestampNTZType()),
    T.StructField("report_type", T.StringType()),
    T.StructField("comment", T.StringType()),
    T.StructField("raw_report", T.StringType()),
])

DRIVER_SCHEMA = T.StructType([
    T.StructField("driver_id", T.LongType()),
    T.StructField("dealer_id", T.LongType()),
    T.StructField("territory_id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("license_number", T.StringType()),
    T.StructField("employer_name", T.StringType()),
])

DEALER_SCHEMA = T.StructType([
    T.StructField("dealer_id", T.LongType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("distributor_id", T.LongType()),
])

DISTRIBUTOR_SCHEMA = T.StructType([
    T.StructField("distributor_id", T.LongType()),
    T.StructField("distributor_name", T.StringType()),
])

ITEM_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("driver_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("serial_number", T.StringType()),
    T.StructField("assigned", T.TimestampNTZType()),
])

SCOPE_SCHEMA = T.StructType([
    T.StructField("scope", T.StringType()),
    T.StructField("territory_id", T.LongType()),
    T.StructField("dealer_id", T.LongType()),
    T.StructField("distributor_id", T.LongType()),
])

REQUEST_SCHEMA = T.StructType([
    T.StructField("scope", T.StringType()),
    T.StructField("cadence", T.StringType()),
    T.StructField("as_of", T.DateType()),
])

ASSIGNMENT_SCHEMA = T.StructType([
    T.StructField("assignment_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("driver_id", T.LongType()),
    T.StructField("assigned", T.TimestampNTZType()),
    T.StructField("returned", T.TimestampNTZType()),
])

RECEIPT_SCHEMA = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("received", T.TimestampNTZType()),
    T.StructField("serial_number", T.StringType()),
])

SCHEMAS = {
    "device_reports": UPLOAD_SCHEMA,
    "drivers": DRIVER_SCHEMA,
    "dealers": DEALER_SCHEMA,
    "distributors": DISTRIBUTOR_SCHEMA,
    "driver_items": ITEM_SCHEMA,
    "scopes": SCOPE_SCHEMA,
    "report_requests": REQUEST_SCHEMA,
}

TABLE_NAMES = tuple(SCHEMAS)

# Only the queries about devices and earlier states of the reports need these.
HISTORY_SCHEMAS = {"item_assignments": ASSIGNMENT_SCHEMA, "upload_receipts": RECEIPT_SCHEMA}


@dataclass(frozen=True)
class Tables:
    """The bundle of input tables every operator reads from."""

    device_reports: DataFrame
    drivers: DataFrame
    dealers: DataFrame
    distributors: DataFrame
    driver_items: DataFrame
    scopes: DataFrame
    report_requests: DataFrame

    def replace(self, **tables: DataFrame) -> "Tables":
        values = {f.name: getattr(self, f.name) for f in fields(self)}
        values.update(tables)
        return Tables(**values)


@dataclass(frozen=True)
class History:
    """Who was handed which item when, and when each upload was received from which device."""

    item_assignments: DataFrame
    upload_receipts: DataFrame


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast a table's columns to the declared schema, in order."""
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table stored as ``{tables_dir}/{name}.parquet`` with its declared schema.

    The schema is given to the reader, so no file footer is opened on the
    Spark driver to infer it and the plan does not depend on what the files
    happen to hold.  A column stored with another type fails at the scan; a
    column missing from a file reads as NULL, so sources must carry every
    declared column (``check_columns`` verifies that when wanted).
    """
    schema = (SCHEMAS | HISTORY_SCHEMAS)[name]
    return spark.read.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def check_columns(spark: SparkSession, tables_dir: str) -> dict[str, list[str]]:
    """Declared columns missing from each stored table (empty lists when all are there).

    Reads each table's stored schema (one file footer per table), for use
    before a run on a new source.
    """
    missing = {}
    for name, schema in SCHEMAS.items():
        stored = set(spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet").columns)
        missing[name] = [f.name for f in schema.fields if f.name not in stored]
    return missing


def load_tables(spark: SparkSession, tables_dir: str) -> Tables:
    """Read all seven tables from one folder."""
    return Tables(**{name: read_table(spark, tables_dir, name) for name in TABLE_NAMES})


def load_history(spark: SparkSession, tables_dir: str) -> History:
    """Read the two history tables from one folder."""
    return History(**{name: read_table(spark, tables_dir, name) for name in HISTORY_SCHEMAS})


def history_from_rows(spark: SparkSession, **rows: list) -> History:
    """Build the history tables from Python rows; tables not given are empty."""
    return History(**{name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in HISTORY_SCHEMAS.items()})


def tables_from_rows(spark: SparkSession, **rows: list) -> Tables:
    """Build a table bundle from Python rows; tables not given are empty."""
    return Tables(**{
        name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in TABLE_NAMES
    })
