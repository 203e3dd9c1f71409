"""Stream sources, sink helpers and the run loop shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetreport.sources.tables import UPLOAD_SCHEMA


def table_glob(tables_dir: str, name: str) -> str:
    """A path pattern matching ``{name}.parquet`` whether it is one file or a folder.

    A file stream source needs a folder or a pattern; the one-character class
    turns the table path into a pattern without matching anything else.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def upload_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Uploads as a stream, read with the declared schema (no inference)."""
    reader = spark.readStream.schema(UPLOAD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (checked through Hadoop, so any scheme works)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A sink's rows, read with its declared columns, so that a sink without any row gives an empty table."""
    return spark.read.schema(f"{schema}, batch_id long").parquet(path)


def rebalanced(df: DataFrame, partitions: list[str]) -> DataFrame:
    """``df`` regrouped by its output partition columns before a partitioned write.

    Without it every task writes one file per partition value it holds
    (tasks times dates files); the rebalance hint gathers each value into
    few tasks, and adaptive execution splits a value that holds a large
    share of the rows and merges small ones.
    """
    return df.hint("rebalance", *partitions) if partitions else df


def write_batch(df: DataFrame, path: str, batch_id: int, partitions: list[str] | None = None) -> None:
    """Write one batch's rows under ``batch_id=<id>``, replacing that batch's earlier attempt."""
    (rebalanced(df, partitions or []).withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id", *(partitions or [])).parquet(path))


def earlier_batches(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame | None:
    """Rows written by batches before ``batch_id`` (a replayed batch never sees its own rows); None before the first."""
    if not path_exists(spark, path):
        return None
    return read_sink(spark, path, schema).where(F.col("batch_id") < batch_id)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process every file available now, in batches, then stop; restartable from ``checkpoint``."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
