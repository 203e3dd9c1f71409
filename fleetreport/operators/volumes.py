"""Upload volumes by day: unusual days, and distinct drivers over any range of days from stored summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetreport.operators.joins import small_lookup
from fleetreport.session import materialize
from fleetreport.sources.tables import Tables

# Sketches of 2^14 registers: a standard error of 0.8 % when a range has many drivers, next to none when it has few.
SKETCH_BITS = 14
SUMMARY_SCHEMA = "dealer_id long, day date, drivers binary, month date"


def _median(values: Column) -> Column:
    """The median of a non-empty array of numbers."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / F.lit(2.0)


def upload_volume_outliers(t: Tables, days: int = 28, factor: float = 4) -> DataFrame:
    """Days on which a dealer's uploads differ from the ``days`` days before by more than ``factor`` times their spread.

    A dealer's days run from its first upload to the latest of any dealer, those without uploads included, so a dealer
    that falls silent shows too.  ``usual`` and ``spread`` are medians, which a few odd days hardly move.
    """
    daily = (t.device_reports.where("imported IS NOT NULL")
             .groupBy("driver_id", F.to_date("imported").alias("upload_date")).agg(F.count_distinct("report_id").alias("uploads"))
             .join(t.drivers.where("dealer_id IS NOT NULL").select("driver_id", "dealer_id"), "driver_id")
             .groupBy("dealer_id", "upload_date").agg(F.sum("uploads").alias("uploads")))
    daily = materialize(daily)
    last = daily.agg(F.max("upload_date")).first()[0]
    # each day with uploads also brings the empty days up to the dealer's next one
    following = F.lead("upload_date").over(Window.partitionBy("dealer_id").orderBy("upload_date"))
    series = (daily.withColumn("until", F.coalesce(F.date_sub(following, 1), F.lit(last).cast("date")))
              .withColumn("day", F.explode(F.sequence("upload_date", "until")))
              .select("dealer_id", "day", F.when(F.col("day") == F.col("upload_date"), F.col("uploads")).otherwise(0).alias("uploads")))
    before = Window.partitionBy("dealer_id").orderBy("day").rowsBetween(-days, -1)
    return (series.withColumn("before", F.collect_list("uploads").over(before)).where(F.size("before") == days)
            .withColumn("usual", _median(F.col("before")))
            .withColumn("spread", _median(F.transform("before", lambda n: F.abs(n - F.col("usual")))))
            .where(F.abs(F.col("uploads") - F.col("usual")) > factor * F.greatest("spread", F.lit(1.0)))
            .select("dealer_id", F.col("day").alias("upload_date"), "uploads", "usual", "spread"))


def store_daily_drivers(t: Tables, path: str) -> None:
    """Write one summary of the drivers that uploaded for each dealer and day, in folders by month."""
    active = (t.device_reports.where("imported IS NOT NULL").select("driver_id", F.to_date("imported").alias("day")).distinct()
              .join(t.drivers.select("driver_id", "dealer_id"), "driver_id"))
    (active.groupBy("dealer_id", "day").agg(F.hll_sketch_agg("driver_id", F.lit(SKETCH_BITS)).alias("drivers"))
     .withColumn("month", F.trunc("day", "month")).hint("rebalance", "month")
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("month").parquet(path))


def active_drivers(spark: SparkSession, path: str, ranges: DataFrame) -> DataFrame:
    """About how many distinct drivers uploaded for each dealer in each of ``ranges`` (``range_start, range_end``, inclusive).

    Only the stored summaries are read, and merged: a driver active on many days counts once.
    """
    days = ranges.select("range_start", "range_end").distinct().withColumn("day", F.explode(F.sequence("range_start", "range_end")))
    return (spark.read.schema(SUMMARY_SCHEMA).parquet(path).join(small_lookup(days), "day")
            .groupBy("range_start", "range_end", "dealer_id")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("drivers")).alias("active_drivers")))


def trailing_ranges(t: Tables, lengths: tuple[int, ...] = (30, 90, 365)) -> DataFrame:
    """For every month of the upload history, the ranges of so many days that end with it."""
    history = t.device_reports.agg(F.to_date(F.min("imported")).alias("lo"), F.to_date(F.max("imported")).alias("hi"))
    months = history.where("lo IS NOT NULL").select(
        F.explode(F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return months.select(F.last_day("month").alias("range_end"), F.explode(F.array(*map(F.lit, lengths))).alias("days")).select(
        F.date_sub("range_end", F.col("days") - 1).alias("range_start"), "range_end")


UPLOAD_VOLUME_OUTLIERS_SQL = """
WITH daily AS (
    SELECT d.dealer_id, CAST(u.imported AS DATE) AS day, count(DISTINCT u.report_id) AS uploads
    FROM device_reports u JOIN drivers d ON d.driver_id = u.driver_id
    WHERE u.imported IS NOT NULL AND d.dealer_id IS NOT NULL GROUP BY ALL
),
series AS (
    SELECT s.dealer_id, CAST(s.day AS DATE) AS day, coalesce(d.uploads, 0) AS uploads
    FROM (SELECT dealer_id, unnest(generate_series(CAST(min(day) AS TIMESTAMP), (SELECT CAST(max(day) AS TIMESTAMP) FROM daily),
                                                   INTERVAL 1 DAY)) AS day FROM daily GROUP BY dealer_id) s
    LEFT JOIN daily d ON d.dealer_id = s.dealer_id AND d.day = s.day
),
framed AS (
    SELECT *, list(uploads) OVER w AS before, median(uploads) OVER w AS usual FROM series
    WINDOW w AS (PARTITION BY dealer_id ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
),
measured AS (
    SELECT *, list_aggregate(list_transform(before, lambda n: abs(n - usual)), 'median') AS spread
    FROM framed WHERE len(before) = 28
)
SELECT dealer_id, day AS upload_date, CAST(uploads AS BIGINT) AS uploads, usual, spread
FROM measured WHERE abs(uploads - usual) > 4 * greatest(spread, 1)"""

# Exact counts, which the estimates come close to.
EXACT_ACTIVE_DRIVERS_SQL = """
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(imported)), date_trunc('month', max(imported)), INTERVAL 1 MONTH)) AS month
    FROM device_reports
),
ranges AS (
    SELECT CAST(last_day(month) - CAST(days - 1 AS INTEGER) AS DATE) AS range_start, last_day(month) AS range_end
    FROM months, (VALUES (30), (90), (365)) v(days)
)
SELECT range_start, range_end, d.dealer_id, count(DISTINCT u.driver_id) AS active_drivers
FROM ranges r JOIN device_reports u ON CAST(u.imported AS DATE) BETWEEN r.range_start AND r.range_end
JOIN drivers d ON d.driver_id = u.driver_id GROUP BY ALL"""
