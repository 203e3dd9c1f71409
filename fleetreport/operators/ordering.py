"""Row numbering that stays spread out when one group is very large.

``row_number()`` over a window sends each window partition to one task, so a
report section that holds a large share of all rows would be sorted by a
single task.  ``numbered`` computes the same numbers in two levels: rows are
numbered within (group, leading order columns) buckets, and each bucket's
offset is the running total of the bucket sizes before it.  These totals are
built one order column at a time, so that no window holds all buckets of a
group either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetreport.operators.joins import BROADCAST_MAX_ROWS


MAX_RANGES = 1_000_000


def numbered(df: DataFrame, group: list[str], order: list[str], name: str,
             bucket_depth: int = 1) -> DataFrame:
    """Add ``name``: 1-based position of each row within ``group`` ordered by ``order``.

    Ordering is ascending with NULLs first, and ``order`` must make rows
    unique within a group for the numbering to be deterministic.  The first
    ``bucket_depth`` order columns form the buckets.
    """
    buckets, rest = order[:bucket_depth], order[bucket_depth:]
    keys = group + buckets
    # one struct as window and join key: it is never null, and the rows are shuffled once for both
    inside = Window.partitionBy("_bucket").orderBy(*_ascending(rest) or [F.lit(1)])
    local = df.withColumn("_bucket", F.struct(*keys)).withColumn("_local_ord", F.row_number().over(inside))
    offsets = _offsets(df.groupBy(*keys).agg(F.count("*").alias("_rows")), group, buckets)
    return (local.join(offsets.select(F.struct(*keys).alias("_bucket"), "_offset"), "_bucket")
            .withColumn(name, (F.col("_offset") + F.col("_local_ord")).cast("int"))
            .drop("_bucket", "_local_ord", "_offset"))


def _ascending(columns: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in columns]


def _offsets(sizes: DataFrame, group: list[str], buckets: list[str]) -> DataFrame:
    """Add ``_offset``: the ``_rows`` of all buckets before this one in its group.

    A window holds the values of the last bucket column under one value of the columns before it.
    """
    outer = group + buckets[:-1]
    before = Window.partitionBy(*outer).orderBy(*_ascending(buckets[-1:])).rowsBetween(Window.unboundedPreceding, -1)
    found = sizes.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    if len(buckets) == 1:
        return found
    parents = _offsets(sizes.groupBy(*outer).agg(F.sum("_rows").alias("_rows")), group, buckets[:-1])
    return (found.withColumn("_parent", F.struct(*outer))
            .join(parents.select(F.struct(*outer).alias("_parent"), F.col("_offset").alias("_parent_offset")), "_parent")
            .withColumn("_offset", F.col("_offset") + F.col("_parent_offset")).drop("_parent", "_parent_offset"))


def previous_in_sequence(df: DataFrame, key: str, bucket: str, order: list[str], carry: list[str]) -> DataFrame:
    """For each row, the ``carry`` values of the row just before it within ``key``.

    Rows are ordered by ``order`` within ``key``, and ``bucket`` must be a
    column that never decreases along that order (a date, say).  Rows are
    first compared within (key, bucket); the first row of a bucket takes the
    last row of the key's nearest earlier bucket, found on the small table of
    one row per (key, bucket).  A key holding a large share of all rows is
    therefore spread over many tasks instead of one window partition.
    Adds ``previous_<c>`` for every carried column (NULL for a key's first row).
    """
    inner = Window.partitionBy(key, bucket).orderBy(*order)
    local = df
    for c in carry:
        local = local.withColumn(f"previous_{c}", F.lag(c).over(inner))
    local = local.withColumn("_first_in_bucket", F.row_number().over(inner) == 1)
    last = F.max(F.struct(*order, *[F.col(c).alias(f"_last_{c}") for c in carry])).alias("_last")
    per_bucket = df.groupBy(key, bucket).agg(last)
    prior = Window.partitionBy(key).orderBy(bucket)
    per_bucket = per_bucket.select(key, bucket, F.lag("_last").over(prior).alias("_prior"))
    joined = local.join(per_bucket, [key, bucket])
    for c in carry:
        joined = joined.withColumn(
            f"previous_{c}",
            F.when(F.col("_first_in_bucket"), F.col(f"_prior._last_{c}")).otherwise(F.col(f"previous_{c}")))
    return joined.drop("_first_in_bucket", "_prior")


def running_max_before(df: DataFrame, order_col: str, value_col: str, name: str,
                       rows_per_bucket: int = 1_000_000) -> DataFrame:
    """``name``: the largest ``value_col`` among rows with a smaller ``order_col``.

    A global running maximum over one window would run in a single task.
    Here ``order_col`` (a whole number that no two rows share) is cut into
    ranges of ``rows_per_bucket`` numbers, which hold at most as many rows
    however the numbers cluster; each range is scanned by its own window, and
    the maxima of all earlier ranges come from a table of one row per range.
    Ranges are wider only where there would be more than ``MAX_RANGES``.
    """
    stats = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi")).first()
    if stats["lo"] is None:
        return df.withColumn(name, F.lit(None).cast(df.schema[value_col].dataType))
    lo, hi = stats["lo"], stats["hi"]
    width = max(rows_per_bucket, -(-(hi - lo + 1) // MAX_RANGES))
    bucketed = df.withColumn("_range", F.floor((F.col(order_col) - F.lit(lo)) / F.lit(width)).cast("long"))
    inside = Window.partitionBy("_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    bucketed = bucketed.withColumn("_inside", F.max(value_col).over(inside))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        bucketed.groupBy("_range").agg(F.max(value_col).alias("_range_max"))
        .withColumn("_before", F.max("_range_max").over(earlier)).drop("_range_max")
    )
    # one row per range: at most (hi - lo) // width + 1 rows, known without running anything
    ranges_at_most = (hi - lo) // width + 1
    ranges = F.broadcast(ranges) if ranges_at_most <= BROADCAST_MAX_ROWS else ranges
    return (bucketed.join(ranges, "_range")
            .withColumn(name, F.greatest("_inside", "_before"))
            .drop("_range", "_inside", "_before"))
