"""Expected service downloads of the coming weeks, so that dealers can plan technicians and appointments.

A dealer's weekly level is the mean of the past weeks, with recent ones counting more.  How fast older weeks fade is
not fixed: each run forecasts past four-week spans from the weeks before them, and takes the fading that would have been
closest over all dealers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetreport.operators.trends import service_download_ids
from fleetreport.session import materialize
from fleetreport.sources.tables import Tables

WEEKS = 4
HALF_LIVES = (4, 8, 16, 32)  # weeks after which a week counts half
TRIALS = 6  # past spans that each half-life is tried on
SHORTEST = 8  # weeks that a level rests on at least, so that one first download does not make a dealer look busy


def _level(weeks: Column, half_life: int) -> Column:
    """Weighted mean of weekly counts, oldest first."""
    keep = F.lit(0.5 ** (1 / half_life))
    start = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("weight"))
    return F.aggregate(
        weeks, start, lambda seen, n: F.struct((seen["total"] * keep + n).alias("total"), (seen["weight"] * keep + 1).alias("weight")),
        lambda seen: seen["total"] / seen["weight"])


def _missed(half_life: int) -> Column:
    """By how much past forecasts of a dealer would have been off, over all trials its history is long enough for."""
    size, off = F.size("weeks"), F.lit(0.0)
    for trial in range(1, TRIALS + 1):
        known = size - trial * WEEKS
        level = _level(F.slice("weeks", 1, F.greatest(known, F.lit(1))), half_life)
        differences = F.transform(F.slice("weeks", F.greatest(known, F.lit(0)) + 1, WEEKS), lambda n: F.abs(n - level))
        off += F.when(known >= SHORTEST, F.aggregate(differences, F.lit(0.0), lambda a, b: a + b)).otherwise(0.0)
    return off


def service_demand_forecast(t: Tables, first_week: dt.date) -> DataFrame:
    """Actual and expected service downloads per dealer in the four weeks from ``first_week``, a Monday.

    Dealers without a download before ``first_week`` are left out; drivers without a dealer count as one.  Later uploads
    do not change ``expected``.
    """
    if first_week.weekday():
        raise ValueError(f"{first_week} is not a Monday")
    first, week = F.lit(first_week), F.expr("INTERVAL 7 DAYS")
    weekly = (service_download_ids(t).withColumn("week_start", F.trunc("download_date", "week"))
              .where(F.col("week_start") < F.lit(first_week + dt.timedelta(weeks=WEEKS)))
              .groupBy("driver_id", "week_start").agg(F.count("*").alias("n"))
              .join(t.drivers.select("driver_id", "dealer_id"), "driver_id")
              .groupBy("dealer_id", "week_start").agg(F.sum("n").alias("n")))
    # One row for each dealer: a dealer has no more entries than there are weeks.
    dealers = (weekly.groupBy("dealer_id").agg(F.map_from_entries(F.collect_list(F.struct("week_start", "n"))).alias("counts"),
                                               F.min("week_start").alias("oldest")).where(F.col("oldest") < first))
    count = lambda day: F.coalesce(F.try_element_at("counts", day), F.lit(0))
    begin = F.least("oldest", F.lit(first_week - dt.timedelta(weeks=SHORTEST)))
    dealers = materialize(dealers.select(
        "dealer_id", F.transform(F.sequence(begin, F.lit(first_week - dt.timedelta(weeks=1)), week), count).alias("weeks"),
        F.array(*[F.struct(F.lit(day).alias("week_start"), count(F.lit(day)).alias("downloads"))
                  for day in (first_week + dt.timedelta(weeks=i) for i in range(WEEKS))]).alias("coming")))

    missed = dealers.agg(*[F.sum(_missed(half_life)) for half_life in HALF_LIVES]).first()
    best = min(zip((off or 0.0 for off in missed), HALF_LIVES))[1]
    return dealers.select("dealer_id", F.inline("coming"), _level(F.col("weeks"), best).alias("expected"))
