"""Forecasts of service downloads: counts, the rule behind them, and their use beside a plain mean."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetreport.operators.forecast import HALF_LIVES, service_demand_forecast
from fleetreport.sources.tables import load_tables, tables_from_rows

MONDAY = dt.date(2024, 12, 2)


def made_up(spark, after=()):
    """A dealer with two downloads a week, one with a single download a week before, one that starts too late."""
    at = lambda weeks, hour=9: dt.datetime(2024, 12, 4, hour) + dt.timedelta(weeks=weeks)
    sent = [(1, at(-week, hour)) for week in range(1, 21) for hour in (8, 9)] + [(2, at(-1)), (3, at(0)), (4, at(-3)), (9, at(-1))]
    sent += [(1, at(0)), (1, at(3)), *after]
    uploads = [(i, driver, when, "Details", "", None) for i, (driver, when) in enumerate(sent)]
    return tables_from_rows(spark, device_reports=uploads + uploads[:5],
                            drivers=[(1, 10, 1, "A", "1", None), (2, 20, 1, "B", "2", None), (3, 30, 1, "C", "3", None),
                                     (4, None, 1, "D", "4", None)])


def test_levels_and_counts(spark):
    rows = service_demand_forecast(made_up(spark), MONDAY).collect()
    counts = {(row["dealer_id"], (row["week_start"] - MONDAY).days // 7): row["downloads"] for row in rows}
    assert len(rows) == 12 and counts == {(dealer, week): int(dealer == 10 and week in (0, 3)) for dealer in (10, 20, None) for week in range(4)}
    expected = {row["dealer_id"]: row["expected"] for row in rows}
    assert expected[10] == pytest.approx(2)
    fading = [[0.5 ** (age / half_life) for age in range(8)] for half_life in HALF_LIVES]
    assert any(expected[20] == pytest.approx(1 / sum(by_age)) and expected[None] == pytest.approx(by_age[2] / sum(by_age))
               for by_age in fading)


def test_later_uploads_change_no_forecast(spark):
    later = [(driver, dt.datetime(2024, 12, 2) + dt.timedelta(days=day)) for driver in (1, 2) for day in range(40)]
    by_dealer = lambda t: {(row["dealer_id"], row["week_start"]): row["expected"] for row in service_demand_forecast(t, MONDAY).collect()}
    assert by_dealer(made_up(spark, later)) == pytest.approx(by_dealer(made_up(spark)))


def test_no_uploads_and_wrong_weekday(spark):
    assert service_demand_forecast(tables_from_rows(spark), MONDAY).count() == 0
    with pytest.raises(ValueError):
        service_demand_forecast(tables_from_rows(spark), dt.date(2024, 12, 3))


@pytest.mark.parametrize("first_week", [dt.date(2024, 7, 1), dt.date(2024, 11, 4), MONDAY])
def test_not_worse_than_a_plain_mean(spark, data_root, first_week):
    """Over all dealers, the forecast is no more than a tenth further off than the mean of the eight weeks before."""
    t = load_tables(spark, os.path.join(data_root, "sf0.1"))
    found = service_demand_forecast(t, first_week)
    before = (t.device_reports.where("imported IS NOT NULL AND lower(rtrim(report_type)) = 'details' AND comment IS NOT NULL "
                                     "AND NOT contains(lower(comment), 'server side removal detected')")
              .where(F.col("imported").cast("date").between(first_week - dt.timedelta(weeks=8), first_week - dt.timedelta(days=1)))
              .dropDuplicates(["report_id"]).join(t.drivers, "driver_id").groupBy(F.coalesce("dealer_id", F.lit(-1)).alias("id"))
              .agg((F.count("*") / 8).alias("mean")))
    both = found.withColumn("id", F.coalesce("dealer_id", F.lit(-1))).join(before, "id", "left").fillna(0.0, ["mean"])
    ours, plain = both.agg(F.sum(F.abs(F.col("expected") - F.col("downloads"))), F.sum(F.abs(F.col("mean") - F.col("downloads")))).first()
    assert ours <= 1.1 * plain
