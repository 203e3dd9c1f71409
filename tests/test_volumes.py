"""Upload volumes on made-up rows and against exact counts."""

import datetime as dt

from fleetreport import queries as q
from fleetreport.operators import volumes
from fleetreport.sources.tables import tables_from_rows
from fleetreport.testing.compare import duckdb_rows


def test_a_silent_dealer_and_a_burst_stand_out(spark):
    start = dt.datetime(2024, 1, 1, 12)
    # dealer 10 sends three uploads a day and stops after 40 days; dealer 20 sends one a day and 9 on its 50th
    days = [(1, day) for day in range(40) for _ in range(3)] + [(2, day) for day in range(60)] + [(2, 49)] * 8
    uploads = [(i, driver, start + dt.timedelta(days=day), None, None, None) for i, (driver, day) in enumerate(days)]
    t = tables_from_rows(spark, device_reports=uploads + uploads[-1:],
                         drivers=[(1, 10, 1, "A", "1", None), (2, 20, 1, "B", "2", None), (3, None, 1, "C", "3", None)])
    rows = [tuple(r) for r in volumes.upload_volume_outliers(t, factor=2).orderBy("dealer_id", "upload_date").collect()]
    silent = [(10, dt.date(2024, 2, 10) + dt.timedelta(days=i), 0, 3.0, 0.0) for i in range(14)]
    assert rows == silent + [(20, dt.date(2024, 2, 19), 9, 1.0, 0.0)]
    assert volumes.upload_volume_outliers(tables_from_rows(spark)).count() == 0


def test_estimates_stay_near_exact_counts_whatever_else_is_asked(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    _, exact = duckdb_rows(volumes.EXACT_ACTIVE_DRIVERS_SQL, folder)
    exact = {row[:3]: row[3] for row in exact}
    found = {tuple(row)[:3]: row["active_drivers"] for row in q.active_drivers_any_range(spark, folder).collect()}
    assert found.keys() == exact.keys() and len(found) > 500
    assert all(abs(found[key] - n) <= max(1, 0.05 * n) for key, n in exact.items())

    volumes.store_daily_drivers(q.load_tables(spark, folder), f"{scratch}/daily")
    start, end = next(iter(exact))[:2]
    one = spark.createDataFrame([(start, end)] * 2, "range_start date, range_end date")
    alone = {tuple(row)[:3]: row["active_drivers"] for row in volumes.active_drivers(spark, f"{scratch}/daily", one).collect()}
    assert alone == {key: n for key, n in found.items() if key[:2] == (start, end)}
