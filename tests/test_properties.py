"""Relations that must hold between the report queries on any data."""

import collections
import datetime as dt

from pyspark.sql import functions as F

from fleetreport.operators.activity import report_activity
from fleetreport.operators.downloads import downloads, lock_codes
from fleetreport.operators.lifecycle import installs, removals
from fleetreport.plans.reports import dealer_report_rows, flat_report_rows
from fleetreport.sources.tables import load_tables


def _periods(spark, rows):
    return spark.createDataFrame(rows, "scope string, period_start date, period_end date")


def test_lock_codes_are_a_sub_bag_of_downloads(spark, small_dir):
    t = load_tables(spark, small_dir)
    key = ["scope", "period_start", "period_end", "report_id"]
    dl = collections.Counter(tuple(r) for r in downloads(t).select(key).collect())
    lc = collections.Counter(tuple(r) for r in lock_codes(t).select(key).collect())
    assert not (lc - dl)


def test_month_is_union_of_its_days(spark, small_dir):
    t = load_tables(spark, small_dir)
    month = _periods(spark, [("nv", dt.date(2024, 2, 1), dt.date(2024, 2, 29))])
    days = _periods(spark, [("nv", dt.date(2024, 2, d), dt.date(2024, 2, d)) for d in range(1, 30)])
    for op in (installs, removals, downloads, lock_codes):
        whole = sorted(tuple(r) for r in op(t, month).drop("period_start", "period_end").collect())
        parts = sorted(tuple(r) for r in op(t, days).drop("period_start", "period_end").collect())
        assert whole == parts, op.__name__


def test_many_scopes_equal_union_of_single_runs(spark, small_dir):
    t = load_tables(spark, small_dir)
    rows = [("nv", dt.date(2024, 1, 1), dt.date(2024, 6, 30)), ("tn", dt.date(2024, 3, 1), dt.date(2024, 3, 31)),
            ("ads60", dt.date(2024, 1, 1), dt.date(2024, 12, 31))]
    together = sorted(map(tuple, report_activity(t, _periods(spark, rows)).collect()), key=repr)
    alone = []
    for r in rows:
        alone += list(map(tuple, report_activity(t, _periods(spark, [r])).collect()))
    assert together == sorted(alone, key=repr)


def test_dealer_and_flat_layouts_hold_the_same_named_rows(spark, small_dir):
    t = load_tables(spark, small_dir)
    activity = report_activity(t, _periods(spark, [("nv", dt.date(2023, 1, 1), dt.date(2024, 12, 31))]))
    key = ["section", "driver_id", "report_id", "activity_date", "detail"]
    active = dealer_report_rows(activity).select(key)
    flat = flat_report_rows(activity).where(F.col("company_name").isNotNull())
    # dealer groups with lock codes only are left out of the dealer layout
    flat = flat.join(active.select("driver_id").distinct(), "driver_id", "left_semi").select(key)
    assert sorted(map(tuple, active.collect()), key=repr) == sorted(map(tuple, flat.collect()), key=repr)


def test_ordinals_are_dense(spark, small_dir):
    t = load_tables(spark, small_dir)
    activity = report_activity(t, _periods(spark, [("nv", dt.date(2023, 1, 1), dt.date(2024, 12, 31))]))
    rows = flat_report_rows(activity).groupBy("section").agg(
        F.count("*").alias("n"), F.max("row_ord").alias("top"), F.count_distinct("row_ord").alias("distinct"))
    for r in rows.collect():
        assert r.n == r.top == r.distinct


def test_at_most_one_install_and_removal_per_scope_over_disjoint_periods(spark, small_dir):
    # every calendar month of the history, for every scope key: disjoint periods covering all uploads
    t = load_tables(spark, small_dir)
    months = F.sequence(F.lit(dt.date(2022, 12, 1)), F.lit(dt.date(2025, 1, 1)), F.expr("INTERVAL 1 MONTH"))
    periods = (t.scopes.select("scope").distinct()
               .select("scope", F.explode(months).alias("period_start"))
               .withColumn("period_end", F.last_day("period_start")))
    for section in (installs, removals):
        rows = section(t, periods)
        assert rows.count() > 0
        assert rows.groupBy("scope", "driver_id").count().where("count > 1").count() == 0, section.__name__
