"""Approximate aggregates stay within their stated error on the sample tables."""

from pyspark.sql import functions as F

from fleetreport.operators.trends import approx_active_drivers, approx_service_interval_quantiles, service_intervals
from fleetreport.sources.tables import load_tables


def test_active_drivers_estimate(spark, data_root):
    t = load_tables(spark, f"{data_root}/sf0.01")
    exact = (
        t.device_reports.where(F.col("imported").isNotNull())
        .join(t.drivers.select("driver_id", "dealer_id"), "driver_id")
        .groupBy("dealer_id", F.trunc(F.to_date("imported"), "month").alias("month_start"))
        .agg(F.count_distinct("driver_id").alias("exact"), F.count_distinct("report_id").alias("uploads_exact"))
    )
    approx = approx_active_drivers(t)
    cond = approx["dealer_id"].eqNullSafe(exact["dealer_id"]) & (approx["month_start"] == exact["month_start"])
    got = approx.join(exact, cond, "full").select("uploads", "active_drivers", "exact", "uploads_exact").collect()
    assert got
    for r in got:
        assert r.uploads == r.uploads_exact
        if r.exact <= 100:
            assert r.active_drivers == r.exact
        else:
            assert abs(r.active_drivers - r.exact) <= 0.05 * r.exact


def test_interval_quantiles_rank(spark, data_root):
    t = load_tables(spark, f"{data_root}/sf0.01")
    gaps = service_intervals(t).join(t.drivers.select("driver_id", "dealer_id"), "driver_id")
    by_dealer = {}
    for r in gaps.select("dealer_id", "gap_days").collect():
        by_dealer.setdefault(r.dealer_id, []).append(r.gap_days)
    for r in approx_service_interval_quantiles(t).collect():
        values = sorted(by_dealer[r.dealer_id])
        assert r.intervals == len(values)
        tolerance = max(1, 0.01 * len(values))
        for q, got in ((0.5, r.p50_gap), (0.9, r.p90_gap)):
            target = q * len(values)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= tolerance + 1
