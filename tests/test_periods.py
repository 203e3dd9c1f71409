"""Report periods, labels and request validation."""

import datetime as dt

import pytest

from fleetreport.operators.periods import InvalidRequests, check_requests, report_periods, request_validation
from fleetreport.sources.tables import tables_from_rows

SCOPES = [("tn", 107, None, None)]

PERIOD_CASES = [
    (dt.date(2024, 3, 1), "daily", dt.date(2024, 2, 29), dt.date(2024, 2, 29), "29_February_2024_tn"),
    (dt.date(2024, 3, 1), "weekly", dt.date(2024, 2, 19), dt.date(2024, 2, 25), "08_2024_tn"),
    (dt.date(2024, 3, 3), "weekly", dt.date(2024, 2, 19), dt.date(2024, 2, 25), "08_2024_tn"),
    (dt.date(2024, 3, 4), "weekly", dt.date(2024, 2, 26), dt.date(2024, 3, 3), "09_2024_tn"),
    (dt.date(2025, 1, 6), "weekly", dt.date(2024, 12, 30), dt.date(2025, 1, 5), "01_2024_tn"),
    (dt.date(2024, 3, 31), "monthly", dt.date(2024, 2, 1), dt.date(2024, 2, 29), "February2024_tn"),
    (dt.date(2024, 1, 15), "monthly", dt.date(2023, 12, 1), dt.date(2023, 12, 31), "December2023_tn"),
]


@pytest.mark.parametrize("as_of,cadence,start,end,label", PERIOD_CASES)
def test_periods(spark, as_of, cadence, start, end, label):
    t = tables_from_rows(spark, scopes=SCOPES, report_requests=[("tn", cadence, as_of)])
    row = report_periods(t).first()
    assert (row.period_start, row.period_end, row.period_label) == (start, end, label)


def test_validation_reasons_and_duplicates(spark):
    requests = [
        ("tn", "monthly", dt.date(2024, 3, 1)), ("tn", "monthly", dt.date(2024, 3, 1)),
        ("TN", "weekly", dt.date(2024, 3, 4)), ("tn", "Quarterly", dt.date(2024, 3, 4)),
        ("tx", "daily", None), (None, "daily", dt.date(2024, 1, 1)), ("tn", None, dt.date(2024, 1, 1)),
        ("tn ", "daily", dt.date(2024, 1, 1)),
    ]
    t = tables_from_rows(spark, scopes=SCOPES, report_requests=requests)
    bad = {(r.scope, r.cadence, r.as_of): r.reason for r in request_validation(t).collect()}
    assert bad == {
        ("TN", "weekly", dt.date(2024, 3, 4)): "unknown_scope",
        ("tn", "Quarterly", dt.date(2024, 3, 4)): "unknown_cadence",
        ("tx", "daily", None): "null_as_of",
        (None, "daily", dt.date(2024, 1, 1)): "unknown_scope",
        ("tn", None, dt.date(2024, 1, 1)): "unknown_cadence",
        ("tn ", "daily", dt.date(2024, 1, 1)): "unknown_scope",
    }
    assert report_periods(t).count() == 1
    assert check_requests(t) == 6
    with pytest.raises(InvalidRequests, match="^6 invalid"):
        check_requests(t, strict=True, shown=2)



def test_period_join_beyond_the_broadcast_bound(spark):
    from pyspark.sql import functions as F

    from fleetreport.operators.periods import in_periods

    periods = spark.createDataFrame(
        [("tn", dt.date(2024, 2, 1), dt.date(2024, 2, 29)), ("tn", dt.date(2024, 2, 26), dt.date(2024, 3, 3)),
         ("az", dt.date(2024, 2, 29), dt.date(2024, 2, 29))],
        "scope string, period_start date, period_end date")
    rows = spark.createDataFrame(
        [(1, "tn", dt.date(2024, 2, 27)), (2, "tn", dt.date(2024, 3, 3)), (3, "az", dt.date(2024, 2, 29)),
         (4, "az", dt.date(2024, 3, 1)), (5, "tn", None), (6, None, dt.date(2024, 2, 27))],
        "driver_id bigint, scope string, d date")
    small = in_periods(rows, periods, "d")
    large = in_periods(rows, periods, "d", max_rows=1)
    assert small.columns == large.columns
    def collect(df):
        return sorted(tuple(r) for r in df.orderBy(F.col("driver_id")).collect())

    assert collect(small) == collect(large)
    assert [r[0] for r in collect(small)] == [1, 1, 2, 3]


def _python_period(cadence, as_of):
    """The period rules written with the standard library, for comparison."""
    if cadence == "daily":
        start = as_of - dt.timedelta(days=1)
        return start, start
    if cadence == "weekly":
        # the last Monday strictly before the day six days earlier, then the six days after it
        anchor = as_of - dt.timedelta(days=6)
        start = anchor - dt.timedelta(days=anchor.weekday() or 7)
        return start, start + dt.timedelta(days=6)
    first = as_of.replace(day=1)
    end = first - dt.timedelta(days=1)
    return end.replace(day=1), end


def test_period_rules_on_every_day_of_a_decade(spark):
    from pyspark.sql import functions as F

    from fleetreport.functions.dates import period_end, period_start

    days = spark.range(0, (dt.date(2029, 1, 1) - dt.date(2018, 1, 1)).days).select(
        F.date_add(F.lit(dt.date(2018, 1, 1)), F.col("id").cast("int")).alias("as_of"))
    cadences = F.array(*[F.lit(c) for c in ("daily", "weekly", "monthly")])
    rows = days.select("as_of", F.explode(cadences).alias("cadence")) \
        .withColumn("start", period_start(F.col("cadence"), F.col("as_of"))) \
        .withColumn("end", period_end(F.col("cadence"), F.col("start"))).collect()
    assert len(rows) == 3 * 4018
    for r in rows:
        assert (r.start, r.end) == _python_period(r.cadence, r.as_of), (r.cadence, r.as_of)
