"""Skew-safe numbering, lag and running maximum against plain single-window versions."""

import datetime as dt
import random
import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetreport.operators.ordering import numbered, previous_in_sequence, running_max_before


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        group = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", None])
        day = None if rnd.random() < 0.05 else dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randrange(5))
        name = None if rnd.random() < 0.1 else rnd.choice(["x", "y", "z"])
        out.append((group, day, name, i))
    return out


def test_numbered_matches_row_number(spark):
    df = spark.createDataFrame(_rows(), "g string, d date, name string, id long")
    order = ["d", "name", "id"]
    w = Window.partitionBy("g").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    want = sorted(map(tuple, df.withColumn("n", F.row_number().over(w)).select("id", "n").collect()))
    for depth in (1, 2, 3):
        got = numbered(df, ["g"], order, "n", bucket_depth=depth).select("id", "n")
        assert sorted(map(tuple, got.collect())) == want, depth


def test_numbered_shuffles_rows_once_and_holds_no_whole_group(spark):
    df = spark.createDataFrame(_rows(), "g string, d date, name string, id long")
    plan = numbered(df, ["g"], ["d", "name", "id"], "n", bucket_depth=2)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(_bucket") == 2  # the rows and the offsets
    whole = [line for line in plan.splitlines() if re.search(r"Window .*\], \[g#\d+\], \[", line)]
    assert len(whole) == 1 and re.search(r"\[d#\d+ ASC NULLS FIRST\]$", whole[0])  # one row for each day


def test_previous_in_sequence_matches_lag(spark):
    rnd = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    rows = [(rnd.choice([1, 1, 1, 2, 3]), i, base + dt.timedelta(hours=rnd.randrange(200))) for i in range(300)]
    df = spark.createDataFrame(rows, "k long, id long, t timestamp_ntz").withColumn("day", F.to_date("t"))
    got = previous_in_sequence(df, "k", "day", ["t", "id"], ["id"]).select("id", "previous_id")
    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.select("id", F.lag("id").over(w).alias("previous_id"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()), key=lambda r: r[0])


def test_running_max_before_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = [(i * 3 + rnd.randrange(3), rnd.randrange(1000)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v long")
    got = dict(map(tuple, running_max_before(df, "id", "v", "hw", rows_per_bucket=37).select("id", "hw").collect()))
    ordered = sorted(rows)
    best = None
    for rid, v in ordered:
        assert got[rid] == best
        best = v if best is None else max(best, v)
