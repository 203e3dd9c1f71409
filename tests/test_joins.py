"""Broadcast hints are given only to lookup sides whose row count is checked."""

from pyspark.sql import functions as F

from fleetreport.operators.joins import fits_broadcast, small_lookup


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_side_is_broadcast(spark):
    facts = spark.range(1000).withColumn("k", F.col("id") % 10)
    keys = spark.range(10).withColumnRenamed("id", "k")
    assert fits_broadcast(keys, max_rows=10)
    joined = facts.join(small_lookup(keys, max_rows=10), "k")
    assert "BroadcastHashJoin" in _plan(joined)
    assert joined.count() == 1000


def test_side_over_the_bound_is_shuffled(spark):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = spark.range(1000).withColumn("k", F.col("id") % 10)
        keys = spark.range(10).withColumnRenamed("id", "k")
        assert not fits_broadcast(keys, max_rows=9)
        joined = facts.join(small_lookup(keys, max_rows=9), "k")
        assert "BroadcastHashJoin" not in _plan(joined)
        assert joined.count() == 1000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_bound_taken_from_the_source_table(spark):
    source = spark.range(50).withColumn("g", F.col("id") % 5)
    grouped = source.groupBy("g").count()
    hinted = small_lookup(grouped, max_rows=20, bounded_by=source)
    assert hinted is grouped  # the source holds 50 rows, over the bound of 20
    assert small_lookup(grouped, max_rows=50, bounded_by=source) is not grouped


def test_remembered_count_decides_without_a_job(spark):
    from fleetreport.operators.joins import remember_rows

    df = spark.range(5)
    remember_rows(df, 1_000)
    assert not fits_broadcast(df, max_rows=10)
    assert fits_broadcast(df, max_rows=1_000)
