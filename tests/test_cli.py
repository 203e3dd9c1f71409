"""The command line writes a named query's result and runs the report job."""

import os

import pytest
from pyspark.sql import functions as F

from fleetreport.__main__ import main, named_queries
from fleetreport.functions.text import name_key


def test_every_query_is_listed(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == sorted(named_queries())
    assert {"installs", "state_dealer_report", "upload_ingest"} <= set(listed)


def test_query_written_to_parquet(spark, small_dir, scratch):
    out = os.path.join(scratch, "periods")
    assert main(["query", "report_periods", "--tables", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{small_dir}/report_requests.parquet") \
        .where("as_of IS NOT NULL AND cadence IN ('daily', 'weekly', 'monthly')").join(
            spark.read.parquet(f"{small_dir}/scopes.parquet").select("scope").distinct(), "scope", "left_semi") \
        .distinct().count()


def test_report_job_writes_every_layout(spark, small_dir, scratch, capsys):
    out = os.path.join(scratch, "reports")
    assert main(["reports", "--tables", small_dir, "--out", out]) == 0
    assert capsys.readouterr().out.strip()
    assert sorted(os.listdir(out)) == ["dealer_report", "distributor_report", "flat_report", "manifest"]


def test_section_query_for_one_dealer(spark, small_dir, scratch):
    everyone = spark.read.parquet(_write(spark, small_dir, scratch, "all", []))
    name = everyone.where(F.col("company_name").isNotNull()).orderBy("company_name").first()["company_name"]
    one = spark.read.parquet(_write(spark, small_dir, scratch, "one", ["--dealer", name.upper() + " "]))
    expected = everyone.where(name_key("company_name") == name_key(F.lit(name)))
    assert one.count() == expected.count() > 0
    with pytest.raises(SystemExit):
        main(["query", "report_periods", "--tables", small_dir, "--out", os.path.join(scratch, "x"),
              "--dealer", name])


def _write(spark, small_dir, scratch, label, extra):
    out = os.path.join(scratch, label)
    assert main(["query", "downloads", "--tables", small_dir, "--out", out, *extra]) == 0
    return out


def test_report_job_refuses_tables_missing_a_column(spark, small_dir, scratch):
    copy = os.path.join(scratch, "tables")
    os.makedirs(copy)
    for name in os.listdir(small_dir):
        if name != "dealers.parquet":
            os.symlink(os.path.join(small_dir, name), os.path.join(copy, name))
    spark.read.parquet(f"{small_dir}/dealers.parquet").drop("distributor_id").write.parquet(f"{copy}/dealers.parquet")
    with pytest.raises(SystemExit):
        main(["reports", "--tables", copy, "--out", os.path.join(scratch, "out")])
    assert not os.path.exists(os.path.join(scratch, "out"))
