"""Input tables: every declared column is stored, and a missing one is reported."""

import os

from fleetreport.sources.tables import check_columns


def test_stored_tables_carry_every_declared_column(spark, small_dir):
    assert all(not cols for cols in check_columns(spark, small_dir).values())


def test_missing_column_is_reported(spark, small_dir, scratch):
    copy = os.path.join(scratch, "tables")
    os.makedirs(copy)
    for name in os.listdir(small_dir):
        if name != "drivers.parquet":
            os.symlink(os.path.join(small_dir, name), os.path.join(copy, name))
    spark.read.parquet(f"{small_dir}/drivers.parquet").drop("employer_name").write.parquet(f"{copy}/drivers.parquet")
    assert check_columns(spark, copy)["drivers"] == ["employer_name"]
