"""Leaving out copies of uploads by their position in the files."""

import pytest

from fleetreport.operators import copies

ROWS = [(1, "a"), (2, "b"), (2, "b"), (3, None), (3, None), (3, None), (None, "n"), (None, "n"), (4, "")]


@pytest.mark.parametrize("most", [copies.MAX_REPEATED, 1])
def test_one_row_of_each_id_remains(spark, scratch, most):
    rows = spark.createDataFrame(ROWS, "report_id long, raw_report string")
    rows.repartition(4).write.parquet(f"{scratch}/uploads")
    stored = spark.read.schema(rows.schema).parquet(f"{scratch}/uploads")
    for source in (rows, stored, stored.where("raw_report IS NOT NULL")):
        expected = {tuple(r) for r in source.collect()}
        found = copies.without_copies(source, max_repeated=most)
        assert found.columns == ["report_id", "raw_report"]
        assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
