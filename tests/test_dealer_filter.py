"""A dealer name narrows every section to that dealer's rows, ignoring case and trailing spaces."""

import pytest
from pyspark.sql import functions as F

from fleetreport.functions.text import name_key
from fleetreport.operators import downloads, lifecycle
from fleetreport.sources.tables import load_tables
from fleetreport.testing.compare import rows_of

SECTIONS = {
    "installs": lifecycle.installs,
    "removals": lifecycle.removals,
    "downloads": downloads.downloads,
    "lock_codes": downloads.lock_codes,
}


@pytest.mark.parametrize("section", sorted(SECTIONS))
def test_dealer_filter_matches_filtered_rows(spark, data_root, section):
    t = load_tables(spark, f"{data_root}/sf0.01")
    query = SECTIONS[section]
    full = query(t)
    top = (full.where(F.col("company_name").rlike("^[A-Za-z0-9 .,&'-]+$"))
           .groupBy("company_name").count().orderBy(F.desc("count"), "company_name").first())
    assert top is not None
    asked = top["company_name"].upper() + "  "
    expected = full.where(name_key("company_name") == name_key(F.lit(top["company_name"])))
    got = query(t, dealer=asked)
    assert sorted(rows_of(got)[1]) == sorted(rows_of(expected)[1])
    assert got.count() >= top["count"]


def test_unknown_dealer_gives_no_rows(spark, small_dir):
    t = load_tables(spark, small_dir)
    assert lifecycle.installs(t, dealer="no such dealer").count() == 0
