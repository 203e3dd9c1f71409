"""Dealer names that are probably one business although reports keep them apart.

Names that differ in more than case and trailing spaces are different dealers in every report.  An accent left out or a
slip of the pen therefore splits a dealer's report in two.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fleetreport.functions.text import name_key
from fleetreport.sources.tables import Tables

# Compares letters without case and accents, and ignores trailing spaces.
LOOSE = "UNICODE_CI_AI_RTRIM"


def _names(t: Tables) -> DataFrame:
    """Every name key with the ids of its dealers."""
    return (t.dealers.where("company_name IS NOT NULL").groupBy(name_key("company_name").alias("name_key"))
            .agg(F.array_sort(F.collect_set("dealer_id")).alias("dealer_ids")))


@F.pandas_udf(StringType())
def _without_accents(names: pd.Series) -> pd.Series:
    plain = lambda name: "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c)[0] != "M")
    return names.map(plain)


def _piece(size: Column, i: Column, pieces: int) -> tuple[Column, Column]:
    """Start and length of piece ``i`` of a text of ``size`` characters cut into ``pieces``."""
    cut = lambda j: F.floor(j * size / pieces).cast("int")
    return cut(i), cut(i + 1) - cut(i)


def dealer_name_near_matches(t: Tables, max_distance: int = 2) -> DataFrame:
    """Pairs of names at most ``max_distance`` insertions, deletions or replacements apart, accents left out.

    Of two such names, the shorter one is cut into one piece more than there may be slips.  At least one piece is free of
    slips, so the longer name holds it, shifted by ``max_distance`` at most.  Only names that meet in such a piece are
    compared.
    """
    pieces = max_distance + 1
    names = _names(t).withColumn("plain", _without_accents("name_key")).withColumn("size", F.length("plain"))
    numbers = F.explode(F.array(*map(F.lit, range(pieces)))).alias("i")

    start, length = _piece(F.col("size"), F.col("i"), pieces)
    held = names.select("*", numbers).select("*", F.substring("plain", start + 1, length).alias("piece"))
    other = names.withColumnsRenamed({c: f"other_{c}" for c in names.columns})
    start, length = _piece(F.col("size"), F.col("i"), pieces)
    shifts = F.explode(F.array(*map(F.lit, range(-max_distance, max_distance + 1)))).alias("shift")
    sizes = F.explode(F.sequence(F.greatest(F.col("other_size") - max_distance, F.lit(0)), "other_size")).alias("size")
    sought = (other.select("*", sizes).select("*", numbers).select("*", shifts).withColumn("at", start + F.col("shift"))
              .where((F.col("at") >= 0) & (F.col("at") + length <= F.col("other_size")))
              .withColumn("piece", F.substring("other_plain", F.col("at") + 1, length)).drop("shift", "at"))
    met = held.join(sought, ["size", "i", "piece"]).where("name_key != other_name_key")
    smaller = F.col("name_key") < F.col("other_name_key")
    pair = lambda a, b: F.when(smaller, F.col(a)).otherwise(F.col(b))
    return (met.withColumn("distance", F.levenshtein("plain", "other_plain", max_distance)).where("distance >= 0")
            .select(pair("name_key", "other_name_key").alias("name_key"), pair("other_name_key", "name_key").alias("other_name_key"),
                    "distance", pair("dealer_ids", "other_dealer_ids").alias("dealer_ids"),
                    pair("other_dealer_ids", "dealer_ids").alias("other_dealer_ids"))
            .dropDuplicates(["name_key", "other_name_key"]))


def dealer_accent_variants(t: Tables) -> DataFrame:
    """Names that are one to a database that ignores accents, but several in the reports: their keys and dealers."""
    groups = (_names(t).groupBy(F.collate("name_key", LOOSE).alias("name"))
              .agg(F.array_sort(F.collect_list("name_key")).alias("name_keys"),
                   F.array_sort(F.flatten(F.collect_list("dealer_ids"))).alias("dealer_ids")))
    return groups.where(F.size("name_keys") > 1).select("name_keys", "dealer_ids")


# Every pair of names compared.
DEALER_NAME_NEAR_MATCHES_SQL = """
WITH names AS (
    SELECT lower(rtrim(company_name)) AS name_key, strip_accents(lower(rtrim(company_name))) AS plain,
           list_sort(list(DISTINCT dealer_id)) AS dealer_ids
    FROM dealers WHERE company_name IS NOT NULL GROUP BY ALL
)
SELECT a.name_key, b.name_key AS other_name_key, CAST(levenshtein(a.plain, b.plain) AS INTEGER) AS distance, a.dealer_ids,
       b.dealer_ids AS other_dealer_ids
FROM names a JOIN names b ON a.name_key < b.name_key AND levenshtein(a.plain, b.plain) <= 2"""

DEALER_ACCENT_VARIANTS_SQL = """
SELECT list_sort(list(DISTINCT name_key)) AS name_keys, list_sort(list(dealer_id)) AS dealer_ids
FROM (SELECT lower(rtrim(company_name)) AS name_key, dealer_id FROM dealers WHERE company_name IS NOT NULL)
GROUP BY strip_accents(name_key) HAVING count(DISTINCT name_key) > 1"""
