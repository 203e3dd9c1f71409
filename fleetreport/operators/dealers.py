"""Dealer names: groups that merge in reports and short labels that collide."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetreport.functions.text import name_key
from fleetreport.plans.reports import LABEL_LENGTH
from fleetreport.sources.tables import Tables


def dealer_labels(t: Tables) -> DataFrame:
    """Each named dealer's 31-character label, flagged when it collides with another name group's."""
    named = t.dealers.where(F.col("company_name").isNotNull()).select(
        "dealer_id", "company_name", name_key("company_name").alias("name_key"),
        F.substring("company_name", 1, LABEL_LENGTH).alias("dealer_label"))
    named = named.withColumn("label_key", name_key("dealer_label"))
    shared = named.groupBy("label_key").agg(F.count_distinct("name_key").alias("name_groups"))
    return named.join(shared, "label_key").select(
        "dealer_id", "company_name", "name_key", "dealer_label", (F.col("name_groups") > 1).alias("label_collides"))


def dealer_name_groups(t: Tables) -> DataFrame:
    """Name keys shared by two or more dealer rows, with their ids, stored names and distributors."""
    return (
        t.dealers.where(F.col("company_name").isNotNull())
        .groupBy(name_key("company_name").alias("name_key"))
        .agg(F.count("*").alias("rows"), F.array_sort(F.collect_list("dealer_id")).alias("dealer_ids"),
             F.array_sort(F.collect_set("company_name")).alias("names"),
             F.count_distinct("distributor_id").alias("distributor_count"))
        .where(F.col("rows") >= 2).drop("rows")
    )


# Reference SQL of the dealer-name queries (DuckDB dialect).
DEALER_LABELS_SQL = """
WITH l AS (SELECT dealer_id, company_name, lower(rtrim(company_name)) AS name_key,
                  substring(company_name, 1, 31) AS dealer_label FROM dealers WHERE company_name IS NOT NULL)
SELECT dealer_id, company_name, name_key, dealer_label,
       EXISTS (SELECT 1 FROM l o WHERE o.name_key <> l.name_key
               AND lower(rtrim(o.dealer_label)) = lower(rtrim(l.dealer_label))) AS label_collides
FROM l"""

DEALER_NAME_GROUPS_SQL = """
SELECT lower(rtrim(company_name)) AS name_key, list_sort(list(dealer_id)) AS dealer_ids,
       list_sort(list(DISTINCT company_name)) AS names, count(DISTINCT distributor_id) AS distributor_count
FROM dealers WHERE company_name IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""
