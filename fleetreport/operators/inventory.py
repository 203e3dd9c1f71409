"""Inventory and driver-record checks: items entered twice, stock per dealer, licences shared by drivers.

Removals depend on who holds an interlock device (product 1), so the item
table is part of every report.  These queries show where it or the driver
table is unreliable.  Groups are found with partial aggregates (one row per
group crosses the shuffle) and joined back to their members, so a group that
holds a large share of the rows is never gathered into one task or array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetreport.sources.tables import Tables

# Values that are equal in an item entered twice; only item_id differs.
ITEM_VALUE_COLUMNS = ["driver_id", "product_id", "serial_number", "assigned"]

DUPLICATE_ITEM_COLUMNS = ["item_id", "original_item_id", "driver_id", "product_id", "serial_number", "assigned",
                          "copies"]
INVENTORY_COLUMNS = ["dealer_id", "product_id", "items", "distinct_serials", "holders", "unassigned_items"]
LICENSE_COLUMNS = ["license_key", "driver_id", "dealer_id", "full_name", "license_number", "drivers_sharing"]


def _join_back(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Members of ``groups``: rows whose ``keys`` equal a group's, NULLs matching NULLs."""
    renamed = groups.select(*[F.col(k).alias(f"_g_{k}") for k in keys],
                            *[c for c in groups.columns if c not in keys])
    cond: Column = F.lit(True)
    for k in keys:
        cond = cond & rows[k].eqNullSafe(renamed[f"_g_{k}"])
    return rows.join(renamed, cond).drop(*[f"_g_{k}" for k in keys])


def duplicate_items(t: Tables) -> DataFrame:
    """Every item whose other values equal another item's, with the group's first item id and size.

    ``original_item_id`` is the smallest item id of the group; the others
    are the repeated entries.
    """
    groups = (
        t.driver_items.groupBy(*ITEM_VALUE_COLUMNS)
        .agg(F.min("item_id").alias("original_item_id"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    return _join_back(t.driver_items, groups, ITEM_VALUE_COLUMNS).select(DUPLICATE_ITEM_COLUMNS)


def inventory_by_dealer(t: Tables) -> DataFrame:
    """Items per holder's dealer and product: count, distinct serials, holders, unassigned stock.

    Items without a holder, or whose holder is not in ``drivers``, count
    under a null dealer; repeated entries are counted as stored.
    """
    items = t.driver_items.join(t.drivers.select("driver_id", "dealer_id"), "driver_id", "left")
    return items.groupBy("dealer_id", "product_id").agg(
        F.count("*").alias("items"),
        F.count_distinct("serial_number").alias("distinct_serials"),
        F.count_distinct("driver_id").alias("holders"),
        F.count_if(F.col("driver_id").isNull()).alias("unassigned_items"),
    ).select(INVENTORY_COLUMNS)


def license_key(license_number: Column) -> Column:
    """A licence number compared loosely: letters and digits only, upper-cased; leading zeros kept."""
    return F.upper(F.regexp_replace(license_number, r"[^\p{L}\p{N}]", ""))


def license_collisions(t: Tables) -> DataFrame:
    """Drivers whose licence numbers agree once case, spaces and punctuation are ignored.

    One row per driver in a group of two or more drivers; null and empty
    keys are left out.  Such groups are usually one person registered twice,
    which splits that person's uploads, installs and removals.
    """
    drivers = t.drivers.withColumn("license_key", license_key(F.col("license_number"))) \
        .where(F.col("license_key").isNotNull() & (F.col("license_key") != ""))
    groups = (
        drivers.groupBy("license_key").agg(F.count("*").alias("drivers_sharing"))
        .where(F.col("drivers_sharing") > 1)
    )
    return drivers.join(groups, "license_key").select(LICENSE_COLUMNS)


# Items entered more than once, by the same values (DuckDB dialect).
DUPLICATE_ITEMS_SQL = """
WITH g AS (
    SELECT driver_id, product_id, serial_number, assigned, min(item_id) AS original_item_id, count(*) AS copies
    FROM driver_items GROUP BY ALL HAVING count(*) > 1
)
SELECT i.item_id, g.original_item_id, i.driver_id, i.product_id, i.serial_number, i.assigned, g.copies
FROM driver_items i JOIN g
  ON i.driver_id IS NOT DISTINCT FROM g.driver_id AND i.product_id IS NOT DISTINCT FROM g.product_id
 AND i.serial_number IS NOT DISTINCT FROM g.serial_number AND i.assigned IS NOT DISTINCT FROM g.assigned
"""

# Stock per holder's dealer and product (DuckDB dialect).
INVENTORY_BY_DEALER_SQL = """
SELECT d.dealer_id, i.product_id, count(*) AS items, count(DISTINCT i.serial_number) AS distinct_serials,
       count(DISTINCT i.driver_id) AS holders, count(*) FILTER (WHERE i.driver_id IS NULL) AS unassigned_items
FROM driver_items i LEFT JOIN drivers d ON d.driver_id = i.driver_id
GROUP BY d.dealer_id, i.product_id
"""

# Drivers sharing a loosely compared licence number (DuckDB dialect).
LICENSE_COLLISIONS_SQL = r"""
WITH k AS (
    SELECT *, upper(regexp_replace(license_number, '[^\p{L}\p{N}]', '', 'g')) AS license_key FROM drivers
),
g AS (SELECT license_key, count(*) AS drivers_sharing FROM k
      WHERE license_key IS NOT NULL AND license_key <> '' GROUP BY license_key HAVING count(*) > 1)
SELECT k.license_key, k.driver_id, k.dealer_id, k.full_name, k.license_number, g.drivers_sharing
FROM k JOIN g ON g.license_key = k.license_key
"""
