"""Items entered twice, stock per dealer and shared licence numbers, on hand-built rows."""

import datetime as dt

from fleetreport.operators import inventory
from fleetreport.sources.tables import tables_from_rows

T0 = dt.datetime(2024, 3, 1, 9, 30)
T1 = dt.datetime(2024, 3, 2, 10, 0)

# Made-up driver records; the names and licence numbers are invented for the test.
DRIVERS = [
    (1, 10, 5, "ANN LEE", "k-00123456 ", None),
    (2, 10, 5, "  ann lee", "K00123456", None),
    (3, 11, 5, "Bo Ng", "000123456", None),
    (4, 11, 5, "Cy Ray", None, None),
    (5, None, 5, "Di Su", "", None),
    (6, 11, 5, "Ed Oh", "--", None),
]

ITEMS = [
    (100, 1, 1, "S-1", T0),
    (101, 1, 1, "S-1", T0),      # entered twice
    (102, 1, 1, "S-1", T0),      # and a third time
    (103, 1, 1, "S-1", T1),      # same serial, other time: not a copy
    (104, None, 1, "S-9", T0),   # unassigned stock
    (105, None, 1, "S-9", T0),   # unassigned stock entered twice
    (106, 3, 2, "A-1", T0),
    (107, 99, 1, "S-5", T0),     # holder not in drivers
]


def _t(spark):
    return tables_from_rows(spark, drivers=DRIVERS, driver_items=ITEMS)


def test_duplicate_items(spark):
    rows = {(r.item_id, r.original_item_id, r.copies) for r in inventory.duplicate_items(_t(spark)).collect()}
    assert rows == {(100, 100, 3), (101, 100, 3), (102, 100, 3), (104, 104, 2), (105, 104, 2)}


def test_inventory_by_dealer(spark):
    got = {(r.dealer_id, r.product_id): (r.items, r.distinct_serials, r.holders, r.unassigned_items)
           for r in inventory.inventory_by_dealer(_t(spark)).collect()}
    assert got == {
        (10, 1): (4, 1, 1, 0),
        (11, 2): (1, 1, 1, 0),
        (None, 1): (3, 2, 1, 2),
    }


def test_license_collisions(spark):
    rows = {(r.license_key, r.driver_id, r.drivers_sharing)
            for r in inventory.license_collisions(_t(spark)).collect()}
    # leading zeros matter, so 000123456 stays apart; null, empty and punctuation-only numbers never match
    assert rows == {("K00123456", 1, 2), ("K00123456", 2, 2)}
