"""The food-ordering database's own sample rows, few enough to check results by hand."""

from datetime import datetime
from decimal import Decimal as D

from ordersmith.schema import LOG_SCHEMAS, STORED_SCHEMAS
from ordersmith.sources.snapshot import Tables

AS_OF = datetime(2026, 1, 1, 12, 0, 0)


def seed_tables(spark) -> Tables:
    """Three restaurants, twelve items, two diners, two orders, five lines, two payments."""
    prices = [350, 300, 120, 40, 150, 650, 550, 80, 60, 120, 850, 1200]
    owners = [1] * 5 + [2] * 5 + [3] * 2
    rows = {
        "restaurant": [(1, "R one", "Loc one", None), (2, "R two", "Loc two", "042-1"),
                       (3, "R three", "Loc three", None)],
        "menu_item": [(i + 1, owners[i], f"dish {i + 1}", "Main", D(prices[i]))
                      for i in range(12)],
        "diner": [(1, "Diner A", "ali@example.com", None, "Addr A", "HASH123"),
                  (2, "Diner B", "sara@example.com", None, "Addr B", "HASH456")],
        "food_order": [(1, 1, AS_OF, "completed", None), (2, 2, AS_OF, "pending", None)],
        "order_line": [(1, 1, 1, 2, None), (2, 1, 4, 4, None), (3, 1, 3, 1, None),
                       (4, 2, 6, 1, None), (5, 2, 9, 2, None)],
        "payment": [(1, 1, "JazzCash", "completed", D("980.00"), AS_OF),
                    (2, 2, "Cash", "pending", D("770.00"), AS_OF)],
    }
    return Tables(**{n: spark.createDataFrame(r, STORED_SCHEMAS[n]) for n, r in rows.items()})


def log(spark, name, rows):
    return spark.createDataFrame(rows, LOG_SCHEMAS[name])
