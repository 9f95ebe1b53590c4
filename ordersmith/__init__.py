"""ordersmith: food-ordering data jobs on Spark DataFrames.

The package works on six stored tables (restaurant, menu_item, diner,
food_order, order_line, payment) and on the request logs that change them.
Every job is a plan of built-in DataFrame operations: constraints are checked
with joins and aggregates, derived amounts are recomputed in exact decimals,
and request logs are decided as sets, in arrival (``seq``) order.
"""

from ordersmith.schema import STORED_TABLES, LOG_TABLES

__all__ = ["STORED_TABLES", "LOG_TABLES"]
