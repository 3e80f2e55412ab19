"""tillroll: a Spark-native retail sales analytics engine.

Weekly wide CSV deliveries are loaded idempotently into a raw table, reshaped into a
daily item-by-store panel, enriched with calendar and prices, flagged for quality
problems (rows are marked, never deleted), and published as a star schema and a
validated wide table.  Data-quality reports, contracts, stock-out detection,
forecast baselines and inventory analysis run on the same panel.

Every operator is a DataFrame -> DataFrame function built on Spark's built-in
functions, so Catalyst can prune, push down and plan the whole graph.
"""

from tillroll.config import RetailConfig, DEFAULT_CONFIG

__all__ = ["RetailConfig", "DEFAULT_CONFIG"]
