"""Retail order analytics on Spark.

The package turns raw order, customer and fulfilment data of an online shop into a clean
model (orders, customers, order status, geography and a per-order calendar) and computes the
business review on top of it: sales trends, product mix, refunds, loyalty and retention,
regional delivery performance and early-warning alerts.  Every analysis is a DataFrame
transformation built from Spark's own functions, so Catalyst plans it and it scales with the
cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
