"""Freight and lane analytics on Spark.

From shipment, tracking, invoice, finance-charge and goods-movement tables, the
library builds a wide shipment view and reports on it, classified linehaul and
stock-transfer ledgers, a lane-by-fiscal-week fact, year-over-year cost
waterfalls and map-ready lane features.  Every job is a composition of
DataFrame operations, so Catalyst plans it and Spark runs it on a cluster.
"""

__version__ = "0.1.0"
