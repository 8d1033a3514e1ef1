"""Retail ticket-sales analytics on Spark.

Four pipelines share one DataFrame toolkit:

* sales forecasting for draw games (features, splits, grouped forecasters),
* top-down inventory allocation over a location x week panel,
* player segmentation from recency, frequency and spend profiles,
* anomaly detection on retailer prize claims.

Every public operator takes and returns Spark DataFrames; the jobs in
``ticketlake.plans`` wire them to the input tables of a data folder.
"""

__all__ = ["session"]
