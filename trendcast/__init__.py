"""trendcast: basket direction forecasting on Spark.

Price bars are ingested from vendor daily files or rolled up from trades,
aligned across the members of a basket, turned into sliding-window features
with next-bar labels, scored or trained with a small dense network, and
published as a prediction feed with price and board views, in batch or as
Structured Streaming jobs.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
