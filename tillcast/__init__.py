"""Sales analytics and forecasting on Apache Spark.

The package turns order-line tables into calendar, history and customer
features, trains boosted regression trees, reports errors and
trends as DataFrames, and scores JSON requests in batch or as a stream.
"""

from tillcast.spec import SalesSpec

__all__ = ["SalesSpec"]
