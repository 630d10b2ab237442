"""Retail order and product stream analytics on Spark.

The library reads landed message logs (orders, products, trends), broker metric
samples and shop purchase exports, and turns them into typed tables, trend and
recommendation records, sales reports, table-maintenance results and alert
timelines. Every operator is a function from DataFrames to a DataFrame so the
same transforms serve batch backfills and Structured Streaming queries.
"""

from loomcast.session import configure, get_session

__all__ = ["configure", "get_session"]
