"""Sales analytics on Spark DataFrames.

The library reads the seven tables of a sales database (territories, a product
hierarchy, customer accounts, an order-header change feed and order lines) and
turns them into reports: territory rankings, product and category growth
matrices, customer segments, cross-sell gaps, scorecards and budget
allocations, plus data-quality checks, trend and affinity analyses, streaming
jobs that keep current tables up to date, and a restartable batch run.

Every job is a function from DataFrames to a DataFrame built from Spark's own
expressions, so Catalyst plans it and the work scales with the cluster.
"""

from ledgerlens.sources.tables import SalesTables, read_table

__all__ = ["SalesTables", "read_table"]
