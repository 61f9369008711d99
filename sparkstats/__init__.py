"""sparkstats: statistical analytics on Spark DataFrames.

Operators are plain functions from DataFrames to DataFrames, planned by
Catalyst.  Estimators keep rows on the executors and bring only summaries
of size p x p to the driver.
"""

__all__ = ["session", "operators", "sources", "functions", "plans", "streaming"]
