"""tickwise: forecasting and evaluating daily price series on Spark.

Bars, returns, lookback samples, recurrent-network forecasts and trading-rule
reports are all expressed as functions from Spark DataFrames to Spark
DataFrames, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
