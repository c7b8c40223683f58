"""quarry: analytics jobs for ad traffic, logs, reseller KPIs, streams, graphs and models on Spark.

Every job is a plain function over Spark DataFrames.  Job entry points take a
SparkSession and the folder that holds the input tables; operators take
DataFrames and column names, so they compose with ``DataFrame.transform``.
"""

__version__ = "0.1.0"
