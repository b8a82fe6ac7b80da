"""strata: analytics jobs on Spark DataFrames.

Product analytics over event logs, usage billing, transfer reporting, process
feature tables, ride pricing, demand forecasting and text models, written as
DataFrame -> DataFrame operators and Spark ML pipelines.
"""

__version__ = "0.1.0"
