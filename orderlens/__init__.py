"""Order analytics for online marketplaces on Apache Spark.

A *store* is a folder of Parquet tables. Every query takes a Spark session and a store path
and returns a DataFrame, for example ``orderlens.plans.sales.sales_by_state(spark, store)``.
"""

__version__ = "0.1.0"
