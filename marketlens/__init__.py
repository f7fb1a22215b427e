"""marketlens: marketplace customer analytics on Apache Spark.

The library loads the raw tables of an online marketplace (customers, orders, order lines,
payments, reviews, products, sellers, category names and zip-code coordinates), profiles and
cleans them, stores them, and computes sales rankings, acquisition, retention, repeat purchases,
churn, lifetime value, satisfaction scores and the aggregate tables behind dashboards.

Every operator is a function from DataFrames to a DataFrame built from Spark's built-in
expressions, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
