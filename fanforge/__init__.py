"""fanforge: customer-engagement analytics on Spark.

Customers arrive as landed JSON pages and order activity as XML documents or a
row-per-order feed. The library cleans and validates both, sets bad records
aside with a reason, merges the rest into Parquet tables that are safe to
reload, scores every customer on recency, frequency, spend and engagement, and
answers search, profile and ranking queries. Every operator is a function from
DataFrames to a DataFrame; tables are written only by the store
(``fanforge.sources.store``), the jobs (``fanforge.plans.jobs``) and the streams
(``fanforge.streaming``).
"""

__version__ = "0.1.0"
