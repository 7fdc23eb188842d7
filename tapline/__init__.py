"""tapline: layered (bronze, silver, gold) batch and streaming analytics on Spark.

The library lands paged JSON API responses as raw brewery records, types them into a
partitioned silver table, gates them on required fields, counts them by location and type
for the gold layer, and reports on the scheduler's run history. Every step is a DataFrame
function on the public PySpark API, so Catalyst plans it and executors run it.
"""

__version__ = "0.1.0"
