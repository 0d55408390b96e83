"""meterline: trip-record analytics as composable PySpark DataFrame jobs.

The library reads taxi meter records (two historical file layouts and a live
feed), validates them, derives time and trip metrics, attaches zone names from
a lookup, and produces reports, quality checks and maintained tables.  Every
step is a lazy ``DataFrame -> DataFrame`` function, so Catalyst sees one plan
and can push filters and column pruning down to the Parquet scan.
"""

__version__ = "0.1.0"
