"""salestar: a retail sales star schema and its dashboard reports on Apache Spark.

Staged sales with semi-structured (JSON) cells are normalised into six
dimensions, a priced sales fact and a per-product rollup; the star is kept
current by incremental, key-merge or streaming loads, checked for data quality,
and queried by the dashboard reports.  Everything is DataFrame / Spark SQL /
Structured Streaming code.
"""

__version__ = "0.1.0"
