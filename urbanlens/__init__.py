"""Profiling and trend analysis of municipal service-request tables on Spark.

The package labels every cell of a request table with a base type, a semantic
type and a validity, summarises requests by category, place, time and days to
close, and relates request counts to outside series such as weather,
collisions and housing costs.  Every job is a DataFrame transformation built
from Spark's own expressions, so the same code runs on a laptop or a cluster.

Layout:

* ``functions``  column expressions (stripping, base types, date reading)
* ``sources``    table readers, raw extract parsing and report writers
* ``operators``  reusable DataFrame operators (grouping, statistics,
                 reshaping, validation, de-duplication)
* ``plans``      one job per named analysis, taking ``(spark, data_dir)``
* ``streaming``  exactly-once ingestion of arriving extract files
"""

from urbanlens.schema import REQUEST_COLUMNS

__all__ = ["REQUEST_COLUMNS"]
