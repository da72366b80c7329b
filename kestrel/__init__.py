"""kestrel: batch and streaming analytics for a web business on PySpark.

The library is a set of functions from DataFrames to DataFrames, grouped by
subject:

* ``kestrel.sources``   - reading tables, text, LIBSVM and catalog tables; sinks.
* ``kestrel.functions`` - column expressions for tokenising and parsing raw lines.
* ``kestrel.operators`` - relational building blocks (joins, cogroups, ranking,
  set operations, skew handling, user hooks).
* ``kestrel.plans``     - the batch jobs (ads, logs, sales, ratings, site users).
* ``kestrel.ml``        - model training and linear algebra on ``pyspark.ml``.
* ``kestrel.streaming`` - Structured Streaming jobs over the same tables.

Every job takes a SparkSession and the folder holding the Parquet tables, so
the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
