"""vitrine: a Spark-native star-schema warehouse for marketplace order data.

The package turns nine source tables of an online marketplace (orders, order
lines, payments, reviews, buyers, sellers, products, category names and
geolocation points) into eight dimensions and four facts, checks the result,
and answers reporting questions over it.  Every builder is a plain
``DataFrame -> DataFrame`` function made of built-in Spark expressions, so the
same code runs on a laptop and on a cluster.

Sub-packages:

* ``functions`` - column expressions (date keys, durations, regions, codes).
* ``operators`` - relational building blocks (surrogate keys, dedup, lookups).
* ``sources``   - readers and writers (Parquet tables, CSV files, JDBC).
* ``plans``     - the warehouse builds, cleansing, quality checks and reports.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
