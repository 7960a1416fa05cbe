"""Forecourt: daily fuel-price tables from retailers' JSON feeds, built on Spark.

The library turns raw feed documents into per-retailer daily snapshot tables,
consolidates them into one distinct price history, resolves postcodes to
city, region and country, and removes the prices whose postcode does not
resolve.  Everything is a DataFrame transform or a Spark job over Parquet
tables; paths and dates are always arguments.

Subpackages:

* ``functions`` - column expressions (JSON numbers, postcode forms, grades).
* ``sources``   - table reads, feed-document parsing, live fetches.
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - runnable jobs and the table store they write.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

