"""Join helpers: spread NULL keys (generated rows)."""

from __future__ import annotations

from pyspark.sql import functions as F

from forecourt.operators.joins import spread_null_key


def test_null_keys_spread_and_never_match(spark):
    rows = spark.range(10_000).select(
        F.when(F.col("id") % 2 == 0, F.lit(None)).otherwise(F.lit("K")).alias("key"),
        F.col("id"))
    keyed = rows.withColumn("_key", spread_null_key("key", "id"))
    lookup = spark.createDataFrame([("K", 1)], "_key string, hit int")
    joined = keyed.join(lookup, "_key", "left")
    assert joined.filter(F.col("key").isNull() & F.col("hit").isNotNull()).count() == 0
    assert joined.filter(F.col("key").isNotNull() & F.col("hit").isNotNull()).count() == 5_000
    per_partition = keyed.filter(F.col("key").isNull()).repartition(8, "_key").groupBy(
        F.spark_partition_id().alias("p")).count().collect()
    assert len(per_partition) == 8 and max(r["count"] for r in per_partition) < 5_000 / 4
