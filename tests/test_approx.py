"""Approximate statistics against exact brute-force values (generated rows)."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from forecourt.operators import market


def test_distinct_postcodes_small_days_exact_large_days_close(spark):
    # Day k (1..60) carries k distinct made-up postcodes, each twice; day 0 carries 200,000.
    small = spark.range(1, 61).withColumnRenamed("id", "k").select(
        "k", F.explode(F.sequence(F.lit(1), F.col("k"))).alias("i")).select(
        F.date_add(F.lit(dt.date(2024, 1, 1)), F.col("k").cast("int")).alias("Dateofoccurance"),
        F.concat(F.lit("P"), F.col("k").cast("string"), F.lit("-"), F.col("i").cast("string")).alias("postcode"))
    large = spark.range(200_000).select(
        F.lit(dt.date(2024, 1, 1)).alias("Dateofoccurance"),
        F.concat(F.lit("Q"), F.col("id").cast("string")).alias("postcode"))
    nulls = spark.range(5).select(F.lit(dt.date(2024, 1, 2)).alias("Dateofoccurance"),
                                  F.lit(None).cast("string").alias("postcode"))
    rows = small.unionByName(small).unionByName(large).unionByName(nulls)
    got = {r["Dateofoccurance"]: (r["approx_postcodes"], r["n_rows"])
           for r in market.approx_distinct_postcodes(rows).collect()}
    exact = {r[0]: (r[1], r[2]) for r in rows.groupBy("Dateofoccurance").agg(
        F.count_distinct("postcode"), F.count(F.lit(1))).collect()}
    assert got.keys() == exact.keys()
    for day, (n_distinct, n_rows) in exact.items():
        assert got[day][1] == n_rows
        if n_distinct <= 100:
            assert got[day][0] == n_distinct
        else:
            assert abs(got[day][0] - n_distinct) <= 0.05 * n_distinct


def test_quantile_ranks(spark):
    prices = spark.range(0, 120_000).select(
        F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 3).cast("int")).alias("Dateofoccurance"),
        (F.lit(100.0) + (F.col("id") * 7919 % 10007) / 100.0).alias("B7"),
        F.when(F.col("id") % 5 == 0, F.lit(0.0)).alias("E5"),
        F.lit(None).cast("double").alias("SDV"),
        F.when(F.col("id") < 7, F.col("id").cast("double") + 150.0).alias("E10"))
    values = {}
    for r in prices.unpivot(["Dateofoccurance"], ["B7", "E5", "SDV", "E10"], "grade", "price").filter(
            "price between 50 and 300").groupBy("Dateofoccurance", "grade").agg(
            F.sort_array(F.collect_list("price"))).collect():
        values[(r[0], r[1])] = r[2]
    out = market.approx_quantiles(prices).collect()
    assert {(r["Dateofoccurance"], r["grade"]) for r in out} == set(values)
    for r in out:
        vals = values[(r["Dateofoccurance"], r["grade"])]
        n = len(vals)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n
