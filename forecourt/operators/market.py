"""Price statistics by region, city, brand and day.

Inputs are price rows with the four grade columns; for regional views they
are the enriched rows (``geography.enrich_prices``).  Each operator unpivots
the grades, keeps plausible prices and aggregates.  All aggregates are
decomposable, so Spark combines partial results before the shuffle and a
hot group (a large region, one brand) never reaches one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.prices import counted_price, counted_prices
from forecourt.functions.text import brand_key
from forecourt.schema import GRADES

# Rank accuracy of the approximate quantiles: rank error is at most n / accuracy
# (0.1 % of a group), with a sketch a tenth the size of the default one.
QUANTILE_ACCURACY = 1_000

# log2 of the HLL sketch's register count; relative standard error ~ 1.04 / 2**(k/2).
HLL_LG_K = 14


def region_day_stats(enriched: DataFrame) -> DataFrame:
    """Average, minimum, maximum and count of plausible prices per day, region and grade."""
    p = counted_prices(enriched.filter(F.col("region").isNotNull()), ["Dateofoccurance", "region"])
    return p.groupBy("Dateofoccurance", "region", "grade").agg(
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.count(F.lit(1)).alias("n_prices"),
    )


def brand_day_stats(prices: DataFrame) -> DataFrame:
    """Average plausible price per day, brand key and grade (brand trimmed and upper-cased)."""
    keyed = prices.withColumn("brand", brand_key("brand")).filter(F.col("brand").isNotNull())
    p = counted_prices(keyed, ["Dateofoccurance", "brand"])
    return p.groupBy("Dateofoccurance", "brand", "grade").agg(
        F.avg("price").alias("avg_price"), F.count(F.lit(1)).alias("n_prices")
    )


def cheapest_by_city(enriched: DataFrame) -> DataFrame:
    """Cheapest plausible price per day, city and grade, with the smallest site_id at that price.

    Prices are first reduced to one row per station with its lowest price of
    each grade; the city level then counts stations without a distinct-count
    and picks the cheapest from one row per station and grade.
    """
    rows = enriched.filter(F.col("City").isNotNull() & F.col("site_id").isNotNull())
    per_site = counted_prices(
        rows.groupBy("Dateofoccurance", "City", "site_id").agg(*[F.min(counted_price(g)).alias(g) for g in GRADES]),
        ["Dateofoccurance", "City", "site_id"])
    return per_site.groupBy("Dateofoccurance", "City", "grade").agg(
        F.min(F.struct("price", "site_id")).alias("_best"),
        F.count(F.lit(1)).alias("n_stations"),
    ).select(
        "Dateofoccurance", "City", "grade",
        F.col("_best.price").alias("min_price"), F.col("_best.site_id").alias("site_id"),
        "n_stations",
    )


def rolling_region_average(enriched: DataFrame, days: int = 7) -> DataFrame:
    """Average of the plausible prices of the last ``days`` calendar days, per region and grade.

    Prices are first summed per region, grade and day; the window then runs
    over at most one row per calendar day.
    """
    p = counted_prices(enriched.filter(F.col("region").isNotNull()), ["Dateofoccurance", "region"])
    daily = p.groupBy("region", "grade", "Dateofoccurance").agg(
        F.sum("price").alias("_sum"), F.count(F.lit(1)).alias("_n")
    ).withColumn("_day", F.unix_date("Dateofoccurance"))
    w = Window.partitionBy("region", "grade").orderBy("_day").rangeBetween(-(days - 1), 0)
    return daily.select(
        "region", "grade", "Dateofoccurance",
        (F.sum("_sum").over(w) / F.sum("_n").over(w)).alias("avg_7d"),
        F.sum("_n").over(w).alias("n_prices"),
    )


def regional_gap(enriched: DataFrame) -> DataFrame:
    """Each region's average price per day and grade against the national average of that day."""
    p = counted_prices(enriched.filter(F.col("region").isNotNull()), ["Dateofoccurance", "region"])
    reg = p.groupBy("Dateofoccurance", "region", "grade").agg(
        F.sum("price").alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    nation = Window.partitionBy("Dateofoccurance", "grade")
    return reg.select(
        "Dateofoccurance", "region", "grade",
        (F.col("_sum") / F.col("_n")).alias("region_avg"),
        (F.sum("_sum").over(nation) / F.sum("_n").over(nation)).alias("national_avg"),
    ).withColumn("gap", F.col("region_avg") - F.col("national_avg"))


def station_counts_by_region(enriched: DataFrame) -> DataFrame:
    """Stations (distinct site_id) and rows per day, country and region among resolved rows."""
    return enriched.filter(F.col("City").isNotNull()).groupBy(
        "Dateofoccurance", "country", "region"
    ).agg(F.count_distinct("site_id").alias("n_stations"), F.count(F.lit(1)).alias("n_rows"))


def approx_quantiles(prices: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of plausible prices per day and grade, exact count."""
    p = counted_prices(prices, ["Dateofoccurance"])
    return p.groupBy("Dateofoccurance", "grade").agg(
        F.percentile_approx("price", [0.5, 0.9], accuracy).alias("_q"),
        F.count(F.lit(1)).alias("n"),
    ).select("Dateofoccurance", "grade", F.col("_q")[0].alias("p50"),
             F.col("_q")[1].alias("p90"), "n")


def approx_distinct_postcodes(prices: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct non-NULL postcodes per day (HLL sketch) and the exact row count.

    The sketch counts exactly while a day has few values and stays within a
    small relative error beyond; sketches merge, so partial results combine
    before the shuffle.
    """
    return prices.groupBy("Dateofoccurance").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("postcode", lg_k)).alias("approx_postcodes"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def cheapest_brand_by_region(enriched: DataFrame) -> DataFrame:
    """Per day, region and grade: the brand (trimmed, upper-cased) with the lowest average price.

    Ties go to the smaller brand key; averages are compared rounded to nine
    decimals, so equal averages reached by different summation orders still
    tie.  n_brands counts the brands compared.  Averages are formed per
    brand first, so the choice runs over one row per brand.
    """
    keyed = enriched.filter(F.col("region").isNotNull()).withColumn(
        "brand", brand_key("brand")).filter(F.col("brand").isNotNull())
    p = counted_prices(keyed, ["Dateofoccurance", "region", "brand"])
    per_brand = p.groupBy("Dateofoccurance", "region", "grade", "brand").agg(
        F.avg("price").alias("avg_price"))
    return per_brand.groupBy("Dateofoccurance", "region", "grade").agg(
        F.min(F.struct(F.round("avg_price", 9).alias("_key"), "brand", "avg_price")).alias("_best"),
        F.count(F.lit(1)).alias("n_brands"),
    ).select("Dateofoccurance", "region", "grade", F.col("_best.brand").alias("brand"),
             F.col("_best.avg_price").alias("avg_price"), "n_brands")
