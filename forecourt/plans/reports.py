"""Price reports over the enriched history (usable prices with geography)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import geography as geo
from forecourt.operators import history, market
from forecourt.plans.enrich import directory_lookup
from forecourt.sources import tables


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purged consolidated prices with City, country and region from the postcode directory."""
    return geo.enrich_prices(
        history.consolidate(tables.price_snapshots(spark, data_dir)),
        directory_lookup(tables.postcode_directory(spark, data_dir)),
    )


def daily_avg_price_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average, minimum and maximum plausible price per day, region and grade."""
    return market.region_day_stats(enriched(spark, data_dir))


def daily_avg_price_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average plausible price per day, brand and grade over the consolidated history."""
    return market.brand_day_stats(history.consolidate(tables.price_snapshots(spark, data_dir)))


def cheapest_station_per_city_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheapest station per day, city and grade."""
    return market.cheapest_by_city(enriched(spark, data_dir))


def rolling_7day_avg_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day rolling average price per region and grade."""
    return market.rolling_region_average(enriched(spark, data_dir), days=7)


def regional_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's average against the national average, per day and grade."""
    return market.regional_gap(enriched(spark, data_dir))


def station_count_by_region_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations reporting prices per day, country and region after enrichment."""
    return market.station_counts_by_region(enriched(spark, data_dir))


def approx_price_quantiles_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile price per day and grade."""
    return market.approx_quantiles(history.consolidate(tables.price_snapshots(spark, data_dir)))


def approx_distinct_postcodes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raw postcodes per load date, with exact row counts."""
    return market.approx_distinct_postcodes(tables.price_snapshots(spark, data_dir))


def cheapest_brand_by_region_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The brand with the lowest average plausible price per day, region and grade."""
    return market.cheapest_brand_by_region(enriched(spark, data_dir))
