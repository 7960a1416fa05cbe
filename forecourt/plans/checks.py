"""Data-quality checks over the stored snapshot rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import history, quality
from forecourt.plans.enrich import directory_lookup
from forecourt.plans.warehouse import Warehouse
from forecourt.sources import tables


def snapshot_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicate rows per feed and day."""
    return quality.duplicate_report(tables.price_snapshots(spark, data_dir))


def conflicting_station_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations listed more than once on a day by one feed with different prices."""
    return quality.conflicting_prices(tables.price_snapshots(spark, data_dir))


def feed_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days without rows inside each feed's loaded date range."""
    return quality.missing_feed_days(tables.price_snapshots(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implausible prices, stored in the quarantine table and returned from it."""
    wh = Warehouse.fresh(spark, "price-quarantine")
    wh.create_if_absent("price_quarantine")
    wh.overwrite("price_quarantine", quality.price_outliers(tables.price_snapshots(spark, data_dir)))
    return wh.read("price_quarantine").select(
        "feed", "site_id", "Dateofoccurance", "grade", "price", "kind")


def coordinate_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with missing, zero or out-of-area coordinates per feed."""
    return quality.coordinate_issues(tables.price_snapshots(spark, data_dir))


def postcode_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per feed whose postcode is missing or not written canonically."""
    return quality.postcode_formats(tables.price_snapshots(spark, data_dir))


def brand_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands written in several ways that differ only in case or surrounding space."""
    return quality.brand_variants(tables.price_snapshots(spark, data_dir))


def grade_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows quoting each grade per feed and day."""
    return quality.grade_availability(tables.price_snapshots(spark, data_dir))


def shared_postcode_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postcodes shared by many stations, such as a head-office default."""
    return quality.shared_postcodes(tables.price_snapshots(spark, data_dir), min_sites=20)


def postcode_purge_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load date, consolidated rows the purge removes and keeps."""
    return quality.purge_impact(
        history.consolidate(tables.price_snapshots(spark, data_dir)),
        directory_lookup(tables.postcode_directory(spark, data_dir)),
    )


