"""Jobs over the postcode lookup log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.text import lookup_url as url_for
from forecourt.operators import history, lookups
from forecourt.plans.warehouse import Warehouse
from forecourt.sources import tables

LOOKUP_BASE = "https://postcodes.invalid/postcodes/"


def lookup_url(spark: SparkSession, data_dir: str, base: str = LOOKUP_BASE) -> DataFrame:
    """One request address per distinct non-NULL raw postcode of the price history."""
    keys = history.distinct_postcodes(tables.price_snapshots(spark, data_dir))
    return keys.filter(F.col("Postcode").isNotNull()).select("Postcode", url_for(base, "Postcode").alias("url"))


def lookup_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """City, country, region and canonical postcode read from each lookup response."""
    return lookups.extract_responses(tables.postcode_lookups(spark, data_dir)).select(
        "lookup_id", "postcode", "status", "City", "country", "region", "canonical")


def lookup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested postcode: resolved, rejected or pending (only transient failures)."""
    return lookups.outcomes(tables.postcode_lookups(spark, data_dir)).select(
        "postcode", "outcome", "City", "country", "region", "n_requests", "last_requested_at")


def gazetteer_from_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookup log turned into a gazetteer table keyed by the requested text."""
    wh = Warehouse.fresh(spark, "gazetteer")
    wh.create_if_absent("gazetteer")
    wh.overwrite("gazetteer", lookups.gazetteer(lookups.outcomes(tables.postcode_lookups(spark, data_dir))))
    return wh.read("gazetteer")


def lookup_requests_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw postcodes that still need a lookup: never asked, or only failed transiently."""
    return lookups.requests_needed(tables.price_snapshots(spark, data_dir),
                                   tables.postcode_lookups(spark, data_dir))


def lookup_vs_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful lookups that disagree with the postcode directory."""
    return lookups.disagreements(tables.postcode_lookups(spark, data_dir),
                                 tables.postcode_directory(spark, data_dir))


def postcode_match_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw postcodes an exact match rejects but a case- and space-blind match accepts."""
    return lookups.match_gap(tables.price_snapshots(spark, data_dir),
                             tables.postcode_directory(spark, data_dir))
