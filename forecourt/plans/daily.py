"""The whole daily job for one run date.

1. Ingest every feed's documents fetched for the date (once per feed and date).
2. Rebuild that date of the consolidated history from its snapshot rows.
3. Enrich the date's new postcodes and append them to the dimension or the
   reject table.
4. Remove the prices of every date whose postcode is a stored reject, also
   those a later day's lookup rejected.

The first three steps read only the run date's partitions.  The purge reads
postcodes and dates of the stored prices and rewrites only dates that hold a
reject.  When the warehouse has no postcode
tables yet, the first run builds them with a full enrichment over the
postcodes of the stored history before the daily steps.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.dates import as_date
from forecourt.operators import history
from forecourt.plans.consolidate import rebuild_price_day
from forecourt.plans.enrich import directory_lookup, enrich_full, enrich_incremental
from forecourt.plans.ingest import ingest_documents
from forecourt.plans.warehouse import Warehouse
from forecourt.sources import tables


def run_day(wh: Warehouse, run_date: _dt.date | str, fetches: DataFrame, feeds: DataFrame,
            gazetteer: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Run the daily job for ``run_date``; return the date's consolidated rows after it.

    ``prior`` holds snapshot rows stored outside the warehouse (an existing
    history); they take part in consolidation and guard their feed-days.
    A re-run of the same date changes nothing.
    """
    d = as_date(run_date)
    if not wh.exists("postcode_details"):
        stored = wh.snapshot_rows() if prior is None else prior.unionByName(wh.snapshot_rows())
        wh.create_if_absent("prices")
        enrich_full(wh, gazetteer, d - _dt.timedelta(days=1), keys_from=stored)
    ingest_documents(wh, fetches, feeds, prior=prior, run_date=d)
    day_rows = history.day_rows(wh.snapshot_rows(), d)
    if prior is not None:
        day_rows = history.day_rows(prior, d).unionByName(day_rows)
    rebuild_price_day(wh, day_rows, d)
    enrich_incremental(wh, gazetteer, d)
    return history.day_rows(wh.read("prices"), d)


def run_days(wh: Warehouse, run_dates: list, fetches: DataFrame, feeds: DataFrame,
             gazetteer: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Run the daily job for each date in order; return the consolidated rows of those dates."""
    days = sorted(as_date(d) for d in run_dates)
    for d in days:
        run_day(wh, d, fetches, feeds, gazetteer, prior=prior)
    return wh.read("prices").filter(F.col("Dateofoccurance").isin(days))


DAILY_RUN_DATE = "2024-12-20"


def daily_run(spark: SparkSession, data_dir: str, run_date: str = DAILY_RUN_DATE) -> DataFrame:
    """The daily job for one date over the folder's fetch log, history and postcode directory."""
    wh = Warehouse.fresh(spark, "daily")
    return run_day(
        wh, run_date,
        tables.feed_fetches(spark, data_dir), tables.retailer_feeds(spark, data_dir),
        directory_lookup(tables.postcode_directory(spark, data_dir)),
        prior=tables.price_snapshots(spark, data_dir),
    )


def daily_run_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily job for every run date of the fetch log, in date order, on one warehouse.

    Returns the consolidated rows of those dates after the last run.
    """
    fetches = tables.feed_fetches(spark, data_dir)
    # One value per calendar day of the fetch log.
    dates = [r[0] for r in fetches.select("run_date").distinct().collect()]
    wh = Warehouse.fresh(spark, "daily-range")
    return run_days(
        wh, dates, fetches, tables.retailer_feeds(spark, data_dir),
        directory_lookup(tables.postcode_directory(spark, data_dir)),
        prior=tables.price_snapshots(spark, data_dir),
    )
