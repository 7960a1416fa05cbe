"""Building the consolidated all-brand price history from the snapshot tables."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.dates import as_date
from forecourt.operators import history
from forecourt.plans.warehouse import Warehouse
from forecourt.sources import tables

log = logging.getLogger(__name__)


def rebuild_prices(wh: Warehouse, snapshots: DataFrame) -> int:
    """Replace the consolidated table with the distinct union of all snapshot rows.

    Creates the table first if absent.  Returns the stored row count, as the
    job's check.
    """
    wh.create_if_absent("prices")
    wh.overwrite("prices", history.consolidate(snapshots), grouped=True)
    return wh.read("prices").count()


def rebuild_price_day(wh: Warehouse, snapshots: DataFrame, day: _dt.date | str) -> DataFrame:
    """Replace only date ``day`` of the consolidated table from that date's snapshot rows.

    Other dates keep their stored rows (including any purge).  When the date
    has no snapshot rows the stored date ends up empty.
    """
    d = as_date(day)
    wh.create_if_absent("prices")
    wh.replace_partition("prices", "Dateofoccurance", d, history.consolidate_day(snapshots, d))
    return history.day_rows(wh.read("prices"), d)


# ---------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------

CONSOLIDATE_DAY = "2024-06-15"


def consolidate_all_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the all-brand history as the distinct union of every feed's snapshot rows."""
    wh = Warehouse.fresh(spark, "consolidate")
    n_rows = rebuild_prices(wh, tables.price_snapshots(spark, data_dir))
    log.info("The consolidated history has %d rows", n_rows)
    return wh.read("prices")


def consolidate_one_day(spark: SparkSession, data_dir: str, day: str = CONSOLIDATE_DAY) -> DataFrame:
    """Rebuild one load date of the all-brand history, leaving other dates untouched."""
    wh = Warehouse.fresh(spark, "consolidate-day")
    return rebuild_price_day(wh, tables.price_snapshots(spark, data_dir), day)


def consolidated_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct postcodes and days of the consolidated history."""
    return history.history_counts(history.consolidate(tables.price_snapshots(spark, data_dir)))


def max_load_date_per_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest load date and row count per registered feed, as the daily guard reads them."""
    return history.max_load_date_per_feed(
        tables.price_snapshots(spark, data_dir), tables.retailer_feeds(spark, data_dir))


def distinct_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct raw postcodes of the price history: the keys enrichment looks up."""
    return history.distinct_postcodes(tables.price_snapshots(spark, data_dir))
