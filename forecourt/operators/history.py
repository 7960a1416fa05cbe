"""The consolidated all-brand price history and its checks."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.layout import by_date
from forecourt.schema import SNAPSHOT_COLUMNS


def consolidate(snapshots: DataFrame, *also: str, sized: DataFrame | None = None) -> DataFrame:
    """Distinct union of every feed's snapshot rows over the eleven columns.

    The feed code is dropped first, so exact copies collapse within and
    across feeds; NULL equals NULL.  Rows that differ in any price, text or
    date stay.  The date is part of the key, so one day can be rebuilt alone.

    ``also`` names columns to keep that follow from the eleven, such as a
    postcode's region.  The rows come out by date, ready for a table
    partitioned by it; for ``sized`` see ``layout.by_date``.
    """
    return by_date(snapshots.select(*SNAPSHOT_COLUMNS, *also), sized).distinct().drop("_task")


def rows_to_add(snapshots: DataFrame, stored: DataFrame) -> DataFrame:
    """The consolidated rows of ``snapshots`` that ``stored`` lacks, by date like those of ``consolidate``."""
    both = snapshots.select(*SNAPSHOT_COLUMNS, F.lit(False).alias("_held")).unionByName(
        stored.select(*SNAPSHOT_COLUMNS, F.lit(True).alias("_held")))
    found = by_date(both).groupBy(*SNAPSHOT_COLUMNS, "_task").agg(F.max("_held").alias("_held"))
    return found.filter(~F.col("_held")).select(*SNAPSHOT_COLUMNS)


def day_rows(df: DataFrame, day: _dt.date | str, column: str = "Dateofoccurance") -> DataFrame:
    """Rows of one load date; on a table partitioned by date this prunes partitions."""
    d = _dt.date.fromisoformat(day) if isinstance(day, str) else day
    return df.filter(F.col(column) == F.lit(d))


def consolidate_day(snapshots: DataFrame, day: _dt.date | str) -> DataFrame:
    """The consolidated rows of one load date, from that date's snapshot rows only."""
    return consolidate(day_rows(snapshots, day))


def distinct_postcodes(prices: DataFrame) -> DataFrame:
    """Distinct raw postcode values as ``Postcode``; NULL is one value, text compared exactly."""
    return prices.select(F.col("postcode").alias("Postcode")).distinct()


def history_counts(consolidated: DataFrame) -> DataFrame:
    """One row: rows, distinct postcodes (NULL counted as one value) and distinct days."""
    return consolidated.agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count_distinct("postcode")
         + F.max(F.col("postcode").isNull().cast("long"))).alias("n_postcodes"),
        F.count_distinct("Dateofoccurance").alias("n_days"),
    ).select(
        "n_rows",
        F.coalesce("n_postcodes", F.lit(0)).cast("long").alias("n_postcodes"),
        "n_days",
    )


def max_load_date_per_feed(snapshots: DataFrame, feeds: DataFrame) -> DataFrame:
    """Latest load date and row count per registered feed; NULL date for an empty feed.

    The snapshot side is aggregated to one row per feed before the join, so
    the registry join is between two tiny inputs.
    """
    per_feed = snapshots.groupBy("feed").agg(
        F.max("Dateofoccurance").alias("max_date"), F.count(F.lit(1)).alias("n_rows")
    )
    return (
        feeds.select("feed").join(per_feed, "feed", "left")
        .select("feed", "max_date", F.coalesce("n_rows", F.lit(0)).alias("n_rows"))
    )
