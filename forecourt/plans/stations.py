"""Per-station tables and reports: price changes, current prices, attribute history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import nearby, stations
from forecourt.plans.warehouse import Warehouse
from forecourt.sources import tables

STALE_DAYS = 14


def station_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day-to-day price change of each station and grade."""
    return stations.price_changes(tables.price_snapshots(spark, data_dir))


def feed_price_update_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each feed's stations change their prices, per grade."""
    return stations.update_frequency(tables.price_snapshots(spark, data_dir))


def stale_price_stations(spark: SparkSession, data_dir: str, min_days: int = STALE_DAYS) -> DataFrame:
    """Stations whose diesel price has not changed over their last ``min_days`` priced days."""
    return stations.stale_prices(tables.price_snapshots(spark, data_dir), min_days)


def update_current_prices(wh: Warehouse, new_rows: DataFrame) -> None:
    """Merge newly loaded snapshot rows into the stored current prices."""
    wh.create_if_absent("station_current")
    wh.rewrite("station_current", lambda current: stations.merge_current(current, new_rows))


def station_current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per station, stored as the current-price table.

    Built in one pass from the history; ``update_current_prices`` merges what
    is loaded afterwards.
    """
    wh = Warehouse.fresh(spark, "station-current")
    wh.create_if_absent("station_current")
    wh.overwrite("station_current", stations.current_prices(tables.price_snapshots(spark, data_dir)))
    return wh.read("station_current")


def station_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity ranges of each station's brand, address and postcode, stored as a table.

    ``operators.stations.merge_history`` merges later days into the stored table.
    """
    wh = Warehouse.fresh(spark, "station-history")
    wh.create_if_absent("station_history")
    wh.overwrite("station_history", stations.station_history(tables.price_snapshots(spark, data_dir)))
    return wh.read("station_history")


def station_openings_closings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations reporting, opening and closing per feed and loaded day."""
    return stations.openings_closings(tables.price_snapshots(spark, data_dir))


def price_index_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chained daily price index per grade from station-level day-to-day relatives."""
    return stations.price_index(tables.price_snapshots(spark, data_dir))


def station_daily_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station's daily prices without holes, stored partitioned by day."""
    wh = Warehouse.fresh(spark, "station-series")
    rows = stations.daily_series(tables.price_snapshots(spark, data_dir))
    wh.create_if_absent("station_series")
    wh.overwrite("station_series", rows)
    return wh.read("station_series").select(*rows.columns)


def cheapest_nearby_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's current prices beside the cheapest rival's within five kilometres."""
    return nearby.cheapest_nearby(tables.price_snapshots(spark, data_dir))
