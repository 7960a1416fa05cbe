"""The tables the daily job maintains, declared once.

* ``snapshots``        - every feed's daily snapshot rows, one folder per feed
  (``feed=<code>``) and load date; each row also carries the document it
  came from (source_url, fetch_id) and the load that wrote it (load_id).
* ``load_record``      - one row per document loaded or skipped, with the rows it added.
* ``loads``            - the finished loads; rows of any other load are not read.
* ``fetch_log``        - every answer to a request for a feed document.
* ``lookup_log``       - every answer to a postcode lookup request.
* ``prices``           - the consolidated all-brand history, by load date.
* ``postcode_details`` - the postcode dimension (resolved postcodes).
* ``postcode_rejects`` - postcodes that did not resolve, by run date.
* ``feed_quarantine``  - fetched documents that could not be loaded.
* ``price_quarantine`` - snapshot prices outside the plausible range.
* ``enriched_prices``  - usable prices with City, country and region.
* ``gazetteer``        - lookup answers kept as a table.
* ``gazetteer_parts``  - every postcode's deciding answer, kept by a stream, by hash of the postcode.
* ``station_current``  - one current row per station.
* ``station_history``  - validity ranges of station attributes.
* ``station_series``   - each station's daily prices without holes, by day.
* ``lookup_enriched``, ``lookup_pending`` - prices with the lookup service's answers,
  and those whose postcode has none yet, by load date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.plans.store import TableStore, scratch_path
from forecourt.schema import DIMENSION_DDL, FEED_SNAPSHOT_COLUMNS, SNAPSHOT_DDL

STORED_SNAPSHOT_DDL = (
    "feed string, " + SNAPSHOT_DDL + ", source_url string, fetch_id bigint, load_id string"
)

TABLES = {
    "snapshots": (STORED_SNAPSHOT_DDL, ["feed", "Dateofoccurance"]),
    "load_record": (
        "fetch_id bigint, feed string, source_url string, n_stations bigint, outcome string, "
        "n_stored bigint, load_id string, run_date date",
        ["run_date"],
    ),
    "loads": ("load_id string, finished_at timestamp", []),
    "fetch_log": (
        "fetch_id bigint, feed string, source_url string, fetched_at timestamp, status int, "
        "body string, run_date date",
        ["run_date"],
    ),
    "lookup_log": (
        "lookup_id bigint, postcode string, requested_at timestamp, status int, body string", []
    ),
    "prices": (SNAPSHOT_DDL, ["Dateofoccurance"]),
    "postcode_details": (DIMENSION_DDL, []),
    "postcode_rejects": (DIMENSION_DDL, []),
    "feed_quarantine": (
        "fetch_id bigint, feed string, source_url string, status int, reason string, run_date date",
        ["run_date"],
    ),
    "price_quarantine": (
        "feed string, site_id string, grade string, price double, kind string, Dateofoccurance date",
        ["Dateofoccurance"],
    ),
    "enriched_prices": (
        SNAPSHOT_DDL + ", City string, country string, region string", ["Dateofoccurance"]
    ),
    "gazetteer": ("Postcode string, City string, country string, region string, canonical string", []),
    "gazetteer_parts": (
        "Postcode string, requested_at timestamp, lookup_id bigint, status int, City string, "
        "country string, region string, canonical string, part int",
        ["part"],
    ),
    "station_current": (
        "feed string, site_id string, last_date date, brand string, address string, "
        "postcode string, B7 double, E5 double, SDV double, E10 double",
        [],
    ),
    "station_history": (
        "feed string, site_id string, brand string, address string, postcode string, "
        "valid_from date, valid_to date, is_current boolean",
        [],
    ),
    "station_series": (
        "feed string, site_id string, grade string, day date, price double, observed boolean, days_old int",
        ["day"],
    ),
    "lookup_enriched": (
        SNAPSHOT_DDL + ", City string, country string, region string, outcome string", ["Dateofoccurance"]
    ),
    "lookup_pending": (SNAPSHOT_DDL, ["Dateofoccurance"]),
}


class Warehouse(TableStore):
    """The job's tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        for name, (ddl, parts) in TABLES.items():
            self.declare(name, ddl, parts)

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> "Warehouse":
        """An empty warehouse in a new folder below the checkpoint folder."""
        return cls(spark, scratch_path(spark, purpose))

    def finish_load(self, load_id: str) -> None:
        """Make a load's rows visible: one row in one file, so it is there whole or not at all."""
        done = self.spark.range(1).select(F.lit(load_id).alias("load_id"),
                                          F.current_timestamp().alias("finished_at"))
        done.coalesce(1).write.mode("append").parquet(self.path("loads"))

    def finished(self, name: str) -> DataFrame:
        """Rows of a table that finished loads wrote; those of a load that stopped halfway are left out."""
        return self.read(name).join(self.read("loads").select("load_id").distinct(), "load_id", "left_semi")

    def snapshot_rows(self) -> DataFrame:
        """Stored snapshot rows: feed code plus the eleven columns."""
        return self.finished("snapshots").select(*FEED_SNAPSHOT_COLUMNS)
