"""The warehouse as tables of the Spark catalog, which analysts query by name.

Each feed has its own snapshot table; ``priceofallbrand`` is the consolidated
history, ``postcodedetails`` and ``nullvalues`` hold the postcodes that resolve
and those that don't.  With a metastore the tables, and columns added to them,
outlive the session.

Each feed's table is written straight from the history, which is stored by
column: reading it once per feed costs less than moving every row twice.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.dates import as_date
from forecourt.functions.numbers import json_number
from forecourt.operators import geography as geo
from forecourt.operators import history
from forecourt.operators import ingest as ops
from forecourt.plans.enrich import directory_lookup
from forecourt.plans.ingest import ingest_documents
from forecourt.plans.store import COMPRESSION, cut_lineage, for_write, scratch_path
from forecourt.plans.warehouse import Warehouse
from forecourt.schema import DATE_COLUMN, DIMENSION_DDL, SNAPSHOT_DDL
from forecourt.sources import tables
from forecourt.sources.documents import parse_documents, spread_documents

PRICES = "priceofallbrand"
DETAILS = "postcodedetails"
REJECTS = "nullvalues"


class CatalogTables:
    """Parquet tables in one database of the Spark catalog."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        """Use ``database``, created if absent, at ``location`` or in the session's warehouse folder."""
        self.spark, self.database = spark, database
        at = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{at}")

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> "CatalogTables":
        """An empty database with a name of its own, below the checkpoint folder."""
        return cls(spark, f"{purpose}_{uuid.uuid4().hex}", scratch_path(spark, purpose))

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def create_if_absent(self, table: str, ddl: str, partition_by: str | None = None) -> None:
        """An empty typed table; one that exists keeps its rows and columns."""
        parts = f" PARTITIONED BY ({partition_by})" if partition_by else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({ddl}) USING parquet "
                       f"OPTIONS (compression '{COMPRESSION}'){parts}")

    def add_column_if_absent(self, table: str, column: str, type_ddl: str) -> bool:
        """Add a column for good; stored rows read NULL there.  True if it was missing."""
        if column.lower() in (c.lower() for c in self.read(table).columns):
            return False
        self.spark.sql(f"ALTER TABLE {self.name(table)} ADD COLUMNS ({column} {type_ddl})")
        return True

    def overwrite(self, table: str, rows: DataFrame, partition_by: str | None = None, grouped: bool = False) -> None:
        """Replace a table's rows; columns are matched by name, and those that ``rows`` lacks are NULL.

        ``grouped`` rows already lie together by partition value and are written where they are.
        """
        rows = self._shaped(table, rows)
        rows = rows if grouped else for_write(rows, [partition_by] if partition_by else [])
        rows.write.insertInto(self.name(table), overwrite=True)

    def replace_date(self, table: str, date: _dt.date, rows: DataFrame) -> None:
        """Replace one date's rows and leave every other date alone; ``rows`` may not read that date."""
        shaped = for_write(self._shaped(table, rows).drop(DATE_COLUMN), [])
        self.spark.sql(f"INSERT OVERWRITE TABLE {self.name(table)} PARTITION ({DATE_COLUMN} = DATE '{date}') "
                       "SELECT * FROM {rows}", rows=shaped)

    def _shaped(self, table: str, rows: DataFrame) -> DataFrame:
        have = {c.lower() for c in rows.columns}
        return rows.select(*[F.col(f.name) if f.name.lower() in have else F.lit(None).cast(f.dataType).alias(f.name)
                             for f in self.read(table).schema.fields])


def _each(job: Callable[[str], None], feeds: Iterable[str]) -> None:
    """Run a job for several feeds side by side: the tables are independent, and commits take longer than rows."""
    with ThreadPoolExecutor(5) as pool:
        list(pool.map(job, feeds))


def save_feed_tables(db: CatalogTables, rows: DataFrame, feeds: DataFrame) -> dict[str, str]:
    """Replace every feed's snapshot table with its rows; return the tables' names by feed.

    A feed without rows gets an empty table.
    """
    # The registry has one row per retailer.
    names = {r["feed"]: r["snapshot_table"].lower() for r in feeds.select("feed", "snapshot_table").collect()}

    def save(feed: str) -> None:
        db.create_if_absent(names[feed], SNAPSHOT_DDL, DATE_COLUMN)
        db.overwrite(names[feed], rows.filter(F.col("feed") == feed), DATE_COLUMN)

    _each(save, names)
    return names


def save_history_tables(db: CatalogTables, feed_tables: list[str], gazetteer: DataFrame,
                        run_date: _dt.date | str) -> None:
    """Rebuild the consolidated history and both postcode tables from the feeds' tables.

    Prices whose postcode is rejected leave the consolidated history, not the
    feeds' tables.
    """
    first, *others = [db.read(t).select(*history.SNAPSHOT_COLUMNS) for t in feed_tables]
    for more in others:
        first = first.unionByName(more)
    looked = geo.lookup_postcodes(history.distinct_postcodes(first), gazetteer)
    result = cut_lineage(geo.with_outcome(looked, None, as_date(run_date)))
    for table, outcome in ((DETAILS, "resolved"), (REJECTS, "rejected")):
        db.create_if_absent(table, DIMENSION_DDL.removesuffix(", dateofevent date"))
        db.add_column_if_absent(table, "dateofevent", "date")
        db.overwrite(table, result.filter(F.col("outcome") == outcome))
    db.create_if_absent(PRICES, SNAPSHOT_DDL, DATE_COLUMN)
    kept = geo.remove_rejects(first, db.read(REJECTS))
    db.overwrite(PRICES, history.consolidate(kept, sized=first), DATE_COLUMN, grouped=True)


def table_summary(db: CatalogTables, names: list[str]) -> DataFrame:
    """Rows, columns and latest date of each table, read by its name."""
    parts = []
    for name in names:
        rows = db.read(name)
        date = DATE_COLUMN if DATE_COLUMN in rows.columns else "dateofevent"
        parts.append(rows.agg(F.count(F.lit(1)).alias("n_rows"), F.max(date).alias("last_date")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(rows.columns)).alias("n_columns"), "last_date"))
    summary = parts[0]
    for more in parts[1:]:
        summary = summary.unionByName(more)
    return summary


def grade_from_documents(docs: DataFrame, grade: str) -> DataFrame:
    """The lowest price of ``grade`` that the documents used for loading give each station and date."""
    used = ops.explode_stations(ops.first_accepted(docs), ["feed", "run_date"])
    price = json_number(F.col("station.prices").getField(grade))
    return used.select("feed", F.col("run_date").alias(DATE_COLUMN), F.col("station.site_id").alias("site_id"),
                       price.alias(grade)).filter(F.col(grade).isNotNull() & F.col("site_id").isNotNull()).groupBy(
        "feed", DATE_COLUMN, "site_id").agg(F.min(grade).alias(grade))


def backfill_grade(db: CatalogTables, feed_tables: dict[str, str], values: DataFrame, grade: str) -> None:
    """Add a price column to the feeds' tables and fill it where ``values`` has one.

    ``values`` has one row per feed, date and site_id.  Only dates it names are
    rewritten.  A table that has the column keeps it, and the same values again
    change nothing.
    """
    values = cut_lineage(values)
    # At most one row per feed and calendar day.
    dates: dict[str, list] = {}
    for r in values.select("feed", DATE_COLUMN).distinct().collect():
        dates.setdefault(r["feed"], []).append(r[DATE_COLUMN])

    def fill(feed: str) -> None:
        table = feed_tables[feed]
        db.add_column_if_absent(table, grade, "double")
        if feed in dates:
            new = values.filter(F.col("feed") == feed).drop("feed")
            rows = db.read(table).drop(grade).filter(F.col(DATE_COLUMN).isin(dates[feed]))
            filled = cut_lineage(rows.join(new, [DATE_COLUMN, "site_id"], "left"))
            for date in dates[feed]:
                db.replace_date(table, date, filled.filter(F.col(DATE_COLUMN) == F.lit(date)))

    _each(fill, feed_tables)


# ---------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------

WAREHOUSE_RUN_DATE = "2024-12-31"


def _stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot history with the rows of every document not loaded yet."""
    prior = tables.price_snapshots(spark, data_dir)
    return prior.unionByName(ingest_documents(
        Warehouse.fresh(spark, "catalog-ingest"), tables.feed_fetches(spark, data_dir),
        tables.retailer_feeds(spark, data_dir), prior=prior))


def build_warehouse(spark: SparkSession, data_dir: str, run_date: str = WAREHOUSE_RUN_DATE,
                    db: CatalogTables | None = None) -> DataFrame:
    """Build every table from landed documents and stored snapshots; return what each one holds."""
    db = db or CatalogTables.fresh(spark, "fuel_prices")
    feed_tables = save_feed_tables(db, _stored_rows(spark, data_dir), tables.retailer_feeds(spark, data_dir))
    names = sorted(feed_tables.values())
    save_history_tables(db, names, directory_lookup(tables.postcode_directory(spark, data_dir)), run_date)
    return table_summary(db, [*names, PRICES, DETAILS, REJECTS])


def lpg_column_backfill(spark: SparkSession, data_dir: str, db: CatalogTables | None = None) -> DataFrame:
    """Add an LPG price to the feeds' snapshot tables and fill it from the landed documents; return their rows."""
    db = db or CatalogTables.fresh(spark, "fuel_lpg")
    feed_tables = save_feed_tables(db, _stored_rows(spark, data_dir), tables.retailer_feeds(spark, data_dir))
    docs = parse_documents(spread_documents(tables.feed_fetches(spark, data_dir))).drop("body")
    backfill_grade(db, feed_tables, grade_from_documents(docs, "LPG"), "LPG")
    rows = [db.read(t).select(F.lit(f).alias("feed"), *history.SNAPSHOT_COLUMNS, "LPG") for f, t in feed_tables.items()]
    first, *others = rows
    for more in others:
        first = first.unionByName(more)
    return first
