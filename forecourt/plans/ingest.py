"""Loading fetched feed documents into the per-feed snapshot tables.

The fetch log (``feed_fetches``) holds every response received: status,
body, the document address (``source_url``; a feed publishes several
documents a day) and the ``run_date`` it was fetched for.

A document is loaded at most once per run date: for each (source_url,
run_date) the earliest accepted fetch is used.  Which documents are loaded is
kept in a load record, never inferred from stored rows, so a document none of
whose stations was kept counts as loaded too.

A load writes its snapshot rows, then its record, then marks itself finished.
Readers see the rows and records of finished loads only.  A load that stops
halfway therefore leaves nothing visible, and the next run loads its documents
again.

Feed-days that were stored by other means (``prior`` rows) are never loaded:
the once-per-day guard.  Their documents are recorded as skipped.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.dates import as_date, utc_date
from forecourt.operators import documents
from forecourt.operators import ingest as ops
from forecourt.plans.store import cut_lineage
from forecourt.plans.warehouse import Warehouse
from forecourt.schema import FEED_SNAPSHOT_COLUMNS
from forecourt.sources import tables
from forecourt.sources.documents import parse_documents, spread_documents

QUARANTINE_COLUMNS = ["fetch_id", "feed", "source_url", "run_date", "status", "reason"]


def quarantine(docs: DataFrame) -> DataFrame:
    """Fetches that cannot be loaded, with the reason (status, not_json, no_stations)."""
    return docs.filter(~F.col("accepted")).select(*QUARANTINE_COLUMNS)


def documents_to_load(docs: DataFrame, recorded: DataFrame | None = None,
                      prior: DataFrame | None = None) -> DataFrame:
    """One row per document and run date that has an accepted fetch and no load record yet.

    ``outcome`` is 'skipped' for feed-days among the ``prior`` snapshot rows,
    else 'loaded'.  Works on ids and counts only; station arrays stay where
    they are.
    """
    first = F.min(F.struct("fetched_at", "fetch_id", "feed", F.col("n_stations").cast("bigint").alias("n_stations")))
    used = docs.filter("accepted").groupBy("source_url", "run_date").agg(first.alias("_f")).select(
        "_f.fetch_id", "_f.feed", "source_url", "run_date", "_f.n_stations")
    if recorded is not None:
        used = used.join(recorded, ["source_url", "run_date"], "left_anti")
    if prior is None:
        return used.withColumn("outcome", F.lit("loaded"))
    held = prior.select("feed", F.col("Dateofoccurance").alias("run_date")).distinct()
    outcome = F.when(F.col("_held"), F.lit("skipped")).otherwise(F.lit("loaded"))
    return used.join(held.withColumn("_held", F.lit(True)), ["feed", "run_date"], "left").withColumn(
        "outcome", outcome).drop("_held")


def rows_to_load(docs: DataFrame, feeds: DataFrame, chosen: DataFrame | None = None,
                 dedup: bool = False) -> DataFrame:
    """Snapshot rows of the documents to load, with their provenance.

    ``docs``: output of ``parse_documents``; ``chosen``: output of
    ``documents_to_load``, by default for all of ``docs``.
    """
    chosen = documents_to_load(docs) if chosen is None else chosen
    load = chosen.filter("outcome = 'loaded'").select("fetch_id")
    rows = ops.station_rows(docs.filter("accepted").join(load, "fetch_id", "left_semi"), feeds)
    return ops.dedup_stations(rows) if dedup else rows


def ingest_documents(wh: Warehouse, fetches: DataFrame, feeds: DataFrame,
                     prior: DataFrame | None = None, run_date: _dt.date | str | None = None,
                     dedup: bool = False, incremental_quarantine: bool = False) -> DataFrame:
    """Load fetched documents into the snapshot tables; return the rows stored by this load.

    With ``run_date`` only that date's fetches are considered (a daily run);
    without it every run date in ``fetches`` is (backfill or resume).  Fetches
    that cannot be loaded go to the quarantine table, so failed feeds are
    reported while the others load: the daily run replaces that date's
    quarantine, a backfill replaces the whole table, and an incremental
    caller (a stream) adds the fetches not yet quarantined.
    """
    for name in ("snapshots", "load_record"):
        wh.create_if_absent(name)
    if run_date is not None:
        fetches = fetches.filter(F.col("run_date") == F.lit(as_date(run_date)))
    load_id = uuid.uuid4().hex
    # Parsed once, used by every write; lost blocks are recomputed from the fetch log.
    docs = parse_documents(spread_documents(fetches)).drop("body").persist(StorageLevel.MEMORY_AND_DISK)
    if run_date is not None:
        days = [as_date(run_date)]
    else:
        # The batch's run dates: at most one per calendar day.
        days = [r[0] for r in docs.select("run_date").distinct().collect()]
    # Only these dates can hold the batch's rows: partition pruning skips the rest.
    recorded = wh.finished("load_record").filter(F.col("run_date").isin(days))
    if prior is not None:
        prior = prior.filter(F.col("Dateofoccurance").isin(days))
    chosen = cut_lineage(documents_to_load(docs, recorded, prior))
    wh.append("snapshots", rows_to_load(docs, feeds, chosen, dedup).withColumn("load_id", F.lit(load_id)))

    loaded = wh.read("snapshots").filter(F.col("Dateofoccurance").isin(days) & (F.col("load_id") == load_id))
    stored = loaded.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("n_stored"))
    wh.append("load_record", chosen.join(stored, "fetch_id", "left").withColumns({
        "n_stored": F.coalesce("n_stored", F.lit(0)).cast("bigint"), "load_id": F.lit(load_id)}))
    wh.finish_load(load_id)

    bad = quarantine(docs)
    wh.create_if_absent("feed_quarantine")
    if incremental_quarantine:
        known = wh.read("feed_quarantine").filter(F.col("run_date").isin(days)).select("fetch_id")
        wh.append("feed_quarantine", bad.join(known, "fetch_id", "left_anti"))
    elif run_date is not None:
        wh.replace_partition("feed_quarantine", "run_date", as_date(run_date), bad)
    else:
        wh.overwrite("feed_quarantine", bad)
    docs.unpersist()
    return loaded.select(*FEED_SNAPSHOT_COLUMNS)


def fetch_latency(fetches: DataFrame) -> DataFrame:
    """Per feed and run date: attempts, accepted fetches, documents, first and last usable arrival.

    Aggregated per document first, then per feed-day, so only small partial
    results are shuffled.
    """
    docs = parse_documents(spread_documents(fetches))
    acc = F.col("accepted")
    per_doc = docs.groupBy("feed", "run_date", "source_url").agg(
        F.count(F.lit(1)).alias("_attempts"),
        F.sum(acc.cast("long")).alias("_accepted"),
        F.min(F.when(acc, F.col("fetched_at"))).alias("_first"),
    )
    out = per_doc.groupBy("feed", "run_date").agg(
        F.sum("_attempts").alias("attempts"),
        F.sum("_accepted").alias("accepted"),
        F.count("_first").alias("documents"),
        F.min("_first").alias("first_accepted_at"),
        F.max("_first").alias("last_used_at"),
    )
    late = F.when(F.col("last_used_at").isNotNull(), utc_date("last_used_at") > F.col("run_date"))
    return out.withColumn("late", late)


# ---------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------

INGEST_RUN_DATE = "2024-12-20"


def ingest_feed_day(spark: SparkSession, data_dir: str, run_date: str = INGEST_RUN_DATE) -> DataFrame:
    """Daily load: every feed's documents fetched for ``run_date``, once per feed and date.

    The existing snapshot history guards the feed-days it already holds.
    """
    wh = Warehouse.fresh(spark, "ingest-day")
    return ingest_documents(
        wh, tables.feed_fetches(spark, data_dir), tables.retailer_feeds(spark, data_dir),
        prior=tables.price_snapshots(spark, data_dir), run_date=run_date,
    )


def ingest_all_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill: load every run date of the fetch log; each feed-date is stored once."""
    wh = Warehouse.fresh(spark, "ingest-all")
    return ingest_documents(
        wh, tables.feed_fetches(spark, data_dir), tables.retailer_feeds(spark, data_dir),
        prior=tables.price_snapshots(spark, data_dir),
    )


LOAD_RECORD_COLUMNS = ["fetch_id", "feed", "source_url", "run_date", "n_stations", "outcome", "n_stored"]


def document_load_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which landed documents were loaded or skipped, and the rows each stored, after a backfill."""
    wh = Warehouse.fresh(spark, "load-record")
    ingest_documents(
        wh, tables.feed_fetches(spark, data_dir), tables.retailer_feeds(spark, data_dir),
        prior=tables.price_snapshots(spark, data_dir),
    )
    return wh.finished("load_record").select(*LOAD_RECORD_COLUMNS)


def feed_document_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fetched document that cannot be loaded, with the reason."""
    return quarantine(parse_documents(spread_documents(tables.feed_fetches(spark, data_dir))))


def feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header and station count of every successful fetch under the fixed feed schema."""
    docs = parse_documents(spread_documents(tables.feed_fetches(spark, data_dir)))
    return docs.filter(F.col("status") == 200).select(
        "fetch_id", "feed", "run_date", "parsed", "last_updated",
        F.col("n_stations").cast("int").alias("n_stations"),
    )


def _flat_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = parse_documents(spread_documents(tables.feed_fetches(spark, data_dir))).filter(
        (F.col("status") == 200) & F.col("parsed") & F.col("stations").isNotNull())
    return ops.flatten_station(ops.explode_stations(docs, ["fetch_id", "feed"]),
                               ["fetch_id", "feed", "pos", "station"])


def flatten_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station element of every parsed document as a flat row (no choice, guard or filter)."""
    return _flat_stations(spark, data_dir).select(
        "fetch_id", "pos", "site_id", "brand", "address", "postcode", "latitude", "longitude",
        "B7", "E10", "E5", "SDV")


def brand_allow_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station elements of feeds with a brand allow-list, kept when the brand is listed exactly."""
    flat = ops.with_feed_settings(_flat_stations(spark, data_dir),
                                  tables.retailer_feeds(spark, data_dir))
    return flat.filter(F.col("brand_allow").isNotNull() & ops.allowed_brand()).select(
        "fetch_id", "pos", "feed", "site_id", "brand")


def cast_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of feeds that publish them as text, read as doubles (bad values give NULL)."""
    flat = ops.with_feed_settings(_flat_stations(spark, data_dir),
                                  tables.retailer_feeds(spark, data_dir))
    return flat.filter(F.col("coords_as_text") & F.col("station").isNotNull()).select(
        "fetch_id", "pos", "site_id", "latitude", "longitude")


def dedup_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key de-duplication of each feed-day's load: one entry per address and postcode."""
    docs = parse_documents(spread_documents(tables.feed_fetches(spark, data_dir)))
    rows = rows_to_load(docs, tables.retailer_feeds(spark, data_dir), dedup=True)
    return rows.select("feed", "Dateofoccurance", "site_id", "address", "postcode",
                       "B7", "E5", "SDV", "E10")


def feed_fetch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, accepted fetches and arrival times per feed and run date."""
    return fetch_latency(tables.feed_fetches(spark, data_dir)).select(
        "feed", "run_date", "attempts", "accepted", "documents", "first_accepted_at",
        "last_used_at", "late")


def missing_feed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed documents still missing for each run date, so that they can be fetched again."""
    docs = parse_documents(spread_documents(tables.feed_fetches(spark, data_dir))).drop("body")
    return documents.missing_documents(tables.read_table(spark, data_dir, "feed_endpoints"), docs)


def feed_document_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and stations of the used documents per feed and run date, to size ingest partitions."""
    docs = parse_documents(spread_documents(tables.feed_fetches(spark, data_dir)))
    return documents.document_sizes(docs.withColumn("n_bytes", F.octet_length("body")).drop("body"))


def intraday_price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices that a feed corrected after its first document of the day, which loading once never stores."""
    docs = parse_documents(spread_documents(tables.feed_fetches(spark, data_dir))).drop("body")
    return documents.price_revisions(docs)
