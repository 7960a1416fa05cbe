"""Postcode enrichment of the consolidated history: full and incremental runs, and the purge.

A full run looks up every distinct postcode of the history and replaces the
postcode dimension and the reject table.  An incremental run looks up only
one load date's postcodes that the dimension does not hold yet and appends
to both tables.  Both then remove the prices of rejected postcodes.

The lookup result is written once (checkpointed) before it is split into the
two tables, so each key is looked up once and both tables see the same answer.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.dates import as_date
from forecourt.operators import geography as geo
from forecourt.operators import history, lookups
from forecourt.plans.store import cut_lineage
from forecourt.plans.warehouse import Warehouse
from forecourt.schema import DIMENSION_COLUMNS
from forecourt.sources import tables


def directory_lookup(directory: DataFrame) -> DataFrame:
    """The postcode directory as a gazetteer; adaptive execution broadcasts it when its bytes allow."""
    return geo.directory_gazetteer(directory)


def purge_prices(wh: Warehouse, dates: list[_dt.date] | None = None) -> list[_dt.date]:
    """Delete from the consolidated table every price whose postcode is a stored reject.

    One pass over the (postcode, date) columns finds the dates that hold a
    rejected price and the dates where every price is rejected.  Only those
    dates are rewritten, in place: a dynamic partition overwrite stages the
    new files and swaps each date's folder at commit.  A date left without
    rows is emptied explicitly.  ``dates`` limits the purge to those dates.
    Returns the dates changed.
    """
    rejects = wh.read("postcode_rejects")
    keys = rejects.select(F.col("Postcode").alias("postcode"), F.lit(1).alias("_rej")).filter(
        F.col("postcode").isNotNull()).distinct()
    prices = wh.read("prices")
    if dates is not None:
        prices = prices.filter(F.col("Dateofoccurance").isin(dates))
    flagged = prices.select("postcode", "Dateofoccurance").join(keys, "postcode", "left")
    per_day = flagged.groupBy("Dateofoccurance").agg(
        F.max(F.coalesce("_rej", F.lit(0))).alias("hit"),
        F.min(F.coalesce("_rej", F.lit(0))).alias("all_hit"),
    ).filter(F.col("hit") == 1)
    # One row per calendar day at most, so this stays small.
    changed = per_day.collect()
    emptied = sorted(r["Dateofoccurance"] for r in changed if r["all_hit"] == 1)
    partial = sorted(r["Dateofoccurance"] for r in changed if r["all_hit"] == 0)
    if partial:
        kept = geo.remove_rejects(prices.filter(F.col("Dateofoccurance").isin(partial)), rejects)
        wh.replace_partitions("prices", kept)
    for d in emptied:
        wh.replace_partition("prices", "Dateofoccurance", d, prices.filter(F.lit(False)))
    return sorted(emptied + partial)


def enrich_full(wh: Warehouse, gazetteer: DataFrame, run_date: _dt.date | str,
                keys_from: DataFrame | None = None, purge: bool = True) -> DataFrame:
    """Full enrichment: replace dimension and reject table, then purge the prices.

    Keys are the distinct postcodes of the consolidated table (or of
    ``keys_from``).  Dimension rows get no date; reject rows get ``run_date``.
    ``purge=False`` leaves the consolidated table to the caller.  Returns the
    looked-up keys with their outcome.
    """
    d = as_date(run_date)
    source = keys_from if keys_from is not None else wh.read("prices")
    looked = geo.lookup_postcodes(history.distinct_postcodes(source), gazetteer)
    result = cut_lineage(geo.with_outcome(looked, None, d))
    for name in ("postcode_details", "postcode_rejects"):
        wh.create_if_absent(name)
        wh.ensure_column(name, "dateofevent", "date")
    wh.overwrite("postcode_details", result.filter(F.col("outcome") == "resolved"))
    wh.overwrite("postcode_rejects", result.filter(F.col("outcome") == "rejected"))
    if purge:
        purge_prices(wh)
    return result


def rebuild_purged_prices(wh: Warehouse, snapshots: DataFrame, gazetteer: DataFrame) -> None:
    """Replace the consolidated table with the distinct snapshot rows minus rejected prices.

    Rebuilding and purging in one write; dates left without rows disappear.
    Rejected prices go first, so the distinct rows are written where they lie.
    """
    wh.create_if_absent("prices")
    kept = geo.purge_rejected(snapshots, gazetteer)
    wh.overwrite("prices", history.consolidate(kept, sized=snapshots), grouped=True)


def enrich_incremental(wh: Warehouse, gazetteer: DataFrame, run_date: _dt.date | str,
                       purge_dates: list[_dt.date] | None = None) -> DataFrame:
    """Incremental enrichment of one load date.

    Candidates are the date's distinct postcodes NOT IN the dimension.  When
    the dimension already holds rows dated ``run_date`` nothing is stored.
    Rejects are written first and a (Postcode, dateofevent) pair already
    stored is not stored again.  The purge runs in every case.  Returns the
    candidates with their outcome.
    """
    d = as_date(run_date)
    for name in ("postcode_details", "postcode_rejects", "prices"):
        wh.create_if_absent(name)
    dimension = wh.read("postcode_details")
    day_prices = history.day_rows(wh.read("prices"), d)
    candidates = geo.not_in_dimension(history.distinct_postcodes(day_prices), dimension)
    result = cut_lineage(geo.with_outcome(geo.lookup_postcodes(candidates, gazetteer), d, d))
    guard_open = dimension.filter(F.col("dateofevent") == F.lit(d)).isEmpty()
    if guard_open:
        stored = wh.read("postcode_rejects").select("Postcode", "dateofevent")
        new_rejects = result.filter(F.col("outcome") == "rejected")
        fresh = new_rejects.join(
            stored,
            new_rejects["Postcode"].eqNullSafe(stored["Postcode"])
            & new_rejects["dateofevent"].eqNullSafe(stored["dateofevent"]),
            "left_anti",
        )
        wh.append("postcode_rejects", fresh.select(*DIMENSION_COLUMNS))
        wh.append("postcode_details", result.filter(F.col("outcome") == "resolved"))
    purge_prices(wh, purge_dates)
    return result


def replay_incremental(prices: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Final dimension and reject rows of incremental runs over every date in order, from empty.

    Computed in one pass rather than date by date: a postcode that resolves
    joins the dimension on the first date it appears and is never a
    candidate again; a non-NULL postcode that does not resolve is rejected
    on every date it appears; a NULL postcode passes NOT IN only while the
    dimension is empty, that is up to and including the first date on which
    any postcode resolves.
    """
    pairs = cut_lineage(
        prices.select(F.col("postcode").alias("Postcode"), "Dateofoccurance").distinct())
    keys = pairs.select("Postcode").distinct()
    looked = cut_lineage(geo.lookup_postcodes(keys, gazetteer))
    dated = pairs.join(looked.filter(F.col("Postcode").isNotNull()), "Postcode", "inner")
    resolved = dated.filter(F.col("City").isNotNull()).groupBy(
        "Postcode", "City", "country", "region").agg(F.min("Dateofoccurance").alias("dateofevent"))
    rejected = dated.filter(F.col("City").isNull()).select(
        "Postcode", "City", "country", "region", F.col("Dateofoccurance").alias("dateofevent"))
    first = resolved.agg(F.min("dateofevent").alias("d")).first()["d"]
    null_days = pairs.filter(F.col("Postcode").isNull())
    if first is not None:
        null_days = null_days.filter(F.col("Dateofoccurance") <= F.lit(first))
    null_rejects = null_days.select(
        "Postcode", *[F.lit(None).cast("string").alias(c) for c in geo.GEO_COLUMNS],
        F.col("Dateofoccurance").alias("dateofevent"))
    cols = ["outcome", "Postcode", "City", "country", "region", "dateofevent"]
    return (
        resolved.withColumn("outcome", F.lit("resolved")).select(*cols)
        .unionByName(rejected.withColumn("outcome", F.lit("rejected")).select(*cols))
        .unionByName(null_rejects.withColumn("outcome", F.lit("rejected")).select(*cols))
    )


# ---------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------

FULL_RUN_DATE = "2024-12-18"
INCREMENTAL_DAY = "2024-07-01"


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.consolidate(tables.price_snapshots(spark, data_dir))


def _gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory_lookup(tables.postcode_directory(spark, data_dir))


def postcode_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """City, country and region of every distinct raw postcode, from the postcode directory."""
    keys = history.distinct_postcodes(tables.price_snapshots(spark, data_dir))
    return geo.lookup_postcodes(keys, _gazetteer(spark, data_dir))


def resolved_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Looked-up postcodes with a City: the postcode dimension."""
    return geo.resolved_postcodes(postcode_lookup_join(spark, data_dir))


def rejected_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Looked-up postcodes without a City: the reject table."""
    return geo.rejected_postcodes(postcode_lookup_join(spark, data_dir))


def postcode_lookup_join_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geography of raw postcodes matched to the directory ignoring case and white space."""
    keys = history.distinct_postcodes(tables.price_snapshots(spark, data_dir))
    return geo.lookup_postcodes_normalized(keys, tables.postcode_directory(spark, data_dir))


def purge_rejected_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The consolidated history rewritten without the prices of rejected postcodes.

    The postcode tables come from a full enrichment; the history is written
    once, already without the rejected prices.
    """
    wh = Warehouse.fresh(spark, "purge")
    snaps = tables.price_snapshots(spark, data_dir)
    gaz = _gazetteer(spark, data_dir)
    enrich_full(wh, gaz, FULL_RUN_DATE, keys_from=snaps, purge=False)
    rebuild_purged_prices(wh, snaps, gaz)
    return wh.read("prices")


def rejected_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The consolidated price rows that the purge removes."""
    return geo.purged_rows(_history(spark, data_dir), _gazetteer(spark, data_dir))


def enriched_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable price rows with City, country and region, stored partitioned by load date."""
    wh = Warehouse.fresh(spark, "enriched")
    snaps = tables.price_snapshots(spark, data_dir)
    placed = geo.enrich_prices(snaps, _gazetteer(spark, data_dir))
    rows = history.consolidate(placed, *geo.GEO_COLUMNS, sized=snaps)
    wh.create_if_absent("enriched_prices")
    wh.overwrite("enriched_prices", rows, grouped=True)
    return wh.read("enriched_prices").select(*rows.columns)


def enrich_postcodes_full(spark: SparkSession, data_dir: str, run_date: str = FULL_RUN_DATE) -> DataFrame:
    """Full run: dimension and reject table from the whole history, and the purged history.

    The distinct postcodes of the history are those of its snapshot rows, so
    keys are read from the snapshots directly; the history is written once,
    already purged.
    """
    wh = Warehouse.fresh(spark, "enrich-full")
    snaps = tables.price_snapshots(spark, data_dir)
    gaz = _gazetteer(spark, data_dir)
    result = enrich_full(wh, gaz, run_date, keys_from=snaps, purge=False)
    rebuild_purged_prices(wh, snaps, gaz)
    return result


def new_postcodes_for_day(spark: SparkSession, data_dir: str, day: str = INCREMENTAL_DAY) -> DataFrame:
    """Postcodes of one load date that the dimension built from earlier dates does not hold."""
    d = as_date(day)
    snaps = tables.price_snapshots(spark, data_dir)
    gaz = _gazetteer(spark, data_dir)
    before = snaps.filter(F.col("Dateofoccurance") < F.lit(d))
    dimension = geo.resolved_postcodes(geo.lookup_postcodes(history.distinct_postcodes(before), gaz))
    candidates = history.distinct_postcodes(history.day_rows(snaps, d))
    return geo.not_in_dimension(candidates, dimension.filter(F.col("Postcode").isNotNull()))


def enrich_postcodes_incremental(spark: SparkSession, data_dir: str,
                                 day: str = INCREMENTAL_DAY) -> DataFrame:
    """Incremental run for one load date over the state a full run left for earlier dates."""
    d = as_date(day)
    wh = Warehouse.fresh(spark, "enrich-incremental")
    snaps = tables.price_snapshots(spark, data_dir)
    gaz = _gazetteer(spark, data_dir)
    before = snaps.filter(F.col("Dateofoccurance") < F.lit(d))
    enrich_full(wh, gaz, d - _dt.timedelta(days=1), keys_from=before, purge=False)
    rebuild_purged_prices(wh, before, gaz)
    wh.replace_partition("prices", "Dateofoccurance", d, history.consolidate_day(snaps, d))
    return enrich_incremental(wh, gaz, d)


def enrich_incremental_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension and reject rows after incremental runs over every load date from empty tables."""
    return replay_incremental(tables.price_snapshots(spark, data_dir), _gazetteer(spark, data_dir))


def enriched_prices_from_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The consolidated history with the lookup service's answers instead of the directory's.

    Prices of rejected postcodes go; those whose postcode is still pending stay
    and are stored in a table of their own too.
    """
    wh = Warehouse.fresh(spark, "lookup-enriched")
    snaps = tables.price_snapshots(spark, data_dir)
    decided = geo.enrich_from_outcomes(snaps, lookups.outcomes(tables.postcode_lookups(spark, data_dir)))
    rows = history.consolidate(decided, *geo.GEO_COLUMNS, "outcome", sized=snaps)
    for name in ("lookup_enriched", "lookup_pending"):
        wh.create_if_absent(name)
    wh.overwrite("lookup_enriched", rows, grouped=True)
    stored = wh.read("lookup_enriched").select(*rows.columns)
    wh.overwrite("lookup_pending", stored.filter("outcome = 'pending'"))
    return stored
