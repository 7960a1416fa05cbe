"""Fetching from the outside world: retailer feeds and the postcode lookup service.

Requests are sent from executors and every answer is appended to a log in the
warehouse before anything is returned: ``fetch_log`` for feed documents,
``lookup_log`` for postcodes, shaped like the tables the other jobs read.
Results are read from the log, so reading them again sends no request.

Large sets of requests are sent in rounds, each stored as it ends.  The log is
also the record of what is done: after a stop, a restart asks only for what has
no answer yet, and repeats at most the round that was under way.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import as_date
from forecourt.functions.text import lookup_url
from forecourt.operators.lookups import requests_needed
from forecourt.plans.lookups import LOOKUP_BASE
from forecourt.plans.store import cut_lineage
from forecourt.plans.warehouse import Warehouse
from forecourt.sources import tables
from forecourt.sources.http import fetch_all

#: Status of a request without a complete HTTP answer.  Like any from 500 on, it may be asked again.
NO_ANSWER = 599
#: Requests sent before their answers are stored.
PER_ROUND = 20_000
# Ids that one round may use: each of its tasks numbers its rows from a multiple of 2**33.
_ROUND_IDS = 1 << 43


def land(wh: Warehouse, log: str, requests: DataFrame, id_col: str, last_id: int,
         log_rows: Callable[[DataFrame], DataFrame], per_round: int = PER_ROUND, **options) -> None:
    """Send every request (column ``url``) once and append the answers to table ``log``.

    ``log_rows`` shapes answers (the request's columns, status, body,
    fetched_at) like the log; their ids follow ``last_id``.  ``options`` go to
    ``fetch_all``.
    """
    wh.create_if_absent(log)
    requests = cut_lineage(requests)
    rounds = -(-requests.count() // per_round)
    for k in range(rounds):
        part = requests.filter(F.pmod(F.xxhash64("url"), F.lit(rounds)) == k)
        got = fetch_all(part, **options).withColumns({
            "status": F.coalesce("status", F.lit(NO_ANSWER)),
            id_col: F.monotonically_increasing_id() + F.lit(last_id + 1 + k * _ROUND_IDS)})
        # One output file per task: a second pass over the answers would send the requests again.
        rows = log_rows(got).select(*wh.columns(log))
        writer = rows.write.mode("append")
        if "run_date" in rows.columns:
            writer = writer.partitionBy("run_date")
        writer.parquet(wh.path(log))


def _last(log: DataFrame, key: str, at: str, id_col: str) -> DataFrame:
    """Each key's last answer."""
    order = Window.partitionBy(key).orderBy(F.desc(at), F.desc(id_col))
    return log.withColumn("_n", F.row_number().over(order)).filter("_n = 1").drop("_n")


def _greatest(column: str, *logs: DataFrame | None) -> int:
    return max([log.agg(F.max(column)).first()[0] or 0 for log in logs if log is not None], default=0)


FETCH_COLUMNS = ["fetch_id", "feed", "source_url", "run_date", "fetched_at", "status", "body"]


def fetch_feeds(wh: Warehouse, endpoints: DataFrame, run_date: _dt.date | str | None = None,
                refresh: bool = False, earlier: DataFrame | None = None, **options) -> DataFrame:
    """Fetch the document behind every address for a run date; return each one's last answer.

    ``endpoints`` has ``feed`` and ``source_url``; the run date is today (UTC)
    unless given.  Addresses that answered 200 for that date are not asked
    again unless ``refresh`` is set.  Failed requests are logged too and keep
    no other document from being fetched.  ``earlier`` is a fetch log kept
    elsewhere whose ids must not be used again.
    """
    day = as_date(run_date) if run_date else _dt.datetime.now(_dt.timezone.utc).date()
    wanted = endpoints.select("feed", "source_url").distinct()
    wh.create_if_absent("fetch_log")
    stored = wh.read("fetch_log")
    answered = stored.filter((F.col("run_date") == F.lit(day)) & (F.col("status") == 200)).select("source_url")
    asked = wanted if refresh else wanted.join(answered, "source_url", "left_anti")
    land(wh, "fetch_log", asked.withColumn("url", F.col("source_url")), "fetch_id",
         _greatest("fetch_id", stored, earlier),
         lambda got: got.withColumn("run_date", F.lit(day)), **options)
    log = wh.read("fetch_log").filter(F.col("run_date") == F.lit(day))
    log = log.join(wanted.select("source_url"), "source_url", "left_semi")
    return _last(log, "source_url", "fetched_at", "fetch_id").select(*FETCH_COLUMNS)


def lookup_postcodes_live(wh: Warehouse, prices: DataFrame, earlier: DataFrame | None = None,
                          base: str = LOOKUP_BASE, **options) -> DataFrame:
    """Look up every price postcode without a decisive answer; return the last answer of each one logged.

    Answers count whether they are in the warehouse's log or in ``earlier``, a
    lookup log kept elsewhere.  A postcode is asked once, however many rows
    have it, and again in a later run if it only failed for the moment.
    """
    wh.create_if_absent("lookup_log")
    stored = wh.read("lookup_log")
    known = stored.select("postcode", "status")
    if earlier is not None:
        known = known.unionByName(earlier.select("postcode", "status"))
    keys = requests_needed(prices, known).select(
        F.col("Postcode").alias("postcode"), lookup_url(base, "Postcode").alias("url"))
    land(wh, "lookup_log", keys, "lookup_id", _greatest("lookup_id", stored, earlier),
         lambda got: got.withColumnRenamed("fetched_at", "requested_at"), **options)
    return _last(wh.read("lookup_log"), "postcode", "requested_at", "lookup_id")


def feed_fetch_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch today's document of every feed address and land the answers in the fetch log."""
    return fetch_feeds(
        Warehouse.fresh(spark, "feed-fetch"), tables.read_table(spark, data_dir, "feed_endpoints"),
        earlier=tables.feed_fetches(spark, data_dir), attempts=2, backoff=0.2, timeout=5.0)


def postcode_lookup_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call the lookup service once per postcode still needing it and land the answers in the lookup log."""
    return lookup_postcodes_live(
        Warehouse.fresh(spark, "postcode-lookup"), tables.price_snapshots(spark, data_dir),
        earlier=tables.postcode_lookups(spark, data_dir), attempts=2, backoff=0.2, timeout=5.0)
