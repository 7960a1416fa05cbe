"""From parsed feed documents to flat snapshot rows.

These operators work on the output of ``sources.documents.parse_documents``
and on the feed registry (``retailer_feeds``: one row per retailer, a fixed
handful of rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.numbers import json_number
from forecourt.schema import FEED_SNAPSHOT_COLUMNS


def explode_stations(docs: DataFrame, keep: list[str]) -> DataFrame:
    """One row per element of ``stations``: ``keep`` columns, ``pos`` (0-based) and ``station``.

    A NULL or empty array gives no row; a NULL element gives a row whose
    ``station`` is NULL.
    """
    return docs.select(*keep, F.posexplode("stations").alias("pos", "station"))


def flatten_station(rows: DataFrame, keep: list[str]) -> DataFrame:
    """Lift the station fields to flat columns with typed coordinates and prices.

    Text fields are kept as written.  A coordinate or price is a double when
    its JSON value is a number or a string holding a decimal number, else NULL.
    Output: ``keep`` + site_id, brand, address, postcode, latitude, longitude,
    B7, E10, E5, SDV (the order of a feed document).
    """
    s = F.col("station")
    return rows.select(
        *keep,
        s["site_id"].alias("site_id"),
        s["brand"].alias("brand"),
        s["address"].alias("address"),
        s["postcode"].alias("postcode"),
        json_number(s["location"]["latitude"]).alias("latitude"),
        json_number(s["location"]["longitude"]).alias("longitude"),
        json_number(s["prices"]["B7"]).alias("B7"),
        json_number(s["prices"]["E10"]).alias("E10"),
        json_number(s["prices"]["E5"]).alias("E5"),
        json_number(s["prices"]["SDV"]).alias("SDV"),
    )


def with_feed_settings(rows: DataFrame, feeds: DataFrame) -> DataFrame:
    """Attach each feed's ``brand_allow`` and ``coords_as_text`` by feed code.

    The registry has one row per retailer and does not grow with the data.
    """
    settings = feeds.select("feed", "brand_allow", "coords_as_text")
    return rows.join(settings, "feed", "left")


def allowed_brand(brand_allow: str = "brand_allow", brand: str = "brand"):
    """True when the feed has no allow-list, or the brand is listed exactly (case counts).

    A NULL brand never passes an allow-list.
    """
    listed = F.array_contains(F.col(brand_allow), F.col(brand))
    return F.col(brand_allow).isNull() | F.coalesce(listed, F.lit(False))


def first_accepted(docs: DataFrame) -> DataFrame:
    """Per (source_url, run_date), the accepted fetch with the earliest fetched_at.

    Ties go to the smaller fetch_id.  A later fetch of the same document, or
    an earlier one that was not accepted, does not count.  Only the narrow
    (document, time, id) columns are aggregated to find the winners; the
    parsed documents are then kept by a semi join on fetch_id, which
    adaptive execution broadcasts once it sees how few winners there are,
    so document bodies are never shuffled.
    """
    winners = (
        docs.filter("accepted")
        .groupBy("source_url", "run_date")
        .agg(F.min(F.struct("fetched_at", "fetch_id")).alias("_w"))
        .select(F.col("_w.fetch_id").alias("fetch_id"))
    )
    return docs.filter("accepted").join(winners, "fetch_id", "left_semi")


def station_rows(used_docs: DataFrame, feeds: DataFrame) -> DataFrame:
    """Snapshot rows (feed + eleven columns) of the documents chosen for loading.

    The load date is the fetch's ``run_date``, whatever ``last_updated`` says;
    a feed's allow-list keeps only exactly matching brands.  Duplicate
    entries are kept.  ``source_url``, ``fetch_id`` and ``pos`` record where
    each row came from.
    """
    keep = ["feed", "source_url", "fetch_id", "run_date"]
    flat = flatten_station(explode_stations(used_docs, keep), keep + ["pos"])
    flat = with_feed_settings(flat, feeds).filter(allowed_brand())
    return flat.withColumnRenamed("run_date", "Dateofoccurance").select(
        *FEED_SNAPSHOT_COLUMNS, "source_url", "fetch_id", "pos"
    )


def dedup_stations(rows: DataFrame) -> DataFrame:
    """One entry per (feed, Dateofoccurance, address, postcode), NULL equal to NULL.

    The entry kept comes from the document with the smallest source_url,
    then the smallest array position.  Partial aggregation keeps one
    candidate per key and partition before the shuffle.  Column order is kept.
    """
    keys = ["feed", "Dateofoccurance", "address", "postcode"]
    rest = [c for c in rows.columns if c not in keys and c not in ("source_url", "pos")]
    best = F.min(F.struct("source_url", "pos", *rest)).alias("_k")
    return (
        rows.groupBy(*keys)
        .agg(best)
        .select(*[F.col(c) if c in keys else F.col(f"_k.{c}").alias(c) for c in rows.columns])
    )


def snapshot_rows(rows: DataFrame) -> DataFrame:
    """Only the feed code and the eleven snapshot columns."""
    return rows.select(*FEED_SNAPSHOT_COLUMNS)


__all__ = [
    "explode_stations", "flatten_station", "with_feed_settings", "allowed_brand",
    "first_accepted", "station_rows", "dedup_stations",
    "snapshot_rows",
]
