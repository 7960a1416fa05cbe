"""Checks on the stored snapshot rows: copies, conflicts, gaps and implausible values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.prices import HIGH_PENCE, LOW_PENCE
from forecourt.functions.text import WHITE_SPACE, postcode_status
from forecourt.operators.layout import by_key
from forecourt.schema import DATE_COLUMN, FEED_SNAPSHOT_COLUMNS, GRADES

# Bounding box of Great Britain and Northern Ireland, degrees.
LAT_MIN, LAT_MAX = 49.8, 60.9
LON_MIN, LON_MAX = -8.7, 1.8


def _distinct_with_null(c: str):
    """Distinct values of a column, NULL counted as one value."""
    return F.count_distinct(c) + F.coalesce(F.max(F.col(c).isNull().cast("long")), F.lit(0))


def duplicate_report(snapshots: DataFrame) -> DataFrame:
    """Per feed and day: rows, distinct rows, extra copies, and whether every row came twice."""
    copies = by_key(snapshots, "site_id", "address", DATE_COLUMN).groupBy(*FEED_SNAPSHOT_COLUMNS).agg(
        F.count(F.lit(1)).alias("_c"))
    return copies.groupBy("feed", "Dateofoccurance").agg(
        F.sum("_c").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        (F.min("_c") >= 2).alias("loaded_twice"),
    ).select("feed", "Dateofoccurance", "n_rows", "n_distinct",
             (F.col("n_rows") - F.col("n_distinct")).alias("n_extra_copies"), "loaded_twice")


def conflicting_prices(snapshots: DataFrame) -> DataFrame:
    """Stations listed more than once on a day by one feed with different price tuples.

    One shuffle by (feed, site_id, day) serves both aggregation levels.
    """
    keys = ["feed", "site_id", "Dateofoccurance"]
    rows = by_key(snapshots.filter(F.col("site_id").isNotNull()), *keys)
    versions = rows.groupBy(*keys, *GRADES).agg(F.count(F.lit(1)).alias("_c"))
    return versions.groupBy(*keys).agg(
        F.sum("_c").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min("B7").alias("b7_min"),
        F.max("B7").alias("b7_max"),
    ).filter(F.col("n_versions") > 1)


def missing_feed_days(snapshots: DataFrame) -> DataFrame:
    """Days without rows between each feed's first and last loaded day, with the gap length."""
    days = snapshots.select("feed", F.col("Dateofoccurance").alias("day")).distinct()
    calendar = days.groupBy("feed").agg(F.min("day").alias("_lo"), F.max("day").alias("_hi")).select(
        "feed", F.explode(F.sequence("_lo", "_hi", F.expr("interval 1 day"))).alias("day")
    )
    missing = calendar.join(days, ["feed", "day"], "left_anti")
    w = Window.partitionBy("feed").orderBy("day")
    run = F.unix_date("day") - F.row_number().over(w)
    return missing.withColumn("_run", run).withColumn(
        "gap_days", F.count(F.lit(1)).over(Window.partitionBy("feed", "_run")).cast("int")
    ).select("feed", "day", "gap_days")


def price_outliers(snapshots: DataFrame, lo: float = LOW_PENCE, hi: float = HIGH_PENCE) -> DataFrame:
    """One row per snapshot row and grade whose price lies outside [lo, hi] (NaN included).

    kind: 'zero', 'pounds' (between 0 and 5, a price in pounds), 'high' or 'low'.
    """
    p = snapshots.select("feed", "site_id", "Dateofoccurance", *GRADES).unpivot(
        ["feed", "site_id", "Dateofoccurance"], GRADES, "grade", "price")
    price = F.col("price")
    outside = price.isNotNull() & (F.isnan(price) | (price < lo) | (price > hi))
    kind = (
        F.when(price == 0, F.lit("zero"))
        .when((price > 0) & (price < 5), F.lit("pounds"))
        .when(F.isnan(price) | (price > hi), F.lit("high"))
        .otherwise(F.lit("low"))
    )
    return p.filter(outside).withColumn("kind", kind)


def coordinate_issues(snapshots: DataFrame) -> DataFrame:
    """Rows and distinct sites per feed and coordinate issue: 'missing', 'zero' or 'outside'."""
    lat, lon = F.col("latitude"), F.col("longitude")
    issue = (
        F.when(lat.isNull() | lon.isNull() | F.isnan(lat) | F.isnan(lon), F.lit("missing"))
        .when((lat == 0) & (lon == 0), F.lit("zero"))
        .when((lat < LAT_MIN) | (lat > LAT_MAX) | (lon < LON_MIN) | (lon > LON_MAX), F.lit("outside"))
    )
    return snapshots.withColumn("issue", issue).filter(F.col("issue").isNotNull()).groupBy(
        "feed", "issue"
    ).agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("site_id").alias("n_sites"))


def postcode_formats(snapshots: DataFrame) -> DataFrame:
    """Rows and distinct postcode values per feed and status: null, canonical, fixable, invalid."""
    return snapshots.withColumn("status", postcode_status("postcode")).groupBy("feed", "status").agg(
        F.count(F.lit(1)).alias("n_rows"), _distinct_with_null("postcode").alias("n_values")
    )


def brand_variants(snapshots: DataFrame) -> DataFrame:
    """Brand keys (trimmed, upper-cased) written in more than one raw way.

    The number of spellings of one brand is small, so the per-key set of
    raw values stays small even when one brand holds most rows.
    """
    edges = f"^{WHITE_SPACE}+|{WHITE_SPACE}+$"
    key = F.upper(F.regexp_replace("brand", edges, ""))
    return snapshots.filter(F.col("brand").isNotNull()).withColumn("brand_key", key).groupBy(
        "brand_key"
    ).agg(
        F.sort_array(F.collect_set("brand")).alias("variants"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("feed").alias("n_feeds"),
    ).filter(F.size("variants") > 1)


def grade_availability(snapshots: DataFrame) -> DataFrame:
    """Per feed and day: rows, and the share of rows quoting each grade (any non-NULL value)."""
    n = F.count(F.lit(1))
    return snapshots.groupBy("feed", "Dateofoccurance").agg(
        n.alias("n_rows"),
        *[(F.count(g) / n).alias(f"share_{g.lower()}") for g in GRADES],
    )


def shared_postcodes(snapshots: DataFrame, min_sites: int = 20) -> DataFrame:
    """Postcodes used by more than ``min_sites`` stations, with their share of all rows.

    Distinct counting is planned as an aggregation on (postcode, feed,
    site_id) first, so a postcode shared by many stations is spread over
    many keys before it is collapsed.
    """
    total = snapshots.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    rows = snapshots.filter(F.col("postcode").isNotNull() & F.col("site_id").isNotNull())
    return rows.groupBy("postcode").agg(
        F.count_distinct("feed", "site_id").alias("n_sites"),
        F.count_distinct("feed").alias("n_feeds"),
        F.count(F.lit(1)).alias("n_rows"),
    ).filter(F.col("n_sites") > min_sites).withColumn(
        "share", F.col("n_rows") / F.lit(float(total))
    )


def purge_impact(consolidated: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Per day: consolidated rows, rows the purge removes, rows kept, kept rows without postcode.

    Rows are counted per (day, postcode) before the join, so the join sees one
    row per postcode and day however many prices share a postcode.
    """
    per_key = consolidated.groupBy("Dateofoccurance", "postcode").agg(F.count(F.lit(1)).alias("_c"))
    good = (gazetteer.filter(F.col("City").isNotNull())
            .select(F.col("Postcode").alias("postcode"), F.lit(True).alias("_ok")))
    j = per_key.join(good, "postcode", "left")
    removed = F.col("postcode").isNotNull() & F.col("_ok").isNull()
    return j.groupBy("Dateofoccurance").agg(
        F.sum("_c").alias("n_rows"),
        F.sum(F.when(removed, F.col("_c")).otherwise(0)).alias("n_removed"),
        F.sum(F.when(F.col("postcode").isNull(), F.col("_c")).otherwise(0)).alias("n_null_postcode"),
    ).select("Dateofoccurance", "n_rows", "n_removed",
             (F.col("n_rows") - F.col("n_removed")).alias("n_kept"), "n_null_postcode")
