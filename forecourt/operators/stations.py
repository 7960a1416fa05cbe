"""Per-station analytics over snapshot rows.

A station is a (feed, site_id) pair with site_id not NULL.  Its daily price
for a grade is the smallest plausible price among its rows of that day.

Every operator here first hash-partitions the rows by (feed, site_id).  The
per-day aggregation, the per-station windows and the per-station
aggregation all cluster on a superset of those keys, so the whole chain runs
with that one shuffle.  A station holds at most one year of days, so no
partition can grow with a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.prices import counted_price
from forecourt.operators.layout import by_key
from forecourt.schema import GRADES

STATION = ["feed", "site_id"]


def by_station(snapshots: DataFrame) -> DataFrame:
    """Rows with a site_id, hash-partitioned by station."""
    return by_key(snapshots.filter(F.col("site_id").isNotNull()), *STATION)


def station_days(snapshots: DataFrame) -> DataFrame:
    """One row per station and day: the four daily prices and the smallest attributes.

    ``attrs`` is the smallest (brand, address, postcode) of the day, NULL
    first, byte order.
    """
    return by_station(snapshots).groupBy(*STATION, "Dateofoccurance").agg(
        *[F.min(counted_price(g)).alias(g) for g in GRADES],
        F.min(F.struct("brand", "address", "postcode")).alias("attrs"),
    )


def with_previous(days: DataFrame) -> DataFrame:
    """Per station-day, each grade's previous priced day and price (``prev_date_<g>``, ``prev_<g>``).

    Works on the wide per-day rows, ordered by date within the station:
    the last non-NULL price before the day.  Keeping the rows wide until
    after the window keeps the station partitioning, so no second shuffle.
    """
    w = (Window.partitionBy(*STATION).orderBy("Dateofoccurance")
         .rowsBetween(Window.unboundedPreceding, -1))
    out = days
    for g in GRADES:
        out = out.withColumn(f"prev_{g}", F.last(g, ignorenulls=True).over(w)).withColumn(
            f"prev_date_{g}",
            F.last(F.when(F.col(g).isNotNull(), F.col("Dateofoccurance")), ignorenulls=True).over(w))
    return out


def grade_rows(days: DataFrame) -> DataFrame:
    """One row per station, grade and day with a daily price, with the previous priced day."""
    per_grade = F.explode(F.array(*[
        F.struct(F.lit(g).alias("grade"), F.col(g).alias("price"),
                 F.col(f"prev_date_{g}").alias("prev_date"), F.col(f"prev_{g}").alias("prev_price"))
        for g in GRADES
    ])).alias("_g")
    return with_previous(days).select(*STATION, "Dateofoccurance", per_grade).select(
        *STATION, "Dateofoccurance", "_g.*").filter(F.col("price").isNotNull())


def price_changes(snapshots: DataFrame) -> DataFrame:
    """Every day whose daily price differs from the station's previous priced day."""
    p = grade_rows(station_days(snapshots))
    return p.filter(F.col("prev_price").isNotNull() & (F.col("price") != F.col("prev_price"))).select(
        *STATION, "grade", "Dateofoccurance", "prev_date", "prev_price", "price",
        (F.col("price") - F.col("prev_price")).alias("change"),
    )


def update_frequency(snapshots: DataFrame) -> DataFrame:
    """Per feed and grade: stations and station-days with a daily price, changes, change rate.

    Counted per station on the wide rows (no extra shuffle), then per feed
    and grade from one row per station and grade.
    """
    d = with_previous(station_days(snapshots))
    sums = []
    for g in GRADES:
        changed = F.col(f"prev_{g}").isNotNull() & (F.col(g) != F.col(f"prev_{g}"))
        sums += [F.count(g).alias(f"days_{g}"), F.sum(changed.cast("long")).alias(f"changes_{g}")]
    per_station = d.groupBy(*STATION).agg(*sums)
    per_grade = per_station.select("feed", F.explode(F.array(*[
        F.struct(F.lit(g).alias("grade"), F.col(f"days_{g}").alias("days"),
                 F.col(f"changes_{g}").alias("changes")) for g in GRADES])).alias("_g")
    ).select("feed", "_g.*").filter(F.col("days") > 0)
    return per_grade.groupBy("feed", "grade").agg(
        F.count(F.lit(1)).alias("n_stations"),
        F.sum("days").alias("n_station_days"),
        F.sum("changes").alias("n_changes"),
    ).withColumn("change_rate", F.col("n_changes") / F.col("n_station_days"))


def current_from_days(days: DataFrame) -> DataFrame:
    """One current row per station from per-station-day rows: its latest day wins."""
    latest = F.max(F.struct("Dateofoccurance", "attrs", *GRADES)).alias("_last")
    return days.groupBy(*STATION).agg(latest).select(
        *STATION,
        F.col("_last.Dateofoccurance").alias("last_date"),
        F.col("_last.attrs.brand").alias("brand"),
        F.col("_last.attrs.address").alias("address"),
        F.col("_last.attrs.postcode").alias("postcode"),
        *[F.col(f"_last.{g}").alias(g) for g in GRADES],
    )


def current_prices(snapshots: DataFrame) -> DataFrame:
    """Each station's latest day: its daily prices and attributes."""
    return current_from_days(station_days(snapshots))


def merge_current(current: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Upsert newly loaded snapshot rows into a current-price table by station.

    A later day replaces a station's row, an older one never does.  Rows of the
    day it already has are combined with it, so a day may arrive in parts.
    """
    both = current.unionByName(current_prices(new_rows))
    days = both.groupBy(*STATION, F.col("last_date").alias("Dateofoccurance")).agg(
        *[F.min(g).alias(g) for g in GRADES], F.min(F.struct("brand", "address", "postcode")).alias("attrs"))
    return current_from_days(days)


def _versions(items: DataFrame) -> DataFrame:
    """Collapse ordered (valid_from, valid_to, attributes) items into runs of equal attributes.

    Items are ordered per station by valid_from, then attributes (NULL first);
    a run is a maximal sequence of consecutive items with NULL-safe equal
    brand, address and postcode.
    """
    w = Window.partitionBy(*STATION).orderBy("valid_from", "brand", "address", "postcode")
    prev = F.lag(F.struct("brand", "address", "postcode")).over(w)
    same = (
        prev.isNotNull()
        & prev["brand"].eqNullSafe(F.col("brand"))
        & prev["address"].eqNullSafe(F.col("address"))
        & prev["postcode"].eqNullSafe(F.col("postcode"))
    )
    runs = items.withColumn("_new", F.when(same, 0).otherwise(1)).withColumn(
        "_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return runs.groupBy(*STATION, "_run", "brand", "address", "postcode").agg(
        F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to")
    ).drop("_run")


def _mark_current(versions: DataFrame) -> DataFrame:
    last = F.max("valid_to").over(Window.partitionBy(*STATION))
    return versions.withColumn("is_current", F.col("valid_to") == last).select(
        *STATION, "brand", "address", "postcode", "valid_from", "valid_to", "is_current"
    )


def station_history(snapshots: DataFrame) -> DataFrame:
    """Validity ranges of each station's (brand, address, postcode)."""
    tuples = by_station(snapshots).select(
        *STATION, F.col("Dateofoccurance").alias("valid_from"),
        F.col("Dateofoccurance").alias("valid_to"), "brand", "address", "postcode",
    ).distinct()
    return _mark_current(_versions(tuples))


def merge_history(history: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Merge snapshot rows of later days into a station history.

    A touched station's stored versions are collapsed again together with
    the new days' items.  Stored versions are already maximal runs, ordered
    by their first item, so only the last one can grow: it is extended when
    the new days start with the same attributes, and closed otherwise.
    Untouched stations keep their rows.
    """
    fresh = by_station(new_rows).select(
        *STATION, F.col("Dateofoccurance").alias("valid_from"),
        F.col("Dateofoccurance").alias("valid_to"), "brand", "address", "postcode",
    ).distinct()
    touched = fresh.select(*STATION).distinct()
    old = history.join(touched, STATION, "left_semi").drop("is_current")
    rebuilt = _mark_current(_versions(old.unionByName(fresh)))
    untouched = history.join(touched, STATION, "left_anti")
    return untouched.unionByName(rebuilt)


def stale_prices(snapshots: DataFrame, min_days: int = 14) -> DataFrame:
    """Stations whose daily diesel (B7) price has been equal for at least ``min_days`` priced days.

    days_unchanged counts the final run of days with a daily B7 and the same value.
    """
    days = station_days(snapshots).select(*STATION, "Dateofoccurance", "B7").filter(
        F.col("B7").isNotNull())
    whole = Window.partitionBy(*STATION)
    last = F.max(F.struct("Dateofoccurance", "B7")).over(whole)
    d = days.withColumn("_last", last)
    d = d.withColumn(
        "_break", F.max(F.when(F.col("B7") != F.col("_last.B7"), F.col("Dateofoccurance"))).over(whole)
    )
    in_run = F.col("_break").isNull() | (F.col("Dateofoccurance") > F.col("_break"))
    out = d.groupBy(*STATION).agg(
        F.first("_last").alias("_last"), F.sum(in_run.cast("int")).alias("days_unchanged")
    )
    return out.filter(F.col("days_unchanged") >= min_days).select(
        *STATION, F.col("_last.Dateofoccurance").alias("last_date"),
        F.col("_last.B7").alias("price"), F.col("days_unchanged").cast("int"),
    )


def openings_closings(snapshots: DataFrame) -> DataFrame:
    """Per feed and loaded day: stations reporting, stations opening and stations closing.

    A station opens on its first reporting day unless that is the feed's
    first loaded day, and closes on its last reporting day unless that is
    the feed's last loaded day.  Counted from one row per station (its first
    and last day) and one row per station and day, so no feed-day is ever
    gathered into one task.
    """
    days = by_station(snapshots).select(*STATION, "Dateofoccurance").distinct()
    span = days.groupBy(*STATION).agg(F.min("Dateofoccurance").alias("_first"),
                                      F.max("Dateofoccurance").alias("_last"))
    feed_span = span.groupBy("feed").agg(F.min("_first").alias("_feed_first"),
                                         F.max("_last").alias("_feed_last"))
    s = span.join(feed_span, "feed")
    opened = s.filter(F.col("_first") > F.col("_feed_first")).groupBy(
        "feed", F.col("_first").alias("day")).agg(F.count(F.lit(1)).alias("n_opened"))
    closed = s.filter(F.col("_last") < F.col("_feed_last")).groupBy(
        "feed", F.col("_last").alias("day")).agg(F.count(F.lit(1)).alias("n_closed"))
    reporting = days.groupBy("feed", F.col("Dateofoccurance").alias("day")).agg(
        F.count(F.lit(1)).alias("n_stations"))
    return (
        reporting.join(opened, ["feed", "day"], "left").join(closed, ["feed", "day"], "left")
        .select("feed", "day", "n_stations",
                F.coalesce("n_opened", F.lit(0)).alias("n_opened"),
                F.coalesce("n_closed", F.lit(0)).alias("n_closed"))
    )


def price_index(snapshots: DataFrame, base: float = 100.0) -> DataFrame:
    """A chained daily price index per grade, starting at ``base``.

    For each station and grade, a day's relative is its daily price over
    the daily price of its previous priced day.  The index moves each day by
    the geometric mean of that day's relatives, so only stations priced on
    both days count and stations opening or closing do not move it.
    Relatives are averaged per grade and day before the running product, so
    the window runs over one row per calendar day.
    """
    p = grade_rows(station_days(snapshots))
    rel = F.when(F.col("prev_price").isNotNull(), F.log(F.col("price") / F.col("prev_price")))
    per_day = p.groupBy("grade", "Dateofoccurance").agg(
        F.avg(rel).alias("_lr"), F.count(rel).alias("n_relatives"),
        F.count(F.lit(1)).alias("n_stations"))
    running = Window.partitionBy("grade").orderBy("Dateofoccurance").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return per_day.select(
        "grade", "Dateofoccurance",
        (F.lit(base) * F.exp(F.sum(F.coalesce("_lr", F.lit(0.0))).over(running))).alias("price_index"),
        "n_relatives", "n_stations")


def daily_series(snapshots: DataFrame) -> DataFrame:
    """Each station's price per grade for every day from its first to its last priced day.

    A price between 0 and 5 was published in pounds and counts a hundredfold.
    A day without a plausible price carries the last one on: ``observed`` is
    false and ``days_old`` counts the days since.
    """
    def pence(grade: str):
        return F.when((F.col(grade) > 0) & (F.col(grade) < 5), F.col(grade) * 100).otherwise(F.col(grade))

    days = by_station(snapshots).groupBy(*STATION, "Dateofoccurance").agg(
        *[F.min(counted_price(pence(g))).alias(g) for g in GRADES])
    priced = days.select(*STATION, F.col("Dateofoccurance").alias("_from"), F.explode(F.array(*[
        F.struct(F.lit(g).alias("grade"), F.col(g).alias("price")) for g in GRADES])).alias("_g")).select(
        *STATION, "_from", "_g.*").filter(F.col("price").isNotNull())
    after = F.lead("_from").over(Window.partitionBy(*STATION, "grade").orderBy("_from"))
    until = F.coalesce(F.date_sub(after, 1), F.col("_from"))
    filled = priced.withColumn("_until", until).withColumn("day", F.explode(F.sequence("_from", "_until")))
    return filled.select(*STATION, "grade", "day", "price", (F.col("day") == F.col("_from")).alias("observed"),
                         F.datediff("day", "_from").alias("days_old"))
