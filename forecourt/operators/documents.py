"""Watching the feed documents themselves: which are missing, how large they are, what they correct.

``docs`` is the output of ``sources.documents.parse_documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.ingest import explode_stations, first_accepted, flatten_station
from forecourt.schema import GRADES

DOCUMENT = ["source_url", "run_date"]


def missing_documents(endpoints: DataFrame, docs: DataFrame) -> DataFrame:
    """Addresses and run dates without an accepted fetch, with the attempts made.

    Every run date of ``docs`` is expected of every address, also of one that
    was never asked for.
    """
    # At most one value per calendar day.
    dates = [r[0] for r in docs.select("run_date").distinct().collect()]
    days = F.array(*[F.lit(d) for d in dates]).cast("array<date>")
    expected = endpoints.select("source_url", "feed", F.explode(days).alias("run_date"))
    tried = docs.groupBy(*DOCUMENT).agg(
        F.count(F.lit(1)).alias("n_attempts"), F.max("accepted").alias("_accepted"),
        F.max(F.struct("fetched_at", "fetch_id", "status")).alias("_last"))
    return expected.join(tried, DOCUMENT, "left").filter(~F.coalesce("_accepted", F.lit(False))).select(
        "source_url", "feed", "run_date", F.coalesce("n_attempts", F.lit(0)).cast("long").alias("n_attempts"),
        F.col("_last.status").alias("last_status"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """Sizes of the documents used for loading, per feed and run date; ``docs`` has their ``n_bytes``."""
    return first_accepted(docs).groupBy("feed", "run_date").agg(
        F.count(F.lit(1)).alias("n_documents"),
        F.sum("n_bytes").cast("long").alias("total_bytes"), F.max("n_bytes").cast("long").alias("max_bytes"),
        F.sum("n_stations").cast("long").alias("n_stations"), F.max("n_stations").cast("long").alias("max_stations"))


def price_revisions(docs: DataFrame) -> DataFrame:
    """Prices that differ between the first and the last accepted version of a document.

    A document's price for a site and grade is its lowest one.  Sites that only
    one version holds are left out, and so is a change that was taken back.
    """
    at = F.struct("fetched_at", "fetch_id")
    ends = docs.filter("accepted").groupBy(*DOCUMENT).agg(F.min(at).alias("_first"), F.max(at).alias("_last"))
    ends = ends.filter("_first.fetch_id <> _last.fetch_id")
    versions = ends.select(F.explode(F.array(
        F.struct(F.col("_first.fetch_id"), F.lit(False).alias("_new")),
        F.struct(F.col("_last.fetch_id"), F.lit(True).alias("_new")))).alias("_v")).select("_v.*")
    keep = ["_new", "feed", "fetched_at", *DOCUMENT]
    flat = flatten_station(explode_stations(docs.filter("accepted").join(versions, "fetch_id"), keep), keep)

    def price(grade: str, new: bool):
        return F.min(F.when(F.col("_new") == new, F.col(grade)))

    sites = flat.filter(F.col("site_id").isNotNull()).groupBy(*DOCUMENT, "site_id").agg(
        F.count_distinct("_new").alias("_versions"),
        F.max(F.when(F.col("_new"), F.struct("fetched_at", "feed"))).alias("_last"),
        F.array(*[F.struct(F.lit(g).alias("grade"), price(g, False).alias("old_price"), price(g, True).alias("new_price"))
                  for g in GRADES]).alias("_prices"))
    graded = sites.filter("_versions = 2").select(*DOCUMENT, "site_id", "_last", F.explode("_prices").alias("_g"))
    return graded.filter(~F.col("_g.old_price").eqNullSafe(F.col("_g.new_price"))).select(
        *DOCUMENT, "site_id", "_g.grade", "_last.feed", "_g.old_price", "_g.new_price",
        F.col("_last.fetched_at").alias("revised_at"))
