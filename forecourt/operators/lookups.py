"""The postcode lookup log: responses, per-postcode outcomes and a gazetteer.

A response is *transient* when its status is 429 or at least 500 (retry
later); every other response is *decisive*.  A postcode's deciding response
is its decisive response with the latest requested_at (ties: larger
lookup_id).  It *resolves* when that response is a 200 whose
result.admin_district is not NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import complete_json, postcode_key
from forecourt.schema import LOOKUP_RESPONSE_DDL

_DECISION = ["requested_at", "lookup_id", "status", "City", "country", "region", "canonical"]


def extract_responses(lookups: DataFrame) -> DataFrame:
    """Add City, country, region and canonical read from each successful response body.

    All four are NULL unless status is 200 and the body is a JSON object
    whose ``result`` is an object; keys are case-sensitive.
    """
    body = F.when((F.col("status") == 200) & complete_json("body"), F.from_json("body", LOOKUP_RESPONSE_DDL))
    r = F.col("_b.result")
    return lookups.withColumn("_b", body).select(
        *lookups.columns,
        r["admin_district"].alias("City"),
        r["country"].alias("country"),
        r["region"].alias("region"),
        r["postcode"].alias("canonical"),
    )


def is_transient(status: Column | str = "status") -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return (s == 429) | (s >= 500)


def outcomes(lookups: DataFrame) -> DataFrame:
    """One row per requested postcode text: outcome, geography when resolved, request counts.

    The deciding response is picked with a max over a struct, which Spark
    combines partially before the shuffle, so a postcode requested many
    times costs one row per partition.
    """
    r = extract_responses(lookups)
    decision = F.max(F.when(~is_transient(), F.struct(*_DECISION))).alias("_d")
    g = r.groupBy("postcode").agg(
        decision,
        F.count(F.lit(1)).alias("n_requests"),
        F.max("requested_at").alias("last_requested_at"),
    )
    resolved = (F.col("_d.status") == 200) & F.col("_d.City").isNotNull()
    outcome = (
        F.when(F.col("_d").isNull(), F.lit("pending"))
        .when(resolved, F.lit("resolved"))
        .otherwise(F.lit("rejected"))
    )
    return g.select(
        "postcode", outcome.alias("outcome"),
        *[F.when(resolved, F.col(f"_d.{c}")).alias(c) for c in ("City", "country", "region", "canonical")],
        "n_requests", "last_requested_at",
    )


def gazetteer(decided: DataFrame) -> DataFrame:
    """The resolved postcodes of ``outcomes`` as a gazetteer keyed by the requested text."""
    return decided.filter(F.col("outcome") == "resolved").select(
        F.col("postcode").alias("Postcode"), "City", "country", "region", "canonical"
    )


def requests_needed(prices: DataFrame, lookups: DataFrame) -> DataFrame:
    """Distinct non-NULL price postcodes with no decisive lookup response yet.

    reason: 'never' (no request at all) or 'transient' (only transient
    failures).  Both sides are reduced to one row per postcode before the join.
    """
    wanted = prices.filter(F.col("postcode").isNotNull()).groupBy("postcode").agg(
        F.count(F.lit(1)).alias("n_price_rows"))
    asked = lookups.groupBy("postcode").agg(
        F.max((~is_transient()).cast("int")).alias("_decisive"))
    j = wanted.join(asked, "postcode", "left")
    return j.filter(F.coalesce(F.col("_decisive"), F.lit(0)) == 0).select(
        F.col("postcode").alias("Postcode"),
        F.when(F.col("_decisive").isNull(), F.lit("never")).otherwise(F.lit("transient")).alias("reason"),
        "n_price_rows",
    )


def disagreements(lookups: DataFrame, directory: DataFrame) -> DataFrame:
    """Successful lookups whose canonical postcode is missing from the directory or differs there."""
    ok = extract_responses(lookups).filter((F.col("status") == 200) & F.col("canonical").isNotNull())
    d = directory.select(
        F.col("postcode").alias("canonical"), F.col("admin_district").alias("_city"),
        F.col("region").alias("_region"), F.col("country").alias("_country"), F.lit(True).alias("_hit"),
    )
    j = ok.join(d, "canonical", "left")
    same = (F.col("City").eqNullSafe(F.col("_city")) & F.col("region").eqNullSafe(F.col("_region"))
            & F.col("country").eqNullSafe(F.col("_country")))
    issue = F.when(F.col("_hit").isNull(), F.lit("missing")).when(~same, F.lit("differs"))
    return j.withColumn("issue", issue).filter(F.col("issue").isNotNull()).select(
        "lookup_id", "canonical", "issue")


def match_gap(prices: DataFrame, directory: DataFrame) -> DataFrame:
    """Raw postcodes with no exact directory match that match one directory postcode
    once case and white space are ignored, with the price rows and stations at stake."""
    raw = prices.filter(F.col("postcode").isNotNull()).groupBy("postcode").agg(
        F.count(F.lit(1)).alias("n_price_rows"),
        F.count_distinct("feed", "site_id").alias("n_sites"),
    )
    exact = directory.select("postcode")
    unmatched = raw.join(exact, "postcode", "left_anti").withColumn("_nk", postcode_key("postcode"))
    norm = directory.select(postcode_key("postcode").alias("_nk"), F.col("postcode").alias("_canon")) \
        .filter(F.col("_nk").isNotNull()).groupBy("_nk").agg(
            F.count(F.lit(1)).alias("_m"), F.min("_canon").alias("canonical")) \
        .filter(F.col("_m") == 1)
    return unmatched.join(norm, "_nk", "inner").select(
        F.col("postcode").alias("Postcode"), "canonical", "n_price_rows", "n_sites")
