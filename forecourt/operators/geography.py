"""Postcode enrichment: lookup, dimension and reject tables, and the purge.

A *gazetteer* is any table with columns Postcode, City, country, region and
one row per Postcode: the postcode directory, or the answers of the lookup
service kept as a table.  "City" is the administrative district.

A postcode *resolves* when its lookup gives a City; otherwise it is
*rejected*.  The purge removes the prices of rejected postcodes and keeps
rows without a postcode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import postcode_key
from forecourt.operators.joins import spread_null_key
from forecourt.schema import SNAPSHOT_COLUMNS

GEO_COLUMNS = ["City", "country", "region"]


def directory_gazetteer(directory: DataFrame) -> DataFrame:
    """The postcode directory as a gazetteer: admin_district is the City.

    ``terminated`` is ignored: a terminated postcode still resolves.
    """
    return directory.select(
        F.col("postcode").alias("Postcode"),
        F.col("admin_district").alias("City"),
        "country",
        "region",
    )


def lookup_postcodes(keys: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Attach City, country and region to each key by exact text match.

    ``keys`` has a ``Postcode`` column; a NULL key or a key without a match
    gets NULLs.  The gazetteer must be unique by Postcode.
    """
    return keys.join(gazetteer, "Postcode", "left").select("Postcode", *GEO_COLUMNS)


def lookup_postcodes_normalized(keys: DataFrame, directory: DataFrame) -> DataFrame:
    """Like ``lookup_postcodes`` but ignoring case and every white space character.

    The output keeps the raw key, so it still matches price rows exactly.
    A key that is NULL or only white space matches nothing.  Directory
    postcodes must be unique in normal form.
    """
    d = directory.select(
        postcode_key("postcode").alias("_nk"),
        F.col("admin_district").alias("City"), "country", "region",
    ).filter(F.col("_nk").isNotNull())
    k = keys.withColumn("_nk", postcode_key("Postcode"))
    return k.join(d, "_nk", "left").select("Postcode", *GEO_COLUMNS)


def resolved_postcodes(looked_up: DataFrame) -> DataFrame:
    """Looked-up postcodes that have a City: the postcode dimension."""
    return looked_up.filter(F.col("City").isNotNull())


def rejected_postcodes(looked_up: DataFrame) -> DataFrame:
    """Looked-up postcodes without a City: the reject table (country or region may be set)."""
    return looked_up.filter(F.col("City").isNull())


def with_outcome(looked_up: DataFrame, resolved_date=None, rejected_date=None) -> DataFrame:
    """Label each looked-up key 'resolved' or 'rejected' and stamp ``dateofevent``.

    Dates are Python dates or None (stored as NULL), per outcome.
    """
    resolved = F.col("City").isNotNull()
    return looked_up.select(
        F.when(resolved, F.lit("resolved")).otherwise(F.lit("rejected")).alias("outcome"),
        "Postcode", *GEO_COLUMNS,
        F.when(resolved, F.lit(resolved_date).cast("date"))
        .otherwise(F.lit(rejected_date).cast("date")).alias("dateofevent"),
    )


def _resolving(gazetteer: DataFrame) -> DataFrame:
    """Gazetteer rows with a City, keyed for joining on ``_key``."""
    return gazetteer.filter(F.col("City").isNotNull()).select(
        F.col("Postcode").alias("_key"), *GEO_COLUMNS)


def enrich_prices(prices: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Usable price rows with their City, country and region.

    A row is usable when its postcode is NULL (kept, with NULL geography) or
    its postcode resolves in the gazetteer.  One left join: NULL postcodes
    join on a spread, never-matching key, so they neither pile up in one
    shuffle partition nor need a second pass over the prices.
    """
    keyed = prices.withColumn("_key", spread_null_key("postcode", *prices.columns))
    j = keyed.join(_resolving(gazetteer), "_key", "left")
    usable = F.col("postcode").isNull() | F.col("City").isNotNull()
    return j.filter(usable).select(*SNAPSHOT_COLUMNS, *GEO_COLUMNS)


def enrich_from_outcomes(prices: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Price rows with the geography and outcome of their postcode in the lookup log.

    ``outcomes``: see ``operators.lookups.outcomes``.  Rejected postcodes lose
    their rows; a postcode never asked for is 'pending'; rows without a
    postcode have no outcome.

    The outcomes are dealt out anew, since a join that takes them as they were
    grouped can't divide the prices of one frequent postcode among tasks.
    """
    decided = outcomes.select(F.col("postcode").alias("_key"), *GEO_COLUMNS, "outcome").hint("rebalance")
    keyed = prices.withColumn("_key", spread_null_key("postcode", *prices.columns))
    outcome = F.when(F.col("postcode").isNotNull(), F.coalesce("outcome", F.lit("pending")))
    return keyed.join(decided, "_key", "left").withColumn("outcome", outcome).filter(
        ~F.coalesce(F.col("outcome") == "rejected", F.lit(False))).select(*SNAPSHOT_COLUMNS, *GEO_COLUMNS, "outcome")


def purge_rejected(prices: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Price rows whose postcode is NULL or resolves; column order kept.

    Equivalent to deleting every row whose postcode is a rejected key, where
    the rejected keys are the price postcodes that do not resolve.
    """
    good = _resolving(gazetteer).select("_key", F.lit(True).alias("_ok"))
    keyed = prices.withColumn("_key", spread_null_key("postcode", *prices.columns))
    j = keyed.join(good, "_key", "left")
    return j.filter(F.col("postcode").isNull() | F.col("_ok")).select(*prices.columns)


def purged_rows(prices: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Price rows the purge removes: a non-NULL postcode that does not resolve."""
    keyed = prices.filter(F.col("postcode").isNotNull())
    good = (gazetteer.filter(F.col("City").isNotNull())
            .select(F.col("Postcode").alias("postcode")))
    return keyed.join(good, "postcode", "left_anti").select(*prices.columns)


def remove_rejects(prices: DataFrame, rejects: DataFrame) -> DataFrame:
    """Delete the prices whose postcode equals a stored reject postcode.

    ``rejects`` is a reject table (may repeat a postcode; a NULL reject
    matches nothing, so NULL-postcode prices stay).
    """
    keys = rejects.select(F.col("Postcode").alias("postcode")).filter(F.col("postcode").isNotNull())
    return prices.join(keys, "postcode", "left_anti").select(*prices.columns)


def not_in_dimension(candidates: DataFrame, dimension: DataFrame) -> DataFrame:
    """Candidate postcodes ``NOT IN`` the dimension's postcodes, with SQL NULL semantics.

    Every candidate passes when the dimension is empty; otherwise a NULL
    candidate never passes, and a NULL in the dimension removes every
    candidate.  Only a one-row summary of the dimension reaches Spark's driver;
    the membership test itself is an anti join.
    """
    summary = dimension.agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.col("Postcode").isNull().cast("int")).alias("has_null"),
    ).first()
    if summary["n"] == 0:
        return candidates
    if summary["has_null"]:
        return candidates.filter(F.lit(False))
    known = dimension.select("Postcode").distinct()
    return candidates.filter(F.col("Postcode").isNotNull()).join(known, "Postcode", "left_anti")
