"""Feed documents: from fetched response text to typed, nested rows.

A fetch row carries ``status`` and the response ``body``.  The body is parsed
once with ``from_json`` under the fixed feed schema (every numeric leaf read
as text).  Only bodies that are valid JSON but do not fit that shape (for
example ``"stations": "x"``) take a second, generic VARIANT parse; the common
path never does.

Outcome of a fetch (``reason``):

* ``status``      - the HTTP status is not 200;
* ``not_json``    - the body is NULL or not one complete JSON value (HTML
  pages, truncated documents);
* ``no_stations`` - the value is not an object, or its ``stations`` is absent,
  NULL, not an array or empty;
* NULL            - accepted: the document can be loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import complete_json
from forecourt.schema import FEED_DOCUMENT_DDL, STATION_DDL

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}

# Station fields read from a generic parse; same shape as STATION_DDL.
_STATION_FROM_VARIANT = (
    "named_struct("
    "'site_id', try_variant_get(e, '$.site_id', 'string'),"
    "'brand', try_variant_get(e, '$.brand', 'string'),"
    "'address', try_variant_get(e, '$.address', 'string'),"
    "'postcode', try_variant_get(e, '$.postcode', 'string'),"
    "'location', if(try_variant_get(e, '$.location', 'variant') is null"
    " or is_variant_null(try_variant_get(e, '$.location', 'variant')), null,"
    " named_struct('latitude', try_variant_get(e, '$.location.latitude', 'string'),"
    " 'longitude', try_variant_get(e, '$.location.longitude', 'string'))),"
    "'prices', if(try_variant_get(e, '$.prices', 'variant') is null"
    " or is_variant_null(try_variant_get(e, '$.prices', 'variant')), null,"
    " named_struct('B7', try_variant_get(e, '$.prices.B7', 'string'),"
    " 'E10', try_variant_get(e, '$.prices.E10', 'string'),"
    " 'E5', try_variant_get(e, '$.prices.E5', 'string'),"
    " 'SDV', try_variant_get(e, '$.prices.SDV', 'string'),"
    " 'LPG', try_variant_get(e, '$.prices.LPG', 'string'))))"
)


def _generic_stations(body: str) -> Column:
    """Stations of a valid JSON object read element by element (fallback path)."""
    return F.expr(
        f"transform(try_variant_get(try_parse_json({body}), '$.stations', 'array<variant>'),"
        f" e -> if(e is null or is_variant_null(e), null, {_STATION_FROM_VARIANT}))"
    ).cast(f"array<{STATION_DDL}>")


def parse_documents(fetches: DataFrame, body: str = "body", status: str = "status") -> DataFrame:
    """Add the parsed document and its outcome to each fetch row.

    Added columns: ``parsed`` (the body is one complete JSON object),
    ``last_updated``, ``stations`` (array of station structs with text
    leaves; NULL when absent or not an array), ``n_stations`` (elements,
    NULL ones included), ``reason`` and ``accepted``.  Bodies of non-200
    responses are not parsed.
    """
    ok = F.col(status) == 200
    doc = F.when(ok, F.from_json(F.col(body), FEED_DOCUMENT_DDL, _JSON_OPTIONS))
    out = fetches.withColumn("_doc", doc)
    fits = F.col("_doc").isNotNull() & F.col("_doc._corrupt_record").isNull() & F.col("_complete")
    out = out.withColumn("_complete", ok & complete_json(body))
    out = out.withColumn("_fits", F.coalesce(fits, F.lit(False)))
    valid_json = F.col("_fits") | (F.col("_complete") & F.expr(f"try_parse_json({body}) is not null"))
    out = out.withColumn("_valid", F.coalesce(valid_json, F.lit(False)))
    is_object = F.col("_fits") | (F.col("_valid") & F.col(body).rlike(r"^\s*\{"))
    out = out.withColumn("parsed", F.when(ok, F.coalesce(is_object, F.lit(False))))
    stations = (
        F.when(F.col("_fits"), F.col("_doc.stations"))
        .when(F.col("parsed"), _generic_stations(body))
    )
    last_updated = (
        F.when(F.col("_fits"), F.col("_doc.last_updated"))
        .when(F.col("parsed"),
              F.expr(f"try_variant_get(try_parse_json({body}), '$.last_updated', 'string')"))
    )
    out = (
        out.withColumn("last_updated", last_updated)
        .withColumn("stations", stations)
        .withColumn("n_stations", F.array_size("stations"))
    )
    reason = (
        F.when(~ok, F.lit("status"))
        .when(~F.col("_valid"), F.lit("not_json"))
        .when(F.coalesce(F.col("n_stations"), F.lit(0)) == 0, F.lit("no_stations"))
    )
    return (
        out.withColumn("reason", reason)
        .withColumn("accepted", F.col("reason").isNull())
        .drop("_doc", "_complete", "_fits", "_valid")
    )


def spread_documents(fetches: DataFrame) -> DataFrame:
    """Spread fetch rows over the cluster's cores when they arrive in fewer partitions.

    Fetched documents are few, large rows and parsing them is the costly
    step; a log landed as a few files would otherwise be parsed by a few
    tasks.  Input that is already split finely is left as it is.
    """
    cores = fetches.sparkSession.sparkContext.defaultParallelism
    if fetches.rdd.getNumPartitions() >= cores:
        return fetches
    return fetches.repartition(cores)


def read_landed_documents(spark, path: str, feed: str, run_date) -> DataFrame:
    """Feed documents landed as files (one document per file) as fetch-log rows.

    Each file is read whole, so pretty-printed documents keep their shape;
    ``source_url`` is the file's path and ``fetched_at`` its modification time.
    The rows can go straight into ``parse_documents`` and the ingest jobs.
    """
    files = spark.read.text(path, wholetext=True).select(
        "value", F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("fetched_at"))
    return files.select(
        F.xxhash64("file_path", "fetched_at").alias("fetch_id"),
        F.lit(feed).alias("feed"),
        F.col("file_path").alias("source_url"),
        F.lit(run_date).cast("date").alias("run_date"),
        "fetched_at",
        F.lit(200).alias("status"),
        F.col("value").alias("body"),
    )
