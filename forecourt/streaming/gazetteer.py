"""Keeping the gazetteer current while lookup responses arrive, in any order.

A streaming aggregation keeps, per requested postcode, the deciding
response so far: the decisive response (not 429, not 5xx) with the latest
requested_at, ties to the larger lookup_id.  Late, older responses do not
change it and transient ones are ignored.

The table is split by a hash of the postcode, and a micro-batch replaces only
the parts it touches.  Their new rows are first stored whole in a folder named
after the batch.  If the replacement then fails, at whatever point, the
restarted stream repeats it from that folder, so nothing a part held is lost.
Postcodes that were rejected stay in the table, marked by their status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.lookups import extract_responses, is_transient
from forecourt.plans.store import cut_lineage, path_exists, remove_own_folder
from forecourt.plans.warehouse import Warehouse
from forecourt.sources import tables
from forecourt.streaming.runner import run_to_end, start

#: Parts of the table; a batch rewrites at most those it has postcodes of.
PARTS = 64
_DECISION = ["requested_at", "lookup_id", "status", "City", "country", "region", "canonical"]


def deciding_responses(lookups: DataFrame) -> DataFrame:
    """Per postcode, the deciding response so far (NULL when only transient ones arrived)."""
    r = extract_responses(lookups)
    return r.groupBy("postcode").agg(
        F.max(F.when(~is_transient(), F.struct(*_DECISION))).alias("_d"))


def apply_decisions(wh: Warehouse, decisions: DataFrame, batch_id: int) -> None:
    """Replace the parts of the gazetteer table that hold the batch's postcodes."""
    # The batch as plain rows.  Its stateful plan must run to the end in any case, for its state to be kept.
    new = cut_lineage(decisions.filter("_d is not null").select(
        F.col("postcode").alias("Postcode"), "_d.*", F.pmod(F.xxhash64("postcode"), F.lit(PARTS)).cast("int").alias("part")))
    pending = wh.path(f"_pending/gazetteer-{batch_id}")
    fresh = not path_exists(wh.spark, f"{pending}/_SUCCESS")
    if fresh:
        parts = [r[0] for r in new.select("part").distinct().collect()]
        if not parts:
            return
        stored = wh.read("gazetteer_parts").filter(F.col("part").isin(parts)).select(*new.columns)
        latest = stored.unionByName(new).groupBy("Postcode", "part").agg(F.max(F.struct(*_DECISION)).alias("_d"))
        latest.select("Postcode", "_d.*", "part").write.mode("overwrite").partitionBy("part").parquet(pending)
    wh.replace_partitions("gazetteer_parts", wh.spark.read.parquet(pending))
    if fresh:
        remove_own_folder(wh.spark, pending)


def stored_gazetteer(wh: Warehouse) -> DataFrame:
    """The resolved postcodes of the table that the stream keeps."""
    return wh.read("gazetteer_parts").filter((F.col("status") == 200) & F.col("City").isNotNull()).select(
        "Postcode", "City", "country", "region", "canonical")


def start_gazetteer(wh: Warehouse, lookups: DataFrame, checkpoint: str, available_now: bool = True):
    """Stream lookup responses into the gazetteer table."""
    wh.create_if_absent("gazetteer_parts")
    return start(deciding_responses(lookups), lambda batch, batch_id: apply_decisions(wh, batch, batch_id),
                 checkpoint, output_mode="update", available_now=available_now)


def lookup_stream_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gazetteer from the lookup log read as a stream; return it once caught up."""
    wh = Warehouse.fresh(spark, "gazetteer-stream")
    source = tables.stream_table(spark, data_dir, "postcode_lookups")
    run_to_end(start_gazetteer(wh, source, wh.path("_checkpoints/gazetteer")))
    return stored_gazetteer(wh)
