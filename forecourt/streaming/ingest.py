"""Loading feed documents as they land in the fetch log.

Each micro-batch is loaded exactly like a backfill run over those fetches:
a document already stored for its run date is skipped, so a later fetch of
the same document adds nothing and a replayed batch stores nothing twice.
Documents that cannot be loaded are added to the quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans.ingest import ingest_documents
from forecourt.plans.store import cut_lineage
from forecourt.plans.warehouse import Warehouse
from forecourt.sources import tables
from forecourt.streaming.runner import run_to_end, start


def start_ingest(wh: Warehouse, fetches: DataFrame, feeds: DataFrame, checkpoint: str,
                 prior: DataFrame | None = None, available_now: bool = True):
    """Stream fetch-log rows into the snapshot tables."""
    def handle(batch: DataFrame, _batch_id: int) -> None:
        # Written once to the checkpoint folder, so the load runs as an adaptive batch job.
        ingest_documents(wh, cut_lineage(batch), feeds, prior=prior, incremental_quarantine=True)

    return start(fetches, handle, checkpoint, available_now=available_now)


def ingest_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fetch log read as a stream; return every snapshot row stored once caught up."""
    wh = Warehouse.fresh(spark, "ingest-stream")
    source = tables.stream_table(spark, data_dir, "feed_fetches")
    run_to_end(start_ingest(wh, source, tables.retailer_feeds(spark, data_dir),
                            wh.path("_checkpoints/ingest"),
                            prior=tables.price_snapshots(spark, data_dir)))
    return wh.snapshot_rows()
