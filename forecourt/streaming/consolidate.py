"""Keeping the consolidated history distinct while snapshot rows keep arriving.

The stored table itself is the de-duplication state: each micro-batch is
compared with the rows stored on its dates, and only its distinct rows that
are not among them are appended.  No state store holds the history, so state
does not grow with it, and copies arriving late for old dates are still
recognised.  A replayed batch finds its rows stored and appends nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators import history
from forecourt.plans.warehouse import Warehouse
from forecourt.sources import tables
from forecourt.streaming.runner import run_to_end, start


def add_new_rows(wh: Warehouse, batch: DataFrame) -> None:
    """Append the batch's distinct rows that the consolidated table does not hold yet.

    One shuffle brings equal rows of batch and table together where the new ones are written.
    """
    # At most one value per calendar day: the partitions to compare against.
    dates = [r[0] for r in batch.select("Dateofoccurance").distinct().collect()]
    if dates:
        stored = wh.read("prices").filter(F.col("Dateofoccurance").isin(dates))
        wh.append("prices", history.rows_to_add(batch, stored), grouped=True)


def start_consolidation(wh: Warehouse, snapshots: DataFrame, checkpoint: str,
                        available_now: bool = True):
    """Stream snapshot rows into the consolidated table."""
    wh.create_if_absent("prices")
    return start(snapshots, lambda batch, _id: add_new_rows(wh, batch), checkpoint,
                 available_now=available_now)


def consolidate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the snapshot rows read as a stream; return the table once caught up."""
    wh = Warehouse.fresh(spark, "consolidate-stream")
    source = tables.stream_table(spark, data_dir, "price_snapshots")
    run_to_end(start_consolidation(wh, source, wh.path("_checkpoints/consolidate")))
    return wh.read("prices")
