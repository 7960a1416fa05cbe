"""Connected components of a graph whose links lie in a DataFrame."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.plans.store import cut_lineage

#: Links that one task connects by itself; more are dealt to more tasks.
PARTITION = 1 << 19


def _forest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node of a task's links with the smallest node that these links reach from it."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    links = pa.Table.from_batches(batches)
    ids = pa.concat_arrays([*links["a"].chunks, *links["b"].chunks])
    _, first, ends = np.unique(ids.to_numpy(zero_copy_only=False), return_index=True, return_inverse=True)
    a, b = ends.reshape(2, -1)
    least = np.arange(len(first))
    while not np.array_equal(least[a], least[b]):
        x, y = least[a], least[b]
        np.minimum.at(least, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(least, least[least]):
            least = least[least]
    yield pa.RecordBatch.from_arrays([ids.take(pa.array(first)), ids.take(pa.array(first[least]))], names=["a", "b"])


def _stars(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to its smallest neighbour.

    With ``larger_only`` only neighbours above the node move (it keeps the
    rest); otherwise the links point downwards already and all of them move.
    """
    sides = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger_only else links
    least = sides.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = sides.join(least, "a")
    if larger_only:
        moved = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b"))
        )
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that has a link; component is the smallest node reachable.

    ``links`` has two columns of ids, numbers or texts, in any order and
    direction; rows with a null or with the same id twice link nothing.  Each
    task first connects its own links.  If there are too many for one task,
    neighbours are then moved to their smallest known neighbour, for larger
    ones and for all, and so on until nothing changes: a number of steps that
    grows with the logarithm of the graph, each with a pair of joins whose
    lineage is cut in the checkpoint folder.
    """
    x, y = (F.col(f"`{c}`") for c in links.columns[:2])
    now = cut_lineage(links.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).where("a > b").distinct())
    state = None
    while True:
        found = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct()
            )
        state = found
        tasks = 1 + found[0] // PARTITION
        connected = now.coalesce(tasks).mapInArrow(_forest, now.schema)
        if tasks == 1:
            return connected.toDF("node", "component")
        now = cut_lineage(_stars(_stars(connected.where("a > b"), True), False))
