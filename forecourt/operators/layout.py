"""Dealing rows out to tasks that stay small however large a table grows.

Grouping wide rows that hardly repeat gains nothing before the shuffle and
holds a whole input split in memory.  Rows are therefore dealt out by their
key first and grouped where they land, in tasks of about ``ROWS_PER_TASK`` rows.

Rows dealt out to at most ``DIRECT_TASKS`` tasks go straight to disk; for more
tasks Spark first sorts each input split in memory.  A table that would need
more tasks therefore gets larger ones, up to ``MOST_ROWS_PER_TASK`` rows.
"""

from __future__ import annotations

import heapq
import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.schema import DATE_COLUMN

ROWS_PER_TASK = 250_000
MOST_ROWS_PER_TASK = 2_000_000

# The default of spark.shuffle.sort.bypassMergeThreshold.
DIRECT_TASKS = 200

# Days are numbered modulo this, so dates eleven years apart share their tasks.
DAYS = 4096


def _tasks(rows: DataFrame, n_rows: int) -> int:
    small, large = (-(-n_rows // most) for most in (ROWS_PER_TASK, MOST_ROWS_PER_TASK))
    return max(min(small, DIRECT_TASKS), large, rows.sparkSession.sparkContext.defaultParallelism)


def by_key(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows hash-partitioned by ``keys``; the number of partitions follows the number of rows."""
    return rows.repartition(_tasks(rows, rows.count()), *keys)


def _deal(sizes: dict[int, int], n_tasks: int) -> list[list[int]]:
    """The tasks of each day number such that all get about as many rows; only large days get several."""
    most = max(ROWS_PER_TASK, -(-sum(sizes.values()) // n_tasks))
    loads = [(0, task) for task in range(n_tasks)]
    dealt = [[0]] * DAYS
    for day, n in sorted(sizes.items(), key=lambda size: -size[1]):
        parts = -(-n // most)
        dealt[day] = [heapq.heapreplace(loads, (loads[0][0] + n // parts, loads[0][1]))[1] for _ in range(parts)]
    return dealt


def by_date(rows: DataFrame, sized: DataFrame | None = None) -> DataFrame:
    """Rows with each date's in one task or, if it has many, in a few; equal rows meet.

    ``_task`` is the task a row is dealt to, by its date and a hash of its texts,
    so grouping by whole rows and ``_task`` needs no other shuffle, nor does
    writing a table partitioned by date.  ``sized`` has about as many rows per
    date and is cheaper to count.
    """
    day = F.coalesce(F.pmod(F.unix_date(DATE_COLUMN), F.lit(DAYS)), F.lit(0))
    counted = (rows if sized is None else sized).groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("n")).collect()
    sizes = {r["day"]: r["n"] for r in counted}
    n_tasks = _tasks(rows, sum(sizes.values()))
    tasks = F.get(F.from_json(F.lit(json.dumps(_deal(sizes, n_tasks))), "array<array<int>>"), day)
    own = F.pmod(F.xxhash64("site_id", "address", "postcode"), F.size(tasks)).cast("int")
    return rows.select("*", F.get(tasks, own).alias("_task")).repartitionById(n_tasks, "_task")
