"""Parquet tables under one root folder, and the writes the jobs need.

Tables are plain Parquet datasets, partitioned by date where the rows carry
one.  There is no transactional table format, so:

* a daily load appends new files (``append``);
* rebuilding one date overwrites only that date's folder (``replace_partition``),
  which also empties the date when the new rows are none;
* changing some dates of a table in place (the purge) uses a dynamic
  partition overwrite, which stages the new files and swaps each date's
  folder at commit;
* rewriting a whole table from itself (backfill, gazetteer upkeep) first
  writes the new rows as a staging table in the shared checkpoint folder,
  then overwrites the table from it, and removes the staging table after
  success (``rewrite``).

Staging data and stream checkpoints go below ``spark.checkpoint.dir``, which
the cluster names; jobs read it from the session.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Files of one date hold each station once, so texts hardly repeat and the default codec gains little.
COMPRESSION = "zstd"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required.  A local session (master
    ``local[...]``) without it gets a fresh temporary folder, since there the
    only executor is the local machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder shared by the cluster"
            )
        root = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="forecourt-checkpoints-"))
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use ``default`` as checkpoint folder when the session names none; return the folder."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not current:
        spark.conf.set("spark.checkpoint.dir", default)
        spark.sparkContext.setCheckpointDir(default)
        current = default
    return current.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return a DataFrame reading it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder below the checkpoint folder."""
    return f"{checkpoint_root(spark)}/forecourt/{purpose}-{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that this process created in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def for_write(rows: DataFrame, partition_by: list[str]) -> DataFrame:
    """Group rows for writing: each partition value goes to as few tasks as its size needs.

    The rebalance hint shuffles by the partition columns and lets adaptive
    execution split a large value over several tasks and merge small ones,
    so a date is written as a few files of the advisory size rather than
    one small file per task.
    """
    return rows.hint("rebalance", *partition_by)


class TableStore:
    """Named Parquet tables below ``root``.

    ``schemas`` maps a table name to its DDL and partition columns; reading
    a table uses that schema, so a column added later reads as NULL in old
    files.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict[str, tuple[str, list[str]]] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def declare(self, name: str, ddl: str, partition_by: list[str] | None = None) -> None:
        self._schemas[name] = (ddl, list(partition_by or []))

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def create_if_absent(self, name: str) -> None:
        """Create an empty typed table; an existing table is left alone."""
        ddl, parts = self._schemas[name]
        empty = self.spark.createDataFrame([], ddl)
        empty.write.mode("ignore").partitionBy(*parts).parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        ddl, _ = self._schemas[name]
        if not self.exists(name):
            return self.spark.createDataFrame([], ddl)
        return self.spark.read.schema(ddl).parquet(self.path(name))

    def append(self, name: str, rows: DataFrame, grouped: bool = False) -> None:
        """Append rows, matching columns by name; duplicates are kept.  ``grouped``: see ``overwrite``."""
        ddl, parts = self._schemas[name]
        cols = [f.name for f in self.spark.createDataFrame([], ddl).schema.fields]
        rows = rows.select(*cols)
        (rows if grouped else for_write(rows, parts)).write.mode("append").partitionBy(*parts).parquet(
            self.path(name), compression=COMPRESSION)

    def replace_partition(self, name: str, column: str, value: _dt.date, rows: DataFrame) -> None:
        """Overwrite the folder of one partition value with ``rows`` (possibly none).

        Other partitions are not touched.  ``rows`` must not read this
        partition itself; stage it first if it does.
        """
        ddl, parts = self._schemas[name]
        cols = [f.name for f in self.spark.createDataFrame([], ddl).schema.fields]
        data_cols = [c for c in cols if c not in parts]
        target = f"{self.path(name)}/{column}={value.isoformat()}"
        for_write(rows.select(*data_cols), []).write.mode("overwrite").parquet(target)

    def replace_partitions(self, name: str, rows: DataFrame) -> None:
        """Overwrite only the partitions that ``rows`` has; each one's folder is swapped at commit."""
        _, parts = self._schemas[name]
        for_write(rows.select(*self.columns(name)), parts).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(self.path(name))

    def overwrite(self, name: str, rows: DataFrame, grouped: bool = False) -> None:
        """Replace the whole table with ``rows`` (which must not read the table).

        ``grouped`` rows already lie together by partition value and are
        written where they are.
        """
        ddl, parts = self._schemas[name]
        cols = [f.name for f in self.spark.createDataFrame([], ddl).schema.fields]
        rows = rows.select(*cols)
        (rows if grouped else for_write(rows, parts)).write.mode("overwrite").partitionBy(*parts).parquet(
            self.path(name), compression=COMPRESSION)

    def rewrite(self, name: str, change: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the table with ``change(table)``, staged through the checkpoint folder.

        Partitions left without rows disappear.  The staging table is removed
        only after the overwrite succeeded.
        """
        ddl, parts = self._schemas[name]
        staging = scratch_path(self.spark, f"staging-{name}")
        for_write(change(self.read(name)), parts).write.mode("overwrite").partitionBy(
            *parts).parquet(staging)
        self.overwrite(name, self.spark.read.schema(ddl).parquet(staging))
        remove_own_folder(self.spark, staging)

    def columns(self, name: str) -> list[str]:
        ddl, _ = self._schemas[name]
        return [f.name for f in self.spark.createDataFrame([], ddl).schema.fields]

    def ensure_column(self, name: str, column: str, type_ddl: str) -> bool:
        """Add ``column`` to the table's schema if absent; rows stored before read NULL.

        Parquet files written before the change simply lack the column, so no
        data is rewritten.  Returns True when the column was added.
        """
        if column in self.columns(name):
            return False
        ddl, parts = self._schemas[name]
        data = [c for c in ddl.split(", ") if c.split(" ", 1)[0] not in parts]
        keys = [c for c in ddl.split(", ") if c.split(" ", 1)[0] in parts]
        self._schemas[name] = (", ".join(data + [f"{column} {type_ddl}"] + keys), parts)
        return True

    def backfill(self, name: str, column: str, value) -> None:
        """Set ``column`` to ``value`` on every row (no condition), by a staged rewrite."""
        ddl, _ = self._schemas[name]
        dtype = self.spark.createDataFrame([], ddl).schema[column].dataType
        self.rewrite(name, lambda df: df.withColumn(column, F.lit(value).cast(dtype)))
