"""Reading the input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.schema import FEED_SNAPSHOT_COLUMNS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def price_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine feeds' snapshot rows: feed code plus the eleven snapshot columns."""
    return read_table(spark, data_dir, "price_snapshots").select(*FEED_SNAPSHOT_COLUMNS)


def postcode_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "postcode_directory")


def postcode_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "postcode_lookups")


def feed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_fetches")


def retailer_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retailer_feeds")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path names a folder, on any file system Spark reads."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(files.getFileStatus(at).isDirectory())


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read table ``name`` of ``data_dir`` as a stream of newly landed files.

    The table's schema is taken from the files present now.  A table stored as
    a folder streams that folder, including files that land there later; one
    stored as a single file streams by its name.
    """
    folder = data_dir.rstrip("/")
    path = f"{folder}/{name}.parquet"
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
