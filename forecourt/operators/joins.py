"""Join keys for large tables whose key is often NULL."""

from __future__ import annotations

from pyspark.sql import functions as F


def spread_null_key(key: str, *row_cols: str):
    """A join key that never sends NULL keys to one task.

    A NULL key is replaced by a value that no lookup table holds (it starts
    with U+0000) and that differs from row to row (a hash of ``row_cols``),
    so NULL-key rows stay unmatched, as in an equi-join, but spread evenly
    over the shuffle partitions instead of piling up in one.
    """
    salt = F.concat(F.lit("\u0000"), F.xxhash64(*row_cols).cast("string"))
    return F.coalesce(F.col(key), salt)
