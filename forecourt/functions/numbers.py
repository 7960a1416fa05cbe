"""Numbers that arrive as JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number, optionally signed, with an optional exponent and
# surrounding white space.  JSON number tokens and quoted numbers both match;
# 'n/a', '', 'true', 'NaN' and nested JSON text do not.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def json_number(leaf: Column | str) -> Column:
    """Double value of a JSON leaf read as text; NULL for anything else."""
    c = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.when(c.rlike(DECIMAL_PATTERN), F.trim(c).try_cast("double"))
