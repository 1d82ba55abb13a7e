"""Names for columns that an operator needs only for a moment."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spare_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added while ``docs`` has such a column."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name
