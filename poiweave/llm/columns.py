"""Names for columns that an operator adds for a while beside columns that it doesn't know."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused(name: str, table: DataFrame) -> str:
    """`name`, with as many underscores appended as it takes to differ from all columns of `table`."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name
