"""Deal rows over tasks by the size of a table, so that a task's memory stays the same as the table grows."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 400_000  # some 100 MB while a task sorts or groups them


def tasks_for(table: DataFrame) -> int:
    """How many tasks the rows of ``table`` need; at least one per core. A stored table is counted from its footers."""
    return max(table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // ROWS_PER_TASK))
