"""A micro-batch sink that keeps a stored table current, exactly once.

Streaming aggregations in update mode emit, per micro-batch, the full new
value of every changed key. The sink merges those rows into the stored table,
whose rows are totals and not the stream's own, and publishes the whole table.
Refreshes are numbered by micro-batch: one replayed after a failure finds its
result in place and is skipped, so nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerloom.sources.store import StoredTable


def upsert_sink(
    table: StoredTable, transform: Callable[[DataFrame], DataFrame] | None = None
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function merging each batch's changed keys into ``table``.

    ``transform`` shapes the batch rows first; it may add a boolean
    ``_deleted`` column marking keys to remove rather than replace.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        # Number 0 is what the table started from.
        table.merge(transform(batch) if transform else batch, batch_id + 1)

    return write
