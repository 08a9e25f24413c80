"""Streaming upsert of venue versions into the current-venues table.

Each micro-batch is merged into the same table, and by the same rule, as a
batch load.  A batch that is repeated after a stop changes nothing, so the
stream's checkpoint is all that a restart needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from venuescope.sources.catalog import merge_versions


def start_catalog_upsert(venue_stream: DataFrame, table: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start the upsert stream from a streaming frame of venue rows."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_versions(batch, table)

    writer = venue_stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
