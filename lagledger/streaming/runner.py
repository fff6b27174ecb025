"""Run a streaming query with a ``foreachBatch`` handler."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame

from lagledger.files import SharedPath
from lagledger.sinks.scratch import short_lived_tables
from lagledger.sources.folder import StreamingSource


def run_stream(
    stream_source: StreamingSource,
    stream_df: DataFrame,
    output_dir: SharedPath,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> None:
    """Call ``process_batch`` with each micro-batch read from ``stream_source`` and its ID, and checkpoint progress.

    After a restart, an unfinished batch is replayed with the same rows and ID, so the handler must be idempotent.
    Only filters and projections on ``stream_df`` are pushed down to the scan, not those applied to a micro-batch.
    """
    batch_counter = count()

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        # An availableNow run has selected all its files by the first batch, so later batches need no new listing.
        if every or next(batch_counter) == 0:
            stream_source.check_new_files()
        with short_lived_tables(output_dir.spark):
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.foreachBatch(process_batch_with_cleanup)
    writer = writer.option("checkpointLocation", str(output_dir / "progress"))
    query = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
