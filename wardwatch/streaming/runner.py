"""Starting and finishing streaming queries."""
from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_until_caught_up(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything available now in one or more micro-batches, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def start_periodic(writer: DataStreamWriter, interval: str) -> StreamingQuery:
    """Run a micro-batch every ``interval`` (e.g. '10 minutes') until stopped."""
    return writer.trigger(processingTime=interval).start()
