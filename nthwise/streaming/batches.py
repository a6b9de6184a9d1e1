"""Apply micro-batches to a store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from nthwise.plans.workspace import scratch_scope
from nthwise.sources.store import TableStore


def make_store_writer(
    stream: DataFrame, store: TableStore, update: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Create a writer that calls ``update(batch_df)`` in one store transaction per micro-batch.

    The transaction records the batch ID, which makes retries idempotent: a batch that Spark replays after a
    failure either committed nothing or is already committed and is skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.refresh()
        if batch_id <= store.last_batch:
            # Upstream stateful operators only save their state when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(), store.transaction(batch=batch_id):
            update(batch_df)

    return stream.writeStream.option(
        "checkpointLocation", f"{store.path}/checkpoint"
    ).foreachBatch(process_batch)


def run_available_now(*writers: DataStreamWriter) -> None:
    """Run the queries concurrently until all available input is processed. On failure, all queries are stopped."""
    with ExitStack() as stack:
        queries = []
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
            stack.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()
