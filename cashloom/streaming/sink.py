"""Streaming sink that commits each micro-batch to a table store exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cashloom.sources.filesystem import join
from cashloom.sources.store import Batch, TableStore, Version, Writes
from cashloom.sources.workspace import scratch_space


def start(
    stream: DataFrame,
    store: TableStore,
    name: str,
    build_writes: Callable[[DataFrame, Version], Writes],
    interval: str | None = None,
    stateful: bool = False,
) -> StreamingQuery:
    """Start a query that commits ``build_writes(micro-batch, latest version)`` to the store.

    The query triggers every ``interval``, such as ``"5 minutes"``. Without one, it processes all
    available data and stops. Offsets are checkpointed alongside the tables. A batch that Spark
    replays after a restart is detected by its id and not committed again. Set ``stateful`` for
    aggregations, which run in update mode and emit only the groups that changed.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = Batch(name, batch_id)
        latest = store.latest()
        if not latest.holds(batch):
            with scratch_space(store.spark):
                latest.commit(build_writes(batch_df, latest), batch)
        elif stateful:
            # Spark saves the aggregation's state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    writer = stream.writeStream.foreachBatch(commit_batch).outputMode(
        "update" if stateful else "append"
    )
    writer = writer.option("checkpointLocation", join(store.root, "_streams", name))
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start()
