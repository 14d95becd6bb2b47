"""Exactly-once sinks that write a stream's micro-batches to a keyed table.

Each micro-batch writes the table version matching its batch id and reads only earlier versions. Writes are therefore
idempotent: when Spark replays a batch after a restart or failure, it rewrites the same version.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from folioscope.sources.keyed_table import KeyedTable
from folioscope.sources.workspace import materialize, scratch_scope

Transform = Callable[[DataFrame], DataFrame]
Trigger = Mapping[str, object]

# Process all available data and stop. Pass `{"processingTime": "1 minute"}` to keep running instead.
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}


@dataclass(frozen=True)
class LiveTable:
    """A running query and the table that it maintains."""

    query: StreamingQuery
    table: KeyedTable

    def caught_up(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.table.read()


def open_keyed_table(
    folder: str,
    keys: Sequence[str],
    template_df: DataFrame,
    lookup_keys: Sequence[str] = (),
    name: str = "table",
) -> KeyedTable:
    """Open a streaming job's output table with the schema of `template_df`. It is readable before the first batch."""
    table = KeyedTable(template_df.sparkSession, f"{folder}/{name}", keys, lookup_keys)
    table.declare(template_df.schema)
    return table


def start(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to `process_batch`, checkpointed in `folder`."""

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream_df.sparkSession):
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    return writer.foreachBatch(process_batch_with_cleanup).trigger(**trigger).start()


def maintain_aggregation(
    aggregates: DataFrame, keys: Sequence[str], folder: str, trigger: Trigger
) -> LiveTable:
    """Keep a table in sync with a streaming aggregation by upserting each micro-batch."""
    table = open_keyed_table(folder, keys, aggregates)
    return LiveTable(start(aggregates, folder, table.upsert, trigger), table)


def maintain_from_partial_aggregates(
    partials: DataFrame,
    entity_keys: Sequence[str],
    bucket_column: str,
    finalize: Transform,
    keys: Sequence[str],
    folder: str,
    trigger: Trigger,
) -> LiveTable:
    """Maintain results that depend on an entity's full history, and that a late row can therefore update or retract.

    `partials` is a stateful streaming aggregation by `entity_keys` and `bucket_column`, such as customer and day. Each
    batch upserts its updated partial aggregates into a separate table. `finalize` then receives all partial aggregates
    of the affected entities, and only changed results are written.
    """
    partials_table = open_keyed_table(
        folder, [*entity_keys, bucket_column], partials, entity_keys, "parts"
    )
    table = open_keyed_table(folder, keys, finalize(partials_table.read()), entity_keys)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize(batch_df)
        partials_table.upsert(updates, batch_id)
        entities = updates.select(*entity_keys).distinct()
        table.replace(
            table.read(batch_id, entities),
            finalize(partials_table.read(matching=entities)),
            batch_id,
        )

    return LiveTable(start(partials, folder, process_batch, trigger), table)
