"""Read tables as streams and apply each micro-batch to a store exactly once."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pointsmith.sources.folder import Folder
from pointsmith.sources.schemas import Table
from pointsmith.sources.store import Commit, Store
from pointsmith.sources.tables import Source

# Target number of micro-batches for processing a small table's backlog.
BACKLOG_BATCHES = 3

# Caps the bytes per batch regardless of backlog size. A larger file is read as its own batch.
MAX_BATCH_BYTES_SETTING = "spark.pointsmith.maxBatchBytes"
_DEFAULT_MAX_BATCH_BYTES = 16 << 30


def read_as_stream(
    source: Source, table: Table, store: Store, batches: int
) -> DataFrame:
    """Stream a table with its declared schema and the column names that jobs use.

    A folder of Parquet files is streamed in place, and files that land there later are picked up.
    Any other table is first staged once as Parquet files in the store's folder.
    """
    folder = source.landing_folder(table) or _stage_replay_files(
        source, table, store, batches
    )
    spark = source.spark
    max_batch_bytes = int(
        spark.conf.get(MAX_BATCH_BYTES_SETTING, str(_DEFAULT_MAX_BATCH_BYTES))
    )
    bytes_per_trigger = min(
        Folder(spark, folder).size() // batches + 1, max_batch_bytes
    )
    reader = spark.readStream.schema(table.schema).option(
        "maxBytesPerTrigger", bytes_per_trigger
    )
    return table.to_job_names(reader.parquet(folder))


def start_stream_to_store(
    stream_df: DataFrame,
    store: Store,
    apply_batch: Callable[[DataFrame, Commit], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``apply_batch`` on each micro-batch, every ``interval`` or, if None, until caught up.

    A batch's writes and its ID are committed atomically. Spark replays a batch if the query stops
    before checkpointing it; the stored batch ID shows whether its writes were already committed.
    """

    def apply_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = store.notes.get("batch_id", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"The checkpoint is at batch {batch_id}, its store at {last_batch_id}."
            )
        if batch_id > last_batch_id:
            with store.commit(batch_id=batch_id) as commit:
                apply_batch(batch_df, commit)
        else:
            # Force evaluation of the replayed batch so that Spark's state store advances.
            batch_df.write.format("noop").mode("append").save()

    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", store.folder.child("_checkpoint"))
        .trigger(**trigger)
        .foreachBatch(apply_batch_once)
        .start()
    )


@contextmanager
def state_partitions(spark: SparkSession, number: int) -> Iterator[None]:
    """Override shuffle partitions so queries started in the block get ``number`` state stores."""
    config_key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(config_key)
    spark.conf.set(config_key, number)
    try:
        yield
    finally:
        spark.conf.set(config_key, previous)


def _stage_replay_files(
    source: Source, table: Table, store: Store, batches: int
) -> str:
    df = source.raw(table)
    replay_key = f"replay_of_{table.name}"
    row_count_key = f"rows_of_{table.name}"
    row_count = df.count()
    if replay_key not in store.notes:
        writer = df.write.option("maxRecordsPerFile", math.ceil(row_count / batches))
        with store.commit(**{row_count_key: row_count}) as commit:
            writer.parquet(commit.attachment_path(replay_key))
    elif row_count != store.notes[row_count_key]:
        raise ValueError(
            f"{table.name} has changed; only a folder of Parquet files is followed."
        )
    return store.folder.child(store.notes[replay_key])
