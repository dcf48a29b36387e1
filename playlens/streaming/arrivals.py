"""Streaming Parquet file sources and exactly-once writes to versioned tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from playlens import schemas
from playlens.operators.sizing import decoded_bytes
from playlens.sources import files, scratch
from playlens.sources.tables import Tables
from playlens.sources.versioned import VersionedTable

REPLAY_BATCHES = 3

# Target decoded size of a replay file. On-disk size is a poor estimate of how much data a task has to read.
_REPLAY_FILE_BYTES = 128 * 1024**2

# Keep unbounded state on executor disks, and checkpoint only the changelog after each micro-batch.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SOURCE_OPTIONS = {
    # By default, Spark silently skips files more than a week older than the newest file it has seen.
    "maxFileAge": "36500d",
    # Also decouples the checkpoint from a single base path, so a stream can switch to live files after a replay.
    "recursiveFileLookup": True,
}


@dataclass(frozen=True)
class FileSource:
    """Input directory and ingestion settings for a file stream.

    With a trigger ``interval`` such as ``"1 minute"``, the job keeps polling the directory. Without one, it
    processes the available files and stops; the next run picks up any new files. ``state_partitions`` defaults
    to the number of shuffle partitions and cannot change after the stream's first run.
    """

    folder: str
    files_per_batch: int = 1000
    interval: str | None = None
    state_partitions: int | None = None


def replay_table(
    data: Tables, out: Tables, name: str, num_batches: int = REPLAY_BATCHES
) -> FileSource:
    """Expose a stored table as a file source for a resumable backfill.

    Rows added to the table since the previous replay are appended as new files.
    """
    staging = out.versioned(f"replay/{name}")
    fingerprint = data.fingerprint(name)
    df = data.read(name)
    files_per_batch = max(
        1, math.ceil(decoded_bytes(df) / _REPLAY_FILE_BYTES / num_batches)
    )
    if not staging.is_built_from(fingerprint):
        if staging.exists():
            if not staging.read().exceptAll(df).isEmpty():
                raise ValueError(
                    f"'{name}' has lost or changed rows that were replayed into {out.root} already"
                )
            df = df.exceptAll(staging.read())
        staging.append(
            df.repartition(num_batches * files_per_batch),
            merge_parts=False,
            inputs=fingerprint,
        )
    parts = ",".join(folder.rpartition("/")[2] for folder in staging.folders())
    state_partitions = max(files_per_batch, data.spark.sparkContext.defaultParallelism)
    return FileSource(
        files.join(staging.root, f"{{{parts}}}"),
        files_per_batch,
        state_partitions=state_partitions,
    )


class Stream:
    """A file stream of the ``source`` table for the job ``name``, checkpointed under ``out``."""

    def __init__(
        self,
        name: str,
        source: str,
        data: Tables,
        out: Tables,
        arrivals: FileSource | None,
    ):
        self.arrivals = arrivals or replay_table(data, out, source)
        self.checkpoint = out.path("progress", name)
        reader = data.spark.readStream.schema(schemas.TABLE_SCHEMAS[source]).options(
            **_SOURCE_OPTIONS
        )
        self.rows = reader.option(
            "maxFilesPerTrigger", self.arrivals.files_per_batch
        ).parquet(self.arrivals.folder)

    def run(
        self,
        result_df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        tables: Sequence[VersionedTable],
        mode: str = "append",
        settings: Mapping[str, str] | None = None,
    ) -> None:
        """Call ``write_batch(batch_df, batch_id)`` for each micro-batch of ``result_df``, derived from ``self.rows``.

        After a restart, Spark retries the unfinished batch with the same ID. To stay idempotent, incremental
        writes must record the batch ID and run only if ``is_batch_pending`` is true. Old versions of the output
        ``tables`` are cleaned up after each batch.
        """

        def write_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
            with scratch.short_lived():
                write_batch(batch_df, batch_id)
            for table in tables:
                table.discard_superseded()

        interval = self.arrivals.interval
        writer = result_df.writeStream.outputMode(mode).option(
            "checkpointLocation", self.checkpoint
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        query = self._start(
            writer.foreachBatch(write_and_clean_up), dict(settings or {})
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        spark = result_df.sparkSession
        if not files.find_last_match(
            spark, files.join(self.checkpoint, "offsets", "[0-9]*")
        ):
            # The stream has never received input. Write an empty batch so the output tables exist for readers.
            write_and_clean_up(spark.createDataFrame([], result_df.schema), -1)

    def _start(
        self, writer: DataStreamWriter, settings: dict[str, str]
    ) -> StreamingQuery:
        """Start the query with ``settings``, then restore the session config; the query keeps its own copy."""
        if self.arrivals.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(
                self.arrivals.state_partitions
            )
        conf = self.rows.sparkSession.conf
        original_settings = {key: conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                conf.set(key, value)
            return writer.start()
        finally:
            for key, value in original_settings.items():
                if value is None:
                    conf.unset(key)
                else:
                    conf.set(key, value)


def is_batch_pending(table: VersionedTable, batch_id: int) -> bool:
    """Return whether this batch has yet to be committed to ``table``."""
    return table.notes().get("batch", -math.inf) < batch_id


def add_counts(
    table: VersionedTable, counts: DataFrame, keys: Sequence[str], batch_id: int
) -> None:
    """Idempotently add a batch's counts (all non-key columns) to a small table of running totals."""
    if not is_batch_pending(table, batch_id):
        return
    if table.exists():
        sum_exprs = [
            F.sum(name).alias(name) for name in counts.columns if name not in keys
        ]
        counts = table.read().unionByName(counts).groupBy(*keys).agg(*sum_exprs)
    table.replace(counts, batch=batch_id)
