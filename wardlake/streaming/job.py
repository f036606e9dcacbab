"""Shared streaming infrastructure: file source, checkpointing and one commit per micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardlake.operators.scratch import materialize, scratch_scope
from wardlake.session import session_settings
from wardlake.sources import Change, Database, Extract
from wardlake.sources.extract import file_of
from wardlake.sources.folder import Folder
from wardlake.writes.deliveries import open_synced_database

StageBatch = Callable[[Database, DataFrame], list[Change]]

# Results written in complete output mode are small, so a few state store partitions are enough.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}

# Defaults that the session can override: keep keyed state on disk instead of the heap, and merge a
# hot key's sessions before the shuffle.
KEYED_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Operator name for session windows in Spark's state metadata.
SESSION_WINDOW_OPERATOR = "sessionWindowStateStoreSaveExec"


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a stream. By default it processes all available files and stops.

    With an ``interval``, such as '1 minute', it polls for new files until stopped.
    """

    files_per_batch: int = 10_000
    interval: str | None = None


AVAILABLE_NOW = Pace()


class StreamJob:
    """Streams files from an extract into a database, which also stores the checkpoint."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        extract_dir: str,
        database_dir: str | None,
        pace: Pace,
    ):
        self.name = name
        self.pace = pace
        self.extract = Extract(spark, extract_dir)
        self.db = Database.over(self.extract, database_dir)
        self._checkpoint = f"{self.db.folder}/_checkpoints/{name}"

    def keep_constant(self, **parameters: int) -> None:
        """Persist the parameters on the first run and raise if a later run uses different values."""
        metadata_key = f"stream.{self.name}.parameters"
        if metadata_key not in self.db.notes:
            self.db.publish([], {metadata_key: parameters})
        elif self.db.notes[metadata_key] != parameters:
            raise ValueError(
                f"{self.name} was started with {self.db.notes[metadata_key]}"
            )

    def follow(self, file: str) -> DataFrame:
        return self.extract.stream(file, self.pace.files_per_batch)

    def run(
        self,
        stream_df: DataFrame,
        stage_batch: StageBatch,
        lookup_tables: Collection[str] = (),
        output_mode: str = "append",
    ) -> Database:
        """Commit each micro-batch's changes atomically and return the resulting database.

        Spark replays the last micro-batch after a crash, so ``stage_batch`` must be
        idempotent. New deliveries for ``lookup_tables`` are ingested before each
        micro-batch.
        """

        def process_batch(batch: DataFrame, _batch_id: int) -> None:
            db = open_synced_database(
                self.extract, self.db.folder, set(map(file_of, lookup_tables))
            )
            with scratch_scope():
                if changes := stage_batch(db, batch):
                    db.publish(changes)

        settings = SMALL_STATE_SETTINGS if output_mode == "complete" else {}
        return self._run(stream_df, process_batch, output_mode, settings)

    def run_stateful(self, stream_df: DataFrame, stage_batch: StageBatch) -> Database:
        """Like ``run``, but for the output of operators with keyed state in Spark's state store.

        Each micro-batch is evaluated exactly once, because evaluation commits the state. The batch ID
        is committed with the changes, so a replayed micro-batch is not staged again.
        """

        @scratch_scope()
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            batch = materialize(batch)
            db = Database(self.db.spark, self.db.folder)
            metadata_key = f"stream.{self.name}.batch"
            if batch_id > db.notes.get(metadata_key, -1) and (
                changes := stage_batch(db, batch)
            ):
                db.publish(changes, {metadata_key: batch_id})

        settings = {
            key: self.db.spark.conf.get(key, default)
            for key, default in KEYED_STATE_SETTINGS.items()
        }
        return self._run(stream_df, process_batch, "append", settings)

    def state_of(self, operator_name: str) -> DataFrame | None:
        """Return a stateful operator's latest state values, or None before the first micro-batch."""
        spark = self.db.spark
        if not Folder(spark, self._checkpoint).has("state"):
            return None
        operators = spark.read.format("state-metadata").load(self._checkpoint)
        operator_id = (
            operators.filter(operators.operatorName == operator_name).first().operatorId
        )
        reader = spark.read.format("statestore").option("operatorId", operator_id)
        return reader.load(self._checkpoint).select("value.*")

    def _run(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_mode: str,
        settings: Mapping[str, str],
    ) -> Database:
        interval = self.pace.interval
        writer = (
            stream_df.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", self._checkpoint)
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        with session_settings(self.db.spark, settings):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return Database(self.db.spark, self.db.folder)
