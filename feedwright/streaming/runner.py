"""Write a stream to multiple tables using a single checkpoint."""

import logging
import time
from collections.abc import Callable, Mapping
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedwright.execution import run_concurrently
from feedwright.filesystem import Folder
from feedwright.scratch import cached

BatchWriter = Callable[[DataFrame, int], None]

# Exceptions that Hadoop file systems raise for failures that are usually transient.
_TRANSIENT_CAUSES = (
    "ConnectException",
    "ConnectTimeoutException",
    "NoRouteToHostException",
    "RetriableException",
    "SafeModeException",
    "SocketException",
    "SocketTimeoutException",
    "ThrottledException",
)

_logger = logging.getLogger(__name__)


def is_transient(error: Exception) -> bool:
    return isinstance(error, ConnectionError | TimeoutError) or any(
        cause in str(error) for cause in _TRANSIENT_CAUSES
    )


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location, trigger interval and retry policy for a streaming job.

    Without an `interval`, such as "10 seconds", the job processes the available data and then stops. On transient
    failures, a write is attempted up to `attempts` times with exponential backoff. Any other failure stops
    the job; restarting it with the same checkpoint resumes from the interrupted batch.
    """

    checkpoint: str
    interval: str | None = None
    attempts: int = 5
    first_pause_seconds: float = 1.0

    def start(
        self,
        stream: DataFrame,
        writers: Mapping[str, BatchWriter],
        output_mode: str = "append",
        concurrently: bool = False,
        prepare: Callable[[DataFrame], DataFrame] | None = None,
    ) -> StreamingQuery:
        """Compute each batch once and pass it to every named writer, sequentially or `concurrently`.

        `prepare` transforms the batch before writing, for operations that a streaming plan does not support.

        Each writer's progress is recorded in the checkpoint directory, so a replayed batch skips completed writers.
        A crash between a write and its progress commit repeats that write, so delivery is at least once.
        """
        progress_dir = Folder(stream.sparkSession, f"{self.checkpoint}/writers")
        committed_batch_ids = {name: progress_dir.read_number(name) for name in writers}

        def write_and_commit(name: str, batch: DataFrame, batch_id: int) -> None:
            self._persevere(name, writers[name], batch, batch_id)
            progress_dir.write_number(name, batch_id)

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            batch = prepare(batch) if prepare else batch
            pending_writes = [
                partial(write_and_commit, name, batch, batch_id)
                for name in writers
                if committed_batch_ids[name] != batch_id
            ]
            with cached(batch) if len(pending_writes) > 1 else nullcontext():
                if concurrently or not pending_writes:
                    # Populate the cache before concurrent writers race to do so. With no pending writes, this lets
                    # upstream stateful operators commit their state, which they do only when the batch is consumed.
                    batch.write.format("noop").mode("append").save()
                    run_concurrently(batch.sparkSession, pending_writes)
                else:
                    for write in pending_writes:
                        write()

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .foreachBatch(write_batch)
            .start()
        )

    def _persevere(
        self, name: str, write: BatchWriter, batch: DataFrame, batch_id: int
    ) -> None:
        for attempt in range(1, self.attempts + 1):
            try:
                return write(batch, batch_id)
            except Exception as error:
                if attempt == self.attempts or not is_transient(error):
                    raise
                _logger.warning(
                    "writing %s of batch %d failed and will be tried again: %s",
                    name,
                    batch_id,
                    error,
                )
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
