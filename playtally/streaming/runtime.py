"""Start, await and stop a job's streaming queries."""

import logging
import posixpath
import threading
import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
    listener,
)

from playtally.functions.clock import to_instant
from playtally.session import is_single_process, session_settings, shuffle_partitions
from playtally.sources.files import Location

log = logging.getLogger(__name__)

# RocksDB keeps state on disk so it can exceed the heap; changelog checkpointing uploads only each batch's changes.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Whether a watermark advance triggers an immediate no-data batch or takes effect in the next batch with data.
ENABLE_NO_DATA_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "true"}
DISABLE_NO_DATA_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
# To support chained stateful operators, Spark filters late rows using the previous batch's watermark.
# A single operator does not need that lag.
SINGLE_STATEFUL_OPERATOR = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}

_POLL_SECONDS = 0.05
_STOP_CHECK_SECONDS = 2
_STOP_REQUESTS = "stop_requests"


@dataclass(frozen=True)
class Flow:
    """A streaming query that is ready to start. ``name`` is its subdirectory in the job's checkpoint directory.

    ``on_start`` is called with that subdirectory's path before the first batch of each run.
    """

    name: str
    spark: SparkSession
    writer: DataStreamWriter
    settings: Mapping[str, str] = field(default_factory=dict)
    on_start: Callable[[str], None] | None = None

    def with_settings(self, settings: Mapping[str, str]) -> "Flow":
        """Return a copy of this flow with the given settings overridden."""
        return replace(self, settings={**self.settings, **settings})


def build_batch_flow(
    name: str,
    stream: DataFrame,
    write_fn: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    settings: Mapping[str, str] = DISABLE_NO_DATA_BATCHES,
    on_start: Callable[[str], None] | None = None,
) -> Flow:
    """Build a flow that passes each micro-batch and its ID to ``write_fn``, which must tolerate replays."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Stateful streams disable adaptive query execution, but the per-batch joins and writes rely on it.
        with session_settings(
            batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            write_fn(batch, batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    return Flow(name, stream.sparkSession, writer, settings, on_start)


def with_watermark(
    stream: DataFrame, time_col: str, delay: str, watermark_col: str = "stream_time"
) -> DataFrame:
    """Add a timezone-aware copy of a timestamp column and define the watermark on it.

    A new stream's watermark starts at the Unix epoch, so earlier timestamps (e.g. from a reset device clock)
    would be late even in the first batch. The copy clamps them to one second after the epoch.
    """
    min_timestamp = F.timestamp_seconds(F.lit(1))
    return stream.withColumn(
        watermark_col, F.greatest(to_instant(time_col), min_timestamp)
    ).withWatermark(watermark_col, delay)


class ProgressLogger(StreamingQueryListener):
    """Logs one line for each micro-batch, as a warning if late input was dropped."""

    def onQueryStarted(self, event: listener.QueryStartedEvent) -> None:
        log.info("stream %s started", event.id)

    def onQueryProgress(self, event: listener.QueryProgressEvent) -> None:
        progress = event.progress
        late_rows = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        metrics = f"{progress.numInputRows} rows in {progress.batchDuration} ms, {late_rows} dropped as late after combining"
        log.log(
            logging.WARNING if late_rows else logging.INFO,
            "stream %s, batch %d: %s",
            progress.id,
            progress.batchId,
            metrics,
        )

    def onQueryTerminated(self, event: listener.QueryTerminatedEvent) -> None:
        log.info("stream %s ended", event.id)


def _start_query(flow: Flow, progress: str, every: str | None) -> StreamingQuery:
    spark = flow.spark
    settings = {
        name: value
        for name, value in STATE_DEFAULTS.items()
        if spark.conf.get(name, None) is None
    }
    if is_single_process(spark):
        # Each partition commits a state store per batch, so having more partitions than threads only adds overhead.
        num_partitions = min(
            shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        settings["spark.sql.shuffle.partitions"] = str(num_partitions)
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    checkpoint_dir = posixpath.join(progress, flow.name)
    if flow.on_start:
        flow.on_start(checkpoint_dir)
    with session_settings(spark, {**settings, **flow.settings}):
        return (
            flow.writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


def _stop_after_batch(query: StreamingQuery) -> None:
    """Stop a query gracefully after its current batch; stopping immediately would interrupt that batch's write."""

    def get_last_progress_time() -> str | None:
        return query.lastProgress and query.lastProgress.timestamp

    initial_progress_time = get_last_progress_time()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_last_progress_time() == initial_progress_time
    ):
        time.sleep(_POLL_SECONDS)
    query.stop()


@contextmanager
def started(
    flows: Sequence[Flow], progress: str, every: str | None
) -> Iterator[list[StreamingQuery]]:
    """Start the flows and yield their queries. On exit, stop each query after its current batch."""
    with ExitStack() as stack:
        queries = []
        for flow in flows:
            queries.append(_start_query(flow, progress, every))
            stack.callback(_stop_after_batch, queries[-1])
        yield queries


def request_stop(spark: SparkSession, progress: str) -> None:
    """Write a marker file that signals the stream using this checkpoint directory to stop, wherever it runs."""
    (Location(spark, progress) / _STOP_REQUESTS / uuid.uuid4().hex).touch()


def run_flows(
    flows: Sequence[Flow],
    progress: str,
    every: str | None = None,
    stop: threading.Event | None = None,
) -> None:
    """Run flows concurrently, resuming from the checkpoints under ``progress``.

    By default they process all available data in one micro-batch and terminate. If ``every`` sets a trigger
    interval, such as ``"1 minute"``, they run until ``stop`` is set or ``request_stop`` is called. If one fails,
    all are stopped and its error is raised.
    """
    stop = stop or threading.Event()
    stop_requests = Location(flows[0].spark, progress) / _STOP_REQUESTS
    existing_requests = stop_requests.names()
    with started(flows, progress, every) as active_queries:
        while active_queries := [
            query
            for query in active_queries
            if not query.awaitTermination(_POLL_SECONDS)
        ]:
            if every and (
                stop.wait(_STOP_CHECK_SECONDS)
                or stop_requests.names() != existing_requests
            ):
                break
