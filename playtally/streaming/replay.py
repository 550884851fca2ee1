"""Replay a topic's history in arrival order.

Processing history as a single backlog hides the effects of late records and restarts. To reproduce what a
processor would have done at the time, the records are fed to it in successive batches, called deliveries.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playtally.functions import clock
from playtally.functions.keys import cache_key
from playtally.rules import PROCESSOR_KEY_PREFIX
from playtally.schemas import DAILY_KEY
from playtally.sources import layouts
from playtally.sources.cache_table import CacheTable
from playtally.sources.keyed_table import KeyedTable
from playtally.sources.scratch import materialize, create_scratch_folder
from playtally.sources.topic import read_topic
from playtally.streaming.processors import final_processor, running_processor
from playtally.streaming.runtime import DISABLE_NO_DATA_BATCHES, run_flows, started

# Small row groups let many tasks read a delivery in parallel even when it has few files.
_ROW_GROUP_BYTES = 4 * 2**20


class TopicReplay:
    """A scratch topic that receives the given records in batches, ordered by the integer ``delivery`` column."""

    def __init__(self, records: DataFrame, delivery: Column) -> None:
        scratch_dir = create_scratch_folder(records.sparkSession, "replay")
        self._waiting = scratch_dir / "waiting"
        self._delivered = scratch_dir / "delivered"
        self._delivered.make_folder()
        writer = records.withColumn("delivery", delivery).write.option(
            "parquet.block.size", _ROW_GROUP_BYTES
        )
        writer.partitionBy("delivery").parquet(self._waiting.path)
        partition_names = (
            name for name in self._waiting.names() if name.startswith("delivery=")
        )
        self.deliveries = sorted(
            int(name.removeprefix("delivery=")) for name in partition_names
        )
        self.topic = (self._delivered / "*").path
        self.progress = (scratch_dir / "progress").path

    def deliver(self, delivery_id: int) -> None:
        """Publish one of the ``deliveries`` to ``topic``."""
        (self._waiting / f"delivery={delivery_id}").move_to(
            self._delivered / str(delivery_id)
        )

    def wait_for(self, query: StreamingQuery) -> None:
        """Block until a long-running query has completed a micro-batch for every delivery so far."""
        delivered_count = len(self._delivered.names())
        while (
            sum(batch.numInputRows > 0 for batch in query.recentProgress)
            < delivered_count
        ):
            query.processAllAvailable()
            if not query.isActive:
                raise RuntimeError(
                    "the stream was stopped before it had taken all deliveries"
                )


def replay_by_day(spark: SparkSession, topic: str, table: str) -> KeyedTable:
    """Run the final processor with one delivery per arrival date, dropping records behind the watermark."""
    replay = TopicReplay(
        read_topic(spark, topic), F.unix_date(clock.date_of("record_time"))
    )
    for delivery_id in replay.deliveries:
        replay.deliver(delivery_id)
        flows = final_processor(spark, replay.topic, table)
        if delivery_id != replay.deliveries[-1]:
            # Skip the no-data batch: the next delivery follows immediately and emits the days this one closes.
            flows = [flow.with_settings(DISABLE_NO_DATA_BATCHES) for flow in flows]
        run_flows(flows, replay.progress)
    return KeyedTable(spark, table, layouts.DAILY)


def simulate_restart(
    spark: SparkSession, topic: str, table: str, hours_before_end: int = 72
) -> DataFrame:
    """Stop the running processor ``hours_before_end`` hours before the topic ends and restart it from its checkpoint.

    Returns each key's ``minutes_at_stop`` alongside its final count.
    """
    records = read_topic(spark, topic)
    stop_time = clock.shift(
        records.agg(F.max("record_time")).scalar(), -timedelta(hours=hours_before_end)
    )
    replay = TopicReplay(
        records, F.when(F.col("record_time") < stop_time, 1).otherwise(2)
    )
    daily = KeyedTable(spark, table, layouts.DAILY)
    snapshot = daily.read(dates=[])
    for delivery_id in replay.deliveries:
        replay.deliver(delivery_id)
        run_flows(running_processor(spark, replay.topic, table), replay.progress)
        if delivery_id == 1:
            snapshot = materialize(daily.read(), "counts-at-stop")
    counts_at_stop = snapshot.select(
        *DAILY_KEY, F.col("distinct_minutes").alias("minutes_at_stop")
    )
    return (
        daily.read()
        .join(counts_at_stop, DAILY_KEY, "left")
        .select(*DAILY_KEY, "minutes_at_stop", "distinct_minutes")
    )


class _InterruptedCache(CacheTable):
    """A cache whose writes fail while ``is_down`` is set."""

    is_down = False

    def put(self, entries: DataFrame, version: str | None = None) -> None:
        if self.is_down:
            raise ConnectionError("the cache is switched off for a rehearsal")
        super().put(entries, version)


def simulate_cache_outage(
    spark: SparkSession,
    topic: str,
    table: str,
    cache: str,
    hours_before_end: int = 48,
    hours_down: int = 24,
) -> DataFrame:
    """Simulate a cache outage before the topic ends, without restarting the running processor.

    Returns each key's final count alongside its ``cached_minutes``, showing which entries are left stale or missing.
    """
    records = read_topic(spark, topic)
    outage_start = clock.shift(
        records.agg(F.max("record_time")).scalar(), -timedelta(hours=hours_before_end)
    )
    record_time = F.col("record_time")
    before = 1
    during = 2
    after = 3
    outage_end = clock.shift(outage_start, timedelta(hours=hours_down))
    replay = TopicReplay(
        records,
        F.when(record_time < outage_start, before)
        .when(record_time < outage_end, during)
        .otherwise(after),
    )
    cache_table = _InterruptedCache(spark, cache)
    with started(
        running_processor(spark, replay.topic, table, cache_table),
        replay.progress,
        "0 seconds",
    ) as (query,):
        for delivery_id in replay.deliveries:
            cache_table.is_down = delivery_id == during
            replay.deliver(delivery_id)
            replay.wait_for(query)
    cached = cache_table.read().select(
        "cache_key", F.col("cache_value").try_cast("bigint").alias("cached_minutes")
    )
    counts = (
        KeyedTable(spark, table, layouts.DAILY)
        .read()
        .withColumn("cache_key", cache_key(PROCESSOR_KEY_PREFIX))
    )
    return counts.join(cached, "cache_key", "left").select(
        *DAILY_KEY, "distinct_minutes", "cached_minutes"
    )
