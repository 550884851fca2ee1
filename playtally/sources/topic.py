"""Read and write the event topic, backed by either Kafka or Parquet files.

A location of the form ``kafka://host:port[,host:port]/topic`` identifies a Kafka topic and requires Spark's
Kafka connector on the classpath. Additional connector options can be passed as a query string. Any other
location is treated as a path. Both backends return the ``schemas.TOPIC_RECORDS`` schema.
"""

import posixpath
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally import schemas
from playtally.functions.clock import MILLISECOND, truncate_time, from_instant
from playtally.sources.files import Location
from playtally.sources.parquet import read_parquet, stream_parquet

# Consumers start at the earliest offset and split the topic's few partitions into as many tasks as needed.
CONSUMER_OPTIONS = {"startingOffsets": "earliest", "maxRecordsPerPartition": "1000000"}
# Producers wait for acks from all replicas, compress messages and retry failed sends.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.compression.type": "snappy",
    "kafka.retries": "3",
}


def is_kafka(location: str) -> bool:
    return location.startswith("kafka://")


def consumer_options(location: str) -> dict[str, str]:
    """Return connector options for reading from a Kafka location."""
    return _build_kafka_options(location, "subscribe", CONSUMER_OPTIONS)


def producer_options(location: str) -> dict[str, str]:
    """Return connector options for writing to a Kafka location."""
    return _build_kafka_options(location, "topic", PRODUCER_OPTIONS)


def _build_kafka_options(
    location: str, topic_option: str, defaults: dict[str, str]
) -> dict[str, str]:
    url = urlsplit(location)
    topic = url.path.strip("/")
    if not url.netloc or not topic:
        raise ValueError("a Kafka location has the form kafka://host:port/topic")
    return {
        "kafka.bootstrap.servers": url.netloc,
        topic_option: topic,
        **defaults,
        **dict(parse_qsl(url.query)),
    }


def from_kafka(messages_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the topic record schema."""
    return messages_df.select(
        F.col("offset").alias("record_offset"),
        F.col("partition").alias("partition_no"),
        F.col("topic").alias("topic_name"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("record_value"),
        from_instant("timestamp").alias("record_time"),
    )


def to_kafka(records_df: DataFrame) -> DataFrame:
    """Convert topic records to the Kafka sink schema.

    Partitioning is left to Kafka so that each key maps to the same partition as it does for other producers.
    """
    return records_df.select(
        F.col("record_key").alias("key"), F.col("record_value").alias("value")
    )


def read_topic(spark: SparkSession, location: str) -> DataFrame:
    """Read all records currently in the topic as a batch."""
    if is_kafka(location):
        return from_kafka(
            spark.read.format("kafka").options(**consumer_options(location)).load()
        )
    return read_parquet(spark, location, schemas.TOPIC_RECORDS)


def stream_topic(spark: SparkSession, location: str) -> DataFrame:
    """Read the topic as a stream, starting from the earliest record or the query's checkpoint."""
    if is_kafka(location):
        return from_kafka(
            spark.readStream.format("kafka")
            .options(**consumer_options(location))
            .load()
        )
    return stream_parquet(spark, location, schemas.TOPIC_RECORDS)


def write_topic(records_df: DataFrame, location: str) -> None:
    """Append (record_key, record_value, partition_no) rows to the topic."""
    if is_kafka(location):
        to_kafka(records_df).write.format("kafka").options(
            **producer_options(location)
        ).save()
        return
    first_offset = _next_offset(records_df.sparkSession, location)
    records_df.select(
        (F.monotonically_increasing_id() + first_offset).alias("record_offset"),
        "partition_no",
        F.lit(posixpath.basename(location.rstrip("/"))).alias("topic_name"),
        "record_key",
        "record_value",
        truncate_time(from_instant(F.current_timestamp()), MILLISECOND).alias(
            "record_time"
        ),
    ).write.mode("append").parquet(location, compression="snappy")


def _next_offset(spark: SparkSession, path: str) -> int:
    if not Location(spark, path).exists():
        return 0
    records_df = read_parquet(spark, path, schemas.TOPIC_RECORDS)
    return records_df.agg(F.zeroifnull(F.max("record_offset") + 1)).first()[0]
