"""Read and write message topics, backed by Kafka or a Parquet folder with ``MESSAGE_SCHEMA``.

A location of the form ``kafka://host:port[,host:port]`` lists the bootstrap servers and requires
Spark's Kafka connector on the classpath. Any other location is treated as a file or folder.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft

from claimloom.schemas import MESSAGE_SCHEMA
from claimloom.sources.tables import AppendTable, read_parquet_stream

# The default topics for incoming claims, their decisions and their final outcomes.
CLAIMS_TOPIC = "claims_raw"
DECISIONS_TOPIC = "claims_decisions"
OUTCOMES_TOPIC = "claims_outcomes"

_KAFKA = "kafka://"
_OFFSET_BITS = 48
# Upper bound on the size of a claim or event, needed because Kafka limits batches by message count.
_BYTES_PER_MESSAGE = 1024


def subscribe(
    spark: SparkSession,
    source: str,
    topics: Sequence[str],
    max_batch_bytes: int | None = None,
    start_at: str = "earliest",
) -> DataFrame:
    """Return a single streaming DataFrame of the messages in the given topics.

    ``start_at`` sets the starting offsets of a new Kafka subscription; folders are read in full.
    """
    if not str(source).startswith(_KAFKA):
        return read_parquet_stream(
            spark, source, MESSAGE_SCHEMA, max_batch_bytes
        ).filter(col("topic").isin(*topics))
    options = kafka_options(spark, source, topics, max_batch_bytes, start_at)
    return from_kafka_records(spark.readStream.load(format="kafka", **options))


def kafka_options(
    spark: SparkSession,
    source: str,
    topics: Sequence[str],
    max_batch_bytes: int | None,
    start_at: str,
) -> dict[str, str | int]:
    """Build the reader options for a Kafka subscription."""
    options = {
        **_broker_options(source),
        "subscribe": ",".join(topics),
        "startingOffsets": start_at,
        # Use all cores even when a topic has few partitions or a skewed partition.
        "minPartitions": spark.sparkContext.defaultParallelism,
    }
    if max_batch_bytes:
        options["maxOffsetsPerTrigger"] = max(1, max_batch_bytes // _BYTES_PER_MESSAGE)
    return options


def publish_messages(messages: DataFrame, destination: str, batch_name: str) -> None:
    """Publish a named batch of messages: exactly once to a folder, at least once to Kafka."""
    if str(destination).startswith(_KAFKA):
        records = to_kafka_records(messages)
        records.write.save(
            format="kafka", mode="append", **_broker_options(destination)
        )
    else:
        AppendTable(messages.sparkSession, destination, MESSAGE_SCHEMA).append(
            messages, batch_name
        )


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Read all messages that have been published to a folder."""
    return AppendTable(spark, folder, MESSAGE_SCHEMA).read()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, packing partition and offset into a per-topic unique ID."""
    message_id = shiftleft(col("partition").cast("long"), _OFFSET_BITS) + col("offset")
    return records.select(message_id, "topic", "key", "value", "timestamp").toDF(
        *MESSAGE_SCHEMA.names
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema that the Kafka sink expects."""
    return messages.select("topic", "msg_key", "msg_value").toDF(
        "topic", "key", "value"
    )


def _broker_options(location: str) -> dict[str, str]:
    return {"kafka.bootstrap.servers": location.removeprefix(_KAFKA)}
