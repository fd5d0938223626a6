"""Message topics. All transports share one schema: `message_id`, a `published_at` timestamp and a binary `payload`."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.filesystem import Folder
from feedwright.sources.files import create_file_stream_reader

MESSAGE_SCHEMA = "message_id BIGINT, published_at TIMESTAMP, payload BINARY"
BATCH_MESSAGES_PER_CORE = 250_000

_KAFKA_PARTITION_BITS = 16


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files in a shared folder, for one publisher at a time and any number of subscribers.

    Micro-batches are limited to `files_per_batch` files if set, otherwise to roughly `bytes_per_batch` bytes.
    """

    path: str
    files_per_batch: int | None = None
    bytes_per_batch: int | None = None

    def publish(self, payloads_df: DataFrame) -> None:
        """Publish one message per `payload`. Blocks until all are visible to subscribers, or raises on failure."""
        spark = payloads_df.sparkSession
        last_id = 0
        if Folder(spark, self.path).exists():
            last_id = self.backlog(spark).agg(F.max("message_id")).first()[0] or 0
        messages_df = payloads_df.selectExpr(
            f"{last_id + 1} + monotonically_increasing_id() AS message_id",
            "now() AS published_at",
            "payload",
        )
        messages_df.write.mode("append").parquet(self.path)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        return stream_parquet(
            spark, self.path, MESSAGE_SCHEMA, self.files_per_batch, self.bytes_per_batch
        )

    def backlog(self, spark: SparkSession) -> DataFrame:
        """Return all messages published so far."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, read in micro-batches of at most `messages_per_batch` messages.

    Requires Spark's Kafka connector, to which `options` are passed.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    messages_per_batch: int | None = None

    def _connect(self, endpoint, **defaults: str):
        return endpoint.format("kafka").options(
            **{"kafka.bootstrap.servers": self.servers, **defaults, **self.options}
        )

    def publish(self, payloads_df: DataFrame) -> None:
        self._connect(
            payloads_df.selectExpr("payload AS value").write, topic=self.name
        ).save()

    def subscribe(self, spark: SparkSession) -> DataFrame:
        limit = (
            self.messages_per_batch
            or BATCH_MESSAGES_PER_CORE * spark.sparkContext.defaultParallelism
        )
        read_options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(limit),
        }
        return kafka_records_to_messages(
            self._connect(spark.readStream, **read_options).load()
        )

    def backlog(self, spark: SparkSession) -> DataFrame:
        return kafka_records_to_messages(
            self._connect(spark.read, subscribe=self.name).load()
        )


Topic = FolderTopic | KafkaTopic


def kafka_records_to_messages(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema, deriving a unique `message_id` from partition and offset."""
    return records_df.selectExpr(
        f"shiftleft(`offset`, {_KAFKA_PARTITION_BITS}) + `partition` AS message_id",
        "`timestamp` AS published_at",
        "value AS payload",
    )


def open_topic(address: str, batch_limit: int | None = None) -> Topic:
    """Return a Kafka topic if `address` is `kafka://HOST:PORT/NAME`, otherwise a folder topic at that path.

    `batch_limit` is in bytes for folder topics and messages for Kafka. The default scales with the cluster's cores.
    """
    if not address.startswith("kafka://"):
        return FolderTopic(address, bytes_per_batch=batch_limit)
    servers, _, name = address.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://HOST:PORT/NAME, got {address!r}")
    return KafkaTopic(servers, name, messages_per_batch=batch_limit)


def read_messages(spark: SparkSession, topic: Topic | str) -> DataFrame:
    """Subscribe to a topic. The consuming job tracks its offsets in its own checkpoint."""
    return (open_topic(topic) if isinstance(topic, str) else topic).subscribe(spark)


def stream_parquet(
    spark: SparkSession,
    folder: str,
    schema: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from existing and newly arriving Parquet files in `folder`."""
    Folder(spark, folder).create()
    return (
        create_file_stream_reader(spark, files_per_batch, bytes_per_batch)
        .schema(schema)
        .parquet(folder)
    )
