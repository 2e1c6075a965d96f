"""Message transports for the listing topic: a Kafka topic or a folder of files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..functions.positions import number_rows
from ..session import read_if_present

# Columns of a message on a file transport.
MESSAGE_SCHEMA = "seq long, key binary, value binary"
PARTITIONED_SCHEMA = ("topic_partition int, partition_offset long, msg_offset long, msg_key binary, "
                      "value binary, published_at timestamp")
PARTITIONED_COLUMNS = ["topic_partition", "partition_offset", "msg_offset", "msg_key", "value", "published_at"]


class FileTransport:
    """A topic kept as Parquet files: each send appends one folder of messages.

    Messages carry ``seq`` (their position) because files have no offsets.
    Streaming readers use :meth:`read_stream`.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def send(self, messages: DataFrame, batch: str | None = None) -> None:
        import uuid

        name = batch or uuid.uuid4().hex[:12]
        messages.select("seq", "key", "value").write.mode("errorifexists").parquet(
            f"{self.path}/batch={name}")

    def read(self, spark: SparkSession, batch: str | None = None) -> DataFrame:
        """All messages, or those of one send."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{self.path}/batch={batch}" if batch else self.path)

    def read_stream(self, spark: SparkSession, max_files: int | None = None) -> DataFrame:
        reader = spark.readStream.schema(MESSAGE_SCHEMA)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return reader.parquet(self.path)


class PartitionedTopic:
    """A topic kept as Parquet files whose partitions each number their own messages from 0.

    As on a broker, only ``topic_partition`` and ``partition_offset`` together
    identify a message.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def _messages(self, spark: SparkSession) -> DataFrame | None:
        return read_if_present(spark, self.path, PARTITIONED_SCHEMA)

    def ends(self, spark: SparkSession) -> DataFrame:
        """``topic_partition, next_offset``: where each partition goes on."""
        sent = self._messages(spark)
        if sent is None:
            return spark.createDataFrame([], "topic_partition int, next_offset long")
        return sent.groupBy("topic_partition").agg((F.max("partition_offset") + 1).alias("next_offset"))

    def send(self, messages: DataFrame) -> None:
        """Append messages, each partition in the order of ``msg_offset``; one sender at a time.

        Numbers come from one sort of all messages, so a partition with most
        of them is still spread over many tasks.
        """
        spark = messages.sparkSession
        placed = number_rows(messages.select("topic_partition", "msg_offset", "msg_key", "value", "published_at")
                             .orderBy("topic_partition", "msg_offset"), "_pos")
        starts = placed.groupBy("topic_partition").agg(F.min("_pos").alias("_first")) \
            .join(self.ends(spark), "topic_partition", "left")
        offset = F.col("_pos") - F.col("_first") + F.coalesce("next_offset", F.lit(0))
        placed.join(F.broadcast(starts), "topic_partition") \
            .withColumn("partition_offset", offset.cast("long")) \
            .select(*PARTITIONED_COLUMNS).write.mode("append").parquet(self.path)

    def read_stream(self, spark: SparkSession, position_folder: str, start: str = "earliest") -> DataFrame:
        """The messages as a stream, from each partition's starting position.

        The positions are stored in ``position_folder`` when the reader first
        starts (``latest``: the end of each partition then) and used again at
        every restart; the query's checkpoint holds what was delivered since.
        """
        if start not in ("earliest", "latest"):
            raise ValueError("start must be 'earliest' or 'latest'")
        schema = "topic_partition int, next_offset long"
        positions = read_if_present(spark, position_folder, schema)
        if positions is None:
            ends = self.ends(spark)
            (ends if start == "latest" else ends.withColumn("next_offset", F.lit(0).cast("long"))) \
                .coalesce(1).write.parquet(position_folder)
            positions = spark.read.schema(schema).parquet(position_folder)
        stream = spark.readStream.schema(PARTITIONED_SCHEMA).parquet(self.path)
        # A row per partition of the topic.  Partitions added later start at 0.
        return stream.join(F.broadcast(positions), "topic_partition", "left") \
            .where(F.col("partition_offset") >= F.coalesce("next_offset", F.lit(0))).select(*PARTITIONED_COLUMNS)


def message_number(partition: Column, offset: Column) -> Column:
    """One number per message over all partitions of a topic (up to 65,536).

    Later messages of a partition have higher numbers; partitions interleave.
    """
    return F.shiftleft(offset.cast("long"), 16).bitwiseOR(partition.cast("long"))


class KafkaTransport:
    """A Kafka topic; needs the Spark Kafka connector on the classpath."""

    def __init__(self, servers: str, topic: str):
        self.servers = servers
        self.topic = topic

    def send(self, messages: DataFrame, batch: str | None = None) -> None:
        messages.select("key", "value").write.format("kafka") \
            .option("kafka.bootstrap.servers", self.servers).option("topic", self.topic).save()

    def read_stream(self, spark: SparkSession, starting: str = "earliest") -> DataFrame:
        raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", self.servers)
               .option("subscribe", self.topic).option("startingOffsets", starting).load())
        return raw.select(message_number(F.col("partition"), F.col("offset")).alias("msg_offset"), F.col("partition").alias("topic_partition"),
                          F.col("key").alias("msg_key"), "value", F.col("timestamp").alias("published_at"))
