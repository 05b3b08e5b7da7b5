"""Topic sources and sinks for streaming jobs: Kafka, or landed files offline.

A topic source yields the message rows ``seq, topic, arrival_ts, value``.
Offline, a topic is a folder (or a single file) of landed Parquet messages,
read as a file stream.  The Kafka connector must be on the classpath.

Records that this library publishes to Kafka carry the message's ``seq`` and ``arrival_ts`` as headers, so a
message that is published again stays the same message and counts once.  For other
records ``arrival_ts`` is the record timestamp and ``seq`` orders them by (offset, partition).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from trendwell.sources.tables import MESSAGES_SCHEMA

# Bits of a Kafka seq that hold the partition number.
KAFKA_PARTITION_BITS = 12
# A micro-batch takes at most this much, so that a backlog is worked off in pieces.  Each piece makes the batches it
# touches anew, so files count by their size: many small ones make no more pieces than a few large ones.
MAX_BYTES_PER_TRIGGER = 2 << 30
MAX_OFFSETS_PER_TRIGGER = 1_000_000


@dataclass(frozen=True)
class Topic:
    """Where a topic lives: ``kafka`` servers and topic name, or a ``path`` of landed messages.

    ``name`` may list several topics separated by commas; one stream then reads them all.
    """

    name: str
    path: str | None = None
    bootstrap_servers: str | None = None
    options: dict[str, str] = field(default_factory=dict)


def stream_files(reader: DataStreamReader, path: str) -> DataFrame:
    """A stream of the Parquet files at ``path``, a single file or a folder, on any file system.

    File streams take a single file only by a pattern; this one matches nothing but ``path``.
    Partition folders are read from the parent down.
    """
    path = path.rstrip("/")
    return reader.option("basePath", path.rpartition("/")[0] or "/").parquet(f"{path[:-1]}[{path[-1]}]")


def limited(reader: DataStreamReader, max_files: int | None, options: dict[str, str] | None = None) -> DataStreamReader:
    """``reader`` with ``options`` and a bound on what a micro-batch takes: ``max_files``, or else a size."""
    options = dict(options or {})
    own = {name.lower() for name in options}
    if max_files and not own & {"maxfilespertrigger", "maxbytespertrigger"}:
        options["maxFilesPerTrigger"] = str(max_files)
    elif not own & {"maxfilespertrigger", "maxbytespertrigger"}:
        options["maxBytesPerTrigger"] = str(MAX_BYTES_PER_TRIGGER)
    return reader.options(**options)


def _header(name: str) -> Column:
    """The number in a record's header, or null."""
    own = F.filter("headers", lambda h: h["key"] == name)
    return F.get(own, F.lit(0))["value"].cast("string").try_cast("bigint")


def messages_of_records(records: DataFrame) -> DataFrame:
    """``seq, topic, arrival_ts, value`` of Kafka records, whose columns are as the connector names them."""
    place = F.col("offset") * F.lit(1 << KAFKA_PARTITION_BITS) + F.col("partition")
    return records.select(
        F.coalesce(_header("seq"), place).alias("seq"),
        "topic",
        F.coalesce(F.timestamp_micros(_header("arrival_us")), F.col("timestamp")).alias("arrival_ts"),
        F.col("value").cast("string").alias("value"),
    )


def records_of_messages(messages: DataFrame) -> DataFrame:
    """``value, headers`` to publish for messages ``seq, arrival_ts, value``."""
    numbers = {"seq": F.col("seq"), "arrival_us": F.unix_micros("arrival_ts")}
    headers = [F.struct(F.lit(name).alias("key"), n.cast("string").cast("binary").alias("value")) for name, n in numbers.items()]
    return messages.select("value", F.array(*headers).alias("headers"))


def read_topic_stream(spark: SparkSession, topic: Topic, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of the topic's messages; the topic's options may change how much a micro-batch takes."""
    if topic.bootstrap_servers:
        raw = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", topic.bootstrap_servers)
            .option("subscribe", topic.name)
            .option("includeHeaders", True)
            .option("maxOffsetsPerTrigger", MAX_OFFSETS_PER_TRIGGER)
            .options(**topic.options)
            .load()
        )
        return messages_of_records(raw)
    reader = limited(spark.readStream.schema(MESSAGES_SCHEMA), max_files_per_trigger, topic.options)
    if topic.path is None:
        raise ValueError("a topic needs a path or Kafka servers")
    stream = stream_files(reader, topic.path)
    return stream.where(F.col("topic").isin(topic.name.split(",")))


def write_topic_batch(df: DataFrame, topic: Topic) -> None:
    """Publish ``seq, topic, arrival_ts, value`` rows: to Kafka, or append them to the topic folder."""
    if topic.bootstrap_servers:
        (
            records_of_messages(df)
            .write.format("kafka")
            .option("kafka.bootstrap.servers", topic.bootstrap_servers)
            .option("topic", topic.name)
            .save()
        )
        return
    if topic.path is None:
        raise ValueError("a topic needs a path or Kafka servers")
    df.write.mode("append").parquet(topic.path)
