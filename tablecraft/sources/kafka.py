"""Kafka topics as sources and sinks.

These need the ``spark-sql-kafka`` connector on the classpath, which the
caller's deployment provides. Options are built here so they can be checked
without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter


def kafka_source_options(
    servers: str, topic: str, starting_offsets: str = "latest", max_offsets: int | None = 1000
) -> dict[str, str]:
    """Options that subscribe to ``topic`` with at most ``max_offsets`` records per batch.

    The source's own check stays on: a stream stops with an error when records
    expired before they were read.
    """
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    if max_offsets is not None:
        opts["maxOffsetsPerTrigger"] = str(max_offsets)
    return opts


def read_kafka_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets: int | None = 1000,
) -> DataFrame:
    """A streaming DataFrame over a topic: ``key``, ``value`` (binary), ``offset`` and more."""
    reader = spark.readStream.format("kafka")
    for k, v in kafka_source_options(servers, topic, starting_offsets, max_offsets).items():
        reader = reader.option(k, v)
    return reader.load()


def kafka_sink_options(servers: str, topic: str, checkpoint: str | None = None) -> dict[str, str]:
    """Options that publish a ``value`` column to ``topic``."""
    opts = {"kafka.bootstrap.servers": servers, "topic": topic}
    if checkpoint is not None:
        opts["checkpointLocation"] = checkpoint
    return opts


def write_kafka_stream(
    df: DataFrame, servers: str, topic: str, checkpoint: str, mode: str = "complete"
) -> DataStreamWriter:
    """A stream writer that sends each row's ``value`` as one keyless message (at least once)."""
    writer = df.select("value").writeStream.format("kafka").outputMode(mode)
    for k, v in kafka_sink_options(servers, topic, checkpoint).items():
        writer = writer.option(k, v)
    return writer


def write_kafka(df: DataFrame, servers: str, topic: str) -> None:
    """Publish every row's ``value`` as one keyless message, in parallel from the executors."""
    writer = df.select("value").write.format("kafka")
    for k, v in kafka_sink_options(servers, topic).items():
        writer = writer.option(k, v)
    writer.save()
