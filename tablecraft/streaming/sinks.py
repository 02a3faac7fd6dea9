"""Stream starters and a replay-safe per-batch archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tablecraft.sources.files import TIMESTAMP_FORMAT, TIMESTAMP_NTZ_FORMAT


def start_stream(
    writer: DataStreamWriter,
    checkpoint: str,
    trigger: str | None = "10 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Start ``writer`` with a checkpoint, so offsets and state resume after a restart.

    ``trigger`` is a processing-time interval; ``available_now`` instead
    processes what is there in bounded batches and stops.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger is not None:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def write_console_stream(df: DataFrame, mode: str = "complete") -> DataStreamWriter:
    """A writer that prints the running result after each batch, values untruncated."""
    return df.writeStream.format("console").outputMode(mode).option("truncate", False).option("numRows", 2**31 - 1)


def stream_identity(batch: DataFrame) -> str:
    """The id of the stream that delivers ``batch``: the same after a restart, another with a new checkpoint."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"


def _batch_folder(path: str, batch_id: int, stream: str) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}/stream={stream}"


def archive_batches(rows: DataFrame, path: str, fmt: str = "json") -> DataStreamWriter:
    """A writer that stores each micro-batch in its own folder, as JSON lines by default.

    The folder is named by the batch and the stream and overwritten when a
    batch is delivered again after a restart, so replays neither lose nor
    double rows. Batch numbers start again with a new checkpoint, which makes
    a new stream, so rows archived before stay.
    Timestamps keep their microseconds. With a complete-mode aggregate, each
    folder is a full snapshot of the running result.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (
            batch.write.mode("overwrite")
            .format(fmt)
            .option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
            .option("timestampFormat", TIMESTAMP_FORMAT)
            .save(_batch_folder(path, batch_id, stream_identity(batch)))
        )

    return rows.writeStream.foreachBatch(write_batch)


def latest_batch(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The rows of the newest batch folder under ``path``, chosen by a scalar subquery."""
    every = spark.read.format(fmt).load(path.rstrip("/"))
    newest = every.select(F.max("batch_id")).scalar()
    return every.where(F.col("batch_id") == newest).drop("batch_id", "stream")


def read_archive(spark: SparkSession, path: str, schema: StructType, fmt: str = "json") -> DataFrame:
    """Every archived row, read back with ``schema``; the batch folder name is dropped."""
    return (
        spark.read.schema(schema)
        .format(fmt)
        .option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .load(f"{path.rstrip('/')}/batch_id=*/stream=*")
    )
