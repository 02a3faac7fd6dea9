"""A stored trips table that streams over the taxi topic load, each trip once.

A message's value is its key: equal bytes are one trip delivered again. Only
trips that the table lacks, or holds with a later offset, are written. So the
table comes out the same however the topic is cut into batches, when batches
are replayed, when a new checkpoint reads the topic again, and when several
streams load it side by side.

Layout under the table's path:

* ``trips/stream=S/batch=N/day=D/`` – what batch ``N`` of stream ``S`` added, by pickup day;
* ``unreadable/stream=S/batch=N/`` – messages that are no whole JSON object, with offset and value;
* ``commits/stream=S/batch=N/`` – written last, when a batch is finished.

No two batches write to one folder, so streams do not get in each other's way.

Readers take only finished batches. A batch that was cut short is written
again under the same name by the stream's next start, and a finished one is
skipped when it is delivered again.

Two streams may store one trip at the same moment, and a stream that reads
older messages later may find an earlier offset. Both leave a second row for
the trip, and reading keeps the one with the smallest offset.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tablecraft.sources.schemas import TRIP_COLUMNS, TRIP_SCHEMA
from tablecraft.streaming.messages import decode_messages
from tablecraft.streaming.sinks import stream_identity

PARTS = "stream string, batch bigint"
COMMITS = f"finished_at timestamp, {PARTS}"
TRIPS = f"digest binary, msg_offset bigint, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in TRIP_SCHEMA.fields)}, {PARTS}, day string"
UNREADABLE = f"msg_offset bigint, value binary, {PARTS}"
# A batch with more pickup days than this is compared with the whole table.
DAYS_LOOKED_UP = 400
DAY = "coalesce(CAST(to_date(tpep_pickup_datetime) AS string), 'none') AS day"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``; empty where nothing was written yet."""
    fields = StructType.fromDDL(schema)
    try:
        # Another stream may be replacing the folder of an unfinished batch; finished ones never change.
        return spark.read.schema(fields).option("ignoreMissingFiles", True).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], fields)


def _finished(spark: SparkSession, path: str, part: str, schema: str) -> DataFrame:
    """The rows of ``part`` that finished batches wrote."""
    commits = _stored(spark, f"{path}/commits", COMMITS)
    return _stored(spark, f"{path}/{part}", schema).join(commits, ["stream", "batch"], "left_semi")


def load_batch(messages: DataFrame, batch: int, path: str, stream: str = "none") -> bool:
    """Add one batch of topic messages (``msg_offset``, ``value``) to the table; False if ``stream`` finished it before.

    Repeated rows add nothing. NULL values are unreadable messages. Messages
    without an offset count as later than all others.
    """
    spark, path = messages.sparkSession, path.rstrip("/")
    commits = _stored(spark, f"{path}/commits", COMMITS)
    if not commits.where((F.col("stream") == stream) & (F.col("batch") == batch)).isEmpty():
        return False
    digest = F.unhex(F.sha2(F.col("value"), 256)).alias("digest")
    decoded = decode_messages(messages.select(digest, "msg_offset", "value"), keep=["digest", "msg_offset", "value"], readable="readable")
    decoded = decoded.persist()
    try:
        _add_trips(decoded.where("readable"), path, stream, batch)
        _add_unreadable(decoded.where("NOT readable").select("msg_offset", "value"), path, stream, batch)
    finally:
        decoded.unpersist()
    _write(spark.range(1).select(F.current_timestamp().alias("finished_at")), f"{path}/commits", stream, batch)
    return True


def _pickup_days(decoded: DataFrame) -> DataFrame:
    """The pickup days of decoded messages, taken from all deliveries so that no trip is shuffled to find them."""
    return decoded.selectExpr(DAY).distinct()


def _add_trips(decoded: DataFrame, path: str, stream: str, batch: int) -> None:
    offset = F.coalesce("msg_offset", F.lit(2**63 - 1))
    trips = decoded.groupBy("digest").agg(F.min(offset).alias("msg_offset"), F.first(F.struct(*TRIP_COLUMNS)).alias("trip"))
    trips = trips.select("digest", "msg_offset", "trip.*").selectExpr("*", DAY)
    stored = _finished(decoded.sparkSession, path, "trips", TRIPS)
    # Equal values have equal pickup days, so other days need not be read.
    days = [r["day"] for r in _pickup_days(decoded).limit(DAYS_LOOKED_UP + 1).collect()]
    if len(days) <= DAYS_LOOKED_UP:
        stored = stored.where(F.col("day").isin(days))
    known = stored.select(F.col("digest").alias("known"), F.col("msg_offset").alias("known_offset"))
    fresh = trips.join(known, (F.col("digest") == F.col("known")) & (F.col("known_offset") <= F.col("msg_offset")), "left_anti")
    # A file per day, or several for a busy one.
    _write(fresh.hint("rebalance", "day"), f"{path}/trips", stream, batch, "day")


def _add_unreadable(messages: DataFrame, path: str, stream: str, batch: int) -> None:
    stored = _finished(messages.sparkSession, path, "unreadable", UNREADABLE).select("msg_offset", "value")
    fresh = messages.distinct().join(
        stored, messages["msg_offset"].eqNullSafe(stored["msg_offset"]) & messages["value"].eqNullSafe(stored["value"]), "left_anti"
    )
    _write(fresh, f"{path}/unreadable", stream, batch)


def _write(rows: DataFrame, path: str, stream: str, batch: int, *parts: str) -> None:
    """Write ``rows`` as the folder of one batch, in place of what an earlier try of it left."""
    rows.write.mode("overwrite").partitionBy(*parts).parquet(f"{path}/stream={stream}/batch={batch}")


def load_stream(messages: DataFrame, path: str) -> DataStreamWriter:
    """A writer that loads every batch of a message stream into the table at ``path``."""

    def load(batch: DataFrame, number: int) -> None:
        load_batch(batch, number, path, stream_identity(batch))

    return messages.writeStream.foreachBatch(load)


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Every loaded trip once: ``msg_offset`` of its first delivery and the 18 trip columns."""
    trips = _finished(spark, path.rstrip("/"), "trips", TRIPS)
    first = trips.groupBy("day", "digest").agg(F.min(F.struct("msg_offset", *TRIP_COLUMNS)).alias("trip"))
    return first.select("trip.*")


def read_unreadable(spark: SparkSession, path: str) -> DataFrame:
    """``msg_offset`` and raw ``value`` of every message set aside, each once."""
    return _finished(spark, path.rstrip("/"), "unreadable", UNREADABLE).select("msg_offset", "value").distinct()
