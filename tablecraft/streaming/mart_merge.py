"""A stored daily taxi mart kept current as trip batches land.

The mart is a table keyed by ``(dt, vendor_id, payment_type, ratecode_id)``.
Each batch is reduced to the same keys, then merged: the stored rows and the
batch rows are grouped together by key, which updates existing keys and
inserts new ones, NULL keys included. Sums and counts are stored, so the mean
tip stays exact across batches.

Layout under ``mart_path``:

* ``version=N/`` – the days that the N-th merge changed, each in full (Parquet);
* ``_batches/`` – one row per merged batch of a stream and the version it produced.

A merge writes the next version first and records the batch last. A
batch already recorded for its stream is skipped, and a version without a record (a
merge cut short) is simply rewritten, so retries and replays change nothing.
A day's rows are those of the latest version that has the day, so a batch
costs as much as the days of its trips, however long the mart's history is.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tablecraft.plans.taxi import MART_KEYS, pickup_date
from tablecraft.streaming.sinks import stream_identity

STORED_SCHEMA = (
    "dt date, vendor_id string, payment_type int, ratecode_id int, "
    "trips bigint, sum_amount double, tip_sum double, tip_n bigint"
)
LOG_SCHEMA = "batch_id bigint, version bigint, stream string"


def batch_aggregate(trips: DataFrame) -> DataFrame:
    """One batch of trips reduced to stored mart rows (trips without a vendor drop out)."""
    return (
        trips.where(F.col("vendor_id").isNotNull())
        .groupBy(pickup_date().alias("dt"), *MART_KEYS[1:])
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("total_amount").alias("sum_amount"),
            F.sum("tip_amount").alias("tip_sum"),
            F.count("tip_amount").alias("tip_n"),
        )
    )


def _log(spark: SparkSession, mart_path: str) -> DataFrame:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{mart_path}/_batches")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def current_version(spark: SparkSession, mart_path: str) -> int:
    """The latest recorded version, 0 for an empty mart."""
    v = _log(spark, mart_path).agg(F.max("version")).first()[0]
    return int(v) if v is not None else 0


def _stored(spark: SparkSession, mart_path: str, version: int) -> DataFrame:
    """The mart's rows after ``version`` merges."""
    if version == 0:
        return spark.createDataFrame([], STORED_SCHEMA)
    rows = spark.read.schema(f"{STORED_SCHEMA}, version bigint").option("basePath", mart_path).parquet(f"{mart_path}/version=*")
    rows = rows.where(F.col("version") <= version)
    latest = rows.groupBy(F.col("dt").alias("day")).agg(F.max("version").alias("newest"))
    return rows.join(latest, rows["dt"].eqNullSafe(latest["day"]) & (rows["version"] == latest["newest"]), "left_semi").drop("version")


def merge_batch(spark: SparkSession, trips: DataFrame, batch_id: int, mart_path: str, stream: str = "none") -> bool:
    """Merge one batch of trips into the mart; False when ``stream`` merged its ``batch_id`` before."""
    mart_path = mart_path.rstrip("/")
    log = _log(spark, mart_path)
    if not log.where((F.col("batch_id") == batch_id) & (F.col("stream") == stream)).isEmpty():
        return False
    version = current_version(spark, mart_path)
    fresh = batch_aggregate(trips)
    days, stored = fresh.select(F.col("dt").alias("day")).distinct(), _stored(spark, mart_path, version)
    merged = (
        stored.join(days, stored["dt"].eqNullSafe(days["day"]), "left_semi")
        .unionByName(fresh)
        .groupBy(*MART_KEYS)
        .agg(
            F.sum("trips").cast("bigint").alias("trips"),
            F.sum("sum_amount").alias("sum_amount"),
            F.sum("tip_sum").alias("tip_sum"),
            F.sum("tip_n").cast("bigint").alias("tip_n"),
        )
    )
    merged.write.mode("overwrite").parquet(f"{mart_path}/version={version + 1}")
    record = spark.createDataFrame([(int(batch_id), version + 1, stream)], LOG_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(f"{mart_path}/_batches")
    return True


def read_mart(spark: SparkSession, mart_path: str) -> DataFrame:
    """The stored mart: key columns, trips, revenue sum and mean tip."""
    mart_path = mart_path.rstrip("/")
    stored = _stored(spark, mart_path, current_version(spark, mart_path))
    return stored.select(
        *MART_KEYS,
        "trips",
        "sum_amount",
        F.try_divide(F.col("tip_sum"), F.col("tip_n")).alias("avg_tips"),
    )


def merge_stream(trips: DataFrame, mart_path: str) -> DataStreamWriter:
    """A writer that merges every micro-batch of a trip stream, keyed by stream and batch id."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch.sparkSession, batch, batch_id, mart_path, stream_identity(batch))

    return trips.writeStream.foreachBatch(merge)
