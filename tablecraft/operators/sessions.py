"""Splitting each key's events into sessions at gaps longer than a threshold.

A window partitioned by the key alone would put a hot key (one client
sending a third of all requests) into a single task. Here every window is
partitioned by the key *and* a time bucket, so a task holds at most one
bucket of one key. Sessions that cross a bucket edge are stitched together
from a summary with one row per key and bucket.

That takes several shuffles. Keys with few events need one, so
:func:`busy_keys` tells for which keys the buckets are worth it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.functions import wall_clock_micros
from tablecraft.session import shuffle_partitions


def _gap_exceeds(earlier: str | Column, later: str | Column, gap_seconds: int) -> Column:
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    later = F.col(later) if isinstance(later, str) else later
    return wall_clock_micros(later) - wall_clock_micros(earlier) > gap_seconds * 1_000_000


def busy_keys(events: DataFrame, key: str) -> DataFrame:
    """Every value of ``key`` that has over a tenth of an average shuffle partition's rows.

    However large ``events`` is, these are at most ten times as many as shuffle partitions.
    """
    per_key = events.groupBy(key).agg(F.count(F.lit(1)).alias("__events"))
    total = per_key.select(F.sum("__events")).scalar()
    return per_key.where(F.col("__events") * (10 * shuffle_partitions(events.sparkSession)) > total).select(key)


def session_starts(events: DataFrame, key: str, ts: str, gap_seconds: int, bucket_minutes: int | None = 10) -> DataFrame:
    """``events`` with a ``session_start`` column: the time of the first event of its session.

    A session starts at a key's first event and again at each event more than
    ``gap_seconds`` after the previous one; a gap of exactly ``gap_seconds``
    continues it. Windows cover ``bucket_minutes`` of wall-clock time, counted
    from the date, hour and minute of ``ts`` so that no time zone is involved;
    smaller buckets bound the rows of a burst from one key per task. With
    None, all events of a key are in one task, and the result stays
    partitioned by the key. Events without a key or time are left out.
    """
    if bucket_minutes is None:
        in_order = Window.partitionBy(key).orderBy(ts)
        rows = events.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).withColumn("__prev", F.lag(ts).over(in_order))
        starts = F.col("__prev").isNull() | _gap_exceeds("__prev", ts, gap_seconds)
        # As below, events with the same time share one start.
        return rows.withColumn("session_start", F.max(F.when(starts, F.col(ts))).over(in_order)).drop("__prev")
    minutes = (F.unix_date(F.to_date(ts)).cast("bigint") * 24 + F.hour(ts)) * 60 + F.minute(ts)
    rows = events.withColumn("__bucket", F.floor(minutes / bucket_minutes))
    in_bucket = Window.partitionBy(key, "__bucket").orderBy(ts)
    rows = rows.withColumn("__prev", F.lag(ts).over(in_bucket))
    rows = rows.withColumn(
        "__inner_start", F.col("__prev").isNotNull() & _gap_exceeds("__prev", ts, gap_seconds)
    )

    summary = rows.groupBy(key, "__bucket").agg(
        F.min(ts).alias("__first"),
        F.max(ts).alias("__last"),
        F.max(F.when(F.col("__inner_start"), F.col(ts))).alias("__last_inner_start"),
    )
    across = Window.partitionBy(key).orderBy("__bucket")
    summary = summary.withColumn("__prev_last", F.lag("__last").over(across))
    summary = summary.withColumn(
        "__first_starts",
        F.col("__prev_last").isNull() | _gap_exceeds("__prev_last", "__first", gap_seconds),
    )
    summary = summary.withColumn(
        "__bucket_last_start",
        F.coalesce(F.col("__last_inner_start"), F.when(F.col("__first_starts"), F.col("__first"))),
    )
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("__carry_in", F.last("__bucket_last_start", ignorenulls=True).over(earlier))
    summary = summary.select(key, "__bucket", "__first_starts", "__carry_in")

    rows = rows.join(summary, [key, "__bucket"])
    is_start = F.col("__inner_start") | (F.col("__prev").isNull() & F.col("__first_starts"))
    # A range frame takes in every event with the same time, so tied events
    # share one session start whichever order the window gives them.
    running = in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest_start = F.max(F.when(is_start, F.col(ts))).over(running)
    rows = rows.withColumn("session_start", F.coalesce(latest_start, F.col("__carry_in")))
    return rows.drop("__bucket", "__prev", "__inner_start", "__first_starts", "__carry_in")
