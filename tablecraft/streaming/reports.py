"""Running aggregates over the taxi topic and the access log.

Each function takes decoded rows (a stream or a table) and returns the
aggregate. In a stream, the state is one row per group, kept in the state
store and restored from the checkpoint after a restart. Groups that count
late rows for ever (payment, vendor, status) keep one row per key and day or
hour, which grows by a fixed amount per day; the zone job instead closes each
hour after a lateness allowance, so its state stays bounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions import local_timestamp, wall_clock_micros
from tablecraft.operators import label_codes
from tablecraft.plans.weblogs import request_date
from tablecraft.sources import PAYMENT_CODES, code_table
from tablecraft.streaming.messages import decode_messages

ZONE_PAIR_KEYS = ("pickup_date", "pickup_hour", "pulocation_id", "dolocation_id")
DEDUPLICATED_FIELDS = ("vendor_id", "tpep_pickup_datetime", "payment_type", "total_amount")


def running_daily_count(rows: DataFrame, keys: list[str], time_col: str) -> DataFrame:
    """Rows per key and calendar day of ``time_col``; in a stream, a running total kept in state."""
    return rows.groupBy(*keys, F.to_date(time_col).alias("dt")).agg(F.count(F.lit(1)).alias("cnt"))


def payment_report(spark: SparkSession, decoded: DataFrame, ordered: bool = True) -> DataFrame:
    """Messages per payment type name and pickup day, as ``name, cnt, dt``.

    Counting happens first, per payment code and day; the tiny aggregate is
    then joined to the broadcast code table, so NULL or unknown payment types
    drop out. ``ordered`` sorts by name and day (complete mode only).
    """
    counts = running_daily_count(decoded, ["payment_type"], "tpep_pickup_datetime")
    named = label_codes(counts, [("payment_type", code_table(spark, PAYMENT_CODES, "int"), "name")])
    out = named.select("name", "cnt", "dt")
    return out.orderBy(F.asc("name"), F.asc_nulls_first("dt")) if ordered else out


def payment_report_messages(report: DataFrame) -> DataFrame:
    """One JSON ``value`` per report row: ``{name, cnt, dt}``, ``dt`` omitted when NULL."""
    return report.select(F.to_json(F.struct("name", "cnt", "dt")).alias("value"))


def from_topic(records: DataFrame) -> DataFrame:
    """Topic records (``offset``, ``value``, as a Kafka source gives them) as ``msg_offset``, ``value``."""
    return records.select(F.col("offset").alias("msg_offset"), "value")


def payment_report_pipeline(spark: SparkSession, records: DataFrame) -> DataFrame:
    """Topic records in, the payment report out as one JSON ``value`` per row (complete mode)."""
    return payment_report_messages(payment_report(spark, decode_messages(from_topic(records))))


def vendor_daily_revenue(decoded: DataFrame) -> DataFrame:
    """Messages and revenue per vendor and pickup day; NULL keys form their own groups."""
    return decoded.groupBy("vendor_id", F.to_date("tpep_pickup_datetime").alias("dt")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")
    )


def status_counts(logs: DataFrame) -> DataFrame:
    """Requests per day, hour and status code text; unreadable times count under NULL."""
    ts = local_timestamp("timestamp")
    return logs.groupBy(
        request_date().alias("date"), F.hour(ts).alias("hour"), F.col("response_code")
    ).agg(F.count(F.lit(1)).alias("requests"))


def closed_sessions(logs: DataFrame, gap_minutes: int = 30, lateness: str = "1 hour") -> DataFrame:
    """Visits per known address, each sent once when no request can join it any more.

    ``logs`` is a stream of the access log, run in append mode. The columns are
    those of :func:`tablecraft.plans.weblogs.ip_sessions`, whose sessions these
    equal as long as no request comes later than ``lateness``. A late request may
    join two visits; their state is merged. What an address asked for is kept
    only while its visit is open.
    """
    known = logs.where(F.col("ip").isNotNull() & (F.col("ip") != "-")).withColumn("ts", local_timestamp("timestamp"))
    timed = known.where(F.col("ts").isNotNull()).withColumn("event_time", wall_clock_instant("ts"))
    # A pause of exactly the gap continues a visit, while Spark's windows end there.
    visit = F.session_window("event_time", f"{gap_minutes} minutes 1 microsecond")
    sessions = timed.withWatermark("event_time", lateness).groupBy(visit, "ip").agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("requests"),
        F.collect_set("url").alias("urls"),
    )
    return sessions.select(
        "ip", "session_start", "session_end", "requests", F.size("urls").cast("bigint").alias("distinct_paths")
    )


def deduplicated_messages(messages: DataFrame, keep_digest: bool = False) -> DataFrame:
    """One row per distinct non-NULL message value: first offset, copies and key fields.

    Messages are grouped by the SHA-256 digest of their value bytes (equal
    bytes, equal digest), and each is decoded before the aggregate, so the
    state per distinct message is a 32-byte key, the first offset, the count
    and four decoded fields rather than the whole message. The answer does
    not depend on how the stream is cut into batches, and a batch replayed
    after a restart finds its messages already in the state.

    With ``keep_digest``, ``digest`` comes first. A stream in update mode then
    passes on only the messages seen in each batch, and
    :func:`deduplicated_totals` turns the stored updates into the answer.
    """
    decoded = decode_messages(
        messages.where(F.col("value").isNotNull()).withColumn("digest", F.unhex(F.sha2(F.col("value"), 256))),
        "value",
        keep=["digest", "msg_offset"],
    )
    firsts = decoded.groupBy("digest").agg(
        F.min("msg_offset").alias("msg_offset"),
        F.count(F.lit(1)).alias("copies"),
        F.first(F.struct(*DEDUPLICATED_FIELDS)).alias("fields"),
    )
    key = ["digest"] if keep_digest else []
    return firsts.select(*key, "msg_offset", "copies", *[F.col(f"fields.{f}").alias(f) for f in DEDUPLICATED_FIELDS])


def deduplicated_totals(updates: DataFrame) -> DataFrame:
    """One row per distinct message from all stored updates of one stream.

    From one update to the next the first offset only falls and the copies only
    grow; the fields stay the same.
    """
    latest = updates.groupBy("digest").agg(
        F.min("msg_offset").alias("msg_offset"),
        F.max("copies").alias("copies"),
        F.first(F.struct(*DEDUPLICATED_FIELDS)).alias("fields"),
    )
    return latest.select("msg_offset", "copies", "fields.*")


def wall_clock_instant(c: str) -> Column:
    """A ``timestamp`` whose UTC reading equals the wall-clock ``timestamp_ntz`` value.

    Watermarks need ``timestamp``; built from the wall-clock fields, hour
    windows fall on wall-clock hours whatever the session time zone.
    """
    return F.timestamp_micros(wall_clock_micros(c))


def hour_floor(c: str | Column) -> Column:
    """The ``timestamp_ntz`` start of the wall-clock hour of ``c``."""
    t = F.col(c) if isinstance(c, str) else c
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def zone_hourly_watermarked(decoded: DataFrame, lateness: str = "2 hours", arrival: str | None = None) -> DataFrame:
    """Pickups, passengers and revenue per pickup zone and hour, closed after ``lateness``.

    The event time is the pickup time. In append mode an hour is emitted once,
    when the watermark (latest pickup seen minus ``lateness``) passes its end;
    later rows for a closed hour are dropped and its state is freed.

    With ``arrival``, the column that says when a row came in, pickups more than
    a day after it are taken for clock errors and left out. One of them would
    otherwise close all hours up to its own.
    """
    timed = decoded.where(F.col("tpep_pickup_datetime").isNotNull())
    if arrival is not None:
        latest = F.col(arrival).cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")
        timed = timed.where(F.col("tpep_pickup_datetime") <= latest)
    timed = timed.withColumn(
        "event_time", wall_clock_instant("tpep_pickup_datetime")
    )
    hourly = (
        timed.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour").alias("w"), "pulocation_id")
        .agg(
            F.min(hour_floor("tpep_pickup_datetime")).alias("hour_start"),
            F.count(F.lit(1)).alias("trips"),
            F.sum("passenger_count").alias("passengers"),
            F.sum("total_amount").alias("revenue"),
        )
    )
    return hourly.select(
        "hour_start",
        "pulocation_id",
        "trips",
        "passengers",
        "revenue",
    )


def zone_pair_hourly(decoded: DataFrame, arrival: str, allowance_hours: int = 24) -> DataFrame:
    """Running trips per pickup hour, pickup zone and dropoff zone, for a stream in order of ``arrival``.

    A trip counts if it came in at most ``allowance_hours`` after the end of
    its pickup hour. That depends on the trip alone, so the counts do not
    depend on how the stream is cut into batches. Run it in update mode;
    :func:`zone_pair_totals` turns the updates into totals.

    State is kept by the hour ``opened`` and freed after the allowance. A pickup
    later than its own arrival is kept under the hour it came in, so it cannot
    close other hours early.
    """
    pickup, came = F.col("tpep_pickup_datetime"), F.col(arrival).cast("timestamp_ntz")
    first_open = hour_floor(came - F.make_dt_interval(hours=F.lit(allowance_hours), secs=F.lit(0.000001)))
    timed = decoded.withColumns({"event": F.when(pickup > came, came).otherwise(pickup), "first_open": first_open})
    return (
        timed.withColumns({"event_time": wall_clock_instant("event"), "first_open": wall_clock_instant("first_open")})
        # Closed an hour later than the rule above needs, so it never drops a trip that counts.
        .withWatermark("event_time", f"{allowance_hours + 1} hours")
        # Asked of the event time, as Spark would move a filter on the pickup below the decoding and repeat that.
        .where(F.col("event_time") >= F.col("first_open"))
        .groupBy(
            F.window("event_time", "1 hour").alias("w"),
            F.to_date("tpep_pickup_datetime").alias("pickup_date"),
            F.hour("tpep_pickup_datetime").alias("pickup_hour"),
            "pulocation_id",
            "dolocation_id",
        )
        .agg(F.count(F.lit(1)).alias("trips"))
        .select(F.col("w.start").alias("opened"), *ZONE_PAIR_KEYS, "trips")
    )


def zone_pair_totals(updates: DataFrame) -> DataFrame:
    """Trips per hour and zone pair from all stored updates of one stream; a running count only grows."""
    latest = updates.groupBy("opened", *ZONE_PAIR_KEYS).agg(F.max("trips").alias("trips"))
    return latest.groupBy(*ZONE_PAIR_KEYS).agg(F.sum("trips").alias("trips"))
