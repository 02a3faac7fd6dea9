"""Structured Streaming jobs for the taxi topic and the access log.

Transformations here work on a streaming DataFrame and on a table alike, so a
stream's final state can be checked against the same function run in batch.
Sources and sinks are plain Spark ones: Kafka in production, files or memory
in checks.
"""

from tablecraft.streaming.messages import decode_messages, decode_trip_messages, encode_trips
from tablecraft.streaming.reports import (
    closed_sessions,
    deduplicated_messages,
    deduplicated_totals,
    from_topic,
    payment_report,
    payment_report_messages,
    payment_report_pipeline,
    running_daily_count,
    status_counts,
    vendor_daily_revenue,
    zone_hourly_watermarked,
    zone_pair_hourly,
    zone_pair_totals,
)
from tablecraft.streaming.sinks import (
    archive_batches,
    latest_batch,
    read_archive,
    start_stream,
    write_console_stream,
)

__all__ = [
    "archive_batches",
    "closed_sessions",
    "decode_messages",
    "decode_trip_messages",
    "deduplicated_messages",
    "deduplicated_totals",
    "encode_trips",
    "from_topic",
    "latest_batch",
    "payment_report",
    "payment_report_messages",
    "payment_report_pipeline",
    "read_archive",
    "running_daily_count",
    "start_stream",
    "status_counts",
    "vendor_daily_revenue",
    "write_console_stream",
    "zone_hourly_watermarked",
    "zone_pair_hourly",
    "zone_pair_totals",
]
