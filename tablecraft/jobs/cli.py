"""Command-line entry points for the batch, report and stream jobs.

Every job takes its input and output locations as arguments and uses the
session that ``spark-submit`` configures. Written results replace their
target folder; printed results are read back from what was written, so the
plan runs once. Besides one command per job, ``question NAME TABLES OUTPUT``
runs any question that reads ``<TABLES>/<table>.parquet`` files.
"""

from __future__ import annotations

import argparse
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablecraft.functions import strict_integer
from tablecraft.jobs import reports
from tablecraft.plans import books, flights, legs, models, movies, networks, taxi, weather, weblogs
from tablecraft.sources import TRIP_SCHEMA, read_csv, read_csv_typed, read_parquet, write_csv, write_parquet
from tablecraft.sources.jdbc import write_jdbc
from tablecraft.sources.kafka import read_kafka_stream, write_kafka, write_kafka_stream
from tablecraft.streaming import (
    archive_batches,
    decode_messages,
    decode_trip_messages,
    deduplicated_messages,
    encode_trips,
    from_topic,
    payment_report,
    payment_report_messages,
    start_stream,
    status_counts,
    vendor_daily_revenue,
    zone_hourly_watermarked,
)

from tablecraft.streaming import messages as message_jobs
from tablecraft.streaming.mart_merge import merge_stream
from tablecraft.streaming.trip_table import load_stream

# The access log as the jobs receive it: every column is text.
LOG_SCHEMA = "ip string, timestamp string, method string, url string, response_code string, response_size string"


def _session() -> SparkSession:
    return SparkSession.builder.appName("tablecraft").getOrCreate()


def _write_and_print(
    spark: SparkSession, df: DataFrame, output: str, show: bool = True, partition_by: list[str] | None = None
) -> None:
    write_parquet(df, output, partition_by=partition_by)
    if show:
        reports.show_all(read_parquet(spark, output))


def _jdbc_args(p: argparse.ArgumentParser) -> None:
    p.add_argument("--jdbc-url", help="database URL to append the result to")
    p.add_argument("--jdbc-table", help="target table")
    p.add_argument("--jdbc-driver", help="JDBC driver class")
    p.add_argument("--jdbc-user", help="database user")
    p.add_argument("--jdbc-password-env", help="name of the environment variable holding the password")


def _jdbc_properties(a: argparse.Namespace) -> dict[str, str]:
    props = {}
    if a.jdbc_driver:
        props["driver"] = a.jdbc_driver
    if a.jdbc_user:
        props["user"] = a.jdbc_user
    if a.jdbc_password_env:
        props["password"] = os.environ[a.jdbc_password_env]
    return props


def _topic_source_args(p: argparse.ArgumentParser, trigger: str) -> None:
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--servers", help="Kafka bootstrap servers of the taxi topic")
    source.add_argument("--source-folder", help="folder of message files (msg_offset, value) read instead of a topic")
    p.add_argument("--max-files", type=int, help="most files per batch from the folder")
    p.add_argument("--topic", default="taxi", help="topic to read with --servers")
    p.add_argument("--max-offsets", type=int, default=1000, help="most records per batch from the topic")
    p.add_argument("--starting-offsets", default="latest")
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--trigger", default=trigger)
    p.add_argument("--available-now", action="store_true", help="process what is there, then stop")


def _topic_records(spark: SparkSession, a: argparse.Namespace) -> DataFrame:
    """The taxi topic's records as ``msg_offset`` and ``value``, from Kafka or a folder."""
    if a.source_folder:
        reader = spark.readStream.schema("msg_offset bigint, value binary")
        if a.max_files:
            reader = reader.option("maxFilesPerTrigger", a.max_files)
        return reader.parquet(a.source_folder)
    return from_topic(read_kafka_stream(spark, a.servers, a.topic, a.starting_offsets, a.max_offsets))


def _run(writer, a: argparse.Namespace) -> None:
    start_stream(writer, a.checkpoint, trigger=a.trigger, available_now=a.available_now).awaitTermination()


def table_questions() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every question that reads ``<tables>/<name>.parquet``, by name (its runner without ``_from_tables``)."""
    found = {}
    for module in (flights, legs, networks, models, weather, books, movies, weblogs, taxi, message_jobs):
        for attr in dir(module):
            if attr.endswith("_from_tables"):
                found[attr.removesuffix("_from_tables")] = getattr(module, attr)
    return found


def _partition_arg(p: argparse.ArgumentParser) -> None:
    p.add_argument("--partition-by", nargs="+", metavar="COLUMN", help="partition the Parquet output by these columns")


def build_parser() -> argparse.ArgumentParser:
    """The argument parser with one sub-command per job."""
    parser = argparse.ArgumentParser(prog="python -m tablecraft.jobs")
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("question", help="run any question over a folder of Parquet tables and write the answer")
    p.add_argument("name", help="the question, for example airline_scorecard or ip_sessions")
    p.add_argument("tables", help="folder holding <table>.parquet for each table the question reads")
    p.add_argument("output", help="Parquet folder for the answer (replaced)")
    _partition_arg(p)

    p = sub.add_parser("busiest-aircraft", help="print the ten busiest tail numbers")
    p.add_argument("flights")

    for name, help_text in (
        ("busiest-routes", "write and print the ten busiest routes"),
        ("airport-delay-stats", "write and print delay statistics of airports with extreme delays"),
    ):
        p = sub.add_parser(name, help=help_text)
        p.add_argument("flights")
        p.add_argument("output")
        _partition_arg(p)

    p = sub.add_parser("flight-details", help="write every flight with airline and airport details")
    p.add_argument("flights")
    p.add_argument("airlines")
    p.add_argument("airports")
    p.add_argument("output")
    _partition_arg(p)

    p = sub.add_parser("airline-scorecard", help="write and print the per-airline scorecard")
    p.add_argument("flights")
    p.add_argument("airlines")
    p.add_argument("output")
    _partition_arg(p)

    p = sub.add_parser("books-with-authors", help="type the book and author CSV files, join them and write the result")
    p.add_argument("books_csv")
    p.add_argument("authors_csv")
    p.add_argument("output")
    _partition_arg(p)

    p = sub.add_parser("delay-model", help="fit the late-departure model, save it and print its evaluation")
    p.add_argument("flights")
    p.add_argument("model_path")
    p = sub.add_parser("tip-model", help="fit the tip model, save it and print its evaluation")
    p.add_argument("trips")
    p.add_argument("model_path")

    p = sub.add_parser("weather-report", help="print the weather job's null profile and analyses")
    p.add_argument("weather_csv")
    p = sub.add_parser("books-report", help="print the books job's four analyses")
    p.add_argument("books_csv")
    p.add_argument("authors_csv")
    p = sub.add_parser("movies-report", help="print the movies job's four SQL answers")
    p.add_argument("movies_csv")
    p.add_argument("actors_csv")
    p.add_argument("cast_csv")
    p = sub.add_parser("web-log-report", help="print the access log job's four analyses")
    p.add_argument("logs_csv")
    for name in ("weather-report", "books-report", "movies-report", "web-log-report"):
        sub.choices[name].add_argument("--output", help="also write each analysis as Parquet under this folder")
    for name in ("books-report", "movies-report"):
        sub.choices[name].add_argument("--multi-line", action="store_true", help="texts in the files may hold line breaks")

    p = sub.add_parser("taxi-mart", help="build the daily taxi mart from trip CSV files")
    p.add_argument("trips", help="folder or glob of trip CSV files with a header line")
    p.add_argument("--labelled", action="store_true", help="attach vendor, rate and payment names")
    p.add_argument("--output", help="write the mart as Parquet here")
    _partition_arg(p)
    p.add_argument("--csv-output", help="write the mart as CSV without a header here")
    _jdbc_args(p)

    p = sub.add_parser("publish-trips", help="send every trip of the CSV files to a Kafka topic as JSON")
    p.add_argument("trips")
    target = p.add_mutually_exclusive_group(required=True)
    target.add_argument("--servers", help="Kafka bootstrap servers")
    target.add_argument("--output", help="folder of text files, one JSON message per line, instead of a topic")
    p.add_argument("--topic", default="taxi")

    p = sub.add_parser("payment-report-stream", help="republish the running payment report after each batch")
    _topic_source_args(p, "10 seconds")
    sink = p.add_mutually_exclusive_group(required=True)
    sink.add_argument("--target-topic", help="topic that receives the report as JSON messages (needs --servers)")
    sink.add_argument("--output", help="folder of report snapshots, one per batch")

    p = sub.add_parser("trip-archive-stream", help="archive every decoded message, one folder per batch")
    _topic_source_args(p, "10 seconds")
    p.add_argument("--archive", required=True)

    p = sub.add_parser("trip-load-stream", help="load the topic into a stored trips table, each trip once")
    _topic_source_args(p, "1 minute")
    p.add_argument("--table", required=True, help="folder of the trips table; several streams may share it")

    for name, help_text in (
        ("vendor-revenue-stream", "keep running trips and revenue per vendor and pickup day"),
        ("dedup-stream", "send each distinct message's first offset and copies whenever they change"),
        ("zone-hourly-stream", "emit hourly pickups per zone once each hour closes"),
    ):
        p = sub.add_parser(name, help=help_text)
        _topic_source_args(p, "1 minute")
        p.add_argument("--output", required=True, help="folder of results, one folder per batch")
        if name == "zone-hourly-stream":
            p.add_argument("--lateness", default="2 hours", help="how long an hour stays open for late pickups")

    p = sub.add_parser(
        "status-counts-stream", help="keep running request counts over access-log CSV files landing in a folder"
    )
    p.add_argument("landing", help="folder that receives access-log CSV files with a header line")
    p.add_argument("--output", required=True, help="folder of result snapshots, one per batch")
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--trigger", default="1 minute")
    p.add_argument("--available-now", action="store_true", help="process the files present, then stop")

    p = sub.add_parser("mart-merge-stream", help="merge trip Parquet files landing in a folder into a stored mart")
    p.add_argument("landing")
    p.add_argument("--mart", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--trigger", default="1 minute")
    p.add_argument("--max-files", type=int, help="most files per batch")
    p.add_argument("--available-now", action="store_true", help="process the files present, then stop")
    return parser


def main(argv: list[str]) -> int:
    """Run the job named by ``argv``; returns the process exit code."""
    a = build_parser().parse_args(argv)
    spark = _session()
    if a.job == "question":
        questions = table_questions()
        if a.name not in questions:
            raise SystemExit(f"unknown question {a.name!r}; known: {', '.join(sorted(questions))}")
        write_parquet(questions[a.name](spark, a.tables), a.output, partition_by=a.partition_by)
    elif a.job == "busiest-aircraft":
        reports.show_all(flights.busiest_aircraft(read_parquet(spark, a.flights)))
    elif a.job == "busiest-routes":
        _write_and_print(spark, flights.busiest_routes(read_parquet(spark, a.flights)), a.output, True, a.partition_by)
    elif a.job == "airport-delay-stats":
        df = flights.airport_delay_stats(read_parquet(spark, a.flights))
        _write_and_print(spark, df, a.output, True, a.partition_by)
    elif a.job == "flight-details":
        df = flights.flight_details(
            read_parquet(spark, a.flights), read_parquet(spark, a.airlines), read_parquet(spark, a.airports)
        )
        _write_and_print(spark, df, a.output, False, a.partition_by)
    elif a.job == "airline-scorecard":
        df = flights.airline_scorecard(read_parquet(spark, a.flights), read_parquet(spark, a.airlines))
        _write_and_print(spark, df, a.output, True, a.partition_by)
    elif a.job == "books-with-authors":
        b = read_csv(spark, a.books_csv).withColumns({c: strict_integer(c) for c in ("book_id", "author_id")})
        au = read_csv(spark, a.authors_csv).withColumn("author_id", strict_integer("author_id"))
        _write_and_print(spark, books.books_with_authors(b, au), a.output, False, a.partition_by)
    elif a.job == "delay-model":
        reports.show_all(models.delay_model(read_parquet(spark, a.flights), a.model_path))
    elif a.job == "tip-model":
        reports.show_all(models.tip_model(read_parquet(spark, a.trips), a.model_path))
    elif a.job in ("weather-report", "books-report", "movies-report", "web-log-report"):
        report = {
            "weather-report": lambda: reports.weather_report(spark, a.weather_csv),
            "books-report": lambda: reports.books_report(spark, a.books_csv, a.authors_csv, a.multi_line),
            "movies-report": lambda: reports.movies_report(spark, a.movies_csv, a.actors_csv, a.cast_csv, a.multi_line),
            "web-log-report": lambda: reports.web_log_report(spark, a.logs_csv),
        }[a.job]()
        if a.output:
            reports.write_report(report, a.output)
            report = {name: read_parquet(spark, f"{a.output.rstrip('/')}/{name}") for name in report}
        reports.print_report(report)
    elif a.job == "taxi-mart":
        trips = read_csv_typed(spark, a.trips, TRIP_SCHEMA)
        mart = taxi.taxi_labelled_mart(spark, trips) if a.labelled else taxi.taxi_daily_mart(trips)
        if a.output:
            write_parquet(mart, a.output, partition_by=a.partition_by)
            mart = read_parquet(spark, a.output)
        if a.csv_output:
            write_csv(mart, a.csv_output, header=False)
        if a.jdbc_url:
            write_jdbc(mart, a.jdbc_url, a.jdbc_table, _jdbc_properties(a))
        if not (a.output or a.csv_output or a.jdbc_url):
            reports.show_all(mart)
    elif a.job == "publish-trips":
        values = encode_trips(read_csv_typed(spark, a.trips, TRIP_SCHEMA))
        if a.servers:
            write_kafka(values, a.servers, a.topic)
        else:
            values.write.mode("overwrite").text(a.output)
    elif a.job == "payment-report-stream":
        report = payment_report(spark, decode_messages(_topic_records(spark, a)))
        if a.target_topic:
            values = payment_report_messages(report)
            writer = write_kafka_stream(values, a.servers, a.target_topic, a.checkpoint, mode="complete")
        else:
            writer = archive_batches(report, a.output, "parquet").outputMode("complete")
        _run(writer, a)
    elif a.job == "trip-archive-stream":
        _run(archive_batches(decode_trip_messages(_topic_records(spark, a)), a.archive), a)
    elif a.job == "vendor-revenue-stream":
        revenue = vendor_daily_revenue(decode_messages(_topic_records(spark, a)))
        _run(archive_batches(revenue, a.output, "parquet").outputMode("complete"), a)
    elif a.job == "dedup-stream":
        firsts = deduplicated_messages(_topic_records(spark, a), keep_digest=True)
        _run(archive_batches(firsts, a.output, "parquet").outputMode("update"), a)
    elif a.job == "trip-load-stream":
        _run(load_stream(_topic_records(spark, a), a.table), a)
    elif a.job == "zone-hourly-stream":
        hours = zone_hourly_watermarked(decode_messages(_topic_records(spark, a)), a.lateness)
        _run(archive_batches(hours, a.output, "parquet").outputMode("append"), a)
    elif a.job == "status-counts-stream":
        logs = spark.readStream.schema(LOG_SCHEMA).option("header", True).csv(a.landing)
        writer = archive_batches(status_counts(logs), a.output, "parquet").outputMode("complete")
        start_stream(writer, a.checkpoint, trigger=a.trigger, available_now=a.available_now).awaitTermination()
    elif a.job == "mart-merge-stream":
        reader = spark.readStream.schema(TRIP_SCHEMA)
        if a.max_files:
            reader = reader.option("maxFilesPerTrigger", a.max_files)
        _run(merge_stream(reader.parquet(a.landing), a.mart), a)
    return 0


def run() -> None:
    """Console entry point: ``tablecraft <job> ...``."""
    import sys

    sys.exit(main(sys.argv[1:]))
