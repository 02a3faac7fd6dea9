"""Command-line jobs, CSV and JSON round trips, and the JDBC sink."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tablecraft.jobs import reports
from tablecraft.jobs.cli import main
from tablecraft.plans import books, flights, movies, taxi, weather, weblogs
from tablecraft.sources import TRIP_SCHEMA, load_table, read_csv, read_csv_typed, read_parquet, write_csv, write_json
from tablecraft.sources.jdbc import write_jdbc
from tests.helpers import norm_row, same_multiset, spark_rows, tables_dir

ODD = tables_dir("odd")


def _csv(df, path):
    write_csv(df, path, header=True)
    return path


def test_busiest_routes_job_writes_replaces_and_prints(spark, scratch, capsys):
    out = os.path.join(scratch, "routes")
    flights_path = os.path.join(ODD, "flights.parquet")
    assert main(["busiest-routes", flights_path, out]) == 0
    assert main(["busiest-routes", flights_path, out]) == 0
    written = read_parquet(spark, out)
    want = flights.busiest_routes(load_table(spark, ODD, "flights"))
    assert same_multiset(spark_rows(written), spark_rows(want))
    assert "ORIGIN_AIRPORT" in capsys.readouterr().out


def test_scorecard_job_output_is_sorted(spark, scratch):
    out = os.path.join(scratch, "card")
    main(["airline-scorecard", os.path.join(ODD, "flights.parquet"), os.path.join(ODD, "airlines.parquet"), out])
    names = [r[0] for r in read_parquet(spark, out).collect()]
    assert names and names == sorted(names)


def test_csv_round_trip_is_exact(spark, scratch):
    trips = load_table(spark, ODD, "trips")
    path = _csv(trips, os.path.join(scratch, "trips"))
    back = read_csv_typed(spark, path, TRIP_SCHEMA)
    assert same_multiset(spark_rows(back), spark_rows(trips))


def test_csv_text_read_keeps_every_column_as_text(spark, scratch):
    logs = load_table(spark, ODD, "web_logs")
    back = read_csv(spark, _csv(logs, os.path.join(scratch, "logs")))
    assert all(t == "string" for _, t in back.dtypes)
    assert same_multiset(spark_rows(back.fillna("")), spark_rows(logs.fillna("")))


def test_json_round_trip_keeps_microseconds(spark, scratch):
    trips = load_table(spark, ODD, "trips")
    path = os.path.join(scratch, "json")
    write_json(trips, path, mode="overwrite")
    back = spark.read.schema(trips.schema).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path)
    assert same_multiset(spark_rows(back), spark_rows(trips))


def test_reports_from_csv_equal_the_table_answers(spark, scratch):
    w = _csv(load_table(spark, ODD, "weather"), os.path.join(scratch, "w"))
    got = reports.weather_report(spark, w)
    assert spark_rows(got["hottest_days"]) == spark_rows(weather.hottest_days(load_table(spark, ODD, "weather")))
    b = _csv(load_table(spark, ODD, "books"), os.path.join(scratch, "b"))
    a = _csv(load_table(spark, ODD, "authors"), os.path.join(scratch, "a"))
    got = reports.books_report(spark, b, a)
    want = books.top_authors_by_revenue(load_table(spark, ODD, "books"), load_table(spark, ODD, "authors"))
    assert spark_rows(got["top_authors_by_revenue"]) == spark_rows(want)
    m = _csv(load_table(spark, ODD, "movies"), os.path.join(scratch, "m"))
    ac = _csv(load_table(spark, ODD, "actors"), os.path.join(scratch, "ac"))
    c = _csv(load_table(spark, ODD, "movie_actors"), os.path.join(scratch, "c"))
    got = reports.movies_report(spark, m, ac, c)
    want = movies.compatriot_casts(spark, load_table(spark, ODD, "movies"), load_table(spark, ODD, "actors"),
                                   load_table(spark, ODD, "movie_actors"))
    assert same_multiset(spark_rows(got["compatriot_casts"]), spark_rows(want))
    logs = _csv(load_table(spark, ODD, "web_logs"), os.path.join(scratch, "l"))
    got = reports.web_log_report(spark, logs)
    assert spark_rows(got["top_ips"]) == spark_rows(weblogs.top_ips(load_table(spark, ODD, "web_logs")))
    records = reports.report_records(got).collect()
    assert {r["analysis"] for r in records} == set(got)
    assert all(isinstance(json.loads(r["record"]), dict) for r in records)


def test_taxi_mart_job_appends_to_a_database(spark, scratch):
    trips_csv = _csv(load_table(spark, ODD, "trips"), os.path.join(scratch, "trips"))
    url = "jdbc:derby:memory:tablecraft_mart;create=true"
    args = ["taxi-mart", trips_csv, "--labelled", "--jdbc-url", url, "--jdbc-table", "labelled_mart",
            "--jdbc-driver", "org.apache.derby.jdbc.EmbeddedDriver", "--csv-output", os.path.join(scratch, "csv")]
    assert main(args) == 0
    stored = spark.read.jdbc(url, "labelled_mart", properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    want = taxi.taxi_labelled_mart(spark, load_table(spark, ODD, "trips"))
    got = stored.select(*[F.col(c.upper()).alias(c) for c in want.columns])
    assert same_multiset(spark_rows(got), spark_rows(want))
    headerless = spark.read.csv(os.path.join(scratch, "csv"))
    assert headerless.count() == want.count()


def test_write_jdbc_appends(spark):
    url = "jdbc:derby:memory:tablecraft_append;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    df = spark.createDataFrame([(1, "a"), (2, None)], "id int, name string")
    write_jdbc(df, url, "t", props)
    write_jdbc(df, url, "t", props)
    back = spark.read.jdbc(url, "t", properties=props)
    assert sorted(map(norm_row, spark_rows(back)), key=str) == sorted(
        map(norm_row, spark_rows(df.unionAll(df))), key=str)


@pytest.mark.parametrize("job", ["weather-report", "web-log-report"])
def test_report_jobs_print(spark, scratch, capsys, job):
    table = "weather" if job == "weather-report" else "web_logs"
    path = _csv(load_table(spark, ODD, table), os.path.join(scratch, table))
    assert main([job, path]) == 0
    assert "== " in capsys.readouterr().out


def test_books_with_authors_job_types_csv(spark, scratch):
    b = _csv(load_table(spark, ODD, "books"), os.path.join(scratch, "b"))
    a = _csv(load_table(spark, ODD, "authors"), os.path.join(scratch, "a"))
    out = os.path.join(scratch, "joined")
    assert main(["books-with-authors", b, a, out]) == 0
    want = books.books_with_authors(load_table(spark, ODD, "books"), load_table(spark, ODD, "authors"))
    got = read_parquet(spark, out)
    assert got.dtypes == want.dtypes
    assert same_multiset(spark_rows(got), spark_rows(want))


def test_tip_model_job_saves_a_model(spark, scratch, capsys):
    path = os.path.join(scratch, "model")
    assert main(["tip-model", os.path.join(ODD, "trips.parquet"), path]) == 0
    assert os.path.isdir(os.path.join(path, "stages"))
    assert "r2" in capsys.readouterr().out


@pytest.mark.parametrize(
    "job,tables,question",
    [
        ("busiest-aircraft", ["flights"], None),
        ("airport-delay-stats", ["flights"], flights.airport_delay_stats),
        ("flight-details", ["flights", "airlines", "airports"], flights.flight_details),
    ],
)
def test_flight_jobs(spark, scratch, capsys, job, tables, question):
    args = [os.path.join(ODD, f"{t}.parquet") for t in tables]
    if question is None:
        assert main([job, *args]) == 0
        assert "TAIL_NUMBER" in capsys.readouterr().out
        return
    out = os.path.join(scratch, "out")
    assert main([job, *args, out]) == 0
    want = question(*[load_table(spark, ODD, t) for t in tables])
    assert same_multiset(spark_rows(read_parquet(spark, out)), spark_rows(want))


def test_written_results_can_be_partitioned(spark, scratch):
    out = os.path.join(scratch, "details")
    tables = [os.path.join(ODD, f"{t}.parquet") for t in ("flights", "airlines", "airports")]
    assert main(["flight-details", *tables, out, "--partition-by", "AIRLINE_NAME"]) == 0
    assert any(name.startswith("AIRLINE_NAME=") for name in os.listdir(out))
    want = flights.flight_details(*[load_table(spark, ODD, t) for t in ("flights", "airlines", "airports")])
    got = read_parquet(spark, out).select(*want.columns)
    assert same_multiset(spark_rows(got), spark_rows(want))


def test_typed_csv_binds_columns_by_position(spark, scratch):
    path = os.path.join(scratch, "renamed.csv")
    trips = load_table(spark, ODD, "trips").limit(20)
    # Made-up header names that differ from the schema's.
    renamed = trips.toDF(*[f"col{i}" for i in range(len(trips.columns))])
    write_csv(renamed, path, header=True)
    back = read_csv_typed(spark, path, TRIP_SCHEMA)
    assert back.columns == trips.columns
    assert same_multiset(spark_rows(back), spark_rows(trips))


def test_text_with_commas_and_quotes_survives_csv(spark, scratch):
    # Made-up labels with separators, quotes and blanks.
    df = spark.createDataFrame([(1, 'Nassau, Westchester'), (2, 'say "hi"'), (3, " padded ")], "id int, name string")
    path = os.path.join(scratch, "labels")
    write_csv(df, path, header=True)
    back = read_csv(spark, path).select(F.col("id").cast("int"), "name")
    assert sorted(spark_rows(back)) == sorted(spark_rows(df))


def test_status_counts_stream_job_resumes_and_snapshots(spark, scratch):
    from tablecraft.streaming import latest_batch, status_counts

    logs = load_table(spark, ODD, "web_logs")
    first, second = logs.randomSplit([0.5, 0.5], seed=3)
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "out", "ckpt"))
    write_csv(first, os.path.join(landing, "part=1"), header=True)
    args = ["status-counts-stream", landing + "/*", "--output", out, "--checkpoint", ckpt, "--available-now"]
    assert main(args) == 0
    write_csv(second, os.path.join(landing, "part=2"), header=True)
    assert main(args) == 0
    got = latest_batch(spark, out)
    want = status_counts(read_csv(spark, os.path.join(landing, "*")))
    assert same_multiset(spark_rows(got), spark_rows(want))


@pytest.mark.parametrize("job", ["payment-report-stream", "vendor-revenue-stream", "dedup-stream", "trip-archive-stream"])
def test_topic_stream_jobs_from_a_message_folder(spark, scratch, job):
    from tablecraft.streaming import (
        decode_messages,
        decode_trip_messages,
        deduplicated_messages,
        deduplicated_totals,
        latest_batch,
        payment_report,
        read_archive,
        vendor_daily_revenue,
    )

    messages = load_table(spark, ODD, "trip_messages")
    first, second = messages.randomSplit([0.5, 0.5], seed=9)
    folder, out, ckpt = (os.path.join(scratch, x) for x in ("messages", "out", "ckpt"))
    sink = ["--archive", out] if job == "trip-archive-stream" else ["--output", out]
    args = [job, "--source-folder", folder, "--checkpoint", ckpt, "--available-now", *sink]
    first.write.parquet(folder)
    assert main(args) == 0
    second.write.mode("append").parquet(folder)
    assert main(args) == 0
    if job == "trip-archive-stream":
        got, want = read_archive(spark, out, decode_trip_messages(messages).schema), decode_trip_messages(messages)
    elif job == "dedup-stream":
        updates = deduplicated_messages(messages, keep_digest=True).schema
        got, want = deduplicated_totals(read_archive(spark, out, updates, "parquet")), deduplicated_messages(messages)
    else:
        got = latest_batch(spark, out)
        want = {
            "payment-report-stream": lambda: payment_report(spark, decode_messages(messages), ordered=False),
            "vendor-revenue-stream": lambda: vendor_daily_revenue(decode_messages(messages)),
        }[job]()
    assert same_multiset(spark_rows(got.select(*want.columns)), spark_rows(want))


def test_zone_hourly_stream_job_emits_closed_hours(spark, scratch):
    from tablecraft.streaming import decode_messages, read_archive, zone_hourly_watermarked

    messages = load_table(spark, ODD, "trip_messages")
    folder, out, ckpt = (os.path.join(scratch, x) for x in ("messages", "out", "ckpt"))
    cut = messages.approxQuantile("msg_offset", [0.5], 0.0)[0]
    first, second = messages.where(F.col("msg_offset") <= cut), messages.where(F.col("msg_offset") > cut)
    args = ["zone-hourly-stream", "--source-folder", folder, "--max-files", "1", "--checkpoint", ckpt,
            "--available-now", "--output", out, "--lateness", "1 hour"]
    first.repartitionByRange(2, "msg_offset").write.parquet(folder)
    assert main(args) == 0
    second.repartitionByRange(2, "msg_offset").write.mode("append").parquet(folder)
    assert main(args) == 0
    hourly = zone_hourly_watermarked(decode_messages(messages))
    emitted = read_archive(spark, out, hourly.schema, "parquet") if os.path.exists(out) else None
    assert emitted is not None and emitted.count() > 0
    # An hour is emitted once it closes; rows arriving after that are dropped,
    # so an emitted count never exceeds the count over the whole table.
    want = {(r["hour_start"], r["pulocation_id"]): r["trips"] for r in hourly.collect()}
    rows = emitted.collect()
    assert len({(r["hour_start"], r["pulocation_id"]) for r in rows}) == len(rows)
    for r in rows:
        assert 0 < r["trips"] <= want[(r["hour_start"], r["pulocation_id"])]


def test_trip_load_stream_job(spark, scratch):
    from tablecraft.streaming import decode_trip_messages
    from tablecraft.streaming.trip_table import read_trips

    messages = load_table(spark, ODD, "trip_messages").where("msg_offset < 300")
    folder, table = os.path.join(scratch, "messages"), os.path.join(scratch, "trips")
    messages.repartition(2).write.parquet(folder)
    for checkpoint in ("first", "second"):
        args = ["trip-load-stream", "--source-folder", folder, "--checkpoint", os.path.join(scratch, checkpoint), "--available-now", "--table", table]
        assert main(args) == 0
    decoded = decode_trip_messages(messages.where("value IS NOT NULL").groupBy("value").agg(F.min("msg_offset").alias("msg_offset")))
    want = decoded.where("tpep_pickup_datetime IS NOT NULL")
    assert same_multiset(spark_rows(read_trips(spark, table).where("tpep_pickup_datetime IS NOT NULL")), spark_rows(want))


def test_mart_merge_stream_job(spark, scratch):
    from tablecraft.streaming.mart_merge import read_mart

    trips = load_table(spark, ODD, "trips")
    first, second = trips.randomSplit([0.5, 0.5], seed=2)
    landing, mart, ckpt = (os.path.join(scratch, x) for x in ("landing", "mart", "ckpt"))
    args = ["mart-merge-stream", landing, "--mart", mart, "--checkpoint", ckpt, "--max-files", "1", "--available-now"]
    first.repartition(2).write.parquet(landing)
    assert main(args) == 0
    second.repartition(2).write.mode("append").parquet(landing)
    assert main(args) == 0
    want = (
        trips.where(F.col("vendor_id").isNotNull())
        .groupBy(F.to_date("tpep_pickup_datetime").alias("dt"), "vendor_id", "payment_type", "ratecode_id")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("sum_amount"),
             F.avg("tip_amount").alias("avg_tips"))
    )
    assert same_multiset(spark_rows(read_mart(spark, mart)), spark_rows(want))


def test_publish_trips_job_to_a_folder(spark, scratch):
    from tablecraft.streaming import decode_messages

    trips = load_table(spark, ODD, "trips")
    csv_path = _csv(trips, os.path.join(scratch, "trips"))
    out = os.path.join(scratch, "published")
    assert main(["publish-trips", csv_path, "--output", out]) == 0
    back = decode_messages(spark.read.text(out), "value")
    assert same_multiset(spark_rows(back), spark_rows(trips))


def test_every_command_has_help(capsys):
    from tablecraft.jobs.cli import build_parser

    parser = build_parser()
    commands = [
        "question", "busiest-aircraft", "busiest-routes", "airport-delay-stats", "flight-details", "airline-scorecard",
        "books-with-authors", "delay-model", "tip-model", "weather-report", "books-report", "movies-report",
        "web-log-report", "taxi-mart", "publish-trips", "payment-report-stream", "trip-archive-stream",
        "vendor-revenue-stream", "dedup-stream", "trip-load-stream", "zone-hourly-stream", "status-counts-stream", "mart-merge-stream",
    ]
    for name in commands:
        with pytest.raises(SystemExit) as stop:
            parser.parse_args([name, "--help"])
        assert stop.value.code == 0
    assert "usage" in capsys.readouterr().out


def test_report_job_writes_each_analysis(spark, scratch, capsys):
    path = _csv(load_table(spark, ODD, "web_logs"), os.path.join(scratch, "logs"))
    out = os.path.join(scratch, "report")
    assert main(["web-log-report", path, "--output", out]) == 0
    assert sorted(os.listdir(out)) == ["daily_response_size", "not_found_count", "requests_per_method", "top_ips"]
    assert spark_rows(read_parquet(spark, os.path.join(out, "top_ips"))) == spark_rows(
        weblogs.top_ips(load_table(spark, ODD, "web_logs")))
    assert "== top_ips" in capsys.readouterr().out


def test_books_and_movies_report_jobs_print(spark, scratch, capsys):
    def csv_of(table):
        return _csv(load_table(spark, ODD, table), os.path.join(scratch, table))

    assert main(["books-report", csv_of("books"), csv_of("authors")]) == 0
    out = capsys.readouterr().out
    assert "== top_authors_by_revenue" in out and "== books_since_2000" in out
    assert main(["movies-report", csv_of("movies"), csv_of("actors"), csv_of("movie_actors")]) == 0
    out = capsys.readouterr().out
    assert "== busiest_actor" in out and "== compatriot_casts" in out


@pytest.mark.parametrize("name", ["airline_scorecard", "ip_sessions", "costar_pairs", "not_found_count"])
def test_question_command_runs_any_table_question(spark, scratch, name):
    from tablecraft.jobs.cli import table_questions

    out = os.path.join(scratch, name)
    assert main(["question", name, ODD, out]) == 0
    want = table_questions()[name](spark, ODD)
    assert same_multiset(spark_rows(read_parquet(spark, out).select(*want.columns)), spark_rows(want))


def test_question_command_names_unknown_questions(spark, scratch):
    with pytest.raises(SystemExit) as stop:
        main(["question", "no_such_question", ODD, os.path.join(scratch, "x")])
    assert "airline_scorecard" in str(stop.value.code)


def test_module_entry_point_runs_in_a_fresh_process(spark, scratch):
    import subprocess
    import sys
    from pathlib import Path

    out = os.path.join(scratch, "top_ips")
    root = Path(__file__).resolve().parents[1]
    env = dict(os.environ, PYTHONPATH=str(root))
    done = subprocess.run(
        [sys.executable, "-m", "tablecraft.jobs", "question", "top_ips", ODD, out],
        cwd=scratch, env=env, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    want = weblogs.top_ips(load_table(spark, ODD, "web_logs"))
    assert same_multiset(spark_rows(read_parquet(spark, out)), spark_rows(want))
