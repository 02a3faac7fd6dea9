"""Sources and generic operators on small rows built here, odd cases included."""

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from tablecraft.functions import iso_date, local_timestamp, safe_corr, strict_integer, text_decimal, url_path
from tablecraft.operators import count_by, impute_group_mean, impute_mean, latest_year, null_profile, top_k
from tablecraft.sources import PAYMENT_CODES, code_table
from tablecraft.streaming import running_daily_count, start_stream, write_console_stream
from tests.helpers import norm_row, spark_rows


def test_parsers_on_odd_text(spark):
    # Made-up cells: valid, padded, malformed and impossible values.
    rows = [("2016-02-29", "12", "19.995", "2024-01-01T10:00:00.5", "/a/b?x=1"),
            ("2015-02-29", " 7 ", "$12.99", "2024-01-01 10:00:00", "/plain"),
            ("0000-00-00", "12.0", "999.995", "2024-13-01T00:00:00", "?q"),
            (None, "-", "free", None, None)]
    df = spark.createDataFrame(rows, "d string, i string, p string, t string, u string")
    got = df.select(iso_date("d"), strict_integer("i"), text_decimal("p"), local_timestamp("t"), url_path("u")).collect()
    assert got[0][0] == dt.date(2016, 2, 29) and got[1][0] is None and got[2][0] is None
    assert [r[1] for r in got] == [12, 7, None, None]
    assert str(got[0][2]) == "20.00" and got[1][2] is None and got[2][2] is None
    assert got[0][3] == dt.datetime(2024, 1, 1, 10, 0, 0, 500000) and got[1][3] is None and got[2][3] is None
    assert [r[4] for r in got] == ["/a/b", "/plain", "", None]


def test_safe_corr_is_null_when_undefined(spark):
    df = spark.createDataFrame([("a", 1.0, 1), ("a", 2.0, 1), ("b", 1.0, 1), ("c", 1.0, 1), ("c", 3.0, 2),
                                ("c", None, 3)], "k string, x double, y int")
    got = dict(df.groupBy("k").agg(safe_corr("x", "y")).collect())
    assert got["a"] is None and got["b"] is None and abs(got["c"] - 1.0) < 1e-12


def test_imputation_and_null_profile(spark):
    df = spark.createDataFrame([("s1", 1.0, None), ("s1", None, None), ("s2", 5.0, None), (None, None, None)],
                               "k string, x float, y double")
    assert sorted(spark_rows(null_profile(df))) == [("k", 1), ("x", 2), ("y", 4)]
    filled = [r["x"] for r in impute_mean(df, ["x", "y"]).collect()]
    assert filled == [1.0, 3.0, 5.0, 3.0]
    assert all(r["y"] is None for r in impute_mean(df, ["x", "y"]).collect())
    by_group = sorted(map(tuple, impute_group_mean(df, ["k"], ["x"]).select("k", "x").collect()), key=str)
    assert by_group == sorted([("s1", 1.0), ("s1", 1.0), ("s2", 5.0), (None, 3.0)], key=str)


def test_top_k_latest_year_and_count_by(spark):
    df = spark.createDataFrame([("a", dt.date(2020, 5, 1)), ("b", dt.date(2021, 1, 2)), ("a", dt.date(2021, 7, 1)),
                                (None, dt.date(2021, 3, 3)), ("c", None)], "k string, d date")
    assert sorted(r["k"] or "" for r in latest_year(df, "d").collect()) == ["", "a", "b"]
    counts = count_by(df, ["k"])
    assert spark_rows(top_k(counts, [F.desc("count"), F.asc_nulls_first("k")], 2)) == [("a", 2), (None, 1)]
    assert dict(spark_rows(count_by(df, ["k"], of="k"))) == {"a": 2, "b": 1, "c": 1, None: 0}


def test_code_tables_are_literal_and_complete(spark):
    t = code_table(spark, PAYMENT_CODES, "int")
    assert sorted(spark_rows(t)) == sorted(PAYMENT_CODES)
    assert dict(t.dtypes)["id"] == "int"


def test_running_daily_count_and_console_sink(spark, scratch, capsys):
    df = spark.createDataFrame([(1, dt.datetime(2020, 4, 1, 10)), (1, dt.datetime(2020, 4, 1, 23)),
                                (None, dt.datetime(2020, 4, 2, 1))], "k int, t timestamp_ntz")
    assert sorted(map(norm_row, spark_rows(running_daily_count(df, ["k"], "t"))), key=str) == sorted(
        [(1, dt.date(2020, 4, 1), 2), (None, dt.date(2020, 4, 2), 1)], key=str)
    src = os.path.join(scratch, "in")
    df.write.parquet(src)
    stream = spark.readStream.schema(df.schema).parquet(src)
    q = start_stream(write_console_stream(running_daily_count(stream, ["k"], "t")),
                     os.path.join(scratch, f"ckpt-{uuid.uuid4().hex}"), available_now=True)
    q.awaitTermination()


def test_cast_columns_keeps_rows_and_places(spark):
    from tablecraft.functions import finite_float
    from tablecraft.operators import cast_columns

    # Made-up text cells, some of which do not parse.
    df = spark.createDataFrame([("1", "2.5", "x"), ("n/a", "NaN", "y"), (None, " 7 ", "z")], "a string, b string, c string")
    out = cast_columns(df, {"a": lambda c: strict_integer(c, "int"), "b": finite_float})
    assert out.columns == ["a", "b", "c"] and dict(out.dtypes) == {"a": "int", "b": "float", "c": "string"}
    assert spark_rows(out) == [(1, 2.5, "x"), (None, None, "y"), (None, 7.0, "z")]


def test_kafka_options():
    from tablecraft.sources.kafka import kafka_sink_options, kafka_source_options

    src = kafka_source_options("broker:9092", "taxi", max_offsets=1000)
    assert src == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "taxi",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "1000",
    }
    assert "maxOffsetsPerTrigger" not in kafka_source_options("b", "t", max_offsets=None)
    assert kafka_sink_options("b", "report", "/ckpt") == {
        "kafka.bootstrap.servers": "b",
        "topic": "report",
        "checkpointLocation": "/ckpt",
    }


def test_payment_report_messages_omit_missing_day(spark):
    from tablecraft.streaming import payment_report_messages

    df = spark.createDataFrame([("Cash", 3, dt.date(2020, 4, 1)), ("Dispute", 1, None)], "name string, cnt bigint, dt date")
    values = [r["value"] for r in payment_report_messages(df).collect()]
    assert values == ['{"name":"Cash","cnt":3,"dt":"2020-04-01"}', '{"name":"Dispute","cnt":1}']


def test_wall_clock_arithmetic_ignores_the_session_zone(spark):
    from tablecraft.operators.sessions import session_starts
    from tablecraft.plans.taxi import trip_minutes
    from tablecraft.streaming.reports import zone_hourly_watermarked

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            # Made-up trips around a daylight-saving gap (02:00-03:00 does not exist in New York).
            trips = spark.createDataFrame(
                [(dt.datetime(2020, 3, 8, 1, 50), dt.datetime(2020, 3, 8, 3, 10)),
                 (dt.datetime(2020, 3, 8, 2, 30), dt.datetime(2020, 3, 8, 2, 45))],
                "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz",
            )
            assert [r[0] for r in trips.select(trip_minutes()).collect()] == [80.0, 15.0], tz
            events = spark.createDataFrame([("a", dt.datetime(2020, 3, 8, 1, 50)), ("a", dt.datetime(2020, 3, 8, 2, 15))],
                                           "k string, ts timestamp_ntz")
            starts = {r["session_start"] for r in session_starts(events, "k", "ts", 1800).collect()}
            assert starts == {dt.datetime(2020, 3, 8, 1, 50)}, tz
            full = trips.withColumns({"pulocation_id": F.lit(1), "passenger_count": F.lit(1), "total_amount": F.lit(1.0)})
            hours = sorted(r["hour_start"] for r in zone_hourly_watermarked(full).collect())
            assert hours == [dt.datetime(2020, 3, 8, 1), dt.datetime(2020, 3, 8, 2)], tz
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_cast_columns_by_type_name(spark):
    from tablecraft.operators import cast_columns

    # Made-up text cells, including overflow and junk.
    df = spark.createDataFrame([("2016-02-29", "12", "3.5", "999.99", "1e3", "x"),
                                ("2016-02-30", "99999999999", "n/a", "1000.00", "2", "y")],
                               "d string, i string, f string, p string, l string, s string")
    out = cast_columns(df, {"d": "date", "i": "int", "f": "float", "p": "decimal(5,2)", "l": "bigint"})
    assert dict(out.dtypes) == {"d": "date", "i": "int", "f": "float", "p": "decimal(5,2)", "l": "bigint", "s": "string"}
    rows = [tuple(r) for r in out.collect()]
    assert rows[0][:3] == (dt.date(2016, 2, 29), 12, 3.5) and str(rows[0][3]) == "999.99" and rows[0][4] is None
    assert rows[1][:4] == (None, None, None, None) and rows[1][4] == 2


def test_mean_imputation_keeps_integer_columns_integral(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("a", None), ("b", 4), (None, None)], "k string, n int")
    filled = impute_mean(df, ["n"])
    assert dict(filled.dtypes)["n"] == "int"
    assert sorted(map(tuple, filled.collect()), key=str) == sorted(
        [("a", 1), ("a", 2), ("a", 2), ("b", 4), (None, 2)], key=str)
    by_group = impute_group_mean(df, ["k"], ["n"])
    assert sorted(map(tuple, by_group.collect()), key=str) == sorted(
        [("a", 1), ("a", 2), ("a", 1), ("b", 4), (None, 2)], key=str)
