"""Stream jobs: decoding, encoding, stream-equals-batch, restarts and replays."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from tablecraft.sources import load_table
from tablecraft.streaming import (
    archive_batches,
    decode_messages,
    decode_trip_messages,
    deduplicated_messages,
    encode_trips,
    payment_report,
    read_archive,
    start_stream,
    status_counts,
    vendor_daily_revenue,
)
from tablecraft.streaming.mart_merge import merge_batch, read_mart
from tablecraft.streaming.messages import DECODE_TRIP_MESSAGES_SQL
from tests.helpers import assert_matches_sql, norm_row, same_multiset, spark_rows, tables_dir
from tests.test_plans import plan_of


def _stage(df, folder, files):
    df.repartition(files).write.mode("overwrite").parquet(folder)


def _drain(result, mode, checkpoint):
    name = f"t_{uuid.uuid4().hex}"
    q = start_stream(result.writeStream.outputMode(mode).format("memory").queryName(name), checkpoint,
                     available_now=True)
    q.awaitTermination()
    return result.sparkSession.table(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_matches_duckdb_sql(spark, folder):
    d = tables_dir(folder)
    decoded = decode_trip_messages(load_table(spark, d, "trip_messages"))
    assert_matches_sql(decoded, d, DECODE_TRIP_MESSAGES_SQL)


def test_decode_edge_cases(spark):
    # Made-up message values covering every decoding rule.
    rows = [
        (1, b'{"vendor_id":1,"tpep_pickup_datetime":"2020-04-01T00:11:38.000Z","passenger_count":1.5}'),
        (2, b'{"vendor_id":"7","tpep_pickup_datetime":"2020-04-01 00:11:38","fare_amount":9}'),
        (3, b'{"vendor_id":2,"tpep_pick'),
        (4, b"heartbeat"),
        (5, None),
        (6, b'{"payment_type":2,"tpep_pickup_datetime":"04/31/2020 10:00"}'),
    ]
    df = spark.createDataFrame(rows, "msg_offset bigint, value binary")
    got = {r["msg_offset"]: r for r in decode_trip_messages(df).collect()}
    assert got[1]["vendor_id"] == "1" and str(got[1]["tpep_pickup_datetime"]) == "2020-04-01 00:11:38"
    assert got[1]["passenger_count"] is None
    assert got[2]["vendor_id"] == "7" and got[2]["fare_amount"] == 9.0
    for off in (3, 4, 5):
        assert all(got[off][c] is None for c in got[off].asDict() if c != "msg_offset")
    assert got[6]["payment_type"] == 2 and got[6]["tpep_pickup_datetime"] is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_publish_round_trip(spark, folder):
    trips = load_table(spark, tables_dir(folder), "trips")
    values = encode_trips(trips)
    back = decode_messages(values, "value")
    assert same_multiset(spark_rows(back), spark_rows(trips))


def test_encode_writes_vendor_as_number_and_omits_nulls(spark):
    trips = load_table(spark, tables_dir("odd"), "trips")
    sample = encode_trips(trips.where(F.col("vendor_id").isNull()).limit(1)).first()["value"]
    assert '"vendor_id"' not in sample
    sample = encode_trips(trips.where(F.col("vendor_id") == "2").limit(1)).first()["value"]
    assert sample.startswith('{"vendor_id":2,"tpep_pickup_datetime":"')


def test_payment_report_stream_equals_batch_across_restart(spark, scratch):
    messages = load_table(spark, tables_dir("odd"), "trip_messages")
    first, second = messages.randomSplit([0.5, 0.5], seed=11)
    src, ckpt = os.path.join(scratch, "in"), os.path.join(scratch, "ckpt")
    _stage(first, os.path.join(src, "part=1"), 3)
    stream = spark.readStream.schema(messages.schema).option("maxFilesPerTrigger", 1).parquet(src)
    report = payment_report(spark, decode_messages(stream))
    _drain(report, "complete", ckpt)
    _stage(second, os.path.join(src, "part=2"), 3)
    stream = spark.readStream.schema(messages.schema).option("maxFilesPerTrigger", 1).parquet(src)
    got = _drain(payment_report(spark, decode_messages(stream)), "complete", ckpt)
    want = payment_report(spark, decode_messages(messages))
    assert [norm_row(r) for r in spark_rows(got)] == [norm_row(r) for r in spark_rows(want)]


def test_vendor_and_dedup_streams_equal_batch(spark, scratch):
    messages = load_table(spark, tables_dir("odd"), "trip_messages")
    src = os.path.join(scratch, "in")
    _stage(messages, src, 5)
    stream = spark.readStream.schema(messages.schema).option("maxFilesPerTrigger", 1).parquet(src)
    got = _drain(vendor_daily_revenue(decode_messages(stream)), "complete", os.path.join(scratch, "c1"))
    assert same_multiset(spark_rows(got), spark_rows(vendor_daily_revenue(decode_messages(messages))))
    stream = spark.readStream.schema(messages.schema).option("maxFilesPerTrigger", 1).parquet(src)
    got = _drain(deduplicated_messages(stream), "complete", os.path.join(scratch, "c2"))
    want = deduplicated_messages(messages)
    assert same_multiset(spark_rows(got), spark_rows(want))
    assert got.where(F.col("copies") > 1).count() > 0


def test_status_counts_stream_equals_batch(spark, scratch):
    logs = load_table(spark, tables_dir("odd"), "web_logs")
    src = os.path.join(scratch, "in")
    _stage(logs, src, 4)
    stream = spark.readStream.schema(logs.schema).option("maxFilesPerTrigger", 1).parquet(src)
    got = _drain(status_counts(stream), "complete", os.path.join(scratch, "ckpt"))
    assert same_multiset(spark_rows(got), spark_rows(status_counts(logs)))


def test_archive_survives_replayed_batch(spark, scratch):
    messages = load_table(spark, tables_dir("odd"), "trip_messages")
    src, archive, ckpt = (os.path.join(scratch, x) for x in ("in", "archive", "ckpt"))
    _stage(messages, src, 3)

    def run():
        stream = spark.readStream.schema(messages.schema).option("maxFilesPerTrigger", 1).parquet(src)
        start_stream(archive_batches(decode_trip_messages(stream), archive), ckpt, available_now=True).awaitTermination()

    run()
    # Forget the last commit, as a crash between writing and committing would:
    # the restart delivers that batch again under the same id.
    commits = os.path.join(ckpt, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    run()
    schema = decode_trip_messages(messages).schema
    back = read_archive(spark, archive, schema)
    assert same_multiset(spark_rows(back), spark_rows(decode_trip_messages(messages)))


def test_mart_merge_writes_only_the_days_of_a_batch(spark, scratch):
    from datetime import datetime as dtm

    schema = "tpep_pickup_datetime timestamp_ntz, vendor_id string, payment_type int, ratecode_id int, total_amount double, tip_amount double"

    def trips(*days):
        return spark.createDataFrame([(dtm(2020, 4, d) if d else None, "1", 1, None, 2.0, 1.0) for d in days], schema)

    mart = os.path.join(scratch, "mart")
    merge_batch(spark, trips(1, 2, None), 0, mart)
    merge_batch(spark, trips(2, 2, 3), 1, mart)
    merge_batch(spark, trips(None), 2, mart)
    written = spark.read.parquet(os.path.join(mart, "version=2"))
    assert sorted(r["dt"].day for r in written.collect()) == [2, 3]
    assert {(r["dt"].day if r["dt"] else None): r["trips"] for r in read_mart(spark, mart).collect()} == {1: 1, 2: 3, 3: 1, None: 2}


def test_mart_merge_is_idempotent(spark, scratch):
    trips = load_table(spark, tables_dir("odd"), "trips")
    a, b = trips.randomSplit([0.5, 0.5], seed=7)
    mart = os.path.join(scratch, "mart")
    assert merge_batch(spark, a, 1, mart)
    assert merge_batch(spark, b, 2, mart)
    assert not merge_batch(spark, a, 1, mart)
    got = read_mart(spark, mart)
    want = (
        trips.where(F.col("vendor_id").isNotNull())
        .groupBy(F.to_date("tpep_pickup_datetime").alias("dt"), "vendor_id", "payment_type", "ratecode_id")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("sum_amount"),
             F.avg("tip_amount").alias("avg_tips"))
    )
    assert same_multiset(spark_rows(got), spark_rows(want))
    keys = got.groupBy("dt", "vendor_id", "payment_type", "ratecode_id").count()
    assert keys.where(F.col("count") > 1).isEmpty()


def _two_part_run(spark, table, job, mode, scratch):
    """Run ``job`` over two deliveries of ``table`` with a restart in between; return the final result."""
    first, second = table.randomSplit([0.5, 0.5], seed=5)
    src, ckpt = os.path.join(scratch, "in"), os.path.join(scratch, "ckpt")
    _stage(first, os.path.join(src, "part=1"), 2)
    stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(src)
    _drain(job(stream), mode, ckpt)
    _stage(second, os.path.join(src, "part=2"), 2)
    stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(src)
    return _drain(job(stream), mode, ckpt)


def test_dedup_resumes_without_emitting_twice(spark, scratch):
    messages = load_table(spark, tables_dir("odd"), "trip_messages")
    got = _two_part_run(spark, messages, deduplicated_messages, "complete", scratch)
    assert same_multiset(spark_rows(got), spark_rows(deduplicated_messages(messages)))
    assert got.groupBy("msg_offset").count().where("count > 1").isEmpty()


def test_dedup_updates_add_up_to_the_batch_result(spark, scratch):
    from tablecraft.streaming import deduplicated_totals

    messages = load_table(spark, tables_dir("odd"), "trip_messages")
    src, updates = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    _stage(messages, src, 3)
    for _ in range(2):  # the second run resumes and finds only the same messages, delivered once more
        stream = spark.readStream.schema(messages.schema).option("maxFilesPerTrigger", 1).parquet(src)
        firsts = deduplicated_messages(stream, keep_digest=True)
        writer = archive_batches(firsts, updates, "parquet").outputMode("update")
        start_stream(writer, os.path.join(scratch, "ckpt"), available_now=True).awaitTermination()
        got = deduplicated_totals(read_archive(spark, updates, firsts.schema, "parquet"))
        assert same_multiset(spark_rows(got), spark_rows(deduplicated_messages(messages)))
        messages.write.mode("append").parquet(src)
        messages = messages.unionByName(messages)


def test_status_counts_resume_losing_and_doubling_nothing(spark, scratch):
    logs = load_table(spark, tables_dir("odd"), "web_logs")
    got = _two_part_run(spark, logs, status_counts, "complete", scratch)
    assert same_multiset(spark_rows(got), spark_rows(status_counts(logs)))


def test_zone_hours_close_after_the_allowance(spark, scratch):
    from datetime import datetime as dtm

    from tablecraft.sources.schemas import TRIP_SCHEMA
    from tablecraft.streaming import zone_hourly_watermarked

    trips = load_table(spark, tables_dir("odd"), "trips").where(
        (F.col("tpep_pickup_datetime") >= dtm(2020, 4, 1)) & (F.col("tpep_pickup_datetime") < dtm(2020, 4, 3))
    )
    src, ckpt = os.path.join(scratch, "in"), os.path.join(scratch, "ckpt")
    ordered = trips.repartitionByRange(4, "tpep_pickup_datetime").sortWithinPartitions("tpep_pickup_datetime")
    ordered.write.parquet(os.path.join(src, "part=1"))
    # A made-up trip far past the allowance for its hour, delivered last.
    late = spark.createDataFrame([("1", dtm(2020, 4, 1, 0, 5), dtm(2020, 4, 1, 0, 20)) + (None,) * 15],
                                 TRIP_SCHEMA)
    late = late.withColumn("pulocation_id", F.lit(999))
    late.write.parquet(os.path.join(src, "part=2"))
    stream = spark.readStream.schema(TRIP_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
    got = _drain(zone_hourly_watermarked(stream, "30 minutes"), "append", ckpt)
    rows = {(r["hour_start"], r["pulocation_id"]): r["trips"] for r in got.collect()}
    assert rows and (dtm(2020, 4, 1, 0, 0), 999) not in rows
    want = (
        trips.groupBy(F.date_trunc("hour", "tpep_pickup_datetime").cast("timestamp_ntz").alias("h"), "pulocation_id")
        .count()
        .collect()
    )
    want = {(r["h"], r["pulocation_id"]): r["count"] for r in want}
    for key, n in rows.items():
        assert want[key] == n
    last_emitted = max(h for h, _ in rows)
    assert last_emitted < max(h for h, _ in want)


def test_publish_round_trip_in_a_daylight_saving_zone(spark):
    from datetime import datetime as dtm

    from tablecraft.sources.schemas import TRIP_SCHEMA

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # Made-up trips inside the daylight-saving gap, one with microseconds.
        rows = [("1", dtm(2020, 3, 8, 2, 30), dtm(2020, 3, 8, 2, 45, 1, 7)) + (None,) * 15,
                ("x", dtm(2020, 4, 1, 0, 0), None) + (1,) + (None,) * 14]
        trips = spark.createDataFrame(rows, TRIP_SCHEMA)
        values = [r["value"] for r in encode_trips(trips).collect()]
        assert values[0] == ('{"vendor_id":1,"tpep_pickup_datetime":"2020-03-08 02:30:00",'
                             '"tpep_dropoff_datetime":"2020-03-08 02:45:01.000007"}')
        back = decode_messages(encode_trips(trips), "value")
        assert same_multiset(spark_rows(back), spark_rows(trips))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_topic_pipeline_on_kafka_shaped_records(spark, scratch):
    from tablecraft.streaming import payment_report_messages, payment_report_pipeline

    messages = load_table(spark, tables_dir("odd"), "trip_messages")
    # The columns a Kafka source yields, filled from the message table.
    records = messages.select(
        F.lit(None).cast("binary").alias("key"),
        "value",
        F.lit("taxi").alias("topic"),
        F.lit(0).alias("partition"),
        F.col("msg_offset").alias("offset"),
        F.col("received_at").cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    src = os.path.join(scratch, "topic")
    records.repartitionByRange(3, "offset").write.parquet(src)
    stream = spark.readStream.schema(records.schema).option("maxFilesPerTrigger", 1).parquet(src)
    got = _drain(payment_report_pipeline(spark, stream), "complete", os.path.join(scratch, "ckpt"))
    want = payment_report_messages(payment_report(spark, decode_messages(messages)))
    assert [r["value"] for r in got.collect()] == [r["value"] for r in want.collect()]


def test_decode_messages_with_another_schema(spark):
    from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

    schema = StructType([StructField("user", StringType()), StructField("clicks", LongType()),
                         StructField("at", TimestampNTZType())])
    # Made-up click events in the message format.
    df = spark.createDataFrame([('{"user":7,"clicks":3,"at":"2024-05-01T10:00:00Z"}',), ("{}",)], "value string")
    rows = [tuple(r) for r in decode_messages(df, schema=schema).collect()]
    from datetime import datetime as dtm

    assert rows == [("7", 3, dtm(2024, 5, 1, 10, 0)), (None, None, None)]


def test_vendor_revenue_resumes_with_totals_unchanged(spark, scratch):
    messages = load_table(spark, tables_dir("odd"), "trip_messages")
    got = _two_part_run(spark, messages, lambda s: vendor_daily_revenue(decode_messages(s)), "complete", scratch)
    assert same_multiset(spark_rows(got), spark_rows(vendor_daily_revenue(decode_messages(messages))))


def test_new_checkpoints_add_to_the_same_mart_and_archive(spark, scratch):
    from tablecraft.streaming.mart_merge import merge_stream, read_mart

    trips = load_table(spark, tables_dir("odd"), "trips").where(F.col("vendor_id").isNotNull())
    mart, archive = os.path.join(scratch, "mart"), os.path.join(scratch, "archive")
    for name, part in zip("ab", trips.randomSplit([0.5, 0.5], seed=5), strict=True):
        source = os.path.join(scratch, name)
        part.write.parquet(source)
        for _ in range(2):  # the second run resumes and finds nothing new
            stream = spark.readStream.schema(trips.schema).parquet(source)
            for kind, writer in (("m", merge_stream(stream, mart)), ("r", archive_batches(stream, archive))):
                start_stream(writer, os.path.join(scratch, kind + name), available_now=True).awaitTermination()
    total = trips.count()
    assert read_mart(spark, mart).agg(F.sum("trips")).first()[0] == total
    assert read_archive(spark, archive, trips.schema).count() == total


def test_only_whole_json_objects_are_decoded(spark):
    # Made-up messages: one good, the others with something after, around or missing from the object.
    texts = ['{"vendor_id":2}', '{"vendor_id":2} more', '{"vendor_id":2}{"vendor_id":3}', '{"vendor_id":2},{"vendor_id":3}',
             '[{"vendor_id":2}]', '{"vendor_id":2', '{"vendor_id":2}]', "", None]
    rows = decode_messages(spark.createDataFrame([(t,) for t in texts], "value string")).collect()
    assert [r["vendor_id"] for r in rows] == ["2"] + [None] * 8


def test_pickups_from_the_future_do_not_close_hours(spark, scratch):
    from datetime import datetime as dtm

    from tablecraft.streaming import zone_hourly_watermarked

    # Made-up pickups: the second, delivered before the third, claims to be a year ahead.
    times = [dtm(2020, 4, 1, 1), dtm(2021, 4, 1, 1), dtm(2020, 4, 1, 2), dtm(2020, 4, 2, 2), dtm(2020, 4, 2, 3)]
    columns = "tpep_pickup_datetime timestamp_ntz, pulocation_id int, passenger_count int, total_amount double, came timestamp_ntz"
    source = os.path.join(scratch, "in")
    for t in times:
        row = spark.createDataFrame([(t, 1, 1, 1.0, t.replace(year=2020))], columns)
        row.coalesce(1).write.mode("append").parquet(source)
    stream = spark.readStream.schema(row.schema).option("maxFilesPerTrigger", 1).parquet(source)
    got = _drain(zone_hourly_watermarked(stream, arrival="came"), "append", os.path.join(scratch, "ckpt")).collect()
    # Every pickup is emitted, still open (the last two) or from the future.
    assert sorted(r["hour_start"] for r in got) == [times[0], times[2]]


def test_zone_pairs_count_by_arrival_alone(spark, scratch):
    from datetime import datetime as dtm

    from tablecraft.streaming import zone_pair_hourly, zone_pair_totals

    # Made-up pickups and arrivals: one a year ahead, one just in time, one too late.
    trips = [
        (dtm(2020, 4, 1, 1, 5), dtm(2020, 4, 1, 1, 30)),
        (dtm(2021, 4, 1, 1), dtm(2020, 4, 1, 2)),
        (dtm(2020, 4, 1, 1, 50), dtm(2020, 4, 2, 2)),
        (dtm(2020, 4, 1, 1, 55), dtm(2020, 4, 2, 2, 1)),
        (dtm(2021, 4, 1, 1), dtm(2020, 4, 5)),
    ]
    columns = "tpep_pickup_datetime timestamp_ntz, came timestamp_ntz, pulocation_id int, dolocation_id int"
    source, updates = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    for pickup, came in trips:
        row = spark.createDataFrame([(pickup, came, 1, None)], columns)
        row.coalesce(1).write.mode("append").parquet(source)
    stream = spark.readStream.schema(row.schema).option("maxFilesPerTrigger", 1).parquet(source)
    counts = zone_pair_hourly(stream, arrival="came")
    writer = archive_batches(counts, updates, "parquet").outputMode("update")
    start_stream(writer, os.path.join(scratch, "ckpt"), available_now=True).awaitTermination()
    got = zone_pair_totals(read_archive(spark, updates, counts.schema, "parquet")).collect()
    assert sorted((r["pickup_date"].year, r["pickup_hour"], r["trips"]) for r in got) == [(2020, 1, 2), (2021, 1, 2)]


def test_zone_pairs_decode_each_message_once(spark, scratch):
    from tablecraft.streaming import zone_pair_hourly

    messages = spark.readStream.schema("msg_offset bigint, value binary, received_at timestamp_ntz").parquet(scratch)
    counted = zone_pair_hourly(decode_messages(messages, keep=["received_at"]), arrival="received_at")
    filters = [line for line in plan_of(counted).splitlines() if line.startswith("Condition")]
    assert filters and not any("from_json" in line for line in filters)
