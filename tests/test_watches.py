"""The stored trips table and the stateful watches: any split, restarts, replays and several streams."""

import datetime as dt
import json
import random
from bisect import bisect_right

import pytest

from tablecraft.streaming import archive_batches, closed_sessions, read_archive, start_stream, trip_table, watches
from tests.helpers import same_multiset, spark_rows

START = dt.datetime(2024, 3, 1)


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


class Source:
    """A folder that files are added to, read as a stream of one file per batch."""

    def __init__(self, spark, path, schema):
        self.spark, self.path, self.schema = spark, path, schema

    def add(self, rows):
        self.spark.createDataFrame(rows, self.schema).coalesce(1).write.mode("append").parquet(self.path)

    def stream(self):
        return self.spark.readStream.schema(self.schema).option("maxFilesPerTrigger", 1).parquet(self.path)


def drain(result, mode, scratch, name="out"):
    writer = archive_batches(result, f"{scratch}/{name}", "parquet").outputMode(mode)
    start_stream(writer, f"{scratch}/{name}-checkpoint", available_now=True).awaitTermination()
    return read_archive(result.sparkSession, f"{scratch}/{name}", result.schema, "parquet")


def message(number):
    # Made-up trips: every third number repeats an earlier one, some are cut off or missing.
    if number % 7 == 0:
        return None if number % 2 else b'{"vendor_id":'
    return json.dumps({"vendor_id": number // 3, "tpep_pickup_datetime": f"2020-04-{1 + number // 3 % 20:02d} 10:00:00"}).encode()


def expected(numbers):
    first, unreadable = {}, set()
    for n in sorted(numbers):
        value = message(n)
        if value is None or not value.endswith(b"}"):
            unreadable.add((n, value))
        else:
            first.setdefault(value, n)
    return sorted(first.values()), unreadable


def loaded(spark, table):
    aside = [(r["msg_offset"], bytes(r["value"]) if r["value"] is not None else None) for r in trip_table.read_unreadable(spark, table).collect()]
    assert len(aside) == len(set(aside))
    return sorted(r["msg_offset"] for r in trip_table.read_trips(spark, table).collect()), set(aside)


def test_trips_are_stored_once_however_they_come(spark, scratch):
    source, table = Source(spark, f"{scratch}/in", "msg_offset bigint, value binary"), f"{scratch}/trips"

    def run(*checkpoints):
        started = [start_stream(trip_table.load_stream(source.stream(), table), f"{scratch}/{c}", available_now=True) for c in checkpoints]
        for query in started:
            query.awaitTermination()

    source.add([(n, message(n)) for n in range(40, 60)])
    run("first")
    source.add([(n, message(n)) for n in [*range(30, 45), 50]])
    run("first")  # Resumes, and finds earlier offsets of stored trips.
    assert loaded(spark, table) == expected(range(30, 60))
    source.add([(n, message(n)) for n in range(60, 80)])
    run("second", "third")  # New checkpoints read everything again, side by side.
    assert loaded(spark, table) == expected(range(30, 80))


def test_a_replayed_or_cut_short_batch_changes_nothing(spark, scratch):
    rows = spark.createDataFrame([(n, message(n)) for n in range(20)], "msg_offset bigint, value binary")
    table = f"{scratch}/trips"
    # What a batch that was cut short leaves behind: rows without a commit.
    trip_table.load_batch(rows.limit(5), 0, table, "other")
    part = spark.read.parquet(f"{table}/trips/stream=other/batch=0")
    part.write.partitionBy("day").parquet(f"{table}/trips/stream=mine/batch=0")
    assert trip_table.load_batch(rows, 0, table, "mine")
    assert not trip_table.load_batch(rows, 0, table, "mine")
    assert loaded(spark, table) == expected(range(20))


def logs(seed, count, clients="ab"):
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        client = rng.choice([*clients, "-", None])
        time = at(rng.randrange(0, 30 * 24 * 60, 90)).isoformat() if rng.random() < 0.97 else "never"
        rows.append((client, time, rng.choice(["/x", "/y"]), rng.choice(["200", "404", "500", "503"])))
    return sorted(rows, key=lambda r: r[1])


def cut(rows, parts):
    """``rows`` in order of time as ``parts`` lists that keep equal times together."""
    times = sorted({r[1] for r in rows})
    size = -(-len(times) // parts)
    for i in range(0, len(times), size):
        yield [r for r in rows if r[1] in set(times[i : i + size])]


LOG = "ip string, timestamp string, url string, response_code string"


@pytest.mark.parametrize("parts", [1, 4])
def test_each_burst_of_errors_gives_one_alert(spark, scratch, parts):
    rows = logs(1, 150)
    want = set()
    for client in "ab":
        moments = {}
        for ip, time, _, code in rows:
            if ip == client and time != "never":
                moments.setdefault(dt.datetime.fromisoformat(time), []).append(code >= "400")
        run = []
        for time, failed in sorted(moments.items()):
            if not all(failed):
                run = []
                continue
            run = [*run, time] if run and time - run[-1] <= dt.timedelta(days=1) else [time]
            if len(run) == 3:
                want.add((client, run[0], time))
    source, got = Source(spark, f"{scratch}/in", LOG), None
    for part in cut(rows, parts):
        source.add(part)
        got = drain(watches.error_burst_alerts(source.stream(), quiet_days=1), "append", scratch)  # A restart after each part.
    got = spark_rows(got)
    assert len(want) > 2 and len(got) == len(want) and set(got) == want


def test_errors_find_the_next_success_whichever_stream_is_ahead(spark, scratch):
    rows = logs(2, 200)
    rows += rows[:20]
    known = [(ip, dt.datetime.fromisoformat(t), url, code) for ip, t, url, code in rows if ip in ("a", "b") and t != "never"]
    want = []
    for ip, time, url, code in known:
        if code >= "500":
            later = sorted(t for i, t, _, c in known if i == ip and c == "200")
            following = [t for t in later[bisect_right(later, time) :][:1] if t - time <= dt.timedelta(hours=6)]
            want.append((ip, url, time, following[0] if following else None))
    errors, successes = (Source(spark, f"{scratch}/{n}", LOG) for n in ("errors", "successes"))
    rows = sorted(rows, key=lambda r: r[1])
    for part in cut(rows, 2):
        errors.add(part)
    for part in cut(rows, 3):
        successes.add(part)
        updates = drain(watches.recovered_requests(errors.stream(), successes.stream(), within_hours=6), "update", scratch)
    got = watches.recovered_totals(updates)
    assert same_multiset(spark_rows(got), want) and any(w[3] for w in want) and not all(w[3] for w in want)


def test_closed_visits_merge_late_requests(spark, scratch):
    source = Source(spark, f"{scratch}/in", LOG)
    # Made-up requests: the one at 25 comes late and joins two visits; 55 is exactly 30 minutes after it.
    for minutes in ([0, 50], [25, 55], [400], [401]):
        source.add([("a", at(m).isoformat(), f"/{m % 2}", "200") for m in minutes])
    got = spark_rows(drain(closed_sessions(source.stream()), "append", scratch))
    assert got == [("a", at(0), at(55), 4, 2)]


def test_late_pickups_join_busy_spells(spark, scratch):
    schema = "pulocation_id int, tpep_pickup_datetime timestamp_ntz, came timestamp_ntz"
    source = Source(spark, f"{scratch}/in", schema)
    # Made-up pickups: 5 joins two spells that were apart, one is a day late, one claims to be from the future.
    batches = [
        [(1, at(0), at(1)), (1, at(11), at(12)), (2, at(0), at(2)), (None, at(0), at(3))],
        [(1, at(5), at(60)), (1, at(90_000), at(61)), (2, at(0), at(62)), (2, at(11), at(63))],
        [(2, at(20), at(20 + 24 * 60)), (2, at(30), at(31 + 24 * 60)), (1, at(2000), at(2000))],
    ]
    for batch in batches:
        source.add(batch)
        updates = drain(watches.zone_busy_spells(source.stream(), "came"), "update", scratch)
    got = set(spark_rows(watches.busy_spell_totals(updates)))
    assert got == {
        (1, at(0), at(11), 3), (1, at(2000), at(2000), 1), (1, at(90_000), at(90_000), 1), (2, at(0), at(0), 2), (2, at(11), at(20), 2)
    }
