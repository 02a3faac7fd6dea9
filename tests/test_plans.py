"""Plan checks: column pruning, filter pushdown, top-k without a sort, broadcasts, no Python."""

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from tablecraft.operators.sessions import busy_keys, session_starts
from tablecraft.plans import books, flights, movies, taxi, weather, weblogs
from tablecraft.streaming import decode_trip_messages, trip_table
from tests.helpers import tables_dir

BATCH = [
    flights.busiest_aircraft_from_tables,
    flights.busiest_routes_from_tables,
    flights.airport_delay_stats_from_tables,
    flights.flight_details_from_tables,
    flights.airline_scorecard_from_tables,
    flights.flight_code_orphans_from_tables,
    flights.airport_traffic_from_tables,
    flights.state_pair_flows_from_tables,
    flights.tail_daily_utilization_from_tables,
    weather.weather_clean_from_tables,
    weather.weather_station_fill_from_tables,
    weather.wettest_station_latest_year_from_tables,
    books.books_with_authors_from_tables,
    books.country_decade_output_from_tables,
    movies.busiest_actor_from_tables,
    movies.compatriot_casts_from_tables,
    weblogs.ip_sessions_from_tables,
    weblogs.heavy_hitter_ips_from_tables,
    taxi.taxi_labelled_mart_from_tables,
    taxi.payment_daily_report_from_tables,
    taxi.tip_share_by_payment_from_tables,
]


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("run", BATCH, ids=[f.__name__ for f in BATCH])
def test_no_python_evaluation(spark, run):
    plan = plan_of(run(spark, tables_dir("sf0.01")))
    assert "Python" not in plan and "ExistingRDD" not in plan


def test_top_k_reads_one_column_and_does_not_sort_everything(spark):
    plan = plan_of(flights.busiest_aircraft_from_tables(spark, tables_dir("sf0.01")))
    assert "ReadSchema: struct<TAIL_NUMBER:string>" in plan
    assert "TakeOrderedAndProject" in plan
    assert "Exchange rangepartitioning" not in plan


def test_scorecard_prunes_columns_and_broadcasts_airlines(spark):
    plan = plan_of(flights.airline_scorecard_from_tables(spark, tables_dir("sf0.01")))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line and "AIRLINE" in line][0]
    for unused in ("TAIL_NUMBER", "ORIGIN_AIRPORT", "DEPARTURE_DELAY", "YEAR"):
        assert unused not in schema
    assert "BroadcastHashJoin" in plan


def test_filters_reach_the_scan(spark):
    plan = plan_of(flights.cancellation_reasons_monthly_from_tables(spark, tables_dir("sf0.01")))
    assert "EqualTo(CANCELLED,1)" in plan
    plan = plan_of(flights.approx_delay_quantiles_from_tables(spark, tables_dir("sf0.01")))
    assert "IsNotNull(DEPARTURE_DELAY)" in plan
    plan = plan_of(taxi.tip_share_by_payment_from_tables(spark, tables_dir("sf0.01")))
    assert "GreaterThan(fare_amount,0.0)" in plan
    plan = plan_of(books.books_since_2000_from_tables(spark, tables_dir("sf0.01")))
    assert "GreaterThanOrEqual(publish_date,2000-01-01)" in plan


def test_table_means_are_subqueries_not_joins(spark):
    plan = plan_of(weather.weather_clean_from_tables(spark, tables_dir("sf0.01")))
    assert "Subquery" in plan
    assert "Join" not in plan and "CartesianProduct" not in plan


def test_sessions_shuffle_requests_by_address_and_time_bucket(spark):
    plan = plan_of(weblogs.ip_sessions_from_tables(spark, tables_dir("sf0.01")))
    shuffles = [line for line in plan.splitlines() if "hashpartitioning(" in line]
    by_bucket = [line for line in shuffles if "hashpartitioning(ip#" in line and "__bucket#" in line]
    assert by_bucket, shuffles
    assert "CartesianProduct" not in plan


def test_sessions_of_quiet_addresses_take_one_shuffle(spark):
    # Made-up requests: one address sends a third of them, the others two each; some lack an address or a time.
    start = dt.datetime(2024, 1, 1)
    rows = [("busy", start + dt.timedelta(minutes=20 * n), f"/{n % 3}") for n in range(500)]
    rows += [(f"quiet {n % 500}", start + dt.timedelta(minutes=n), "/") for n in range(1000)]
    rows += [("quiet 1", start + dt.timedelta(minutes=1), None), (None, start, "/"), ("-", start, "/"), ("quiet 2", None, "/")]
    logs = spark.createDataFrame(rows, "ip string, timestamp timestamp_ntz, url string")
    assert "busy" in [r["ip"] for r in busy_keys(logs.dropna(), "ip").collect()]
    assert busy_keys(logs.limit(0), "ip").collect() == []

    marked = session_starts(logs, "ip", "timestamp", 1800, None)
    shuffles = [line for line in plan_of(weblogs._session_totals(marked.withColumnRenamed("timestamp", "ts"))).splitlines() if "hashpartitioning(" in line]
    assert len(shuffles) == 1, shuffles

    found = weblogs.ip_sessions(logs.withColumn("timestamp", F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss"))).collect()
    by_ip = {r["ip"]: r for r in found if r["session_start"] < start + dt.timedelta(minutes=500)}
    assert len(found) == 1001 and set(by_ip) == {"busy", *(f"quiet {n}" for n in range(500))}
    assert tuple(by_ip["busy"]) == ("busy", start, start + dt.timedelta(minutes=20 * 499), 500, 3)
    assert tuple(by_ip["quiet 1"]) == ("quiet 1", start + dt.timedelta(minutes=1), start + dt.timedelta(minutes=1), 2, 1)


def _tree(plan: str) -> list[str]:
    return plan.split("\n\n")[0].splitlines()


def test_flight_details_never_shuffles_the_fact(spark):
    tree = _tree(plan_of(flights.flight_details_from_tables(spark, tables_dir("sf0.01"))))
    assert not [line for line in tree if "Exchange (" in line and "BroadcastExchange" not in line]
    assert sum("BroadcastHashJoin" in line for line in tree) == 3


def test_scorecard_joins_the_aggregate_not_the_fact(spark):
    tree = _tree(plan_of(flights.airline_scorecard_from_tables(spark, tables_dir("sf0.01"))))
    join = next(i for i, line in enumerate(tree) if "BroadcastHashJoin" in line)
    assert "HashAggregate" in tree[join + 1]


@pytest.mark.parametrize(
    "run",
    [
        flights.state_pair_flows_from_tables,
        books.top_authors_by_revenue_from_tables,
        books.country_decade_output_from_tables,
        movies.busiest_actor_from_tables,
        taxi.payment_daily_report_from_tables,
    ],
    ids=lambda f: f.__name__,
)
def test_facts_are_aggregated_before_the_first_join(spark, run):
    tree = _tree(plan_of(run(spark, tables_dir("sf0.01"))))
    joins = [i for i, line in enumerate(tree) if "Join" in line]
    assert joins
    assert "HashAggregate" in tree[joins[-1] + 1]


def test_pickup_days_of_a_batch_are_found_without_shuffling_its_trips(spark):
    rows = [(b"1", dt.datetime(2024, 3, 1, 23, 59)), (b"1", dt.datetime(2024, 3, 1, 23, 59)), (b"2", None)]
    days = trip_table._pickup_days(spark.createDataFrame(rows, "digest binary, tpep_pickup_datetime timestamp_ntz"))
    assert sorted(r["day"] for r in days.collect()) == ["2024-03-01", "none"]
    shuffles = [line for line in plan_of(days).splitlines() if "hashpartitioning" in line]
    assert shuffles and all("hashpartitioning(day" in line for line in shuffles)


def test_a_message_is_parsed_once(spark):
    # Made-up messages: a trip, one that is cut off, two in one, none.
    values = [b'{"vendor_id": 1}', b'{"vendor_id": 2', b'{"vendor_id": 3} {"vendor_id": 4}', b"", None]
    decoded = decode_trip_messages(spark.createDataFrame(list(enumerate(values)), "msg_offset bigint, value binary"))
    assert plan_of(decoded).count("from_json(") == 1
    assert [r["vendor_id"] for r in decoded.orderBy("msg_offset").collect()] == ["1", None, None, None, None]
