"""Approximate answers checked against exact values and their allowed error."""

import math
from collections import defaultdict

import pytest

from tablecraft.plans import flights, taxi, weather, weblogs
from tests.helpers import duckdb_rows, spark_rows, tables_dir

FOLDERS = ["sf0.01", "odd"]


def _rank_ok(values, got, q):
    """``got`` is one of ``values`` and sits within max(1, 0.01 n) positions of ceil(q n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = max(1, 0.01 * n)
    positions = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(positions) and any(abs(p - target) <= slack for p in positions)


@pytest.mark.parametrize("folder", FOLDERS)
def test_delay_quantiles(spark, folder):
    d = tables_dir(folder)
    vals = defaultdict(list)
    for o, v in duckdb_rows(d, "SELECT ORIGIN_AIRPORT, DEPARTURE_DELAY FROM flights WHERE DEPARTURE_DELAY IS NOT NULL"):
        vals[o].append(v)
    got = spark_rows(flights.approx_delay_quantiles_from_tables(spark, d))
    assert {r[0] for r in got} == set(vals)
    for o, n, p50, p90, p99 in got:
        assert n == len(vals[o])
        for q, v in ((0.5, p50), (0.9, p90), (0.99, p99)):
            assert _rank_ok(vals[o], v, q), (o, q, v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_trip_distance_quantiles(spark, folder):
    d = tables_dir(folder)
    vals = defaultdict(list)
    for k, v in duckdb_rows(d, "SELECT vendor_id, trip_distance FROM trips"):
        vals[k].append(v)
    got = spark_rows(taxi.approx_trip_distance_quantiles_from_tables(spark, d))
    assert {r[0] for r in got} == set(vals)
    for k, n, p50, p90, p99 in got:
        assert n == len(vals[k])
        for q, v in ((0.5, p50), (0.9, p90), (0.99, p99)):
            assert _rank_ok(vals[k], v, q), (k, q, v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_station_temperature_median(spark, folder):
    d = tables_dir(folder)
    typed = weather.type_weather(spark.read.parquet(f"{d}/weather.parquet")).where("temperature IS NOT NULL")
    vals = defaultdict(list)
    for s, t in typed.select("station_id", "temperature").collect():
        vals[s].append(t)
    got = spark_rows(weather.approx_station_temperature_median_from_tables(spark, d))
    assert {r[0] for r in got} == set(vals)
    for s, n, med in got:
        assert n == len(vals[s])
        assert _rank_ok(vals[s], med, 0.5), (s, med)


@pytest.mark.parametrize("folder", FOLDERS)
def test_tails_per_airline(spark, folder):
    d = tables_dir(folder)
    exact = {a: (n, t) for a, n, t in duckdb_rows(
        d, "SELECT AIRLINE, count(*), count(DISTINCT TAIL_NUMBER) FROM flights GROUP BY AIRLINE")}
    got = spark_rows(flights.approx_tails_per_airline_from_tables(spark, d))
    assert {r[0] for r in got} == set(exact)
    for a, n, approx in got:
        assert n == exact[a][0]
        assert (approx == 0) if exact[a][1] == 0 else abs(approx - exact[a][1]) <= 0.05 * exact[a][1]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_ips_per_day(spark, folder):
    d = tables_dir(folder)
    exact = {r[0]: r[1:] for r in spark_rows(weblogs.distinct_ips_per_day_from_tables(spark, d))}
    got = spark_rows(weblogs.approx_distinct_ips_per_day_from_tables(spark, d))
    assert {r[0] for r in got} == set(exact)
    for day, requests, approx in got:
        assert requests == exact[day][0]
        want = exact[day][1]
        assert (approx == 0) if want == 0 else abs(approx - want) <= 0.05 * want
