"""Every question on empty tables: no errors, and only global aggregates return a row."""

import pytest

from tablecraft.plans import books, flights, movies, networks, taxi, weather, weblogs
from tablecraft.sources import load_table
from tablecraft.streaming import decode_trip_messages, deduplicated_messages, encode_trips, status_counts
from tests.helpers import tables_dir

QUESTIONS = [
    (flights.busiest_aircraft, ["flights"]),
    (flights.busiest_routes, ["flights"]),
    (flights.airport_delay_stats, ["flights"]),
    (flights.flight_details, ["flights", "airlines", "airports"]),
    (flights.airline_scorecard, ["flights", "airlines"]),
    (flights.flight_code_orphans, ["flights", "airlines", "airports"]),
    (flights.airport_traffic, ["flights", "airports"]),
    (flights.state_pair_flows, ["flights", "airports"]),
    (flights.approx_delay_quantiles, ["flights"]),
    (flights.tail_daily_utilization, ["flights"]),
    (flights.cancellation_reasons_monthly, ["flights"]),
    (flights.route_performance, ["flights"]),
    (flights.monthly_carrier_performance, ["flights"]),
    (flights.approx_tails_per_airline, ["flights"]),
    (flights.departure_hour_delays, ["flights"]),
    (networks.route_hops, ["flights"]),
    (networks.airport_rank, ["flights"]),
    (networks.costar_pairs, ["movie_actors"]),
    (networks.costar_components, ["movie_actors"]),
    (networks.actor_separation, ["movie_actors"]),
    (weather.weather_clean, ["weather"]),
    (weather.weather_station_fill, ["weather"]),
    (weather.hottest_days, ["weather"]),
    (weather.wettest_station_latest_year, ["weather"]),
    (weather.conflicting_readings, ["weather"]),
    (weather.station_anomaly_days, ["weather"]),
    (weather.monthly_avg_temperature, ["weather"]),
    (weather.station_monthly_climate, ["weather"]),
    (weather.approx_station_temperature_median, ["weather"]),
    (weather.weather_null_profile, ["weather"]),
    (books.top_authors_by_revenue, ["books", "authors"]),
    (books.author_average_price, ["books", "authors"]),
    (books.country_decade_output, ["books", "authors"]),
    (books.author_price_trend, ["books"]),
    (books.books_with_authors, ["books", "authors"]),
    (books.books_per_genre, ["books"]),
    (books.genre_price_stats, ["books"]),
    (books.books_without_author, ["books", "authors"]),
    (movies.actor_filmography, ["actors", "movie_actors", "movies"]),
    (weblogs.ip_sessions, ["web_logs"]),
    (weblogs.heavy_hitter_ips, ["web_logs"]),
    (weblogs.approx_distinct_ips_per_day, ["web_logs"]),
    (weblogs.top_ips, ["web_logs"]),
    (weblogs.requests_per_method, ["web_logs"]),
    (weblogs.daily_response_size, ["web_logs"]),
    (weblogs.hourly_status_mix, ["web_logs"]),
    (weblogs.distinct_ips_per_day, ["web_logs"]),
    (weblogs.top_error_paths, ["web_logs"]),
    (taxi.taxi_daily_mart, ["trips"]),
    (taxi.zone_hourly_pickups, ["trips"]),
    (taxi.top_zone_pairs, ["trips"]),
    (taxi.approx_trip_distance_quantiles, ["trips"]),
    (taxi.trip_quality_issues, ["trips"]),
    (decode_trip_messages, ["trip_messages"]),
    (deduplicated_messages, ["trip_messages"]),
    (encode_trips, ["trips"]),
    (status_counts, ["web_logs"]),
]


@pytest.mark.parametrize("question,tables", QUESTIONS, ids=[q.__name__ for q, _ in QUESTIONS])
def test_empty_tables_give_empty_answers(spark, question, tables):
    inputs = [load_table(spark, tables_dir("odd"), t).limit(0) for t in tables]
    assert question(*inputs).count() == 0


def test_global_counts_on_empty_tables(spark):
    logs = load_table(spark, tables_dir("odd"), "web_logs").limit(0)
    assert [tuple(r) for r in weblogs.status_count(logs).collect()] == [(0,)]
    profile = flights.flights_null_profile(load_table(spark, tables_dir("odd"), "flights").limit(0))
    assert profile.count() == 0
