import pytest

from tablecraft.plans import flights as fl
from tests.helpers import assert_matches_sql, tables_dir

CASES = [
    (fl.busiest_aircraft_from_tables, fl.BUSIEST_AIRCRAFT_SQL, True),
    (fl.busiest_routes_from_tables, fl.BUSIEST_ROUTES_SQL, True),
    (fl.airport_delay_stats_from_tables, fl.AIRPORT_DELAY_STATS_SQL, False),
    (fl.flight_details_from_tables, fl.FLIGHT_DETAILS_SQL, False),
    (fl.airline_scorecard_from_tables, fl.AIRLINE_SCORECARD_SQL, True),
    (fl.flight_code_orphans_from_tables, fl.FLIGHT_CODE_ORPHANS_SQL, False),
    (fl.airport_traffic_from_tables, fl.AIRPORT_TRAFFIC_SQL, False),
    (fl.route_performance_from_tables, fl.ROUTE_PERFORMANCE_SQL, False),
    (fl.monthly_carrier_performance_from_tables, fl.MONTHLY_CARRIER_PERFORMANCE_SQL, False),
    (fl.state_pair_flows_from_tables, fl.STATE_PAIR_FLOWS_SQL, False),
    (fl.flights_null_profile_from_tables, fl.FLIGHTS_NULL_PROFILE_SQL, False),
    (fl.tail_daily_utilization_from_tables, fl.TAIL_DAILY_UTILIZATION_SQL, False),
    (fl.cancellation_reasons_monthly_from_tables, fl.CANCELLATION_REASONS_MONTHLY_SQL, False),
    (fl.departure_hour_delays_from_tables, fl.DEPARTURE_HOUR_DELAYS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_flights_match_duckdb_sql(spark, folder, run, sql, ordered):
    d = tables_dir(folder)
    assert_matches_sql(run(spark, d), d, sql, ordered=ordered)
