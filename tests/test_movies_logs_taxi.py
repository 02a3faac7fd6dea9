import pytest

from tablecraft.plans import movies as mv
from tablecraft.plans import taxi as tx
from tablecraft.plans import weblogs as wl
from tests.helpers import assert_matches_sql, tables_dir

CASES = [
    (mv.top_genres_by_movies_from_tables, mv.TOP_GENRES_BY_MOVIES_SQL, True),
    (mv.busiest_actor_from_tables, mv.BUSIEST_ACTOR_SQL, True),
    (mv.genre_average_budget_from_tables, mv.GENRE_AVERAGE_BUDGET_SQL, False),
    (mv.compatriot_casts_from_tables, mv.COMPATRIOT_CASTS_SQL, False),
    (mv.actor_filmography_from_tables, mv.ACTOR_FILMOGRAPHY_SQL, False),
    (wl.top_ips_from_tables, wl.TOP_IPS_SQL, True),
    (wl.requests_per_method_from_tables, wl.REQUESTS_PER_METHOD_SQL, False),
    (wl.not_found_count_from_tables, wl.NOT_FOUND_COUNT_SQL, False),
    (wl.daily_response_size_from_tables, wl.DAILY_RESPONSE_SIZE_SQL, True),
    (wl.hourly_status_mix_from_tables, wl.HOURLY_STATUS_MIX_SQL, False),
    (wl.distinct_ips_per_day_from_tables, wl.DISTINCT_IPS_PER_DAY_SQL, False),
    (wl.top_error_paths_from_tables, wl.TOP_ERROR_PATHS_SQL, True),
    (wl.heavy_hitter_ips_from_tables, wl.HEAVY_HITTER_IPS_SQL, False),
    (tx.taxi_daily_mart_from_tables, tx.TAXI_DAILY_MART_SQL, False),
    (tx.taxi_labelled_mart_from_tables, tx.TAXI_LABELLED_MART_SQL, False),
    (tx.payment_daily_report_from_tables, tx.PAYMENT_DAILY_REPORT_SQL, True),
    (tx.zone_hourly_pickups_from_tables, tx.ZONE_HOURLY_PICKUPS_SQL, False),
    (tx.top_zone_pairs_from_tables, tx.TOP_ZONE_PAIRS_SQL, True),
    (tx.tip_share_by_payment_from_tables, tx.TIP_SHARE_BY_PAYMENT_SQL, False),
    (tx.trip_quality_issues_from_tables, tx.TRIP_QUALITY_ISSUES_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, folder, run, sql, ordered):
    d = tables_dir(folder)
    assert_matches_sql(run(spark, d), d, sql, ordered=ordered)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ip_sessions_match_duckdb_sql(spark, folder):
    d = tables_dir(folder)
    assert_matches_sql(wl.ip_sessions_from_tables(spark, d), d, wl.IP_SESSIONS_SQL)


def test_ip_sessions_do_not_depend_on_bucket_width(spark):
    from tablecraft.sources import load_table

    d = tables_dir("odd")
    logs = load_table(spark, d, "web_logs")
    for width in (5, 180):
        assert_matches_sql(wl.ip_sessions(logs, bucket_minutes=width), d, wl.IP_SESSIONS_SQL)


def test_sessions_cross_bucket_edges(spark):
    # Made-up requests around hour edges: gaps of 30 minutes exactly, just over, and across midnight.
    from datetime import datetime as dtm

    from tablecraft.operators.sessions import session_starts

    times = ["2024-01-01 00:50:00", "2024-01-01 01:20:00", "2024-01-01 01:50:01", "2024-01-01 02:10:00",
             "2024-01-01 23:59:00", "2024-01-02 00:29:00", "2024-01-02 00:29:00", "2024-01-02 05:00:00"]
    rows = [("a", dtm.fromisoformat(t)) for t in times] + [("b", dtm.fromisoformat(times[0]))]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz")
    got = sorted((r["k"], str(r["ts"]), str(r["session_start"])) for r in session_starts(df, "k", "ts", 1800).collect())
    for width in (1, 7, 1440, None):
        other = session_starts(df, "k", "ts", 1800, bucket_minutes=width).collect()
        assert sorted((r["k"], str(r["ts"]), str(r["session_start"])) for r in other) == got
    starts = {"2024-01-01 00:50:00": "2024-01-01 00:50:00", "2024-01-01 01:20:00": "2024-01-01 00:50:00",
              "2024-01-01 01:50:01": "2024-01-01 01:50:01", "2024-01-01 02:10:00": "2024-01-01 01:50:01",
              "2024-01-01 23:59:00": "2024-01-01 23:59:00", "2024-01-02 00:29:00": "2024-01-01 23:59:00",
              "2024-01-02 05:00:00": "2024-01-02 05:00:00"}
    want = sorted([("a", t, starts[t]) for t in times] + [("b", times[0], times[0])])
    assert got == want
