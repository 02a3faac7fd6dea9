import pytest

from tablecraft.plans import books as bk
from tablecraft.plans import weather as wx
from tests.helpers import assert_matches_sql, tables_dir

CASES = [
    (wx.weather_clean_from_tables, wx.WEATHER_CLEAN_SQL, False),
    (wx.weather_null_profile_from_tables, wx.WEATHER_NULL_PROFILE_SQL, False),
    (wx.weather_station_fill_from_tables, wx.WEATHER_STATION_FILL_SQL, False),
    (wx.hottest_days_from_tables, wx.HOTTEST_DAYS_SQL, True),
    (wx.wettest_station_latest_year_from_tables, wx.WETTEST_STATION_LATEST_YEAR_SQL, True),
    (wx.monthly_avg_temperature_from_tables, wx.MONTHLY_AVG_TEMPERATURE_SQL, True),
    (wx.station_monthly_climate_from_tables, wx.STATION_MONTHLY_CLIMATE_SQL, False),
    (wx.conflicting_readings_from_tables, wx.CONFLICTING_READINGS_SQL, False),
    (wx.station_anomaly_days_from_tables, wx.STATION_ANOMALY_DAYS_SQL, False),
    (bk.books_with_authors_from_tables, bk.BOOKS_WITH_AUTHORS_SQL, False),
    (bk.top_authors_by_revenue_from_tables, bk.TOP_AUTHORS_BY_REVENUE_SQL, True),
    (bk.books_per_genre_from_tables, bk.BOOKS_PER_GENRE_SQL, False),
    (bk.author_average_price_from_tables, bk.AUTHOR_AVERAGE_PRICE_SQL, False),
    (bk.books_since_2000_from_tables, bk.BOOKS_SINCE_2000_SQL, False),
    (bk.genre_price_stats_from_tables, bk.GENRE_PRICE_STATS_SQL, False),
    (bk.books_without_author_from_tables, bk.BOOKS_WITHOUT_AUTHOR_SQL, False),
    (bk.country_decade_output_from_tables, bk.COUNTRY_DECADE_OUTPUT_SQL, False),
    (bk.author_price_trend_from_tables, bk.AUTHOR_PRICE_TREND_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, folder, run, sql, ordered):
    d = tables_dir(folder)
    assert_matches_sql(run(spark, d), d, sql, ordered=ordered)
