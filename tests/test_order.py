"""Sorted outputs whose ties are free: check the order itself."""

import datetime as dt

import pytest

from tablecraft.plans import books, taxi, weather, weblogs
from tests.helpers import spark_rows, tables_dir

LOW = dt.date.min


def _desc_nulls_last(values):
    present = [v for v in values if v is not None]
    assert present == sorted(present, reverse=True)
    assert all(v is None for v in values[len(present):])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sorted_outputs(spark, folder):
    d = tables_dir(folder)
    _desc_nulls_last([r[1] for r in spark_rows(books.books_per_genre_from_tables(spark, d))])
    _desc_nulls_last([r[2] for r in spark_rows(books.author_average_price_from_tables(spark, d))])
    _desc_nulls_last([r[4] for r in spark_rows(books.books_since_2000_from_tables(spark, d))])
    _desc_nulls_last([r[1] for r in spark_rows(weblogs.requests_per_method_from_tables(spark, d))])
    days = [r[0] for r in spark_rows(weblogs.daily_response_size_from_tables(spark, d))]
    assert days == sorted(days, key=lambda x: (x is not None, x or LOW))
    months = [r[0] for r in spark_rows(weather.monthly_avg_temperature_from_tables(spark, d))]
    assert months == sorted(months, key=lambda x: (x is not None, x or 0))
    mart = [(r[0], r[1]) for r in spark_rows(taxi.taxi_daily_mart_from_tables(spark, d))]
    assert mart == sorted(mart, key=lambda k: (-(k[0] - LOW).days, k[1]))
    report = [(r[0], r[2]) for r in spark_rows(taxi.payment_daily_report_from_tables(spark, d))]
    assert report == sorted(report, key=lambda k: (k[0], k[1] is not None, k[1] or LOW))
