"""The four whole jobs that read CSV files and print their analyses.

Each report reads its inputs as text with their header lines, types them
and returns its analyses as named DataFrames, in print order. Nothing runs
until the caller prints or writes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions import strict_integer
from tablecraft.plans import books, movies, weather, weblogs
from tablecraft.sources import read_csv


def _ids(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.withColumns({c: strict_integer(c) for c in cols})


def weather_report(spark: SparkSession, weather_csv: str) -> dict[str, DataFrame]:
    """Nulls after typing (before filling), then the hottest days, wettest station and monthly means."""
    raw = read_csv(spark, weather_csv)
    return {
        "null_profile": weather.weather_null_profile(raw),
        "hottest_days": weather.hottest_days(raw),
        "wettest_station_latest_year": weather.wettest_station_latest_year(raw),
        "monthly_avg_temperature": weather.monthly_avg_temperature(raw),
    }


def books_report(spark: SparkSession, books_csv: str, authors_csv: str, multi_line: bool = False) -> dict[str, DataFrame]:
    """Top authors by revenue, books per genre, mean price per author and books since 2000.

    ``multi_line`` is for titles and names with line breaks (see ``read_csv``).
    """
    b = _ids(read_csv(spark, books_csv, multi_line), ["book_id", "author_id"])
    a = _ids(read_csv(spark, authors_csv, multi_line), ["author_id"])
    return {
        "top_authors_by_revenue": books.top_authors_by_revenue(b, a),
        "books_per_genre": books.books_per_genre(b),
        "author_average_price": books.author_average_price(b, a),
        "books_since_2000": books.books_since(b, a, 2000),
    }


def movies_report(spark: SparkSession, movies_csv: str, actors_csv: str, cast_csv: str, multi_line: bool = False) -> dict[str, DataFrame]:
    """The four SQL questions over the movies, actors and cast files.

    ``multi_line`` is for titles and names with line breaks (see ``read_csv``).
    """
    m = _ids(read_csv(spark, movies_csv, multi_line), ["movie_id"])
    a = _ids(read_csv(spark, actors_csv, multi_line), ["actor_id"])
    c = _ids(read_csv(spark, cast_csv), ["movie_id", "actor_id"])
    return {
        "top_genres_by_movies": movies.top_genres_by_movies(spark, m),
        "busiest_actor": movies.busiest_actor(spark, a, c),
        "genre_average_budget": movies.genre_average_budget(spark, m),
        "compatriot_casts": movies.compatriot_casts(spark, m, a, c),
    }


def web_log_report(spark: SparkSession, logs_csv: str) -> dict[str, DataFrame]:
    """Busiest addresses, requests per method, the 404 count and bytes per day."""
    logs = read_csv(spark, logs_csv)
    return {
        "top_ips": weblogs.top_ips(logs),
        "requests_per_method": weblogs.requests_per_method(logs),
        "not_found_count": weblogs.status_count(logs, 404),
        "daily_response_size": weblogs.daily_response_size(logs),
    }


def report_records(report: dict[str, DataFrame]) -> DataFrame:
    """All analyses of a report as one table: ``analysis`` name and ``record`` as JSON text."""
    parts = [
        df.select(F.lit(name).alias("analysis"), F.to_json(F.struct(*df.columns)).alias("record"))
        for name, df in report.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_report(report: dict[str, DataFrame], output: str) -> None:
    """Write each analysis as Parquet to ``<output>/<analysis name>``, replacing it."""
    for name, df in report.items():
        df.write.mode("overwrite").parquet(f"{output.rstrip('/')}/{name}")


def print_report(report: dict[str, DataFrame]) -> None:
    """Print each analysis of a report under its name, every row untruncated."""
    for name, df in report.items():
        print(f"== {name}")
        show_all(df)


def show_all(df: DataFrame) -> None:
    """Print every row of a result, untruncated."""
    df.show(n=2**31 - 1, truncate=False)
