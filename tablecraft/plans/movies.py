"""Movie questions over ``movies``, ``actors`` and the ``movie_actors`` bridge.

The four questions of the movies report are answered in SQL over named
views; the others use the DataFrame API. Per-actor answers reduce the cast
rows first (counted per actor, or made distinct per actor and movie) before
they meet the actor and movie tables; pairs of title and country need the
cast rows themselves, and adaptive execution splits a hot actor's partition
in those joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions import iso_date, text_double
from tablecraft.functions.columns import NUMBER_PATTERN
from tablecraft.operators import run_sql
from tablecraft.sources import load_table

# Spark SQL for the movies job; views are named movies, actors and movie_actors.
TOP_GENRES_QUERY = """
SELECT genre, count(movie_id) AS num_movies
FROM movies
GROUP BY genre
ORDER BY num_movies DESC, genre ASC NULLS FIRST
LIMIT 5
"""

BUSIEST_ACTOR_QUERY = """
SELECT a.name, CAST(sum(c.n) AS BIGINT) AS num_movies
FROM (SELECT actor_id, count(movie_id) AS n FROM movie_actors GROUP BY actor_id) c
JOIN actors a ON c.actor_id = a.actor_id
GROUP BY a.name
ORDER BY num_movies DESC, a.name ASC
LIMIT 1
"""

GENRE_AVERAGE_BUDGET_QUERY = """
SELECT genre,
       avg(CASE WHEN budget RLIKE r'{number}'
                 AND abs(try_cast(trim(budget) AS DOUBLE)) <> double('infinity')
                THEN try_cast(trim(budget) AS DOUBLE) END) AS avg_budget
FROM movies
GROUP BY genre
""".replace("{number}", NUMBER_PATTERN)

COMPATRIOT_CASTS_QUERY = """
SELECT m.title, a.country, count(*) AS num_actors
FROM movie_actors ma
JOIN movies m ON ma.movie_id = m.movie_id
JOIN actors a ON ma.actor_id = a.actor_id
GROUP BY m.title, a.country
HAVING count(*) > 1
"""


def _views(movies: DataFrame | None = None, actors: DataFrame | None = None, movie_actors: DataFrame | None = None):
    named = {"movies": movies, "actors": actors, "movie_actors": movie_actors}
    return {k: v for k, v in named.items() if v is not None}


def top_genres_by_movies(spark: SparkSession, movies: DataFrame) -> DataFrame:
    """The five genres with the most movies (the NULL genre is a group too)."""
    return run_sql(spark, TOP_GENRES_QUERY, _views(movies=movies))


def top_genres_by_movies_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_genres_by_movies(spark, load_table(spark, tables_dir, "movies"))


def busiest_actor(spark: SparkSession, actors: DataFrame, movie_actors: DataFrame) -> DataFrame:
    """The actor name on the most cast rows; namesakes merge and repeated rows count."""
    return run_sql(spark, BUSIEST_ACTOR_QUERY, _views(actors=actors, movie_actors=movie_actors))


def busiest_actor_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return busiest_actor(spark, load_table(spark, tables_dir, "actors"), load_table(spark, tables_dir, "movie_actors"))


def genre_average_budget(spark: SparkSession, movies: DataFrame) -> DataFrame:
    """Mean numeric budget per genre; text that is not a number is skipped."""
    return run_sql(spark, GENRE_AVERAGE_BUDGET_QUERY, _views(movies=movies))


def genre_average_budget_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_average_budget(spark, load_table(spark, tables_dir, "movies"))


def compatriot_casts(spark: SparkSession, movies: DataFrame, actors: DataFrame, movie_actors: DataFrame) -> DataFrame:
    """Title and country pairs with more than one cast row; titles shared by movies merge."""
    return run_sql(spark, COMPATRIOT_CASTS_QUERY, _views(movies, actors, movie_actors))


def compatriot_casts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compatriot_casts(
        spark,
        load_table(spark, tables_dir, "movies"),
        load_table(spark, tables_dir, "actors"),
        load_table(spark, tables_dir, "movie_actors"),
    )


def actor_filmography(actors: DataFrame, movie_actors: DataFrame, movies: DataFrame) -> DataFrame:
    """Per actor: distinct films, first and last release date, and their total budget."""
    cast = movie_actors.select("actor_id", "movie_id").distinct()
    films = movies.select(
        "movie_id",
        iso_date("release_date").alias("release"),
        text_double("budget").alias("budget"),
    )
    per_actor = (
        cast.join(films, ["movie_id"], "inner")
        .groupBy("actor_id")
        .agg(
            F.count(F.lit(1)).alias("films"),
            F.min("release").alias("first_release"),
            F.max("release").alias("last_release"),
            F.sum("budget").alias("total_budget"),
        )
    )
    named = per_actor.join(actors.select("actor_id", "name"), ["actor_id"], "inner")
    return named.select("actor_id", "name", "films", "first_release", "last_release", "total_budget")


def actor_filmography_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return actor_filmography(
        load_table(spark, tables_dir, "actors"),
        load_table(spark, tables_dir, "movie_actors"),
        load_table(spark, tables_dir, "movies"),
    )


# The same answers in DuckDB SQL, for the tests.
TOP_GENRES_BY_MOVIES_SQL = TOP_GENRES_QUERY

BUSIEST_ACTOR_SQL = """
SELECT a.name, count(ma.movie_id) AS num_movies
FROM movie_actors ma JOIN actors a ON ma.actor_id = a.actor_id
GROUP BY a.name
ORDER BY num_movies DESC, a.name ASC
LIMIT 1
"""

GENRE_AVERAGE_BUDGET_SQL = """
SELECT genre,
       avg(CASE WHEN isfinite(TRY_CAST(trim(budget) AS DOUBLE)) THEN TRY_CAST(trim(budget) AS DOUBLE) END)
         AS avg_budget
FROM movies GROUP BY genre
"""

COMPATRIOT_CASTS_SQL = COMPATRIOT_CASTS_QUERY

ACTOR_FILMOGRAPHY_SQL = r"""
WITH cast_rows AS (SELECT DISTINCT actor_id, movie_id FROM movie_actors),
films AS (
  SELECT movie_id,
         CASE WHEN regexp_full_match(release_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(release_date AS DATE) END
           AS release,
         CASE WHEN isfinite(TRY_CAST(trim(budget) AS DOUBLE)) THEN TRY_CAST(trim(budget) AS DOUBLE) END AS budget
  FROM movies
)
SELECT a.actor_id, a.name, count(*) AS films, min(release) AS first_release, max(release) AS last_release,
       sum(budget) AS total_budget
FROM cast_rows c JOIN films f ON c.movie_id = f.movie_id JOIN actors a ON c.actor_id = a.actor_id
GROUP BY a.actor_id, a.name
"""
