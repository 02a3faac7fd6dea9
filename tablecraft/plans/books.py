"""Book questions over ``books`` and ``authors`` that arrive with text dates and prices.

Prices become ``decimal(5,2)`` (half-up to cents; bad text or 1000 and above is
NULL) and dates become dates. Questions per author aggregate the books first
and join the much smaller per-author rows to ``authors``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tablecraft.functions import iso_date, text_decimal
from tablecraft.operators import top_k
from tablecraft.sources import load_table

JOINED_COLUMNS = ("author_id", "book_id", "title", "genre", "price", "publish_date", "name", "birth_date", "country")
MEAN_PRICE = DecimalType(9, 6)
TOTAL_PRICE = DecimalType(15, 2)


def type_books(books: DataFrame) -> DataFrame:
    """Books with ``price`` as ``decimal(5,2)`` and ``publish_date`` as a date."""
    return books.withColumns({"price": text_decimal("price", 5, 2), "publish_date": iso_date("publish_date")})


def type_authors(authors: DataFrame) -> DataFrame:
    """Authors with ``birth_date`` as a date."""
    return authors.withColumn("birth_date", iso_date("birth_date"))


def books_with_authors(books: DataFrame, authors: DataFrame) -> DataFrame:
    """Each typed book joined to its typed author; books of unknown authors drop out."""
    joined = type_books(books).join(type_authors(authors), ["author_id"], "inner")
    return joined.select(*JOINED_COLUMNS)


def books_with_authors_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return books_with_authors(load_table(spark, tables_dir, "books"), load_table(spark, tables_dir, "authors"))


def top_authors_by_revenue(books: DataFrame, authors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` authors whose books' list prices sum highest; NULL totals rank last."""
    per_author = type_books(books).groupBy("author_id").agg(F.sum("price").alias("total_revenue"))
    named = per_author.join(authors.select("author_id", "name"), ["author_id"], "inner")
    order = [F.desc_nulls_last("total_revenue"), F.asc("author_id")]
    return top_k(named.select("author_id", "name", "total_revenue"), order, k)


def top_authors_by_revenue_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_authors_by_revenue(load_table(spark, tables_dir, "books"), load_table(spark, tables_dir, "authors"))


def books_per_genre(books: DataFrame) -> DataFrame:
    """Books per genre as exact text, largest first; the NULL genre counts 0."""
    out = books.groupBy("genre").agg(F.count("genre").alias("count"))
    return out.orderBy(F.desc("count"), F.asc_nulls_first("genre"))


def books_per_genre_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return books_per_genre(load_table(spark, tables_dir, "books"))


def author_average_price(books: DataFrame, authors: DataFrame) -> DataFrame:
    """Mean price per author with at least one book, as ``decimal(9,6)``, highest first.

    Books are reduced to an exact decimal sum and a count per author before the
    join; the mean is their quotient rounded half up.
    """
    per_author = type_books(books).groupBy("author_id").agg(
        F.sum("price").alias("price_sum"), F.count("price").alias("price_n")
    )
    named = per_author.join(authors.select("author_id", "name"), ["author_id"], "inner")
    mean = F.when(F.col("price_n") > 0, (F.col("price_sum") / F.col("price_n")).cast(MEAN_PRICE))
    out = named.select("author_id", "name", mean.alias("average_price"))
    return out.orderBy(F.desc_nulls_last("average_price"), F.asc("author_id"))


def author_average_price_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return author_average_price(load_table(spark, tables_dir, "books"), load_table(spark, tables_dir, "authors"))


def books_since(books: DataFrame, authors: DataFrame, year: int = 2000) -> DataFrame:
    """Joined books published on or after 1 January of ``year``, most expensive first.

    Equal prices are ordered by book id, which also lets the range partitioner
    of the sort split a price shared by very many books across tasks. Only
    ``YYYY-MM-DD`` text types to a date, and for it text order is date order,
    so a text comparison runs first: it drops nothing that qualifies and it
    reaches the Parquet scan, which can skip row groups.
    """
    books = books.where(F.col("publish_date") >= F.lit(f"{year:04d}-01-01"))
    joined = books_with_authors(books, authors)
    recent = joined.where(F.col("publish_date") >= F.lit(dt.date(year, 1, 1)))
    return recent.orderBy(F.desc_nulls_last("price"), F.asc("book_id"))


def books_since_2000_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return books_since(load_table(spark, tables_dir, "books"), load_table(spark, tables_dir, "authors"), 2000)


def genre_price_stats(books: DataFrame) -> DataFrame:
    """Per genre: books, priced books, mean, least and greatest price, and distinct authors."""
    typed = type_books(books)
    return typed.groupBy("genre").agg(
        F.count(F.lit(1)).alias("books"),
        F.count("price").alias("priced_books"),
        F.avg("price").cast(MEAN_PRICE).alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.count_distinct("author_id").alias("authors"),
    )


def genre_price_stats_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_price_stats(load_table(spark, tables_dir, "books"))


def books_without_author(books: DataFrame, authors: DataFrame) -> DataFrame:
    """Author ids used by books that have no authors row, with book count and first book id."""
    per_author = books.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("books"), F.min("book_id").alias("first_book_id")
    )
    return per_author.join(authors.select("author_id"), ["author_id"], "left_anti")


def books_without_author_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return books_without_author(load_table(spark, tables_dir, "books"), load_table(spark, tables_dir, "authors"))


def country_decade_output(books: DataFrame, authors: DataFrame) -> DataFrame:
    """Books, revenue and active authors per author country and publication decade.

    Books are first reduced to one row per author and decade; after the join
    each author is one row per (country, decade), so ``authors`` is a count.
    """
    decade = (F.floor(F.year("publish_date") / 10) * 10).cast("int")
    per_author = (
        type_books(books)
        .where(F.col("publish_date").isNotNull())
        .groupBy("author_id", decade.alias("decade"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("revenue"))
    )
    placed = per_author.join(authors.select("author_id", "country"), ["author_id"], "inner")
    return placed.groupBy("country", "decade").agg(
        F.sum("n").cast("bigint").alias("books"),
        F.sum("revenue").cast(TOTAL_PRICE).alias("revenue"),
        F.count(F.lit(1)).alias("authors"),
    )


def country_decade_output_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_decade_output(load_table(spark, tables_dir, "books"), load_table(spark, tables_dir, "authors"))


def author_price_trend(books: DataFrame) -> DataFrame:
    """Per author and publication year: books, mean price, and its change since the author's previous year.

    Books are first reduced to one row per author and year; the window over
    an author's years then holds at most one row per year, however many
    books a prolific author writes. ``price_change`` is NULL in an author's
    first year or when either mean is NULL.
    """
    per_year = (
        type_books(books)
        .where(F.col("publish_date").isNotNull())
        .groupBy("author_id", F.year("publish_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("books"), F.avg("price").cast(MEAN_PRICE).alias("avg_price"))
    )
    earlier = Window.partitionBy("author_id").orderBy("year")
    return per_year.select(
        "author_id",
        "year",
        "books",
        "avg_price",
        F.lag("year").over(earlier).alias("previous_year"),
        (F.col("avg_price") - F.lag("avg_price").over(earlier)).alias("price_change"),
    )


def author_price_trend_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return author_price_trend(load_table(spark, tables_dir, "books"))


# The same answers in DuckDB SQL, for the tests: typed and joined books, shared below.
BOOKS_TYPED_CTE = r"""
tb AS (
  SELECT book_id, title, author_id, genre,
         CASE WHEN regexp_full_match(price, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*')
              THEN TRY_CAST(trim(price) AS DECIMAL(5,2)) END AS price,
         CASE WHEN regexp_full_match(publish_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(publish_date AS DATE) END
           AS publish_date
  FROM books
),
ta AS (
  SELECT author_id, name,
         CASE WHEN regexp_full_match(birth_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(birth_date AS DATE) END
           AS birth_date,
         country
  FROM authors
),
joined AS (
  SELECT tb.author_id, book_id, title, genre, price, publish_date, name, birth_date, country
  FROM tb JOIN ta ON tb.author_id = ta.author_id
)"""

BOOKS_WITH_AUTHORS_SQL = "WITH " + BOOKS_TYPED_CTE + "\nSELECT * FROM joined"

TOP_AUTHORS_BY_REVENUE_SQL = (
    "WITH "
    + BOOKS_TYPED_CTE
    + """
SELECT author_id, name, CAST(sum(price) AS DECIMAL(15,2)) AS total_revenue
FROM joined GROUP BY author_id, name
ORDER BY total_revenue DESC NULLS LAST, author_id ASC
LIMIT 5
"""
)

BOOKS_PER_GENRE_SQL = """
SELECT genre, count(genre) AS count FROM books GROUP BY genre ORDER BY count DESC
"""

AUTHOR_AVERAGE_PRICE_SQL = (
    "WITH "
    + BOOKS_TYPED_CTE
    + """
SELECT author_id, name, CAST(avg(price) AS DECIMAL(9,6)) AS average_price
FROM joined GROUP BY author_id, name
ORDER BY average_price DESC NULLS LAST
"""
)

BOOKS_SINCE_2000_SQL = (
    "WITH "
    + BOOKS_TYPED_CTE
    + """
SELECT * FROM joined WHERE publish_date >= DATE '2000-01-01' ORDER BY price DESC NULLS LAST
"""
)

GENRE_PRICE_STATS_SQL = (
    "WITH "
    + BOOKS_TYPED_CTE
    + """
SELECT genre, count(*) AS books, count(price) AS priced_books, CAST(avg(price) AS DECIMAL(9,6)) AS avg_price,
       min(price) AS min_price, max(price) AS max_price, count(DISTINCT author_id) AS authors
FROM tb GROUP BY genre
"""
)

BOOKS_WITHOUT_AUTHOR_SQL = """
SELECT author_id, count(*) AS books, min(book_id) AS first_book_id
FROM books
WHERE author_id NOT IN (SELECT author_id FROM authors WHERE author_id IS NOT NULL)
GROUP BY author_id
"""

COUNTRY_DECADE_OUTPUT_SQL = (
    "WITH "
    + BOOKS_TYPED_CTE
    + """
SELECT country, CAST(floor(year(publish_date) / 10) * 10 AS INTEGER) AS decade, count(*) AS books,
       CAST(sum(price) AS DECIMAL(15,2)) AS revenue, count(DISTINCT author_id) AS authors
FROM joined WHERE publish_date IS NOT NULL
GROUP BY country, floor(year(publish_date) / 10)
"""
)

AUTHOR_PRICE_TREND_SQL = (
    "WITH "
    + BOOKS_TYPED_CTE
    + """,
per_year AS (
  SELECT author_id, CAST(year(publish_date) AS INTEGER) AS year, count(*) AS books,
         CAST(avg(price) AS DECIMAL(9,6)) AS avg_price
  FROM tb WHERE publish_date IS NOT NULL GROUP BY author_id, year(publish_date)
)
SELECT author_id, year, books, avg_price,
       lag(year) OVER (PARTITION BY author_id ORDER BY year) AS previous_year,
       avg_price - lag(avg_price) OVER (PARTITION BY author_id ORDER BY year) AS price_change
FROM per_year
"""
)
