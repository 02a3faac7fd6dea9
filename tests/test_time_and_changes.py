"""Matching by time, daily peaks, table differences and exact CSV against plain Python."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablecraft.operators import apply_changes, repeated, row_changes, take_delivery
from tablecraft.plans import flights, taxi
from tablecraft.sources import load_table, read_csv, read_csv_exact, write_csv_exact
from tests.helpers import assert_matches_sql, same_multiset, spark_rows, tables_dir

START = dt.datetime(2020, 4, 1)


def at(minutes):
    return None if minutes is None else START + dt.timedelta(minutes=minutes)


def test_changes_turn_the_old_version_into_the_new_one(spark, scratch):
    rng, schema = random.Random(2), "a int, b string, c double"

    def version():
        return [(rng.choice([1, 2, None]), rng.choice(["x", "", None]), rng.choice([0.5, None, float("nan")])) for _ in range(200)]

    old, new = (spark.createDataFrame(version(), schema) for _ in range(2))
    changes = row_changes(old, new)
    assert same_multiset(spark_rows(apply_changes(old, changes)), spark_rows(new))
    back = row_changes(new, old).select("a", "b", "c", F.col("new_copies").alias("old_copies"), F.col("old_copies").alias("new_copies"))
    assert same_multiset(spark_rows(changes), spark_rows(back))
    assert row_changes(old, old.orderBy("a")).count() == 0
    assert take_delivery(old, new, f"{scratch}/next").count() == changes.count()
    assert same_multiset(spark_rows(spark.read.parquet(f"{scratch}/next/rows")), spark_rows(new))


def test_repeated_rows_come_in_blocks(spark):
    rows = spark.createDataFrame([("a", 0), ("b", 1), ("c", 2500), ("d", 1000)], "k string, n int")
    assert Counter(r["k"] for r in repeated(rows, "n").collect()) == {"b": 1, "c": 2500, "d": 1000}


def test_subtotals_of_each_level_add_up(spark):
    report = taxi.taxi_revenue_subtotals(load_table(spark, tables_dir("odd"), "trips"))
    trips = {r["level"]: r["n"] for r in report.groupBy("level").agg(F.sum("trips").alias("n")).collect()}
    assert set(trips) == {"detail", "day", "vendor", "payment", "total"} and len(set(trips.values())) == 1


def test_csv_keeps_every_text(spark, scratch):
    rng = random.Random(4)
    parts = ["a", " ", '"', "\n", "\r", "\r\n", ",", "\\", "\t", "é", "#", "'", "\0", "\v", " ", '""', "N", "\\N", "﻿"]
    rows = [(i, None if rng.random() < 0.1 else "".join(rng.choices(parts, k=rng.randint(0, 5))), rng.choice([None, "", 'x"'])) for i in range(3000)]
    table = spark.createDataFrame(rows, "i int, t string, u string")
    for files in (1, 5):
        write_csv_exact(table.repartition(files), f"{scratch}/{files}", rows_per_file=400)
        assert same_multiset(spark_rows(read_csv_exact(spark, f"{scratch}/{files}", table.schema)), rows)


def test_quoted_line_breaks_stay_inside_a_row(spark, scratch):
    with open(f"{scratch}/books.csv", "w") as file:
        file.write('id,title\n1,"Two\nlines, ""quoted"""\n2,One line\n')
    rows = spark_rows(read_csv(spark, f"{scratch}/books.csv", multi_line=True))
    assert rows == [("1", 'Two\nlines, "quoted"'), ("2", "One line")]
