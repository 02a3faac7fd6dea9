"""Learned models: exact row counts, held-out quality and a reloadable pipeline."""

import os

from tablecraft.plans import models
from tablecraft.sources import load_table
from tests.helpers import duckdb_rows, tables_dir


def test_delay_model_counts_quality_and_reload(spark, scratch):
    d = tables_dir("sf0.01")
    path = os.path.join(scratch, "delay")
    got = models.delay_model(load_table(spark, d, "flights"), path).first()
    want = duckdb_rows(
        d,
        """
        SELECT count(*) FILTER (WHERE MONTH <= 10), count(*) FILTER (WHERE MONTH IN (11, 12)),
               avg(CASE WHEN DEPARTURE_DELAY > 15 THEN 1.0 ELSE 0.0 END) FILTER (WHERE MONTH IN (11, 12))
        FROM flights WHERE CANCELLED = 0 AND DEPARTURE_DELAY IS NOT NULL
        """,
    )[0]
    assert (got["train_rows"], got["test_rows"]) == (want[0], want[1])
    assert abs(got["positive_rate"] - float(want[2])) < 1e-12
    assert got["auc"] >= 0.60
    scored = models.load_model(path).transform(models.delay_rows(load_table(spark, d, "flights")).limit(5))
    assert scored.select("probability").count() == 5


def test_tip_model_counts_quality_and_reload(spark, scratch):
    d = tables_dir("sf0.01")
    path = os.path.join(scratch, "tip")
    got = models.tip_model(load_table(spark, d, "trips"), path).first()
    want = duckdb_rows(
        d,
        """
        SELECT count(*) FILTER (WHERE tpep_pickup_datetime < TIMESTAMP '2020-04-24'),
               count(*) FILTER (WHERE tpep_pickup_datetime >= TIMESTAMP '2020-04-24'
                                  AND tpep_pickup_datetime < TIMESTAMP '2020-05-01')
        FROM trips WHERE payment_type IS NOT NULL AND fare_amount > 0
        """,
    )[0]
    assert (got["train_rows"], got["test_rows"]) == want
    assert got["r2"] >= 0.70
    scored = models.load_model(path).transform(models.tip_rows(load_table(spark, d, "trips")).limit(5))
    assert scored.select("prediction").count() == 5


def test_flights_yet_to_leave_are_scored(spark, scratch):
    flights = load_table(spark, tables_dir("sf0.01"), "flights")
    path = os.path.join(scratch, "delay")
    scores = models.flight_delay_scores(flights, path)
    got = scores.selectExpr("count(*)", "count(late_probability)", "min(late_probability)", "max(late_probability)").first()
    assert got[0] == got[1] == flights.where("MONTH >= 11").count()
    assert 0 <= got[2] < got[3] <= 1
    # Made up for the test: a flight of an unknown carrier whose delay is not known.
    ahead = flights.limit(1).selectExpr("* EXCEPT (AIRLINE, DEPARTURE_DELAY)", "'??' AS AIRLINE", "CAST(NULL AS DOUBLE) AS DEPARTURE_DELAY")
    assert 0 < models.delay_scores(ahead, models.load_model(path)).first()["late_probability"] < 1


def test_demand_forecast_covers_every_hour_within_a_tenth_of_the_mean_error(spark):
    d = tables_dir("sf0.01")
    got = models.zone_demand_forecast_from_tables(spark, d).collect()
    means = dict(duckdb_rows(d, """
        SELECT pulocation_id, count(*) / 552 FROM trips
        WHERE tpep_pickup_datetime >= '2020-04-01' AND tpep_pickup_datetime < '2020-04-24' GROUP BY 1"""))
    known = duckdb_rows(d, """
        SELECT pulocation_id FROM trips WHERE tpep_pickup_datetime >= '2020-04-24' AND tpep_pickup_datetime < '2020-05-01'""")
    assert len({(r["pickup_date"], r["pickup_hour"], r["pulocation_id"]) for r in got}) == len(got) == 168 * len(means)
    assert sum(r["actual_trips"] for r in got) == sum(zone in means for (zone,) in known)
    error = sum((r["actual_trips"] - r["predicted_trips"]) ** 2 for r in got)
    assert error <= 1.1 * sum((r["actual_trips"] - means[r["pulocation_id"]]) ** 2 for r in got)
