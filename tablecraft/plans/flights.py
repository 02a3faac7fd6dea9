"""Flight questions: busiest aircraft and routes, delays, enrichment, scorecards and checks.

The fact table is ``flights`` (one row per scheduled leg); ``airlines`` and
``airports`` are small dimensions keyed by ``IATA_CODE``. Codes are compared as
exact text. Wherever the answer is per carrier, route or airport, the fact is
aggregated first and only the small result is joined; per-flight enrichment
joins the fact to broadcast dimensions map-side, with no shuffle. A hub
airport that originates a tenth of the rows only affects partial aggregates,
which Spark combines map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions import approx_distinct, count_values, safe_corr
from tablecraft.operators import join_dimension, null_profile, top_k
from tablecraft.sources import load_table

# Cancellation reason codes and the count column each one feeds.
CANCELLATION_REASONS = {
    "airline_issue_count": "A",
    "weather_issue_count": "B",
    "nas_issue_count": "C",
    "security_issue_count": "D",
}

AIRPORT_ROLE_COLUMNS = ("COUNTRY", "AIRPORT", "LATITUDE", "LONGITUDE")


# ---------------------------------------------------------------- busiest aircraft

def busiest_aircraft(flights: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tail numbers on the most flight rows.

    The count is of the tail number itself, so the NULL group scores 0. Ties
    at the cut go to the smaller tail number, NULL first.
    """
    counts = flights.groupBy("TAIL_NUMBER").agg(F.count("TAIL_NUMBER").alias("count"))
    return top_k(counts, [F.desc("count"), F.asc_nulls_first("TAIL_NUMBER")], k)


def busiest_aircraft_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return busiest_aircraft(load_table(spark, tables_dir, "flights"))


BUSIEST_AIRCRAFT_SQL = """
SELECT TAIL_NUMBER, count(TAIL_NUMBER) AS count
FROM flights
GROUP BY TAIL_NUMBER
ORDER BY count DESC, TAIL_NUMBER ASC NULLS FIRST
LIMIT 10
"""


# ---------------------------------------------------------------- busiest routes

def busiest_routes(flights: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` directed routes with the most flights that carry a tail number.

    ``avg_air_time`` is over every row of the route, tail number or not.
    """
    routes = flights.groupBy("ORIGIN_AIRPORT", "DESTINATION_AIRPORT").agg(
        F.count("TAIL_NUMBER").alias("tail_count"),
        F.avg("AIR_TIME").alias("avg_air_time"),
    )
    order = [F.desc("tail_count"), F.asc_nulls_first("ORIGIN_AIRPORT"), F.asc_nulls_first("DESTINATION_AIRPORT")]
    return top_k(routes, order, k)


def busiest_routes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return busiest_routes(load_table(spark, tables_dir, "flights"))


BUSIEST_ROUTES_SQL = """
SELECT ORIGIN_AIRPORT, DESTINATION_AIRPORT,
       count(TAIL_NUMBER) AS tail_count, avg(AIR_TIME) AS avg_air_time
FROM flights
GROUP BY ORIGIN_AIRPORT, DESTINATION_AIRPORT
ORDER BY tail_count DESC, ORIGIN_AIRPORT ASC NULLS FIRST, DESTINATION_AIRPORT ASC NULLS FIRST
LIMIT 10
"""


# ---------------------------------------------------------------- delay statistics

def airport_delay_stats(flights: DataFrame, threshold: float = 1000, inclusive: bool = False) -> DataFrame:
    """Delay statistics per origin airport whose worst delay exceeds ``threshold``.

    ``corr_delay2day_of_week`` is Pearson's correlation over rows with both
    values, NULL when it is undefined. Row order is not part of the result.
    """
    stats = flights.groupBy("ORIGIN_AIRPORT").agg(
        F.avg("DEPARTURE_DELAY").alias("avg_delay"),
        F.min("DEPARTURE_DELAY").alias("min_delay"),
        F.max("DEPARTURE_DELAY").alias("max_delay"),
        safe_corr("DEPARTURE_DELAY", "DAY_OF_WEEK").alias("corr_delay2day_of_week"),
    )
    worst = F.col("max_delay")
    return stats.where(worst >= threshold if inclusive else worst > threshold)


def airport_delay_stats_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airport_delay_stats(load_table(spark, tables_dir, "flights"))


AIRPORT_DELAY_STATS_SQL = """
SELECT ORIGIN_AIRPORT,
       avg(DEPARTURE_DELAY) AS avg_delay,
       min(DEPARTURE_DELAY) AS min_delay,
       max(DEPARTURE_DELAY) AS max_delay,
       regr_sxy(DEPARTURE_DELAY, DAY_OF_WEEK)
         / nullif(sqrt(regr_sxx(DEPARTURE_DELAY, DAY_OF_WEEK) * regr_syy(DEPARTURE_DELAY, DAY_OF_WEEK)), 0)
         AS corr_delay2day_of_week
FROM flights
GROUP BY ORIGIN_AIRPORT
HAVING max(DEPARTURE_DELAY) > 1000
"""


# ---------------------------------------------------------------- flight details

def _airport_role(prefix: str) -> dict[str, str]:
    names = {"COUNTRY": "COUNTRY", "AIRPORT": "AIRPORT_NAME", "LATITUDE": "LATITUDE", "LONGITUDE": "LONGITUDE"}
    return {c: f"{prefix}_{names[c]}" for c in AIRPORT_ROLE_COLUMNS}


def flight_details(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Each flight with its airline name and both airports' country, name and coordinates.

    Inner joins: a flight whose carrier or either airport is unknown drops out.
    The airport dimension is joined twice, once per role.
    """
    f = flights.select("AIRLINE", "TAIL_NUMBER", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT")
    f = join_dimension(f, airlines, "AIRLINE", "IATA_CODE", {"AIRLINE": "AIRLINE_NAME"})
    f = join_dimension(f, airports, "ORIGIN_AIRPORT", "IATA_CODE", _airport_role("ORIGIN"))
    f = join_dimension(f, airports, "DESTINATION_AIRPORT", "IATA_CODE", _airport_role("DESTINATION"))
    return f.select(
        "AIRLINE_NAME",
        "TAIL_NUMBER",
        "ORIGIN_COUNTRY",
        "ORIGIN_AIRPORT_NAME",
        "ORIGIN_LATITUDE",
        "ORIGIN_LONGITUDE",
        "DESTINATION_COUNTRY",
        "DESTINATION_AIRPORT_NAME",
        "DESTINATION_LATITUDE",
        "DESTINATION_LONGITUDE",
    )


def flight_details_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flight_details(
        load_table(spark, tables_dir, "flights"),
        load_table(spark, tables_dir, "airlines"),
        load_table(spark, tables_dir, "airports"),
    )


FLIGHT_DETAILS_SQL = """
SELECT a.AIRLINE AS AIRLINE_NAME, f.TAIL_NUMBER,
       o.COUNTRY AS ORIGIN_COUNTRY, o.AIRPORT AS ORIGIN_AIRPORT_NAME,
       o.LATITUDE AS ORIGIN_LATITUDE, o.LONGITUDE AS ORIGIN_LONGITUDE,
       d.COUNTRY AS DESTINATION_COUNTRY, d.AIRPORT AS DESTINATION_AIRPORT_NAME,
       d.LATITUDE AS DESTINATION_LATITUDE, d.LONGITUDE AS DESTINATION_LONGITUDE
FROM flights f
JOIN airlines a ON f.AIRLINE = a.IATA_CODE
JOIN airports o ON f.ORIGIN_AIRPORT = o.IATA_CODE
JOIN airports d ON f.DESTINATION_AIRPORT = d.IATA_CODE
"""


# ---------------------------------------------------------------- airline scorecard

def airline_scorecard(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per airline name: completed, diverted and cancelled flights, means and cancellation reasons.

    ``correct_count`` is rows minus diverted minus cancelled, so a flight with
    both flags is subtracted twice. Reason counts ignore ``CANCELLED``. Flights
    are first reduced to one row per carrier code; only that tiny table is
    joined to ``airlines`` and regrouped by name, since two codes may share one.
    """
    per_code = flights.groupBy("AIRLINE").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("DIVERTED").alias("diverted"),
        F.sum("CANCELLED").alias("cancelled"),
        F.sum("DISTANCE").alias("distance_sum"),
        F.count("DISTANCE").alias("distance_n"),
        F.sum("AIR_TIME").alias("air_time_sum"),
        F.count("AIR_TIME").alias("air_time_n"),
        *count_values("CANCELLATION_REASON", CANCELLATION_REASONS),
    )
    named = join_dimension(per_code, airlines, "AIRLINE", "IATA_CODE", {"AIRLINE": "AIRLINE_NAME"})
    named = named.where(F.col("AIRLINE_NAME").isNotNull())
    card = named.groupBy("AIRLINE_NAME").agg(
        (F.sum("rows") - F.sum("diverted") - F.sum("cancelled")).cast("bigint").alias("correct_count"),
        F.sum("diverted").cast("bigint").alias("diverted_count"),
        F.sum("cancelled").cast("bigint").alias("cancelled_count"),
        F.try_divide(F.sum("distance_sum"), F.sum("distance_n")).alias("avg_distance"),
        F.try_divide(F.sum("air_time_sum"), F.sum("air_time_n")).alias("avg_air_time"),
        *[F.sum(c).cast("bigint").alias(c) for c in CANCELLATION_REASONS],
    )
    return card.orderBy("AIRLINE_NAME")


def airline_scorecard_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airline_scorecard(load_table(spark, tables_dir, "flights"), load_table(spark, tables_dir, "airlines"))


AIRLINE_SCORECARD_SQL = """
SELECT a.AIRLINE AS AIRLINE_NAME,
       CAST(count(*) - sum(f.DIVERTED) - sum(f.CANCELLED) AS BIGINT) AS correct_count,
       CAST(sum(f.DIVERTED) AS BIGINT) AS diverted_count,
       CAST(sum(f.CANCELLED) AS BIGINT) AS cancelled_count,
       avg(f.DISTANCE) AS avg_distance,
       avg(f.AIR_TIME) AS avg_air_time,
       count(*) FILTER (WHERE f.CANCELLATION_REASON = 'A') AS airline_issue_count,
       count(*) FILTER (WHERE f.CANCELLATION_REASON = 'B') AS weather_issue_count,
       count(*) FILTER (WHERE f.CANCELLATION_REASON = 'C') AS nas_issue_count,
       count(*) FILTER (WHERE f.CANCELLATION_REASON = 'D') AS security_issue_count
FROM flights f JOIN airlines a ON f.AIRLINE = a.IATA_CODE
WHERE a.AIRLINE IS NOT NULL
GROUP BY a.AIRLINE
ORDER BY AIRLINE_NAME
"""


# ---------------------------------------------------------------- code orphans

CODE_CHECKS = (("AIRLINE", "airlines"), ("ORIGIN_AIRPORT", "airports"), ("DESTINATION_AIRPORT", "airports"))


def flight_code_orphans(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Carrier and airport codes in ``flights`` that match no dimension row, with row counts.

    One scan of the fact: the three code columns are unpivoted and counted in
    one partial aggregate, then anti-joined with the known codes.
    """
    cols = [c for c, _ in CODE_CHECKS]
    used = (
        flights.select(*cols)
        .unpivot([], cols, "code_column", "code")
        .where(F.col("code").isNotNull())
        .groupBy("code_column", "code")
        .agg(F.count(F.lit(1)).alias("flight_rows"))
    )
    dims = {"airlines": airlines, "airports": airports}
    known = None
    for col, table in CODE_CHECKS:
        part = dims[table].select(F.lit(col).alias("code_column"), F.col("IATA_CODE").alias("code"))
        known = part if known is None else known.unionByName(part)
    return used.join(known, ["code_column", "code"], "left_anti")


def flight_code_orphans_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flight_code_orphans(
        load_table(spark, tables_dir, "flights"),
        load_table(spark, tables_dir, "airlines"),
        load_table(spark, tables_dir, "airports"),
    )


FLIGHT_CODE_ORPHANS_SQL = """
SELECT 'AIRLINE' AS code_column, AIRLINE AS code, count(*) AS flight_rows FROM flights
WHERE AIRLINE IS NOT NULL AND AIRLINE NOT IN (SELECT IATA_CODE FROM airlines WHERE IATA_CODE IS NOT NULL)
GROUP BY AIRLINE
UNION ALL
SELECT 'ORIGIN_AIRPORT', ORIGIN_AIRPORT, count(*) FROM flights
WHERE ORIGIN_AIRPORT IS NOT NULL AND ORIGIN_AIRPORT NOT IN (SELECT IATA_CODE FROM airports WHERE IATA_CODE IS NOT NULL)
GROUP BY ORIGIN_AIRPORT
UNION ALL
SELECT 'DESTINATION_AIRPORT', DESTINATION_AIRPORT, count(*) FROM flights
WHERE DESTINATION_AIRPORT IS NOT NULL
  AND DESTINATION_AIRPORT NOT IN (SELECT IATA_CODE FROM airports WHERE IATA_CODE IS NOT NULL)
GROUP BY DESTINATION_AIRPORT
"""


# ---------------------------------------------------------------- airport traffic

def airport_traffic(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Departures, arrivals and cancelled departures per airport code, with its name.

    Each flight contributes one departure row and one arrival row to a single
    aggregate, so the fact is scanned and shuffled once.
    """
    roles = flights.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("ORIGIN_AIRPORT").alias("airport_code"),
                    F.lit(1).alias("dep"),
                    F.lit(0).alias("arr"),
                    F.when(F.col("CANCELLED") == 1, 1).otherwise(0).alias("can"),
                ),
                F.struct(
                    F.col("DESTINATION_AIRPORT").alias("airport_code"),
                    F.lit(0).alias("dep"),
                    F.lit(1).alias("arr"),
                    F.lit(0).alias("can"),
                ),
            )
        ).alias("r")
    ).select("r.*")
    counts = (
        roles.where(F.col("airport_code").isNotNull())
        .groupBy("airport_code")
        .agg(
            F.sum("dep").cast("bigint").alias("departures"),
            F.sum("arr").cast("bigint").alias("arrivals"),
            F.sum("can").cast("bigint").alias("cancelled_departures"),
        )
    )
    named = join_dimension(counts, airports, "airport_code", "IATA_CODE", {"AIRPORT": "airport_name"}, how="left")
    return named.select("airport_code", "airport_name", "departures", "arrivals", "cancelled_departures")


def airport_traffic_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airport_traffic(load_table(spark, tables_dir, "flights"), load_table(spark, tables_dir, "airports"))


AIRPORT_TRAFFIC_SQL = """
WITH roles AS (
  SELECT ORIGIN_AIRPORT AS code, 1 AS dep, 0 AS arr, CASE WHEN CANCELLED = 1 THEN 1 ELSE 0 END AS can FROM flights
  UNION ALL
  SELECT DESTINATION_AIRPORT, 0, 1, 0 FROM flights
), counts AS (
  SELECT code, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
         CAST(sum(can) AS BIGINT) AS cancelled_departures
  FROM roles WHERE code IS NOT NULL GROUP BY code
)
SELECT c.code AS airport_code, a.AIRPORT AS airport_name, departures, arrivals, cancelled_departures
FROM counts c LEFT JOIN airports a ON c.code = a.IATA_CODE
"""


# ---------------------------------------------------------------- route performance

def route_performance(flights: DataFrame) -> DataFrame:
    """Per directed route: flights, cancellations, diversions, mean delay, on-time share, distance.

    ``on_time_share`` is over flown rows with a known delay: the fraction
    delayed at most 15 minutes, NULL when there are none.
    """
    delay = F.col("DEPARTURE_DELAY")
    flown_known = (F.col("CANCELLED") == 0) & delay.isNotNull()
    return flights.groupBy("ORIGIN_AIRPORT", "DESTINATION_AIRPORT").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("CANCELLED").cast("bigint").alias("cancelled"),
        F.sum("DIVERTED").cast("bigint").alias("diverted"),
        F.avg(delay).alias("avg_delay"),
        F.try_divide(F.count_if(flown_known & (delay <= 15)), F.count_if(flown_known)).alias("on_time_share"),
        F.avg("DISTANCE").alias("avg_distance"),
    )


def route_performance_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_performance(load_table(spark, tables_dir, "flights"))


ROUTE_PERFORMANCE_SQL = """
SELECT ORIGIN_AIRPORT, DESTINATION_AIRPORT,
       count(*) AS flights,
       CAST(sum(CANCELLED) AS BIGINT) AS cancelled,
       CAST(sum(DIVERTED) AS BIGINT) AS diverted,
       avg(DEPARTURE_DELAY) AS avg_delay,
       (count(*) FILTER (WHERE CANCELLED = 0 AND DEPARTURE_DELAY IS NOT NULL AND DEPARTURE_DELAY <= 15))
         / nullif(count(*) FILTER (WHERE CANCELLED = 0 AND DEPARTURE_DELAY IS NOT NULL), 0) AS on_time_share,
       avg(DISTANCE) AS avg_distance
FROM flights
GROUP BY ORIGIN_AIRPORT, DESTINATION_AIRPORT
"""


# ---------------------------------------------------------------- monthly carrier performance

def monthly_carrier_performance(flights: DataFrame) -> DataFrame:
    """Per month and carrier code: flights, cancellations, rate, mean delay and delays over 15 minutes."""
    delay = F.col("DEPARTURE_DELAY")
    out = flights.groupBy("MONTH", "AIRLINE").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("CANCELLED").cast("bigint").alias("cancelled"),
        F.avg(delay).alias("avg_delay"),
        F.count_if(delay > 15).alias("delayed_15"),
    )
    return out.select(
        "MONTH",
        "AIRLINE",
        "flights",
        "cancelled",
        (F.col("cancelled") / F.col("flights")).alias("cancel_rate"),
        "avg_delay",
        "delayed_15",
    )


def monthly_carrier_performance_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_carrier_performance(load_table(spark, tables_dir, "flights"))


MONTHLY_CARRIER_PERFORMANCE_SQL = """
SELECT MONTH, AIRLINE, count(*) AS flights, CAST(sum(CANCELLED) AS BIGINT) AS cancelled,
       sum(CANCELLED) / count(*) AS cancel_rate, avg(DEPARTURE_DELAY) AS avg_delay,
       count(*) FILTER (WHERE DEPARTURE_DELAY > 15) AS delayed_15
FROM flights
GROUP BY MONTH, AIRLINE
"""


# ---------------------------------------------------------------- state pair flows

def state_pair_flows(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights, distance and mean air time between origin and destination states.

    Flights are first reduced to one row per directed airport pair; only those
    rows meet the airport dimension, once per role.
    """
    routes = flights.groupBy("ORIGIN_AIRPORT", "DESTINATION_AIRPORT").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("DISTANCE").alias("distance"),
        F.sum("AIR_TIME").alias("air_time_sum"),
        F.count("AIR_TIME").alias("air_time_n"),
    )
    routes = join_dimension(routes, airports, "ORIGIN_AIRPORT", "IATA_CODE", {"STATE": "origin_state"})
    routes = join_dimension(routes, airports, "DESTINATION_AIRPORT", "IATA_CODE", {"STATE": "destination_state"})
    return routes.groupBy("origin_state", "destination_state").agg(
        F.sum("n").cast("bigint").alias("flights"),
        F.sum("distance").cast("bigint").alias("total_distance"),
        F.try_divide(F.sum("air_time_sum"), F.sum("air_time_n")).alias("avg_air_time"),
    )


def state_pair_flows_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_pair_flows(load_table(spark, tables_dir, "flights"), load_table(spark, tables_dir, "airports"))


STATE_PAIR_FLOWS_SQL = """
SELECT o.STATE AS origin_state, d.STATE AS destination_state,
       count(*) AS flights, CAST(sum(f.DISTANCE) AS BIGINT) AS total_distance, avg(f.AIR_TIME) AS avg_air_time
FROM flights f
JOIN airports o ON f.ORIGIN_AIRPORT = o.IATA_CODE
JOIN airports d ON f.DESTINATION_AIRPORT = d.IATA_CODE
GROUP BY o.STATE, d.STATE
"""


# ---------------------------------------------------------------- null profile

def flights_null_profile(flights: DataFrame) -> DataFrame:
    """Which flights columns hold NULLs, and in how many rows."""
    return null_profile(flights)


def flights_null_profile_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flights_null_profile(load_table(spark, tables_dir, "flights"))


# ---------------------------------------------------------------- approximate statistics

def approx_delay_quantiles(flights: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median, 90th and 99th percentile departure delay per origin airport.

    ``percentile_approx`` keeps a bounded quantile summary per group and task
    and merges summaries, so a hub airport costs no more memory than any other.
    Each value is one of the airport's delays, within ``n/accuracy`` positions
    of the requested rank (0.1% of the airport's delays by default).
    """
    delay = F.col("DEPARTURE_DELAY")
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    stats = (
        flights.where(delay.isNotNull())
        .groupBy("ORIGIN_AIRPORT")
        .agg(F.count(delay).alias("delay_count"), q.alias("q"))
    )
    return stats.select(
        "ORIGIN_AIRPORT",
        "delay_count",
        F.col("q")[0].alias("p50_delay"),
        F.col("q")[1].alias("p90_delay"),
        F.col("q")[2].alias("p99_delay"),
    )


def approx_delay_quantiles_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_delay_quantiles(load_table(spark, tables_dir, "flights"))


def approx_tails_per_airline(flights: DataFrame, lg_k: int = 14) -> DataFrame:
    """Rows and the approximate number of distinct tail numbers per carrier code (HLL sketch)."""
    return flights.groupBy("AIRLINE").agg(
        F.count(F.lit(1)).alias("flights"),
        approx_distinct("TAIL_NUMBER", lg_k).alias("approx_tails"),
    )


def approx_tails_per_airline_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_tails_per_airline(load_table(spark, tables_dir, "flights"))


# ---------------------------------------------------------------- aircraft utilisation

def flight_date() -> Column:
    """The calendar date ``YEAR-MONTH-DAY`` of a flight row; NULL for an impossible date.

    Built from the numbers directly, without formatting and parsing text.
    """
    zero = F.lit(0)
    return F.to_date(F.try_make_timestamp_ntz(F.col("YEAR"), F.col("MONTH"), F.col("DAY"), zero, zero, zero))


def tail_daily_utilization(flights: DataFrame) -> DataFrame:
    """Per aircraft and day: legs, flown legs, air minutes, flown distance and carriers."""
    flown = (F.col("CANCELLED") == 0) & (F.col("DIVERTED") == 0)
    return (
        flights.where(F.col("TAIL_NUMBER").isNotNull())
        .withColumn("flight_date", flight_date())
        .groupBy("TAIL_NUMBER", "flight_date")
        .agg(
            F.count(F.lit(1)).alias("legs"),
            F.count_if(flown).alias("flown_legs"),
            F.sum("AIR_TIME").alias("air_minutes"),
            F.coalesce(F.sum(F.when(flown, F.col("DISTANCE"))), F.lit(0)).cast("bigint").alias("flown_distance"),
            F.count_distinct("AIRLINE").alias("carriers"),
        )
    )


def tail_daily_utilization_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tail_daily_utilization(load_table(spark, tables_dir, "flights"))


TAIL_DAILY_UTILIZATION_SQL = """
SELECT TAIL_NUMBER, make_date(YEAR, MONTH, DAY) AS flight_date,
       count(*) AS legs,
       count(*) FILTER (WHERE CANCELLED = 0 AND DIVERTED = 0) AS flown_legs,
       sum(AIR_TIME) AS air_minutes,
       CAST(coalesce(sum(DISTANCE) FILTER (WHERE CANCELLED = 0 AND DIVERTED = 0), 0) AS BIGINT) AS flown_distance,
       count(DISTINCT AIRLINE) AS carriers
FROM flights
WHERE TAIL_NUMBER IS NOT NULL
GROUP BY TAIL_NUMBER, make_date(YEAR, MONTH, DAY)
"""


# ---------------------------------------------------------------- cancellation reasons

def cancellation_reasons_monthly(flights: DataFrame) -> DataFrame:
    """Cancelled flights per month, carrier code and reason, with each reason's share.

    The share's denominator is a window over the already aggregated rows, at
    most one per reason, so no large group ever lands in one task.
    """
    counts = (
        flights.where(F.col("CANCELLED") == 1)
        .groupBy("MONTH", "AIRLINE", F.col("CANCELLATION_REASON").alias("reason"))
        .agg(F.count(F.lit(1)).alias("cancelled"))
    )
    total = F.sum("cancelled").over(Window.partitionBy("MONTH", "AIRLINE"))
    return counts.withColumn("share", F.col("cancelled") / total)


def cancellation_reasons_monthly_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cancellation_reasons_monthly(load_table(spark, tables_dir, "flights"))


CANCELLATION_REASONS_MONTHLY_SQL = """
SELECT MONTH, AIRLINE, CANCELLATION_REASON AS reason, count(*) AS cancelled,
       count(*) / sum(count(*)) OVER (PARTITION BY MONTH, AIRLINE) AS share
FROM flights
WHERE CANCELLED = 1
GROUP BY MONTH, AIRLINE, CANCELLATION_REASON
"""

# ---------------------------------------------------------------- delays by departure hour

def departure_hour_delays(flights: DataFrame) -> DataFrame:
    """Per scheduled departure hour (0-23): flights, cancellations, mean delay and late share.

    ``late_share`` is the fraction of rows with a known delay that left more
    than 15 minutes late, NULL when no delay is known.
    """
    delay = F.col("DEPARTURE_DELAY")
    hour = (F.col("SCHEDULED_DEPARTURE") / 100).cast("int")
    return flights.groupBy(hour.alias("departure_hour")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("CANCELLED").cast("bigint").alias("cancelled"),
        F.avg(delay).alias("avg_delay"),
        F.try_divide(F.count_if(delay > 15), F.count(delay)).alias("late_share"),
    )


def departure_hour_delays_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return departure_hour_delays(load_table(spark, tables_dir, "flights"))


DEPARTURE_HOUR_DELAYS_SQL = """
SELECT CAST(SCHEDULED_DEPARTURE // 100 AS INTEGER) AS departure_hour, count(*) AS flights,
       CAST(sum(CANCELLED) AS BIGINT) AS cancelled, avg(DEPARTURE_DELAY) AS avg_delay,
       (count(*) FILTER (WHERE DEPARTURE_DELAY > 15)) / nullif(count(DEPARTURE_DELAY), 0) AS late_share
FROM flights
GROUP BY 1
"""

FLIGHTS_NULL_PROFILE_SQL = """
SELECT column_name, null_count FROM (
  UNPIVOT (
    SELECT
      count(*) FILTER (WHERE YEAR IS NULL) AS YEAR,
      count(*) FILTER (WHERE MONTH IS NULL) AS MONTH,
      count(*) FILTER (WHERE DAY IS NULL) AS DAY,
      count(*) FILTER (WHERE DAY_OF_WEEK IS NULL) AS DAY_OF_WEEK,
      count(*) FILTER (WHERE AIRLINE IS NULL) AS AIRLINE,
      count(*) FILTER (WHERE FLIGHT_NUMBER IS NULL) AS FLIGHT_NUMBER,
      count(*) FILTER (WHERE TAIL_NUMBER IS NULL) AS TAIL_NUMBER,
      count(*) FILTER (WHERE ORIGIN_AIRPORT IS NULL) AS ORIGIN_AIRPORT,
      count(*) FILTER (WHERE DESTINATION_AIRPORT IS NULL) AS DESTINATION_AIRPORT,
      count(*) FILTER (WHERE SCHEDULED_DEPARTURE IS NULL) AS SCHEDULED_DEPARTURE,
      count(*) FILTER (WHERE DEPARTURE_DELAY IS NULL) AS DEPARTURE_DELAY,
      count(*) FILTER (WHERE AIR_TIME IS NULL) AS AIR_TIME,
      count(*) FILTER (WHERE DISTANCE IS NULL) AS DISTANCE,
      count(*) FILTER (WHERE CANCELLED IS NULL) AS CANCELLED,
      count(*) FILTER (WHERE DIVERTED IS NULL) AS DIVERTED,
      count(*) FILTER (WHERE CANCELLATION_REASON IS NULL) AS CANCELLATION_REASON
    FROM flights
  ) ON COLUMNS(*) INTO NAME column_name VALUE null_count
) WHERE null_count > 0
"""


# ---------------------------------------------------------------- worst routes


def worst_routes_per_carrier_month(flights: DataFrame, k: int = 5) -> DataFrame:
    """Per month and carrier, the ``k`` routes that lost the most minutes to late departures.

    Early departures do not make up for late ones. Ties go to the first origin,
    then destination, by name. Routes without a late departure are left out.

    Flights are added up per route first. Spark then keeps at most ``k`` routes of a
    group per task before it brings the group together.
    """
    late = F.when(F.col("DEPARTURE_DELAY") > 0, F.col("DEPARTURE_DELAY"))
    routes = (
        flights.groupBy("MONTH", "AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT")
        .agg(F.sum(late).alias("delay_minutes"), F.count(F.lit(1)).alias("flights"))
        .where(F.col("delay_minutes") > 0)
    )
    worst = Window.partitionBy("MONTH", "AIRLINE").orderBy(F.desc("delay_minutes"), "ORIGIN_AIRPORT", "DESTINATION_AIRPORT")
    return (
        routes.withColumn("rank", F.row_number().over(worst))
        .where(F.col("rank") <= k)
        .select("MONTH", "AIRLINE", "rank", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "delay_minutes", "flights")
    )


def worst_routes_per_carrier_month_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return worst_routes_per_carrier_month(load_table(spark, tables_dir, "flights"))


WORST_ROUTES_PER_CARRIER_MONTH_SQL = """
WITH routes AS (
  SELECT MONTH, AIRLINE, ORIGIN_AIRPORT, DESTINATION_AIRPORT,
         sum(DEPARTURE_DELAY) FILTER (WHERE DEPARTURE_DELAY > 0) AS late, count(*) AS flights
  FROM flights GROUP BY ALL HAVING late > 0
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY MONTH, AIRLINE ORDER BY late DESC, ORIGIN_AIRPORT, DESTINATION_AIRPORT) AS r
  FROM routes
)
SELECT MONTH, AIRLINE, r, ORIGIN_AIRPORT, DESTINATION_AIRPORT, late, flights FROM ranked WHERE r <= 5
"""
