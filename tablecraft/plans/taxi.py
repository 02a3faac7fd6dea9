"""Taxi trip questions over the fixed 18-column trip schema.

Days are the calendar date of the pickup time, read without any zone shift
(the timestamps are ``timestamp_ntz``). Labels come from the fixed vendor,
rate and payment code tables, which are tiny literals and always broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions import wall_clock_micros
from tablecraft.operators import label_codes, next_points, top_k
from tablecraft.sources import PAYMENT_CODES, RATE_CODES, VENDOR_CODES, code_table, load_table

MART_KEYS = ("dt", "vendor_id", "payment_type", "ratecode_id")


def pickup_date() -> Column:
    """The calendar date of the pickup time, read without any zone shift."""
    return F.to_date("tpep_pickup_datetime")


def daily_mart_rows(trips: DataFrame) -> DataFrame:
    """Revenue and mean tip per pickup day, vendor, payment type and rate code, unsorted.

    Trips without a vendor drop out; other NULL keys form their own groups.
    """
    return (
        trips.where(F.col("vendor_id").isNotNull())
        .groupBy(pickup_date().alias("dt"), "vendor_id", "payment_type", "ratecode_id")
        .agg(F.sum("total_amount").alias("sum_amount"), F.avg("tip_amount").alias("avg_tips"))
    )


def taxi_daily_mart(trips: DataFrame) -> DataFrame:
    """The daily mart, day descending, then vendor ascending."""
    mart = daily_mart_rows(trips)
    order = [F.desc("dt"), F.asc("vendor_id"), F.asc_nulls_first("payment_type"), F.asc_nulls_first("ratecode_id")]
    return mart.orderBy(*order)


def taxi_daily_mart_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return taxi_daily_mart(load_table(spark, tables_dir, "trips"))


def label_mart(spark: SparkSession, mart: DataFrame) -> DataFrame:
    """Attach rate, vendor and payment names; rows with a NULL or unknown code drop out."""
    lookups = [
        ("ratecode_id", code_table(spark, RATE_CODES, "int"), "rate_name"),
        ("vendor_id", code_table(spark, VENDOR_CODES, "string"), "vendor_name"),
        ("payment_type", code_table(spark, PAYMENT_CODES, "int"), "payment_name"),
    ]
    return label_codes(mart, lookups)


def taxi_labelled_mart(spark: SparkSession, trips: DataFrame) -> DataFrame:
    """The daily mart with vendor, rate and payment names. Row order is free."""
    return label_mart(spark, daily_mart_rows(trips))


def taxi_labelled_mart_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return taxi_labelled_mart(spark, load_table(spark, tables_dir, "trips"))


def payment_daily_report(spark: SparkSession, trips: DataFrame) -> DataFrame:
    """Trips per payment type name and pickup day; NULL or unknown payment types drop out.

    Trips are counted per payment code first; only those rows meet the code table.
    """
    counts = trips.groupBy("payment_type", pickup_date().alias("dt")).agg(F.count(F.lit(1)).alias("cnt"))
    named = label_codes(counts, [("payment_type", code_table(spark, PAYMENT_CODES, "int"), "name")])
    return named.select("name", "cnt", "dt").orderBy(F.asc("name"), F.asc_nulls_first("dt"))


def payment_daily_report_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_daily_report(spark, load_table(spark, tables_dir, "trips"))


def trip_minutes() -> Column:
    """Trip duration in minutes with fractions; negative when the dropoff precedes the pickup."""
    micros = wall_clock_micros("tpep_dropoff_datetime") - wall_clock_micros("tpep_pickup_datetime")
    return micros / 60_000_000.0


def zone_hourly_pickups(trips: DataFrame) -> DataFrame:
    """Trips, passengers, revenue, mean distance and mean duration per pickup zone and hour."""
    return trips.groupBy(
        pickup_date().alias("pickup_date"),
        F.hour("tpep_pickup_datetime").alias("pickup_hour"),
        "pulocation_id",
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("passenger_count").alias("passengers"),
        F.sum("total_amount").alias("revenue"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg(trip_minutes()).alias("avg_minutes"),
    )


def zone_hourly_pickups_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_hourly_pickups(load_table(spark, tables_dir, "trips"))


def top_zone_pairs(trips: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` pickup and dropoff zone pairs with the most trips."""
    pairs = trips.groupBy("pulocation_id", "dolocation_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("total_amount").alias("avg_total"),
    )
    order = [F.desc("trips"), F.asc_nulls_first("pulocation_id"), F.asc_nulls_first("dolocation_id")]
    return top_k(pairs, order, k)


def top_zone_pairs_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_zone_pairs(load_table(spark, tables_dir, "trips"))


def tip_share_by_payment(spark: SparkSession, trips: DataFrame) -> DataFrame:
    """Per payment type (NULL included) of fares above 0: mean tip, tip rate and tipped share."""
    per_type = (
        trips.where(F.col("fare_amount") > 0)
        .groupBy("payment_type")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("tip_amount").alias("avg_tip"),
            F.try_divide(F.sum("tip_amount"), F.sum("fare_amount")).alias("tip_rate"),
            (F.count_if(F.col("tip_amount") > 0) / F.count(F.lit(1))).alias("tipped_share"),
        )
    )
    names = code_table(spark, PAYMENT_CODES, "int").select(
        F.col("id").alias("__payment_id"), F.col("name").alias("payment_name")
    )
    named = per_type.join(names, per_type["payment_type"] == names["__payment_id"], "left")
    return named.select("payment_type", "payment_name", "trips", "avg_tip", "tip_rate", "tipped_share")


def tip_share_by_payment_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tip_share_by_payment(spark, load_table(spark, tables_dir, "trips"))


def approx_trip_distance_quantiles(trips: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Trips and approximate 50th, 90th and 99th percentile distance per vendor (NULL a group)."""
    q = F.percentile_approx("trip_distance", [0.5, 0.9, 0.99], accuracy)
    stats = trips.groupBy("vendor_id").agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
    return stats.select(
        "vendor_id",
        "trips",
        F.col("q")[0].alias("p50_distance"),
        F.col("q")[1].alias("p90_distance"),
        F.col("q")[2].alias("p99_distance"),
    )


def approx_trip_distance_quantiles_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_trip_distance_quantiles(load_table(spark, tables_dir, "trips"))


def trip_quality_issues(trips: DataFrame) -> DataFrame:
    """Data check: trips per quality problem, for the problems that occur.

    One pass: a single aggregate counts every problem, then the row is
    unpivoted to ``(issue, trips)``. Payment and rate codes are checked
    against the fixed code tables' ids.
    """
    payment_ids = [i for i, _ in PAYMENT_CODES]
    rate_ids = [i for i, _ in RATE_CODES]
    wall = wall_clock_micros
    checks = {
        "dropoff_before_pickup": wall("tpep_dropoff_datetime") < wall("tpep_pickup_datetime"),
        "zero_distance": F.col("trip_distance") == 0,
        "negative_total": F.col("total_amount") < 0,
        "missing_vendor": F.col("vendor_id").isNull(),
        "unknown_payment_type": F.col("payment_type").isNotNull() & ~F.col("payment_type").isin(*payment_ids),
        "unknown_ratecode": F.col("ratecode_id").isNotNull() & ~F.col("ratecode_id").isin(*rate_ids),
    }
    counts = trips.agg(*[F.count_if(cond).alias(name) for name, cond in checks.items()])
    issues = counts.unpivot([], list(checks), "issue", "trips")
    return issues.where(F.col("trips") > 0)


def trip_quality_issues_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_quality_issues(load_table(spark, tables_dir, "trips"))


def next_pickup_after_dropoff(trips: DataFrame) -> DataFrame:
    """Per trip, the next pickup in the zone where it ended, and the minutes until then.

    Both are NULL where no pickup follows.
    """
    ended = trips.select("tpep_pickup_datetime", "tpep_dropoff_datetime", "pulocation_id", "dolocation_id")
    pickups = trips.select(F.col("pulocation_id").alias("dolocation_id"), F.col("tpep_pickup_datetime").alias("at"))
    found = next_points(ended, pickups, "dolocation_id", "tpep_dropoff_datetime", "at", "next")
    wait = (wall_clock_micros("next.at") - wall_clock_micros("tpep_dropoff_datetime")) / 60_000_000.0
    return found.select(*ended.columns, F.col("next.at").alias("next_pickup"), wait.alias("wait_minutes"))


def next_pickup_after_dropoff_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return next_pickup_after_dropoff(load_table(spark, tables_dir, "trips"))


def taxi_revenue_subtotals(trips: DataFrame) -> DataFrame:
    """Trips, revenue and mean tip by pickup day, vendor and payment type, with subtotals and a grand total.

    ``level`` names what a row adds up: ``detail``, ``day``, ``vendor``,
    ``payment`` or ``total``. It alone tells a subtotal from the group of an
    unknown vendor or payment type, as both have NULL there.

    Trips are reduced to the detail rows first, and only those are added up
    again for each level.
    """
    keys = ["dt", "vendor_id", "payment_type"]
    detail = trips.groupBy(pickup_date().alias("dt"), *keys[1:]).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.sum("tip_amount").alias("tips"),
        F.count("tip_amount").alias("tipped"),
    )
    levels = {"detail": keys, "day": ["dt"], "vendor": ["vendor_id"], "payment": ["payment_type"], "total": []}
    # The grouping id has a bit for each key that a level leaves out.
    numbers = {sum(4 >> i for i, k in enumerate(keys) if k not in kept): level for level, kept in levels.items()}
    level = F.create_map(*[F.lit(x) for pair in numbers.items() for x in pair])
    added = detail.groupingSets(list(levels.values()), *keys).agg(
        F.grouping_id().cast("int").alias("number"),
        F.sum("trips").alias("trips"),
        F.sum("revenue").alias("revenue"),
        F.try_divide(F.sum("tips"), F.sum("tipped")).alias("avg_tip"),
    )
    return added.select(level[F.col("number")].alias("level"), *keys, "trips", "revenue", "avg_tip")


def taxi_revenue_subtotals_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return taxi_revenue_subtotals(load_table(spark, tables_dir, "trips"))


# The same answers in DuckDB SQL, for the tests. The code tables are inlined as VALUES lists.
PAYMENT_VALUES = "(VALUES " + ", ".join(f"({i}, '{n}')" for i, n in PAYMENT_CODES) + ") AS p(id, name)"
RATE_VALUES = "(VALUES " + ", ".join(f"({i}, '{n}')" for i, n in RATE_CODES) + ") AS r(id, name)"
VENDOR_VALUES = "(VALUES " + ", ".join(f"('{i}', '{n}')" for i, n in VENDOR_CODES) + ") AS v(id, name)"

TAXI_DAILY_MART_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS dt, vendor_id, payment_type, ratecode_id,
       sum(total_amount) AS sum_amount, avg(tip_amount) AS avg_tips
FROM trips WHERE vendor_id IS NOT NULL
GROUP BY 1, 2, 3, 4
ORDER BY dt DESC, vendor_id ASC
"""

TAXI_LABELLED_MART_SQL = f"""
WITH mart AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS dt, vendor_id, payment_type, ratecode_id,
         sum(total_amount) AS sum_amount, avg(tip_amount) AS avg_tips
  FROM trips WHERE vendor_id IS NOT NULL
  GROUP BY 1, 2, 3, 4
)
SELECT mart.*, r.name AS rate_name, v.name AS vendor_name, p.name AS payment_name
FROM mart
JOIN {RATE_VALUES} ON mart.ratecode_id = r.id
JOIN {VENDOR_VALUES} ON mart.vendor_id = v.id
JOIN {PAYMENT_VALUES} ON mart.payment_type = p.id
"""

PAYMENT_DAILY_REPORT_SQL = f"""
SELECT p.name, count(*) AS cnt, CAST(tpep_pickup_datetime AS DATE) AS dt
FROM trips JOIN {PAYMENT_VALUES} ON trips.payment_type = p.id
GROUP BY p.name, CAST(tpep_pickup_datetime AS DATE)
ORDER BY p.name ASC, dt ASC NULLS FIRST
"""

ZONE_HOURLY_PICKUPS_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       pulocation_id, count(*) AS trips, CAST(sum(passenger_count) AS BIGINT) AS passengers,
       sum(total_amount) AS revenue, avg(trip_distance) AS avg_distance,
       avg(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60000000.0 AS avg_minutes
FROM trips
GROUP BY 1, 2, 3
"""

TOP_ZONE_PAIRS_SQL = """
SELECT pulocation_id, dolocation_id, count(*) AS trips, avg(fare_amount) AS avg_fare, avg(total_amount) AS avg_total
FROM trips GROUP BY 1, 2
ORDER BY trips DESC, pulocation_id ASC NULLS FIRST, dolocation_id ASC NULLS FIRST
LIMIT 20
"""

TIP_SHARE_BY_PAYMENT_SQL = f"""
SELECT payment_type, p.name AS payment_name, count(*) AS trips, avg(tip_amount) AS avg_tip,
       sum(tip_amount) / nullif(sum(fare_amount), 0) AS tip_rate,
       count(*) FILTER (WHERE tip_amount > 0) / count(*) AS tipped_share
FROM trips LEFT JOIN {PAYMENT_VALUES} ON trips.payment_type = p.id
WHERE fare_amount > 0
GROUP BY payment_type, p.name
"""

TRIP_QUALITY_ISSUES_SQL = f"""
SELECT issue, trips FROM (
  UNPIVOT (
    SELECT count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS dropoff_before_pickup,
           count(*) FILTER (WHERE trip_distance = 0) AS zero_distance,
           count(*) FILTER (WHERE total_amount < 0) AS negative_total,
           count(*) FILTER (WHERE vendor_id IS NULL) AS missing_vendor,
           count(*) FILTER (WHERE payment_type NOT IN ({", ".join(str(i) for i, _ in PAYMENT_CODES)}))
             AS unknown_payment_type,
           count(*) FILTER (WHERE ratecode_id NOT IN ({", ".join(str(i) for i, _ in RATE_CODES)}))
             AS unknown_ratecode
    FROM trips
  ) ON COLUMNS(*) INTO NAME issue VALUE trips
) WHERE trips > 0
"""

NEXT_PICKUP_AFTER_DROPOFF_SQL = """
WITH pickups AS (SELECT DISTINCT pulocation_id AS zone, tpep_pickup_datetime AS at FROM trips)
SELECT t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.pulocation_id, t.dolocation_id, p.at,
       epoch_us(p.at - t.tpep_dropoff_datetime) / 60000000
FROM trips t ASOF LEFT JOIN pickups p ON t.dolocation_id = p.zone AND t.tpep_dropoff_datetime <= p.at
"""

TAXI_REVENUE_SUBTOTALS_SQL = """
WITH t AS (SELECT *, CAST(tpep_pickup_datetime AS DATE) AS dt FROM trips)
SELECT CASE grouping_id(dt, vendor_id, payment_type)
         WHEN 0 THEN 'detail' WHEN 3 THEN 'day' WHEN 5 THEN 'vendor' WHEN 6 THEN 'payment' ELSE 'total' END,
       dt, vendor_id, payment_type, count(*), sum(total_amount), avg(tip_amount)
FROM t GROUP BY GROUPING SETS ((dt, vendor_id, payment_type), (dt), (vendor_id), (payment_type), ())
"""
