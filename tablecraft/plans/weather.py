"""Weather questions over daily station readings that arrive as text.

Typing turns ``date`` into a date and the three measures into 32-bit floats;
bad text becomes NULL. Filling replaces NULL measures by the table mean (a
scalar subquery) or by the station mean (a partial aggregate joined back).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions import finite_float, iso_date
from tablecraft.operators import impute_group_mean, impute_mean, latest_year, null_profile, top_k
from tablecraft.sources import load_table

MEASURES = ("temperature", "precipitation", "wind_speed")
COLUMNS = ("station_id", "date", *MEASURES)


def type_weather(weather: DataFrame) -> DataFrame:
    """Typed readings: ``date`` from ``YYYY-MM-DD`` text, measures as finite floats."""
    return weather.select(
        "station_id",
        iso_date("date").alias("date"),
        *[finite_float(m).alias(m) for m in MEASURES],
    )


def weather_clean(weather: DataFrame) -> DataFrame:
    """Typed readings with every NULL measure replaced by its mean over the whole table."""
    return impute_mean(type_weather(weather), MEASURES)


def weather_clean_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_clean(load_table(spark, tables_dir, "weather"))


def weather_null_profile(weather: DataFrame) -> DataFrame:
    """Which typed weather columns hold NULLs, and in how many rows."""
    return null_profile(type_weather(weather), COLUMNS)


def weather_null_profile_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_null_profile(load_table(spark, tables_dir, "weather"))


def weather_station_fill(weather: DataFrame) -> DataFrame:
    """Typed readings with NULL measures replaced by the station mean, else the table mean."""
    return impute_group_mean(type_weather(weather), ["station_id"], MEASURES)


def weather_station_fill_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_station_fill(load_table(spark, tables_dir, "weather"))


def hottest_days(weather: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` hottest observations after filling; a date may repeat."""
    clean = weather_clean(weather)
    order = [F.desc_nulls_last("temperature"), F.asc_nulls_first("date"), F.asc_nulls_first("station_id")]
    return top_k(clean, order, k).select("date", "temperature")


def hottest_days_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hottest_days(load_table(spark, tables_dir, "weather"))


def wettest_station_latest_year(weather: DataFrame, k: int = 1) -> DataFrame:
    """The station with the most precipitation in the calendar year of the latest reading.

    Filling uses every year; the year is a scalar subquery, not the clock.
    """
    recent = latest_year(weather_clean(weather), "date")
    sums = recent.groupBy("station_id").agg(F.sum("precipitation").alias("sum_prec"))
    return top_k(sums, [F.desc_nulls_last("sum_prec"), F.asc_nulls_first("station_id")], k)


def wettest_station_latest_year_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wettest_station_latest_year(load_table(spark, tables_dir, "weather"))


def monthly_avg_temperature(weather: DataFrame) -> DataFrame:
    """Mean filled temperature per month of the year, all years pooled; month ascending."""
    clean = weather_clean(weather)
    out = clean.groupBy(F.month("date").alias("month")).agg(F.avg("temperature").alias("avg_temp"))
    return out.orderBy(F.asc_nulls_first("month"))


def monthly_avg_temperature_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_avg_temperature(load_table(spark, tables_dir, "weather"))


def station_monthly_climate(weather: DataFrame) -> DataFrame:
    """Per station and calendar month: readings, mean temperature, total rain and peak wind."""
    typed = type_weather(weather).where(F.col("date").isNotNull())
    return typed.groupBy("station_id", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("temperature").alias("avg_temperature"),
        F.sum("precipitation").alias("total_precipitation"),
        F.max("wind_speed").alias("max_wind_speed"),
    )


def station_monthly_climate_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_monthly_climate(load_table(spark, tables_dir, "weather"))


def conflicting_readings(weather: DataFrame) -> DataFrame:
    """Station-days holding several readings that disagree.

    Two aggregates: distinct typed readings per station-day (NULLs equal),
    then versions and rows per station-day. Both combine map-side, so a
    station with very many readings is no hotter than any other.
    """
    typed = type_weather(weather).where(F.col("station_id").isNotNull() & F.col("date").isNotNull())
    versions = typed.groupBy("station_id", "date", *MEASURES).agg(F.count(F.lit(1)).alias("n"))
    out = versions.groupBy("station_id", "date").agg(
        F.sum("n").cast("bigint").alias("readings"),
        F.count(F.lit(1)).alias("versions"),
    )
    return out.where(F.col("versions") >= 2)


def conflicting_readings_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conflicting_readings(load_table(spark, tables_dir, "weather"))


def approx_station_temperature_median(weather: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Readings and approximate median temperature per station, from a bounded quantile summary."""
    t = F.col("temperature")
    typed = type_weather(weather).where(t.isNotNull())
    return typed.groupBy("station_id").agg(
        F.count(t).alias("readings"),
        F.percentile_approx(t, 0.5, accuracy).alias("median_temperature"),
    )


def approx_station_temperature_median_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_station_temperature_median(load_table(spark, tables_dir, "weather"))


def station_anomaly_days(weather: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Filled readings more than ``threshold`` standard deviations from their station-month mean.

    The mean and population standard deviation are taken per station and
    calendar month (all years pooled) over the filled temperatures; readings
    without a date, and station-months with no spread, are never anomalies.
    The statistics are one partial aggregate joined back on the station and
    month, so a station with very many readings is not a hot task.
    """
    clean = weather_clean(weather).where(F.col("date").isNotNull()).withColumn("month", F.month("date"))
    stats = clean.groupBy(F.col("station_id").alias("s_station"), F.col("month").alias("s_month")).agg(
        F.avg("temperature").alias("month_mean"), F.stddev_pop("temperature").alias("month_std")
    )
    joined = clean.join(
        stats, [F.col("station_id").eqNullSafe(F.col("s_station")), F.col("month") == F.col("s_month")]
    )
    z = (F.col("temperature") - F.col("month_mean")) / F.col("month_std")
    out = joined.select(
        "station_id", "date", "temperature", "month_mean", "month_std", F.when(F.col("month_std") > 0, z).alias("z")
    )
    return out.where(F.abs(F.col("z")) > threshold)


def station_anomaly_days_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_anomaly_days(load_table(spark, tables_dir, "weather"))


def station_daily_series(weather: DataFrame) -> DataFrame:
    """Mean temperature per station and calendar day, missing days on the line between their neighbours.

    Readings are reduced to one row per station and day first, so a
    station's window holds days, not readings.
    """
    known = type_weather(weather).where(F.col("date").isNotNull() & F.col("temperature").isNotNull())
    days = known.groupBy("station_id", "date").agg(F.count(F.lit(1)).alias("n"), F.avg("temperature").alias("mean"))
    by_date = Window.partitionBy("station_id").orderBy("date")
    days = days.select(
        "*",
        F.coalesce(F.date_diff(F.lead("date").over(by_date), "date"), F.lit(1)).alias("gap"),
        F.coalesce(F.lead("mean").over(by_date), "mean").alias("next_mean"),
    )
    filled = days.select("*", F.explode(F.sequence(F.lit(0), F.col("gap") - 1)).alias("step"))
    return filled.select(
        "station_id",
        F.date_add("date", F.col("step")).alias("date"),
        F.when(F.col("step") == 0, F.col("n")).otherwise(0).cast("bigint").alias("readings"),
        (F.col("mean") + (F.col("next_mean") - F.col("mean")) * F.col("step") / F.col("gap")).alias("temperature"),
    )


def station_daily_series_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_daily_series(load_table(spark, tables_dir, "weather"))


def warm_spells(weather: DataFrame, excess: float = 5.0, least_days: int = 5) -> DataFrame:
    """Runs of at least ``least_days`` days on which a station was ``excess`` degrees above normal.

    Days come from :func:`station_daily_series`, filled ones included. A day's
    normal is the station's mean over all days in the same month of the year.
    Days that differ from the limit by rounding only count as warm.
    """
    series = station_daily_series(weather).withColumn("month", F.month("date"))
    normals = series.groupBy("station_id", "month").agg(F.avg("temperature").alias("normal"))
    warm = (
        series.join(normals, ["station_id", "month"])
        .withColumn("above", F.col("temperature") - F.col("normal"))
        .where(F.col("above") >= excess - 1e-9)
    )
    # In a run of days, the date less the day's number among the warm ones stays the same.
    number = F.row_number().over(Window.partitionBy("station_id").orderBy("date"))
    return (
        warm.withColumn("run", F.date_sub("date", number))
        .groupBy("station_id", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count(F.lit(1)).cast("int").alias("days"),
            F.avg("above").alias("mean_excess"),
        )
        .where(F.col("days") >= least_days)
        .drop("run")
    )


def warm_spells_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warm_spells(load_table(spark, tables_dir, "weather"))


# The same answers in DuckDB SQL, for the tests: typed readings, shared by the statements below.
WEATHER_TYPED_CTE = r"""
typed AS (
  SELECT station_id,
         CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(date AS DATE) END AS date,
         CASE WHEN isfinite(TRY_CAST(trim(temperature) AS FLOAT)) THEN TRY_CAST(trim(temperature) AS FLOAT) END
           AS temperature,
         CASE WHEN isfinite(TRY_CAST(trim(precipitation) AS FLOAT)) THEN TRY_CAST(trim(precipitation) AS FLOAT) END
           AS precipitation,
         CASE WHEN isfinite(TRY_CAST(trim(wind_speed) AS FLOAT)) THEN TRY_CAST(trim(wind_speed) AS FLOAT) END
           AS wind_speed
  FROM weather
)"""

WEATHER_CLEAN_CTE = (
    WEATHER_TYPED_CTE
    + """,
clean AS (
  SELECT station_id, date,
         coalesce(temperature, CAST((SELECT avg(temperature) FROM typed) AS FLOAT)) AS temperature,
         coalesce(precipitation, CAST((SELECT avg(precipitation) FROM typed) AS FLOAT)) AS precipitation,
         coalesce(wind_speed, CAST((SELECT avg(wind_speed) FROM typed) AS FLOAT)) AS wind_speed
  FROM typed
)"""
)

WEATHER_CLEAN_SQL = "WITH " + WEATHER_CLEAN_CTE + "\nSELECT * FROM clean"

WEATHER_NULL_PROFILE_SQL = (
    "WITH "
    + WEATHER_TYPED_CTE
    + """
SELECT column_name, null_count FROM (
  UNPIVOT (
    SELECT count(*) FILTER (WHERE station_id IS NULL) AS station_id,
           count(*) FILTER (WHERE date IS NULL) AS date,
           count(*) FILTER (WHERE temperature IS NULL) AS temperature,
           count(*) FILTER (WHERE precipitation IS NULL) AS precipitation,
           count(*) FILTER (WHERE wind_speed IS NULL) AS wind_speed
    FROM typed
  ) ON COLUMNS(*) INTO NAME column_name VALUE null_count
) WHERE null_count > 0
"""
)

WEATHER_STATION_FILL_SQL = (
    "WITH "
    + WEATHER_TYPED_CTE
    + """,
station AS (
  SELECT station_id, avg(temperature) AS t, avg(precipitation) AS p, avg(wind_speed) AS w
  FROM typed GROUP BY station_id
)
SELECT typed.station_id, typed.date,
       coalesce(temperature, CAST(s.t AS FLOAT), CAST((SELECT avg(temperature) FROM typed) AS FLOAT)) AS temperature,
       coalesce(precipitation, CAST(s.p AS FLOAT), CAST((SELECT avg(precipitation) FROM typed) AS FLOAT))
         AS precipitation,
       coalesce(wind_speed, CAST(s.w AS FLOAT), CAST((SELECT avg(wind_speed) FROM typed) AS FLOAT)) AS wind_speed
FROM typed LEFT JOIN station s ON typed.station_id IS NOT DISTINCT FROM s.station_id
"""
)

HOTTEST_DAYS_SQL = (
    "WITH "
    + WEATHER_CLEAN_CTE
    + """
SELECT date, temperature FROM clean
ORDER BY temperature DESC NULLS LAST, date ASC NULLS FIRST, station_id ASC NULLS FIRST
LIMIT 5
"""
)

WETTEST_STATION_LATEST_YEAR_SQL = (
    "WITH "
    + WEATHER_CLEAN_CTE
    + """
SELECT station_id, sum(precipitation) AS sum_prec FROM clean
WHERE year(date) = (SELECT year(max(date)) FROM clean)
GROUP BY station_id
ORDER BY sum_prec DESC NULLS LAST, station_id ASC NULLS FIRST
LIMIT 1
"""
)

MONTHLY_AVG_TEMPERATURE_SQL = (
    "WITH "
    + WEATHER_CLEAN_CTE
    + """
SELECT CAST(month(date) AS INTEGER) AS month, avg(temperature) AS avg_temp FROM clean
GROUP BY month(date)
ORDER BY month ASC NULLS FIRST
"""
)

STATION_MONTHLY_CLIMATE_SQL = (
    "WITH "
    + WEATHER_TYPED_CTE
    + """
SELECT station_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(*) AS readings, avg(temperature) AS avg_temperature,
       sum(CAST(precipitation AS DOUBLE)) AS total_precipitation, max(wind_speed) AS max_wind_speed
FROM typed WHERE date IS NOT NULL
GROUP BY station_id, year(date), month(date)
"""
)

CONFLICTING_READINGS_SQL = (
    "WITH "
    + WEATHER_TYPED_CTE
    + """
SELECT station_id, date, count(*) AS readings,
       count(DISTINCT struct_pack(t := temperature, p := precipitation, w := wind_speed)) AS versions
FROM typed
WHERE station_id IS NOT NULL AND date IS NOT NULL
GROUP BY station_id, date
HAVING count(DISTINCT struct_pack(t := temperature, p := precipitation, w := wind_speed)) >= 2
"""
)

STATION_ANOMALY_DAYS_SQL = (
    "WITH "
    + WEATHER_CLEAN_CTE
    + """,
dated AS (SELECT *, month(date) AS month FROM clean WHERE date IS NOT NULL),
stats AS (
  SELECT station_id, month, avg(temperature) AS month_mean, stddev_pop(temperature) AS month_std
  FROM dated GROUP BY station_id, month
)
SELECT d.station_id, d.date, d.temperature, s.month_mean, s.month_std,
       (d.temperature - s.month_mean) / s.month_std AS z
FROM dated d JOIN stats s ON d.station_id IS NOT DISTINCT FROM s.station_id AND d.month = s.month
WHERE s.month_std > 0 AND abs((d.temperature - s.month_mean) / s.month_std) > 3
"""
)

STATION_DAILY_SERIES_SQL = (
    "WITH "
    + WEATHER_TYPED_CTE
    + """,
days AS (
  SELECT station_id, date, count(*) AS n, avg(temperature) AS t
  FROM typed WHERE date IS NOT NULL AND temperature IS NOT NULL GROUP BY ALL
),
calendar AS (
  SELECT station_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM days GROUP BY station_id
)
SELECT c.station_id, c.date, CASE WHEN a.date = c.date THEN a.n ELSE 0 END,
       CASE WHEN a.date = c.date THEN a.t ELSE a.t + (b.t - a.t) * (c.date - a.date) / (b.date - a.date) END
FROM calendar AS c
ASOF JOIN days AS a ON a.station_id = c.station_id AND a.date <= c.date
ASOF JOIN days AS b ON b.station_id = c.station_id AND b.date >= c.date
"""
)

WARM_SPELLS_SQL = (
    "WITH series(station_id, date, readings, temperature) AS ("
    + STATION_DAILY_SERIES_SQL
    + """),
compared AS (
  SELECT station_id, date, temperature - avg(temperature) OVER (PARTITION BY station_id, month(date)) AS above FROM series
),
warm AS (
  SELECT *, date - CAST(row_number() OVER (PARTITION BY station_id ORDER BY date) AS INTEGER) AS run
  FROM compared WHERE above >= 5 - 1e-9
)
SELECT station_id, min(date), max(date), count(*), avg(above) FROM warm GROUP BY station_id, run HAVING count(*) >= 5
"""
)
