"""Web access log questions. Every column arrives as text.

``timestamp`` is read as an ISO 8601 local date-time, ``response_code`` and
``response_size`` as strict integers; unreadable text is NULL. ``ip`` is
compared as exact text; NULL and ``'-'`` mean an unknown client.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions import approx_distinct, local_timestamp, strict_integer, url_path
from tablecraft.operators import top_k
from tablecraft.operators.sessions import busy_keys, session_starts
from tablecraft.sources import load_table


def request_date() -> Column:
    """The calendar date of the request time; NULL when the time does not read."""
    return F.to_date(local_timestamp("timestamp"))


def known_ip() -> Column:
    """The client address, NULL when it is unknown (NULL or ``'-'``)."""
    return F.when(F.col("ip") != "-", F.col("ip"))


def top_ips(logs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` addresses with the most requests; the NULL address is a group and can rank."""
    counts = logs.groupBy("ip").agg(F.count(F.lit(1)).alias("request_count"))
    return top_k(counts, [F.desc("request_count"), F.asc_nulls_first("ip")], k)


def top_ips_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_ips(load_table(spark, tables_dir, "web_logs"))


def requests_per_method(logs: DataFrame) -> DataFrame:
    """Requests per HTTP method as exact text, largest first."""
    out = logs.groupBy("method").agg(F.count(F.lit(1)).alias("method_count"))
    return out.orderBy(F.desc("method_count"), F.asc_nulls_first("method"))


def requests_per_method_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests_per_method(load_table(spark, tables_dir, "web_logs"))


def status_count(logs: DataFrame, code: int = 404) -> DataFrame:
    """One row: requests with status ``code`` and a non-NULL address (``'-'`` counts)."""
    hit = (strict_integer("response_code", "int") == code) & F.col("ip").isNotNull()
    return logs.agg(F.count_if(hit).alias("request_count"))


def not_found_count_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_count(load_table(spark, tables_dir, "web_logs"), 404)


def daily_response_size(logs: DataFrame) -> DataFrame:
    """Bytes served per calendar day, in date order, the unreadable-date group first."""
    out = logs.groupBy(request_date().alias("date")).agg(
        F.sum(strict_integer("response_size")).alias("total_response_size")
    )
    return out.orderBy(F.asc_nulls_first("date"))


def daily_response_size_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_response_size(load_table(spark, tables_dir, "web_logs"))


def hourly_status_mix(logs: DataFrame) -> DataFrame:
    """Requests per hour split by status class, with the share of 4xx and 5xx answers."""
    ts = local_timestamp("timestamp")
    code = strict_integer("response_code", "int")
    out = (
        logs.select(ts.alias("ts"), code.alias("code"))
        .where(F.col("ts").isNotNull())
        .groupBy(F.to_date("ts").alias("date"), F.hour("ts").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("code").between(200, 299)).alias("ok_2xx"),
            F.count_if(F.col("code").between(300, 399)).alias("redirect_3xx"),
            F.count_if(F.col("code").between(400, 499)).alias("client_4xx"),
            F.count_if(F.col("code").between(500, 599)).alias("server_5xx"),
        )
    )
    return out.withColumn("error_share", (F.col("client_4xx") + F.col("server_5xx")) / F.col("requests"))


def hourly_status_mix_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_status_mix(load_table(spark, tables_dir, "web_logs"))


def distinct_ips_per_day(logs: DataFrame) -> DataFrame:
    """Requests and exact distinct known addresses per readable day."""
    dated = logs.select(request_date().alias("date"), known_ip().alias("ip")).where(F.col("date").isNotNull())
    return dated.groupBy("date").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("ip").alias("distinct_ips")
    )


def distinct_ips_per_day_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_ips_per_day(load_table(spark, tables_dir, "web_logs"))


def approx_distinct_ips_per_day(logs: DataFrame, lg_k: int = 14) -> DataFrame:
    """Requests and approximately counted distinct known addresses per day (HLL sketch)."""
    dated = logs.select(request_date().alias("date"), known_ip().alias("ip")).where(F.col("date").isNotNull())
    return dated.groupBy("date").agg(
        F.count(F.lit(1)).alias("requests"), approx_distinct("ip", lg_k).alias("approx_ips")
    )


def approx_distinct_ips_per_day_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_ips_per_day(load_table(spark, tables_dir, "web_logs"))


def top_error_paths(logs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` URL paths (query string cut) with the most 404 and 500 answers."""
    code = strict_integer("response_code", "int")
    errs = logs.select(url_path("url").alias("path"), code.alias("code")).where(F.col("code").isin(404, 500))
    per_path = errs.groupBy("path").agg(
        F.count(F.lit(1)).alias("errors"),
        F.count_if(F.col("code") == 404).alias("not_found"),
        F.count_if(F.col("code") == 500).alias("server_errors"),
    )
    return top_k(per_path, [F.desc("errors"), F.asc_nulls_first("path")], k)


def top_error_paths_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_error_paths(load_table(spark, tables_dir, "web_logs"))


def heavy_hitter_ips(logs: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Known addresses sending at least ``min_share`` of all requests, with exact counts.

    Requests are counted per address in one partial aggregate; the total is a
    scalar subquery counting the rows, which needs no shuffle.
    """
    per_ip = logs.groupBy("ip").agg(F.count(F.lit(1)).alias("request_count"))
    total = logs.select(F.count(F.lit(1))).scalar()
    known = per_ip.where(F.col("ip").isNotNull() & (F.col("ip") != "-"))
    shared = known.withColumn("share", F.col("request_count") / total)
    return shared.where(F.col("share") >= min_share)


def heavy_hitter_ips_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_hitter_ips(load_table(spark, tables_dir, "web_logs"))


def ip_sessions(logs: DataFrame, gap_minutes: int = 30, bucket_minutes: int = 10) -> DataFrame:
    """Visits per known address: requests split into sessions at gaps over ``gap_minutes``.

    One row per session with its first and last request time, requests and
    distinct URLs. Most addresses send few requests, which one shuffle brings
    together. Those of busy addresses are found with time-bucketed windows, so
    one very busy address never lands in a single task.
    """
    known = logs.where(F.col("ip").isNotNull() & (F.col("ip") != "-"))
    events = known.select("ip", local_timestamp("timestamp").alias("ts"), "url").where(F.col("ts").isNotNull())
    busy = F.broadcast(busy_keys(known, "ip"))
    quiet = session_starts(events.join(busy, "ip", "left_anti"), "ip", "ts", gap_minutes * 60, None)
    bucketed = session_starts(events.join(busy, "ip", "left_semi"), "ip", "ts", gap_minutes * 60, bucket_minutes)
    return _session_totals(quiet).union(_session_totals(bucketed))


def _session_totals(marked: DataFrame) -> DataFrame:
    return marked.groupBy("ip", "session_start").agg(
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("url").alias("distinct_paths"),
    )


def ip_sessions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ip_sessions(load_table(spark, tables_dir, "web_logs"))


def visitor_retention(logs: DataFrame) -> DataFrame:
    """Addresses that return in later months, by the month of their first request, and their share.

    Each address is reduced to the set of its active months, which is small
    even for one that sends a third of all requests.
    """
    seen = logs.select(known_ip().alias("ip"), F.trunc(request_date(), "month").alias("month")).dropna()
    months = seen.groupBy("ip").agg(F.min("month").alias("first_month"), F.collect_set("month").alias("months"))
    active = months.select("first_month", F.explode("months").alias("month"))
    later = (F.year("month") - F.year("first_month")) * 12 + F.month("month") - F.month("first_month")
    cohorts = active.groupBy("first_month", later.alias("months_later")).agg(F.count(F.lit(1)).alias("visitors"))
    # Every address is active in its first month, so that is the largest count of its cohort.
    size = F.max("visitors").over(Window.partitionBy("first_month"))
    return cohorts.withColumn("share", F.col("visitors") / size)


def visitor_retention_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitor_retention(load_table(spark, tables_dir, "web_logs"))


# The same answers in DuckDB SQL, for the tests.
LOG_TS = (
    r"CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?') "
    r"THEN TRY_CAST(timestamp AS TIMESTAMP) END"
)
LOG_INT = r"CASE WHEN regexp_full_match({c}, '\s*[+-]?\d+\s*') THEN TRY_CAST(trim({c}) AS BIGINT) END"

TOP_IPS_SQL = """
SELECT ip, count(*) AS request_count FROM web_logs GROUP BY ip
ORDER BY request_count DESC, ip ASC NULLS FIRST LIMIT 10
"""

REQUESTS_PER_METHOD_SQL = """
SELECT method, count(*) AS method_count FROM web_logs GROUP BY method ORDER BY method_count DESC
"""

NOT_FOUND_COUNT_SQL = f"""
SELECT count(*) FILTER (WHERE {LOG_INT.format(c="response_code")} = 404 AND ip IS NOT NULL) AS request_count
FROM web_logs
"""

DAILY_RESPONSE_SIZE_SQL = f"""
SELECT CAST({LOG_TS} AS DATE) AS date, CAST(sum({LOG_INT.format(c="response_size")}) AS BIGINT)
         AS total_response_size
FROM web_logs GROUP BY 1 ORDER BY date ASC NULLS FIRST
"""

HOURLY_STATUS_MIX_SQL = f"""
WITH t AS (SELECT {LOG_TS} AS ts, {LOG_INT.format(c="response_code")} AS code FROM web_logs)
SELECT CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS requests,
       count(*) FILTER (WHERE code BETWEEN 200 AND 299) AS ok_2xx,
       count(*) FILTER (WHERE code BETWEEN 300 AND 399) AS redirect_3xx,
       count(*) FILTER (WHERE code BETWEEN 400 AND 499) AS client_4xx,
       count(*) FILTER (WHERE code BETWEEN 500 AND 599) AS server_5xx,
       (count(*) FILTER (WHERE code BETWEEN 400 AND 499) + count(*) FILTER (WHERE code BETWEEN 500 AND 599))
         / count(*) AS error_share
FROM t WHERE ts IS NOT NULL
GROUP BY 1, 2
"""

DISTINCT_IPS_PER_DAY_SQL = f"""
SELECT CAST({LOG_TS} AS DATE) AS date, count(*) AS requests,
       count(DISTINCT CASE WHEN ip <> '-' THEN ip END) AS distinct_ips
FROM web_logs WHERE {LOG_TS} IS NOT NULL
GROUP BY 1
"""

TOP_ERROR_PATHS_SQL = f"""
WITH e AS (
  SELECT split_part(url, '?', 1) AS path, {LOG_INT.format(c="response_code")} AS code FROM web_logs
)
SELECT path, count(*) AS errors, count(*) FILTER (WHERE code = 404) AS not_found,
       count(*) FILTER (WHERE code = 500) AS server_errors
FROM e WHERE code IN (404, 500)
GROUP BY path ORDER BY errors DESC, path ASC NULLS FIRST LIMIT 20
"""

HEAVY_HITTER_IPS_SQL = """
SELECT ip, count(*) AS request_count, count(*) / (SELECT count(*) FROM web_logs) AS share
FROM web_logs WHERE ip IS NOT NULL AND ip <> '-'
GROUP BY ip HAVING count(*) / (SELECT count(*) FROM web_logs) >= 0.01
"""

IP_SESSIONS_SQL = f"""
WITH t AS (
  SELECT ip, {LOG_TS} AS ts, url FROM web_logs WHERE ip IS NOT NULL AND ip <> '-'
), g AS (
  SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY ip ORDER BY ts) IS NULL
                   OR ts - lag(ts) OVER (PARTITION BY ip ORDER BY ts) > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
  FROM t WHERE ts IS NOT NULL
), n AS (
  SELECT *, sum(s) OVER (PARTITION BY ip ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT ip, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests, count(DISTINCT url) AS distinct_paths
FROM n GROUP BY ip, sid
"""

VISITOR_RETENTION_SQL = f"""
WITH t AS (
  SELECT DISTINCT ip, CAST(date_trunc('month', {LOG_TS}) AS DATE) AS month FROM web_logs
  WHERE ip <> '-' AND {LOG_TS} IS NOT NULL
), f AS (SELECT ip, min(month) AS first_month FROM t GROUP BY ip),
sizes AS (SELECT first_month, count(*) AS n FROM f GROUP BY first_month)
SELECT first_month, CAST(date_diff('month', first_month, month) AS INTEGER), count(*), count(*) / any_value(n)
FROM t JOIN f USING (ip) JOIN sizes USING (first_month) GROUP BY 1, 2
"""
