"""Learned models: the chance of a late departure, the tip of a taxi trip and hourly taxi demand.

The first two are Spark ML pipelines: categorical columns are indexed and one-hot
encoded, numeric columns assembled, and the model fitted on executors: an
L-BFGS logistic regression for delays, and for tips a linear regression whose
amount features interact with the payment type and rate code, solved from
the normal equations in a single pass over the rows. Training rows are
persisted in memory and on disk for the iterations and released afterwards.
Evaluation is on a later, unseen period. The fitted pipeline is saved when a
path is given, so it can score new rows with ``PipelineModel.load``.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import Imputer, Interaction, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions import wall_clock_literal
from tablecraft.session import scratch_path
from tablecraft.sources import load_table

DELAY_CATEGORIES = ("AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "DAY_OF_WEEK", "DEPARTURE_HOUR")
# What is known of a flight before it leaves.
FLIGHT_PLAN = (
    "MONTH",
    "DAY",
    "DAY_OF_WEEK",
    "AIRLINE",
    "FLIGHT_NUMBER",
    "ORIGIN_AIRPORT",
    "DESTINATION_AIRPORT",
    "SCHEDULED_DEPARTURE",
    "DISTANCE",
)
# A fit that needs more steps than this raises an error.
MAX_FIT_STEPS = 500
TIP_CATEGORIES = ("payment_type", "ratecode_id", "vendor_id")
TIP_NUMBERS = (
    "passenger_count",
    "trip_distance",
    "pulocation_id",
    "dolocation_id",
    "fare_amount",
    "extra",
    "tolls_amount",
    "pickup_hour",
    "pickup_weekday",
)
# Amounts whose effect on the tip depends on how the trip is paid and rated.
TIP_AMOUNTS = ("fare_amount", "extra", "tolls_amount", "trip_distance")
TIP_TEST_START = dt.datetime(2020, 4, 24)
TIP_TEST_END = dt.datetime(2020, 5, 1)


def _categorical(cols: tuple[str, ...]) -> list:
    idx = [f"{c}_idx" for c in cols]
    vec = [f"{c}_vec" for c in cols]
    return [
        StringIndexer(inputCols=[f"{c}_txt" for c in cols], outputCols=idx, handleInvalid="keep"),
        OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep"),
    ]


def _as_text(df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    return df.withColumns({f"{c}_txt": F.col(c).cast("string") for c in cols})


def delay_facts(flights: DataFrame) -> DataFrame:
    """``flights`` with the columns a delay model reads, all known before departure."""
    facts = {
        "DEPARTURE_HOUR": (F.col("SCHEDULED_DEPARTURE") / 100).cast("int"),
        "log_distance": F.log1p(F.col("DISTANCE").cast("double")),
    }
    return _as_text(flights.withColumns(facts), DELAY_CATEGORIES)


def delay_rows(flights: DataFrame) -> DataFrame:
    """Flown flights with a known delay, their label and the facts known in advance."""
    rows = flights.where((F.col("CANCELLED") == 0) & F.col("DEPARTURE_DELAY").isNotNull())
    label = (F.col("DEPARTURE_DELAY") > 15).cast("double").alias("label")
    return delay_facts(rows).select("MONTH", *[f"{c}_txt" for c in DELAY_CATEGORIES], "log_distance", label)


def delay_pipeline() -> Pipeline:
    """Index and one-hot encode the categories, add log distance, fit a logistic regression."""
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in DELAY_CATEGORIES] + ["log_distance"], outputCol="features"
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=MAX_FIT_STEPS, regParam=1e-3)
    return Pipeline(stages=[*_categorical(DELAY_CATEGORIES), assembler, model])


def fit_delay_model(flights: DataFrame) -> tuple[PipelineModel, int]:
    """The delay model learned from months 1 to 10, and its number of training rows."""
    train = delay_rows(flights).where(F.col("MONTH") <= 10).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = delay_pipeline().fit(train)
        if fitted.stages[-1].summary.totalIterations >= MAX_FIT_STEPS:
            raise RuntimeError(f"the delay model did not converge in {MAX_FIT_STEPS} steps")
        return fitted, train.count()
    finally:
        train.unpersist()


def delay_model(flights: DataFrame, model_path: str | None = None) -> DataFrame:
    """Fit on months 1-10, evaluate on months 11-12: row counts, positive rate and exact ROC AUC."""
    spark = flights.sparkSession
    fitted, train_rows = fit_delay_model(flights)
    test = delay_rows(flights).where(F.col("MONTH").isin(11, 12))
    if model_path is not None:
        fitted.write().overwrite().save(model_path)
    scored = fitted.transform(test).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = scored.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("rate")).first()
        evaluator = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC", numBins=0)
        auc = evaluator.evaluate(scored) if stats["n"] else None
    finally:
        scored.unpersist()
    return spark.createDataFrame(
        [(train_rows, stats["n"], stats["rate"], auc)],
        "train_rows bigint, test_rows bigint, positive_rate double, auc double",
    )


def delay_model_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delay_model(load_table(spark, tables_dir, "flights"), scratch_path(spark, "delay-model"))


def delay_scores(flights: DataFrame, model: PipelineModel) -> DataFrame:
    """``flights`` with ``late_probability``, the chance of leaving more than 15 minutes late.

    Delays and cancellations are not read, so flights yet to leave can be
    scored. Codes the model has not met count as unknown.
    """
    scored = model.transform(delay_facts(flights))
    return scored.select(*flights.columns, vector_to_array("probability")[1].alias("late_probability"))


def flight_delay_scores(flights: DataFrame, model_path: str) -> DataFrame:
    """Chance of a late departure for the flights of months 11 and 12, by a model of the months before.

    The model is saved at ``model_path`` and scores as loaded from there.
    """
    fit_delay_model(flights)[0].write().overwrite().save(model_path)
    ahead = flights.where(F.col("MONTH").isin(11, 12)).select(*FLIGHT_PLAN)
    return delay_scores(ahead, load_model(model_path))


def flight_delay_scores_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flight_delay_scores(load_table(spark, tables_dir, "flights"), scratch_path(spark, "delay-scores-model"))


def zone_demand_forecast(
    trips: DataFrame,
    start: dt.datetime = dt.datetime(2020, 4, 1),
    split: dt.datetime = TIP_TEST_START,
    end: dt.datetime = TIP_TEST_END,
) -> DataFrame:
    """Hourly pickups per zone from ``split`` to ``end``, forecast from those since ``start``, beside the actual ones.

    The forecast is the zone's mean per hour times the whole city's pattern
    over the day, which stays steady for zones with few trips. The three
    limits are midnights.
    """
    pickup = F.col("tpep_pickup_datetime")
    hourly = (
        trips.where((pickup >= wall_clock_literal(start)) & (pickup < wall_clock_literal(end)))
        .groupBy(F.to_date(pickup).alias("pickup_date"), F.hour(pickup).alias("pickup_hour"), "pulocation_id")
        .agg(F.count(F.lit(1)).alias("actual_trips"))
    )
    learned = hourly.where(F.col("pickup_date") < F.lit(split.date()))
    zones = learned.groupBy("pulocation_id").agg((F.sum("actual_trips") / ((split - start).days * 24)).alias("mean"))
    # 24 rows at most, so one task can weigh them against each other.
    pattern = learned.groupBy("pickup_hour").agg(F.sum("actual_trips").alias("trips"))
    pattern = pattern.select("pickup_hour", (24 * F.col("trips") / F.sum("trips").over(Window.partitionBy())).alias("weight"))
    hour = F.explode(F.sequence(F.lit(0), F.lit((end - split).days * 24 - 1))).alias("ahead")
    wanted = zones.select("pulocation_id", "mean", hour).select(
        "pulocation_id",
        "mean",
        F.date_add(F.lit(split.date()), F.floor(F.col("ahead") / 24).cast("int")).alias("pickup_date"),
        (F.col("ahead") % 24).alias("pickup_hour"),
    )
    actual = hourly.where(F.col("pickup_date") >= F.lit(split.date()))
    joined = wanted.join(pattern, "pickup_hour", "left").join(actual, ["pickup_date", "pickup_hour", "pulocation_id"], "left")
    return joined.select(
        "pickup_date",
        "pickup_hour",
        "pulocation_id",
        F.coalesce("actual_trips", F.lit(0)).alias("actual_trips"),
        (F.col("mean") * F.coalesce("weight", F.lit(0.0))).alias("predicted_trips"),
    )


def zone_demand_forecast_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_demand_forecast(load_table(spark, tables_dir, "trips"))


def tip_rows(trips: DataFrame) -> DataFrame:
    """Trips with a payment type and a positive fare, with facts known before the tip."""
    rows = trips.where(F.col("payment_type").isNotNull() & (F.col("fare_amount") > 0))
    rows = rows.select(
        "tpep_pickup_datetime",
        *TIP_CATEGORIES,
        *[c for c in TIP_NUMBERS if not c.startswith("pickup_")],
        F.hour("tpep_pickup_datetime").alias("pickup_hour"),
        F.dayofweek("tpep_pickup_datetime").alias("pickup_weekday"),
        F.col("tip_amount").alias("label"),
    )
    rows = rows.withColumns({c: F.col(c).cast("double") for c in TIP_NUMBERS})
    return _as_text(rows, TIP_CATEGORIES)


def tip_pipeline() -> Pipeline:
    """Encode the categories, impute numbers, cross amounts with payment and rate, fit a linear model."""
    imputer = Imputer(inputCols=list(TIP_NUMBERS), outputCols=[f"{c}_f" for c in TIP_NUMBERS], strategy="median")
    amounts = VectorAssembler(inputCols=[f"{c}_f" for c in TIP_AMOUNTS], outputCol="amounts")
    by_payment = Interaction(inputCols=["payment_type_vec", "amounts"], outputCol="payment_x_amounts")
    by_rate = Interaction(inputCols=["ratecode_id_vec", "amounts"], outputCol="rate_x_amounts")
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in TIP_CATEGORIES]
        + [f"{c}_f" for c in TIP_NUMBERS]
        + ["payment_x_amounts", "rate_x_amounts"],
        outputCol="features",
    )
    model = LinearRegression(featuresCol="features", labelCol="label", solver="normal", regParam=1e-6)
    return Pipeline(stages=[*_categorical(TIP_CATEGORIES), imputer, amounts, by_payment, by_rate, assembler, model])


def tip_model(trips: DataFrame, model_path: str | None = None) -> DataFrame:
    """Fit on pickups before 24 April 2020, evaluate on the following week: counts and R²."""
    spark = trips.sparkSession
    rows = tip_rows(trips)
    pickup = F.col("tpep_pickup_datetime")
    train = rows.where(pickup < wall_clock_literal(TIP_TEST_START)).persist(StorageLevel.MEMORY_AND_DISK)
    test = rows.where((pickup >= wall_clock_literal(TIP_TEST_START)) & (pickup < wall_clock_literal(TIP_TEST_END)))
    try:
        fitted = tip_pipeline().fit(train)
        train_rows = train.count()
    finally:
        train.unpersist()
    if model_path is not None:
        fitted.write().overwrite().save(model_path)
    scored = fitted.transform(test).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        test_rows = scored.count()
        r2 = RegressionEvaluator(labelCol="label", metricName="r2").evaluate(scored) if test_rows else None
    finally:
        scored.unpersist()
    return spark.createDataFrame([(train_rows, test_rows, r2)], "train_rows bigint, test_rows bigint, r2 double")


def tip_model_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tip_model(load_table(spark, tables_dir, "trips"), scratch_path(spark, "tip-model"))


def load_model(path: str) -> PipelineModel:
    """A saved pipeline, ready to ``transform`` new rows prepared like the training rows."""
    return PipelineModel.load(path)
