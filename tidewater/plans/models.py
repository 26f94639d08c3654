"""Models learned with Spark ML: fare estimate, tip propensity, termination risk.

Features are built with DataFrame expressions, assembled with Spark ML
transformers and fitted by distributed estimators; evaluation metrics are
computed by distributed aggregates (an approximate median with a fine
quantile sketch, and Spark ML's binned ROC area).
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, QuantileDiscretizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.plans.installations import current_installations
from tidewater.plans.trips import trip_minutes
from tidewater.plans.validation import valid_trips

#: Trips picked up from this instant on are held out for testing.
TEST_FROM = dt.datetime(2024, 12, 1)
TEST_UNTIL = dt.datetime(2025, 1, 1)
#: Installations from this date on are scored; earlier ones train the model.
SCORE_FROM = dt.date(2022, 1, 1)
#: Training rows from this date on choose the features.
VALIDATE_FROM = dt.date(2021, 1, 1)

#: Rank resolution of the median of absolute errors (error about n / accuracy ranks).
MEDIAN_ACCURACY = 100_000
#: Training rows of one partition, which the learners keep in memory and read again in every pass.
PARTITION_ROWS = 500_000



def _ntz(moment: dt.datetime) -> F.Column:
    """A wall-clock timestamp literal, free of any time-zone conversion."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def _split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    ts = F.col("pickup_at")
    train = df.filter(ts < _ntz(TEST_FROM))
    test = df.filter(
        (ts >= _ntz(TEST_FROM)) & (ts < _ntz(TEST_UNTIL))
    )
    return train, test


def _spread(rows: DataFrame) -> DataFrame:
    """``rows`` in partitions of bounded size, however many a part of their files holds."""
    n = rows.count()
    if n <= PARTITION_ROWS:
        return rows
    return rows.repartition(max(math.ceil(n / PARTITION_ROWS), rows.sparkSession.sparkContext.defaultParallelism))


def _trip_features(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        trip_minutes().alias("f_minutes"),
        F.coalesce(F.col("rate_code"), F.lit(0)).cast("double").alias("f_rate"),
        F.hour("pickup_at").cast("double").alias("f_hour"),
        F.dayofweek("pickup_at").cast("double").alias("f_weekday"),
        F.col("pickup_zone").cast("double").alias("f_pu"),
        F.col("dropoff_zone").cast("double").alias("f_do"),
        F.coalesce(F.col("passenger_count"), F.lit(-1)).cast("double").alias("f_pax"),
        F.col("vendor_id").cast("double").alias("f_vendor"),
        F.coalesce(F.col("airport_fee"), F.lit(0.0)).alias("f_airport"),
        F.coalesce(F.col("congestion_surcharge"), F.lit(0.0)).alias("f_congestion"),
    )


def fare_model_report(trips: DataFrame, zones: DataFrame, seed: int = 7) -> DataFrame:
    """Fit a boosted-tree fare model on valid trips before December; report December error.

    Returns one row: ``test_rows`` and ``median_abs_error`` (dollars).
    """
    valid = _trip_features(valid_trips(trips, zones))
    train, test = _split(valid)
    cols = ["trip_distance", "f_minutes", "f_rate", "f_hour", "f_weekday", "f_pu", "f_do", "f_airport"]
    assembler = VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep")
    gbt = GBTRegressor(
        featuresCol="features", labelCol="fare_amount", maxIter=20, maxDepth=6, stepSize=0.3,
        maxBins=64, seed=seed, lossType="absolute",
    )
    model = Pipeline(stages=[assembler, gbt]).fit(_spread(train.select(*cols, "fare_amount")))
    scored = model.transform(test)
    err = F.abs(F.col("prediction") - F.col("fare_amount"))
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.percentile_approx(err, 0.5, MEDIAN_ACCURACY).cast("double").alias("median_abs_error"),
    )


def tip_model_report(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Fit a logistic tip model on card trips before December; report December ROC area.

    Returns one row: ``test_rows`` and ``auc``.
    """
    valid = valid_trips(trips, zones).filter(
        (F.col("payment_type") == 1) & (F.col("fare_amount") > 0)
    )
    rows = _trip_features(valid).withColumn(
        "label", (F.col("tip_amount") > 0).cast("double")
    ).withColumn("f_log_fare", F.log1p("fare_amount"))
    train, test = _split(rows)
    cols = [
        "trip_distance", "f_minutes", "f_rate", "f_hour", "f_weekday", "f_pax", "f_vendor",
        "f_airport", "f_congestion", "fare_amount", "f_log_fare",
    ]
    zone_idx = StringIndexer(
        inputCols=["pickup_zone", "dropoff_zone", "f_hour"], outputCols=["pu_i", "do_i", "hour_i"], handleInvalid="keep"
    )
    zone_hot = OneHotEncoder(
        inputCols=["pu_i", "do_i", "hour_i"], outputCols=["pu_v", "do_v", "hour_v"], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=cols + ["pu_v", "do_v", "hour_v"], outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001, standardization=True)
    model = Pipeline(stages=[zone_idx, zone_hot, assembler, lr]).fit(_spread(train.select(*cols, "pickup_zone", "dropoff_zone", "label")))
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC"
    ).evaluate(scored)
    return scored.agg(F.count(F.lit(1)).alias("test_rows")).select(
        "test_rows", F.lit(float(auc)).alias("auc")
    )


def _category(c: F.Column) -> F.Column:
    """A text category usable as a feature level: NULL and empty text become ``<none>``."""
    return F.when(c.isNull() | (c == ""), F.lit("<none>")).otherwise(c)


#: Feature sets that the termination model chooses from.
RISK_FEATURES = {
    "fee": ["fee_v", "fee_missing"],
    "fee and product": ["fee_v", "fee_missing", "product_v"],
    "fee, product and city": ["fee_v", "fee_missing", "product_v", "city_v"],
}


def _risk_model(features: list[str]) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCols=["product", "city"], outputCols=["product_i", "city_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["product_i", "city_i"], outputCols=["product_v", "city_v"], handleInvalid="keep"),
        QuantileDiscretizer(inputCol="fee", outputCol="fee_b", numBuckets=5, handleInvalid="keep"),
        OneHotEncoder(inputCol="fee_b", outputCol="fee_v", handleInvalid="keep"),
        VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def termination_scores(installations: DataFrame) -> DataFrame:
    """Risk that an installation ends, from its product, monthly fee and city.

    Trains a logistic model on the current installations installed before 2022
    (label: a termination date is present) and scores those installed from 2022 on.
    The features are chosen among ``RISK_FEATURES`` without looking at those: each
    set is fitted on installations before 2021 and judged on the year 2021. The fee
    enters as five quantile buckets, since its effect is a step rather than a slope.
    Returns ``ID_INSTALACION`` and ``risk`` in [0, 1].
    """
    needed = ["producto", "valor_mensual", "ciudad", "fecha_instalacion", "fecha_terminacion"]
    cur = current_installations(installations, *needed).filter(F.col("FECHA_INSTALACION").isNotNull())
    rows = cur.select(
        "ID_INSTALACION",
        "FECHA_INSTALACION",
        F.col("FECHA_TERMINACION").isNotNull().cast("double").alias("label"),
        _category(F.upper(F.trim(F.col("PRODUCTO")))).alias("product"),
        _category(F.upper(F.trim(F.col("CIUDAD")))).alias("city"),
        F.coalesce(F.col("VALOR_MENSUAL"), F.lit(0.0)).alias("fee"),
        F.col("VALOR_MENSUAL").isNull().cast("double").alias("fee_missing"),
    )
    installed = F.col("FECHA_INSTALACION")
    train = rows.filter(installed < F.lit(SCORE_FROM)).persist()
    earlier, validation = train.filter(installed < F.lit(VALIDATE_FROM)), train.filter(installed >= F.lit(VALIDATE_FROM))
    judge = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC")
    best = max(RISK_FEATURES.values(), key=lambda f: judge.evaluate(_risk_model(f).fit(earlier).transform(validation)))
    model = _risk_model(best).fit(train)
    train.unpersist()
    scored = model.transform(rows.filter(installed >= F.lit(SCORE_FROM)))
    return scored.select("ID_INSTALACION", vector_to_array("probability")[1].cast("double").alias("risk"))
