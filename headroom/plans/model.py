"""Conversion-factor models fitted with Spark ML.

Gradient-boosted trees predict the factor. :func:`fit_ccf_model` explains it by
all that is known once a customer has defaulted: the position at the reference
date (limit, balance, utilisation), the horizon to default, the product and
the default reason. Missing numeric features are filled with zero and
flagged, categories are one-hot encoded. :func:`fit_position_model` uses the
position alone, so it applies to customers who have not defaulted
(:func:`exposure_forecast`) and to later defaults (:func:`out_of_time_validation`).
Predictions are clipped to the label range, which can only lower the squared error.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headroom.functions.columns import exposure_from_factor, lit_date
from headroom.params import DEFAULT_PARAMS, Params
from headroom.plans.diagnostics import with_horizon

POSITION_FEATURES = ("limit", "balance", "avg_utilization_0m")
NUMERIC_FEATURES = ("limit", "balance", "avg_utilization_0m", "days")
CATEGORICAL_FEATURES = ("product", "default_reason")
PREDICTION_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("ccf", T.DoubleType()),
    T.StructField("predicted_ccf", T.DoubleType()),
])


@dataclass
class FitResult:
    predictions: DataFrame
    training_mse: float | None
    baseline_mse: float | None
    model: PipelineModel | None


def model_rows(training: DataFrame, cap: float = 2.0) -> DataFrame:
    """Training rows with a known factor up to ``cap``, features prepared."""
    rows = with_horizon(training).filter(F.col("ccf").isNotNull() & (F.col("ccf") <= F.lit(cap)))
    prepared = rows.select(
        "user_id",
        F.col("ccf").cast("double").alias("ccf"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("missing")).alias(c) for c in CATEGORICAL_FEATURES],
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC_FEATURES],
        *[F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in NUMERIC_FEATURES],
    )
    return prepared


def ccf_pipeline(max_iter: int = 40, max_depth: int = 4, seed: int = 7) -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL_FEATURES]
    encoded = [f"{c}_vec" for c in CATEGORICAL_FEATURES]
    return Pipeline(stages=[
        StringIndexer(inputCols=list(CATEGORICAL_FEATURES), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(
            inputCols=[*encoded, *NUMERIC_FEATURES, *[f"{c}_missing" for c in NUMERIC_FEATURES]],
            outputCol="features",
        ),
        GBTRegressor(featuresCol="features", labelCol="ccf", maxIter=max_iter, maxDepth=max_depth, seed=seed),
    ])


def fit_ccf_model(training: DataFrame, model_path: str | None = None, cap: float = 2.0) -> FitResult:
    """Fit the model on the training set, store it, and score the training rows."""
    spark = training.sparkSession
    rows = model_rows(training, cap).checkpoint()
    if rows.isEmpty():
        return FitResult(spark.createDataFrame([], PREDICTION_SCHEMA), None, None, None)
    model = ccf_pipeline().fit(rows)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(rows).select(
        "user_id",
        "ccf",
        F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(cap)).alias("predicted_ccf"),
    )
    scored = scored.select(
        "user_id", "ccf", F.when(F.isnan("predicted_ccf"), F.lit(0.0)).otherwise(F.col("predicted_ccf")).alias(
            "predicted_ccf"
        )
    ).checkpoint()
    mean = scored.agg(F.avg("ccf")).first()[0]
    errors = scored.agg(
        F.avg((F.col("predicted_ccf") - F.col("ccf")) ** 2).alias("mse"),
        F.avg((F.lit(mean) - F.col("ccf")) ** 2).alias("baseline"),
    ).first()
    return FitResult(scored, float(errors["mse"]), float(errors["baseline"]), model)


# --- models of the position alone ---------------------------------------------------------

def known_factors(training: DataFrame, cap: float = 2.0) -> DataFrame:
    """Training rows whose factor is known and at most ``cap``."""
    return training.filter(F.col("ccf") <= F.lit(cap))


def fit_position_model(rows: DataFrame, max_iter: int = 20, max_depth: int = 4, seed: int = 7) -> PipelineModel:
    """Fit the factor on limit, balance and utilisation.

    Rows are dealt out and sorted by customer first, so the model depends on
    their values only, not on how they happen to be stored.
    """
    features = VectorAssembler(inputCols=list(POSITION_FEATURES), outputCol="features")
    trees = GBTRegressor(featuresCol="features", labelCol="ccf", maxIter=max_iter, maxDepth=max_depth, seed=seed)
    ordered = rows.select("user_id", "ccf", *POSITION_FEATURES).repartition("user_id").sortWithinPartitions("user_id")
    return Pipeline(stages=[features, trees]).fit(ordered)


def predict_factor(model: PipelineModel, rows: DataFrame, cap: float = 2.0) -> DataFrame:
    """Add ``predicted_ccf``, between 0 and ``cap``, to rows that have the position's columns."""
    scored = model.transform(rows)
    return scored.select(*rows.columns, F.least(F.greatest("prediction", F.lit(0.0)), F.lit(cap)).alias("predicted_ccf"))


def mean_squared_errors(scored: DataFrame, *predictions: str) -> tuple[float | None, ...]:
    """Mean squared distance of each prediction column from ``ccf``; null without rows."""
    return tuple(scored.agg(*[F.avg((F.col(p) - F.col("ccf")) ** 2) for p in predictions]).first())


def exposure_forecast(model: PipelineModel, inference: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Factor and exposure at default that the model expects of customers who have not defaulted."""
    exposure = exposure_from_factor("limit", "balance", "predicted_ccf", params.headroom)
    return predict_factor(model, inference).select(
        "user_id", "limit", "balance", "predicted_ccf", exposure.alias("predicted_ead")
    )


FORECAST_SCHEMA = "user_id string, limit double, balance double, predicted_ccf double, predicted_ead double"
VALIDATION_SCHEMA = "user_id string, default_date date, ccf double, predicted_ccf double, baseline_ccf double"


def out_of_time_validation(training: DataFrame, last_fitting_day: dt.date, cap: float = 2.0) -> DataFrame:
    """Predict the factors of later defaults with a model fitted on those up to ``last_fitting_day``.

    ``baseline_ccf`` is the mean factor of the fitting rows, which a useful model has
    to beat. Nothing is returned when there are no fitting rows.
    """
    rows = known_factors(training, cap)
    fitting = rows.filter(F.col("default_date") <= lit_date(last_fitting_day))
    baseline = fitting.agg(F.avg("ccf")).first()[0]
    if baseline is None:
        return training.sparkSession.createDataFrame([], VALIDATION_SCHEMA)
    later = rows.filter(F.col("default_date") > lit_date(last_fitting_day))
    return predict_factor(fit_position_model(fitting), later, cap).select(
        "user_id", "default_date", "ccf", "predicted_ccf", F.lit(baseline).alias("baseline_ccf")
    )
