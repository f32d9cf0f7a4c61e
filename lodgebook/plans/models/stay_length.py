"""Length-of-stay prediction at check-in."""

import datetime

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgebook.functions.dates import age_in_years
from lodgebook.functions.labels import normalize_service_names, tidy
from lodgebook.operators.learning import (
    FEATURE_BUCKETS,
    fit_linear,
    with_hashed_features,
)
from lodgebook.plans.models.evaluation import (
    EvaluationResult,
    evaluate_regression,
    clamp,
)
from lodgebook.scratch import materialize, create_scratch_dir
from lodgebook.sources.tables import read_repartitioned
from lodgebook.sources.versioned import Versions

VALID_NIGHTS_RANGE = (1, 30)


def with_check_in_features(
    registrations: DataFrame, feature_buckets: int = FEATURE_BUCKETS
) -> DataFrame:
    """Add hashed `features` from the data available at check-in: services, guest age and sex, and arrival date."""
    age = age_in_years("card.birth_date", "arrival_date")
    categorical_features = {
        "age": age - age % 5,
        "sex": tidy("card.sex"),
        "month": F.month("arrival_date"),
        "weekday": F.weekday("arrival_date"),
        "services": F.array_size("services"),
    }
    tokens = F.array(
        *(
            F.concat_ws("=", F.lit(name), value)
            for name, value in categorical_features.items()
        )
    )
    tokenized = registrations.withColumn(
        "tokens", F.concat(tokens, F.coalesce(normalize_service_names(), F.array()))
    )
    return with_hashed_features(tokenized, "tokens", feature_buckets).drop("tokens")


def predict_stay_length(
    model: LinearRegressionModel, featurized: DataFrame
) -> DataFrame:
    """Add `predicted_days` to the output of `with_check_in_features`, using a newly trained or loaded model."""
    predicted_days = clamp(F.exp("prediction"), VALID_NIGHTS_RANGE)
    return (
        model.transform(featurized)
        .withColumn("predicted_days", predicted_days)
        .drop("features", "prediction")
    )


def train_stay_length_model(
    registrations: DataFrame,
    cutoff: datetime.date,
    model_path: str,
    feature_buckets: int = FEATURE_BUCKETS,
) -> EvaluationResult:
    """Train on stays of valid length that began before `cutoff`, save the model, and score all stays from `cutoff` on.

    The model is log-linear, so effects are multiplicative and predictions approximate the median.
    It is saved as a new version under `model_path` (see `Versions`).
    """
    featurized = with_check_in_features(
        registrations.filter("arrival_date IS NOT NULL"), feature_buckets
    )
    examples = materialize(
        featurized.select(
            "doc_key",
            "duration_days",
            (F.col("arrival_date") < cutoff).alias("is_past"),
            "features",
        )
    )
    is_valid_duration = F.col("duration_days").between(*VALID_NIGHTS_RANGE)
    training = examples.filter(F.col("is_past") & is_valid_duration)
    held_out = examples.filter("NOT is_past")

    training_size = training.count()
    if training_size:
        model = fit_linear(
            training.withColumn("label", F.log("duration_days")), training_size
        )
        with Versions(
            registrations.sparkSession, model_path
        ).new_version() as version_path:
            model.save(version_path)
        scored = predict_stay_length(model, held_out)
    else:
        scored = held_out.withColumn(
            "predicted_days", F.lit(float(VALID_NIGHTS_RANGE[0]))
        )

    predictions = scored.select("doc_key", "duration_days", "predicted_days")
    median_days = training.agg(F.median("duration_days")).scalar()
    return EvaluationResult(
        predictions,
        evaluate_regression(
            predictions.filter(is_valid_duration),
            "duration_days",
            "predicted_days",
            median_days,
        ),
    )


def run_stay_length_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the length of every stay from 2024 onwards, training on earlier stays."""
    base_path = create_scratch_dir(spark, "stay-length")
    registrations = read_repartitioned(spark, data_dir, "registrations")
    return train_stay_length_model(
        registrations, datetime.date(2024, 1, 1), f"{base_path}/model"
    ).report(base_path)
