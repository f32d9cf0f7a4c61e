"""Daily price prediction from room descriptions."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgebook.operators.columns import union_by_name
from lodgebook.operators.learning import (
    FEATURE_BUCKETS,
    fit_linear,
    with_hashed_features,
)
from lodgebook.operators.text_index import with_terms
from lodgebook.plans.models.evaluation import (
    EvaluationResult,
    evaluate_regression,
    clamp,
)
from lodgebook.scratch import materialize, create_scratch_dir
from lodgebook.session import run_together
from lodgebook.sources.tables import read_repartitioned

VALID_PRICE_RANGE = (1000, 5000)
NUM_FOLDS = 5
_PRICE_UNIT = 1000


def predict_room_prices(
    rooms: DataFrame,
    fold_col: Column | str = "seq",
    feature_buckets: int = FEATURE_BUCKETS,
) -> EvaluationResult:
    """Return a `predicted_price` for each room document, using linear regression on its description terms.

    Documents are assigned to folds by the integer `fold_col`. Each fold is scored by a model trained on the valid
    prices in the other folds, so a room's own price cannot leak into its prediction or bias the reported error.
    """
    tokenized = with_terms(
        rooms.select("doc_key", "seq", "room_id", "price_per_day", "description"),
        "description",
    )
    label = F.when(
        F.col("price_per_day").between(*VALID_PRICE_RANGE),
        F.col("price_per_day") / _PRICE_UNIT,
    )
    fold = F.pmod(fold_col, F.lit(NUM_FOLDS)).cast("int")
    featurized = with_hashed_features(tokenized, "terms", feature_buckets).withColumns(
        {"fold": fold, "label": label}
    )
    examples = materialize(
        featurized.select(
            "doc_key", "room_id", "price_per_day", "fold", "label", "features"
        )
    )
    labelled = examples.filter("label IS NOT NULL")
    fold_sizes = dict(labelled.groupBy("fold").count().collect())

    def predict_fold(fold: int) -> DataFrame:
        held_out = examples.filter(F.col("fold") == fold)
        training_size = sum(fold_sizes.values()) - fold_sizes.get(fold, 0)
        if training_size == 0:
            return held_out.withColumn(
                "prediction", F.lit(sum(VALID_PRICE_RANGE) / 2 / _PRICE_UNIT)
            )
        return fit_linear(
            labelled.filter(F.col("fold") != fold), training_size
        ).transform(held_out)

    fold_predictions = run_together(
        rooms.sparkSession, *(partial(predict_fold, fold) for fold in range(NUM_FOLDS))
    )
    predicted_price = clamp(F.col("prediction") * _PRICE_UNIT, VALID_PRICE_RANGE).alias(
        "predicted_price"
    )
    predictions = union_by_name(*fold_predictions).select(
        "doc_key", "room_id", "price_per_day", "fold", predicted_price
    )

    median_price = labelled.agg(F.median("price_per_day")).scalar()
    evaluation_set = predictions.filter(
        F.col("price_per_day").between(*VALID_PRICE_RANGE)
    )
    return EvaluationResult(
        predictions,
        evaluate_regression(
            evaluation_set, "price_per_day", "predicted_price", median_price
        ),
    )


def run_room_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an out-of-fold daily price prediction for each room, based on its description."""
    return predict_room_prices(read_repartitioned(spark, data_dir, "rooms")).report(
        create_scratch_dir(spark, "room-price")
    )
