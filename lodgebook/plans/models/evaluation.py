"""Model evaluation against a naive baseline on held-out data."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgebook.sources.versioned import Versions

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationResult:
    """A model's `output` and its `quality` metrics, a single row of `(metric, cases, model, baseline)`."""

    output: DataFrame
    quality: DataFrame

    def report(self, base_path: str) -> DataFrame:
        """Log the metrics, write them as JSON to the next version of `<base_path>/quality`, and return the output."""
        with Versions(
            self.quality.sparkSession, f"{base_path}/quality"
        ).new_version() as version_path:
            self.quality.write.json(version_path)
        metrics = (
            self.quality.sparkSession.read.schema(self.quality.schema)
            .json(version_path)
            .first()
        )
        logger.info("%s over %d cases: model %s, baseline %s", *metrics)
        return self.output


def evaluate_regression(
    predictions: DataFrame, label_col: str, prediction_col: str, baseline: Column
) -> DataFrame:
    """Return a metrics row with the mean absolute error of the model and of the constant `baseline` prediction."""
    return predictions.withColumn("baseline", baseline).selectExpr(
        "'mean absolute error' AS metric",
        "count(*) AS cases",
        f"avg(abs({label_col} - {prediction_col})) AS model",
        f"avg(abs({label_col} - baseline)) AS baseline",
    )


def clamp(value: Column, bounds: tuple[float, float]) -> Column:
    """Clamp `value` to the inclusive range `bounds`."""
    return F.least(F.greatest(value, F.lit(float(bounds[0]))), F.lit(float(bounds[1])))
