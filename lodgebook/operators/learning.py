"""MLlib linear regression and k-means helpers shared by the models."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgebook.scratch import materialize
from lodgebook.session import run_together

# Small enough for the normal equation solver, which needs one pass over the data and a 4 MB matrix per task.
FEATURE_BUCKETS = 1024
# Regularization strength: a feature needs about this many examples to outweigh the global mean.
_PRIOR_EXAMPLES = 5
# Feature vectors have roughly unit norm, so a centroid that moves less than this has converged.
_CONVERGENCE_TOLERANCE = 0.01


def with_hashed_features(
    df: DataFrame, tokens_col: str, num_features: int = FEATURE_BUCKETS
) -> DataFrame:
    """Hash tokens into a binary `features` vector. Nothing is fitted, so there is no leakage from held-out rows."""
    return HashingTF(
        inputCol=tokens_col, outputCol="features", numFeatures=num_features, binary=True
    ).transform(df)


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse MLlib vector from ascending `indices` and their `values` via JSON, the only JVM-side option."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector = F.struct(*(field.alias(name) for name, field in fields.items()))
    return F.from_json(
        F.to_json(F.struct(vector.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    ).vector


def fit_linear(examples: DataFrame, num_examples: int) -> LinearRegressionModel:
    """Fit an elastic-net regression of `label` on `features`. The label should have roughly unit scale."""
    reg_param = _PRIOR_EXAMPLES / num_examples
    return LinearRegression(
        solver="normal", standardization=False, regParam=reg_param, elasticNetParam=0.1
    ).fit(examples)


def fit_kmeans(points: DataFrame, k: int, num_runs: int = 3) -> KMeansModel:
    """Fit k-means on `features` weighted by `weight`. Keep the lowest-cost run, as any may hit a poor local optimum."""
    spark = points.sparkSession
    training_df = materialize(points.select("features", "weight"))
    fit_jobs = [
        partial(
            KMeans(k=k, seed=seed, weightCol="weight", tol=_CONVERGENCE_TOLERANCE).fit,
            training_df,
        )
        for seed in range(num_runs)
    ]
    return min(
        run_together(spark, *fit_jobs), key=lambda model: model.summary.trainingCost
    )
