"""One-year forecast of daily arrivals."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgebook.operators.buckets import fill_gaps
from lodgebook.plans.models.evaluation import EvaluationResult, evaluate_regression
from lodgebook.scratch import materialize, create_scratch_dir
from lodgebook.sources.tables import read_table

# Sample weights decay exponentially with this half-life. The full history is used for training.
HALF_LIFE_YEARS = 1.5
_HARMONICS = 3
# The Huber loss is linear beyond this many standard deviations, so one bulk import cannot distort the seasonality.
_ROBUST_DEVIATIONS = 3.0
_ROBUST_FITS = 2
# Regularization strength: an effect needs about this many arrivals to outweigh the prior.
_PRIOR_ARRIVALS = 10


def _calendar_features(has_whole_year: bool) -> Column:
    """Build day-of-week features, plus trend and yearly Fourier terms if there is a full year to separate them."""
    weekday_dummies = [f"double(weekday(day) = {weekday})" for weekday in range(1, 7)]
    fourier_terms = [
        f"{func}(2 * pi() * {n} * years)"
        for n in range(1, _HARMONICS + 1)
        for func in ("sin", "cos")
    ]
    # The trend levels off towards the distant past, so that one misdated arrival has no leverage on it.
    features = (
        [*weekday_dummies, "10 * exp(years / 10)", *fourier_terms]
        if has_whole_year
        else weekday_dummies
    )
    return array_to_vector(F.expr(f"array({', '.join(features)})"))


def _daily_arrivals(registrations: DataFrame, year: int) -> DataFrame:
    """Count arrivals per day (`actual`) from the first arrival to the end of `year`.

    The `years` column is each day's offset from the start of `year`.
    """
    arrivals = registrations.filter(f"arrival_date <= make_date({year}, 12, 31)")
    year_bounds = registrations.sparkSession.sql(
        f"VALUES (make_date({year}, 1, 1), 0), (make_date({year}, 12, 31), 0)"
    )
    by_day = (
        arrivals.selectExpr("arrival_date AS day", "1 AS arrivals")
        .union(year_bounds)
        .groupBy("day")
    )
    counts = fill_gaps(
        by_day.agg(F.sum("arrivals").alias("actual")),
        "day",
        "INTERVAL 1 DAY",
        zero=["actual"],
    )
    return counts.selectExpr(
        "*", f"datediff(day, make_date({year}, 1, 1)) / 365.25D AS years"
    )


def arrivals_forecast(
    registrations: DataFrame, year: int, half_life_years: float = HALF_LIFE_YEARS
) -> EvaluationResult:
    """Return actual and forecast daily arrivals for `year`, using a robust Poisson regression on all earlier days.

    The baseline always forecasts the daily mean of the previous year.
    """
    daily_counts = materialize(_daily_arrivals(registrations, year))
    recency_weight = F.pow(2, F.col("years") / half_life_years)
    nonzero_median, history_years, total_weight, previous_year_mean = (
        daily_counts.filter("years < 0")
        .select(
            F.median(F.nullifzero("actual")),
            -F.min("years"),
            F.sum(recency_weight),
            F.expr(
                f"coalesce(sum(IF(year(day) = {year - 1}, actual, 0)), 0) / dayofyear(make_date({year - 1}, 12, 31))"
            ),
        )
        .first()
    )

    predictions = daily_counts.withColumn("prediction", F.lit(nonzero_median or 0.0))
    for _ in range(_ROBUST_FITS if nonzero_median else 0):
        features = _calendar_features(has_whole_year=history_years >= 1)
        abs_residual = F.expr(
            "abs(actual - prediction) / sqrt(greatest(prediction, 1))"
        )
        # Scale up the Huber threshold when counts are overdispersed relative to a Poisson distribution.
        scale = F.greatest(
            predictions.filter("years < 0").agg(F.median(abs_residual)).scalar()
            / 0.6745,
            F.lit(1),
        )
        weight = recency_weight / F.greatest(
            abs_residual / scale / _ROBUST_DEVIATIONS, F.lit(1)
        )
        training = predictions.filter("years < 0").select(
            "actual", features.alias("features"), weight.alias("weight")
        )
        model = GeneralizedLinearRegression(
            family="poisson",
            labelCol="actual",
            weightCol="weight",
            regParam=_PRIOR_ARRIVALS / total_weight,
            tol=1e-3,
        ).fit(materialize(training))
        predictions = model.transform(
            daily_counts.withColumn("features", features)
        ).drop("features")

    forecasts = predictions.filter("years >= 0").selectExpr(
        "day", "actual", "prediction AS forecast"
    )
    return EvaluationResult(
        forecasts,
        evaluate_regression(forecasts, "actual", "forecast", F.lit(previous_year_mean)),
    )


def run_arrivals_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast daily arrivals for 2024, training on earlier years."""
    result = arrivals_forecast(read_table(spark, data_dir, "registrations"), 2024)
    return result.report(create_scratch_dir(spark, "forecast"))
