"""Histogram-based outlier scores (HBOS) for registrations (Goldstein and Dengel, 2012).

Each feature of a registration is binned and scored as log2(count of the most common bin / count of its bin).
The anomaly score is the sum of the feature scores. Feature crosses catch values that are common
individually but rare in combination.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgebook.functions.dates import age_in_years
from lodgebook.functions.labels import normalize_service_names, tidy
from lodgebook.operators.joins import join_lookup
from lodgebook.plans.stays import stay_cost, with_room_price
from lodgebook.scratch import materialize
from lodgebook.sources.tables import read_repartitioned, read_table


def _power_of_two_bin(value: Column) -> Column:
    """Round a value's magnitude down to a power of two, preserving its sign."""
    magnitude = F.pow(2.0, F.floor(F.log2(F.abs(value.cast("double")))))
    return F.when(value == 0, 0).otherwise(F.signum(value) * magnitude).cast("bigint")


def _binned_features() -> dict[str, Column]:
    age_bin = F.floor(age_in_years("card.birth_date", "arrival_date") / 10) * 10
    nights_bin = _power_of_two_bin(F.col("duration_days"))
    return {
        "age": age_bin,
        "years since the document was issued": _power_of_two_bin(
            age_in_years("card.issue_date", "arrival_date")
        ),
        "kind of document": tidy("card.id_document"),
        "length of address": _power_of_two_bin(F.length("card.address")),
        "nights": nights_bin,
        "number of services": F.array_size("services"),
        "daily price": _power_of_two_bin(F.col("price_per_day")),
        "cost": _power_of_two_bin(stay_cost()),
        "age and nights": F.concat(age_bin, F.lit(", "), nights_bin),
        "first service and nights": F.concat(
            F.array_min(normalize_service_names()), F.lit(", "), nights_bin
        ),
    }


def score_registration_anomalies(
    registrations: DataFrame, rooms: DataFrame
) -> DataFrame:
    """Return each registration's `anomaly_score` and the feature and bin that contribute most to it.

    Numeric features are binned by decade or by power of two. Null features do not contribute, since the
    null checks already report missing values.
    """
    priced_registrations = with_room_price(registrations, rooms, "left")
    features = _binned_features()
    binned = materialize(
        priced_registrations.select(
            "doc_key",
            "client_id",
            *(value.cast("string").alias(name) for name, value in features.items())
        )
    )
    feature_bins = binned.unpivot(
        ["doc_key", "client_id"], list(features), "trait", "bin"
    )

    histograms = feature_bins.filter("bin IS NOT NULL").groupBy("trait", "bin").count()
    max_bin_counts = histograms.groupBy("trait").agg(
        F.max("count").alias("most_common")
    )
    bin_scores = materialize(
        histograms.join(F.broadcast(max_bin_counts), "trait").selectExpr(
            "trait", "bin", "log2(most_common / count) AS bits"
        )
    )
    scored = (
        join_lookup(feature_bins, bin_scores, ["trait", "bin"], "left")
        .groupBy("doc_key", "client_id")
        .agg(
            F.round(F.zeroifnull(F.sum("bits")), 6).alias("anomaly_score"),
            F.expr("max(IF(bits > 0, struct(bits, trait, bin), NULL)) AS rarest"),
        )
    )
    return scored.selectExpr(
        "doc_key",
        "client_id",
        "anomaly_score",
        "rarest.trait AS rarest_trait",
        "rarest.bin AS rarest_bin",
    )


def run_registration_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registration's anomaly score and top contributing feature for manual review."""
    return score_registration_anomalies(
        read_repartitioned(spark, data_dir, "registrations"),
        read_table(spark, data_dir, "rooms"),
    )
