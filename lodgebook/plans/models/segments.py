"""Guest segmentation by ordered services."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgebook.operators.joins import join_lookup
from lodgebook.operators.learning import fit_kmeans, sparse_vector
from lodgebook.operators.running import with_row_number
from lodgebook.plans.reports.services import with_basket
from lodgebook.scratch import materialize, create_scratch_dir
from lodgebook.sources.tables import read_repartitioned
from lodgebook.sources.versioned import Versions

NUM_SEGMENTS = 5


def compute_service_shares(registrations: DataFrame) -> DataFrame:
    """For each guest and service, compute the `share` of the guest's `registration_count` that includes the service."""
    baskets = with_basket(registrations.filter("client_id IS NOT NULL"))
    order_counts = materialize(
        baskets.selectExpr("client_id", "posexplode(basket) AS (place, service)")
        .groupBy("client_id", "service")
        .agg(
            F.count("*").alias("orders"),
            F.expr("count_if(place = 0) AS baskets_opened"),
        )
    )
    registration_counts = order_counts.groupBy("client_id").agg(
        F.sum("baskets_opened").alias("registration_count")
    )
    return join_lookup(order_counts, registration_counts, "client_id").selectExpr(
        "client_id",
        "registration_count",
        "service",
        "orders / registration_count AS share",
    )


def cluster_guests(shares: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Assign each guest a `segment` using k-means on the profiles from `compute_service_shares`.

    A profile is a sparse vector with one dimension per service name, however rare. Identical profiles are
    deduplicated into one weighted point for fitting.
    """
    service_index = with_row_number(
        shares.select("service").distinct(), ["service"], "axis"
    )
    profile = F.expr("sort_array(collect_list(struct(axis, share))) AS profile")
    profiles = materialize(
        join_lookup(shares, service_index, "service")
        .groupBy("client_id", "registration_count")
        .agg(profile)
    )
    num_features = service_index.count()
    if num_features == 0:
        return profiles.selectExpr("client_id", "registration_count", "0 AS segment")

    weighted_profiles = (
        profiles.groupBy("profile")
        .agg(F.count("*").alias("weight"))
        .sortWithinPartitions("profile")
    )
    features = sparse_vector(
        num_features, F.col("profile.axis"), F.col("profile.share")
    )
    model = fit_kmeans(weighted_profiles.withColumn("features", features), num_segments)
    assignments = model.transform(profiles.withColumn("features", features))
    return assignments.selectExpr(
        "client_id", "registration_count", "prediction AS segment"
    )


def build_segment_profiles(shares: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each segment's number of `guests` and the `mean_share` of every service ordered in that segment."""
    segment_sizes = assignments.groupBy("segment").agg(F.count("*").alias("guests"))
    grouped_shares = join_lookup(
        shares, assignments.select("client_id", "segment"), "client_id"
    ).groupBy("segment", "service")
    share_totals = grouped_shares.agg(F.sum("share").alias("shares")).join(
        F.broadcast(segment_sizes), "segment"
    )
    return share_totals.selectExpr(
        "segment", "guests", "service", "shares / guests AS mean_share"
    )


def segment_guests(registrations: DataFrame, base_path: str) -> DataFrame:
    """Segment the guests and write the sizes and mean profiles as the next version of `<base_path>/profiles`."""
    shares = compute_service_shares(registrations)
    assignments = cluster_guests(shares)
    with Versions(
        registrations.sparkSession, f"{base_path}/profiles"
    ).new_version() as version_path:
        build_segment_profiles(shares, assignments).write.parquet(version_path)
    return assignments


def run_guest_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster guests into five segments by the services they order."""
    return segment_guests(
        read_repartitioned(spark, data_dir, "registrations"),
        create_scratch_dir(spark, "segments"),
    )
