"""Service usage reports and market basket analysis."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgebook.functions.labels import normalize_service_names
from lodgebook.operators.columns import compute_once
from lodgebook.operators.joins import join_lookup
from lodgebook.plans.stays import with_arrival_year
from lodgebook.scratch import materialize
from lodgebook.sources.tables import read_repartitioned

MIN_SUPPORT = Fraction(1, 100)


def with_basket(registrations: DataFrame) -> DataFrame:
    """Add each registration's distinct services as `basket`, dropping registrations with none."""
    return compute_once(registrations, basket=normalize_service_names()).filter(
        "size(basket) > 0"
    )


def service_usage_by_year(registrations: DataFrame) -> DataFrame:
    """Compute order count, distinct guests, share of registrations and rank per arrival year and service."""
    # Add a null service to every registration, so the same scan also yields the yearly total.
    services = F.concat(
        F.expr("array(NULL)"), F.coalesce(normalize_service_names(), F.array())
    )
    orders = with_arrival_year(registrations).select(
        "year", "client_id", F.explode(services).alias("service")
    )
    usage = orders.groupBy("year", "service").agg(
        F.count("*").alias("orders_count"),
        F.expr("count(DISTINCT IF(service IS NULL, NULL, client_id)) AS guests"),
    )
    total_first_window = Window.partitionBy("year").orderBy(
        F.desc("orders_count"), F.asc_nulls_first("service")
    )
    ranked = usage.withColumns(
        {
            "uptake": F.col("orders_count")
            / F.first("orders_count").over(total_first_window),
            "service_rank": F.row_number().over(total_first_window) - 1,
        }
    )
    return ranked.filter("service IS NOT NULL")


def frequent_service_sets(
    registrations: DataFrame, min_support: Fraction = MIN_SUPPORT
) -> DataFrame:
    """Find the service itemsets that occur in at least `min_support` of the baskets, using parallel FP-growth.

    `lift` is the itemset's support divided by its expected support if services were ordered independently.
    """
    baskets = materialize(with_basket(registrations).select("basket"))
    basket_count = max(baskets.count(), 1)
    # Subtract 0.5 from the minimum count to avoid an off-by-one from floating-point rounding.
    threshold = (math.ceil(min_support * basket_count) - 0.5) / basket_count
    itemsets = materialize(
        FPGrowth(itemsCol="basket", minSupport=threshold).fit(baskets).freqItemsets
    )

    item_support = itemsets.filter("size(items) = 1").selectExpr(
        "items[0] AS service", f"freq / {basket_count} AS single_support"
    )
    exploded = itemsets.selectExpr(
        "sort_array(items) AS items", "freq", "explode(items) AS service"
    )
    expected_support = (
        join_lookup(exploded, item_support, "service")
        .groupBy("items", "freq")
        .agg(F.product("single_support").alias("by_chance"))
    )
    return expected_support.selectExpr(
        "array_join(items, ' | ') AS service_set",
        "size(items) AS set_size",
        "freq AS baskets",
        f"freq / {basket_count} AS support",
        f"freq / {basket_count} / by_chance AS lift",
    )


def run_service_usage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the registrations and guests that ordered each service per year."""
    return service_usage_by_year(read_repartitioned(spark, data_dir, "registrations"))


def run_frequent_service_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find combinations of services that guests frequently order together."""
    return frequent_service_sets(read_repartitioned(spark, data_dir, "registrations"))
