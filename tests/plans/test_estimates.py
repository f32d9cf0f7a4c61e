"""Test sketch estimates against exact results, using enough rows to force approximation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgebook.plans.reports import estimates


@pytest.fixture(scope="module")
def registrations(spark):
    """Generate registrations with a few hot rooms in 2020, one hot room in an otherwise uniform 2021, and three rows in 2022."""
    return spark.range(300_000).selectExpr(
        "pmod(xxhash64(id), 200000) AS client_id",
        "make_date(IF(id < 3, 2022, 2020 + id % 2), 1 + id % 11, 1) AS arrival_date",
        "int(pmod(xxhash64(1, id), 400) - 5) AS duration_days",
        """CASE WHEN id % 2 = 0 THEN bigint(pow(5000, pmod(xxhash64(2, id), 1000000) / 1e6))
                WHEN id % 3 = 0 THEN 7 ELSE id % 5003 END AS room_id""",
    )


def test_approx_distinct_guests_is_within_tolerance_and_ignores_duplicates(
    registrations,
):
    def estimate_distinct_guests(df):
        sketches_df = estimates.monthly_guest_sketches(df)
        assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 17_000
        return (
            estimates.approx_distinct_guests(sketches_df)
            .toPandas()
            .set_index("period")
            .sort_index()
        )

    actual_pdf = estimate_distinct_guests(registrations)
    registrations_pdf = registrations.toPandas()
    for prefix_length in (7, 4, 0):
        clients_by_period = registrations_pdf.groupby(
            registrations_pdf.arrival_date.astype(str)
            .str[:prefix_length]
            .replace("", "all")
        ).client_id
        assert (
            actual_pdf.registration_count[clients_by_period.size().index]
            == clients_by_period.size()
        ).all()
        assert (
            (
                actual_pdf.guests[clients_by_period.size().index]
                / clients_by_period.nunique()
                - 1
            ).abs()
            < 0.03
        ).all()
    assert estimate_distinct_guests(
        registrations.union(registrations).repartition(1)
    ).guests.equals(actual_pdf.guests)


def test_approx_quantiles_are_observed_costs_within_rank_error(spark, registrations):
    rooms_df = spark.range(5003).selectExpr(
        "id AS seq", "id AS room_id", "int(1000 + id) AS price_per_day"
    )
    costs_pdf = registrations.selectExpr(
        "year(arrival_date) AS year", "duration_days * (1000 + room_id) AS cost"
    ).toPandas()
    for row in estimates.approx_stay_cost_quantiles(registrations, rooms_df).collect():
        costs = np.sort(costs_pdf.cost[costs_pdf.year == row.year])
        assert (row.stays, row.min_cost, row.max_cost) == (
            len(costs),
            costs[0],
            costs[-1],
        )
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = np.flatnonzero(costs == value) + 1
            assert np.abs(ranks - quantile * len(costs)).min() <= 0.001 * len(costs) + 1


def test_approx_busy_rooms_is_exact_for_skewed_uniform_and_sparse_years(registrations):
    exact_counts_pdf = (
        registrations.groupBy(F.year("arrival_date").alias("year"), "room_id")
        .count()
        .toPandas()
    )
    actual_pdf = (
        estimates.approx_busy_rooms(registrations).toPandas().sort_values("room_rank")
    )
    for year, year_pdf in exact_counts_pdf.groupby("year"):
        top_rooms_pdf = year_pdf.sort_values(
            ["count", "room_id"], ascending=[False, True]
        ).head(10)
        ranked_rooms = enumerate(zip(top_rooms_pdf.room_id, top_rooms_pdf["count"]), 1)
        expected = [
            [year, rank, room_id, count, 0, year_pdf["count"].sum()]
            for rank, (room_id, count) in ranked_rooms
        ]
        assert actual_pdf[actual_pdf.year == year].values.tolist() == expected
