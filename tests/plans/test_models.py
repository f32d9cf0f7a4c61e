"""Tests for model accuracy on held-out data, data leakage and robustness to edge-case inputs."""

import json
from collections import Counter, defaultdict
from random import Random

import pandas as pd
import pytest
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F

from lodgebook.plans.models import (
    anomalies,
    forecast,
    recommendations,
    room_price,
    segments,
    stay_length,
    topics,
)
from lodgebook.plans.models.evaluation import EvaluationResult
from lodgebook.plans.search.categories import run_room_category_recovery
from lodgebook.sources.tables import read_collections, read_table
from lodgebook.sources.versioned import Versions
from tests.support import brute_force
from tests.support.rows import (
    DEFAULT_CARD,
    assert_rows_equal,
    day,
    make_df,
    read_rows,
    make_registration,
    room,
)

CUTOFF = day("2024-01-01")


@pytest.fixture(scope="module")
def given_dir(data_root):
    return f"{data_root}/sf0.01"


def test_room_price_model_halves_baseline_error_without_fold_leakage(
    spark, given_dir, tmp_path
):
    rooms = read_table(spark, given_dir, "rooms")
    predictions = room_price.predict_room_prices(rooms).report(str(tmp_path))
    eval_pdf = predictions.where("price_per_day BETWEEN 1000 AND 5000").toPandas()
    model_mae = (eval_pdf.price_per_day - eval_pdf.predicted_price).abs().mean()
    baseline_mae = (
        (eval_pdf.price_per_day - eval_pdf.price_per_day.median()).abs().mean()
    )
    assert model_mae < 0.5 * baseline_mae
    metrics = json.loads(next((tmp_path / "quality").glob("*/*.json")).read_text())
    assert (metrics["model"], metrics["baseline"]) == pytest.approx(
        (model_mae, baseline_mae)
    )

    perturbed_rooms = rooms.withColumn(
        "price_per_day", F.expr("IF(seq % 5 = 2, 5000, price_per_day)")
    )
    perturbed_predictions = room_price.predict_room_prices(perturbed_rooms).output
    assert_rows_equal(
        *(
            df.where("fold = 2").select("doc_key", F.round("predicted_price", 2))
            for df in (perturbed_predictions, predictions)
        )
    )


def test_every_edge_case_room_gets_a_price_in_range(spark, awkward_dir):
    rows = room_price.run_room_price_model(spark, awkward_dir).collect()
    assert {row.doc_key: row.fold for row in rows} == {
        row["doc_key"]: row["seq"] % 5 for row in read_rows(awkward_dir, "rooms")
    }
    assert all(1000 <= row.predicted_price <= 5000 for row in rows)


def test_stay_length_model_beats_median_and_saved_model_scores_edge_cases(
    spark, given_dir, awkward_dir, tmp_path
):
    registrations = read_table(spark, given_dir, "registrations")
    model_path = str(tmp_path / "model")
    masked_df = registrations.withColumn(
        "duration_days",
        F.when(F.col("arrival_date") < CUTOFF, F.col("duration_days")).otherwise(30),
    )
    predictions = stay_length.train_stay_length_model(
        masked_df, CUTOFF, model_path
    ).output.drop("duration_days")
    labelled_df = registrations.where("duration_days BETWEEN 1 AND 30")
    eval_pdf = (
        labelled_df.join(predictions, "doc_key")
        .select("duration_days", "predicted_days")
        .toPandas()
    )
    median = (
        labelled_df.where(F.col("arrival_date") < CUTOFF)
        .agg(F.median("duration_days"))
        .first()[0]
    )
    assert (eval_pdf.duration_days - eval_pdf.predicted_days).abs().mean() < 0.8 * (
        eval_pdf.duration_days - median
    ).abs().mean()

    edge_case_df = stay_length.with_check_in_features(
        read_table(spark, awkward_dir, "registrations").drop("duration_days")
    )
    saved_model = LinearRegressionModel.load(Versions(spark, model_path).latest())
    scored_rows = stay_length.predict_stay_length(saved_model, edge_case_df).collect()
    assert all(1 <= row.predicted_days <= 30 for row in scored_rows)


def test_forecast_beats_previous_year_mean_without_target_year_leakage(
    spark, data_root
):
    registrations = read_table(spark, f"{data_root}/sf0.1", "registrations")
    forecast_pdf = (
        forecast.arrivals_forecast(registrations, 2024)
        .output.toPandas()
        .sort_values("day")
    )
    baseline = registrations.where("year(arrival_date) = 2023").count() / 365
    assert (
        len(forecast_pdf) == 366
        and forecast_pdf.actual.sum()
        == registrations.where("year(arrival_date) = 2024").count()
    )
    assert (forecast_pdf.actual - forecast_pdf.forecast).abs().mean() < 0.7 * (
        forecast_pdf.actual - baseline
    ).abs().mean()

    history_only_forecast = forecast.arrivals_forecast(
        registrations.where(F.col("arrival_date") < CUTOFF), 2024
    ).output
    assert list(
        history_only_forecast.toPandas().sort_values("day").forecast
    ) == pytest.approx(list(forecast_pdf.forecast))


@pytest.mark.parametrize("arrival", ["2023-12-31", "2023-12-20", "2018-06-01"])
def test_forecast_from_single_arrival_is_bounded(spark, arrival):
    forecast_df = forecast.arrivals_forecast(
        make_df(spark, "registrations", [make_registration(1, arrival=arrival)]), 2024
    ).output
    assert forecast_df.where("forecast BETWEEN 0 AND 3").count() == 366


@pytest.mark.parametrize("tables", ["given_dir", "awkward_dir"])
def test_segments_are_compact_and_profiles_are_written(
    request, spark, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    baskets = [
        {"client_id": row["client_id"]} | dict.fromkeys(names, 1.0)
        for row in read_rows(data_dir, "registrations")
        if row["client_id"] is not None
        and (
            names := {name.strip(" ").lower() for name in row["services"] or [] if name}
            - {""}
        )
    ]
    by_guest = pd.DataFrame(baskets).fillna(0).groupby("client_id")
    profiles = by_guest.mean()
    assignments = segments.segment_guests(
        read_table(spark, data_dir, "registrations"), str(tmp_path)
    )
    assignments = assignments.toPandas().set_index("client_id").sort_index()

    assert assignments.registration_count.to_dict() == by_guest.size().to_dict()
    assert set(assignments.segment) == set(range(5))
    assert (
        assignments.segment.groupby(profiles.apply(tuple, axis=1)).nunique().max() == 1
    )
    within_cluster_sse = (
        ((profiles - profiles.groupby(assignments.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert (
        within_cluster_sse < 0.7 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )

    saved_profiles = pd.read_parquet(
        Versions(spark, str(tmp_path / "profiles")).latest()
    )
    centroids = profiles.groupby(assignments.segment).mean()
    assert (
        dict(zip(saved_profiles.segment, saved_profiles.guests))
        == assignments.segment.value_counts().to_dict()
    )
    assert list(saved_profiles.mean_share) == pytest.approx(
        [
            centroids.at[key]
            for key in zip(saved_profiles.segment, saved_profiles.service)
        ]
    )


@pytest.mark.parametrize("tables", ["given_dir", "awkward_dir"])
def test_recommendations_exclude_visited_rooms_and_beat_popularity_baseline(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    history = defaultdict(set)
    holdout = defaultdict(set)
    for stay in brute_force.compute_stay_costs(
        read_rows(data_dir, "registrations"), read_rows(data_dir, "rooms")
    ):
        if stay["arrival_date"]:
            (history if stay["arrival_date"] < CUTOFF else holdout)[
                stay["client_id"]
            ].add(stay["room_id"])
    guest_counts = Counter(
        room_id for room_ids in history.values() for room_id in room_ids
    )
    popularity_ranking = sorted(
        guest_counts, key=lambda room_id: (-guest_counts[room_id], room_id)
    )

    result = recommendations.recommend_rooms(*read_collections(spark, data_dir), CUTOFF)
    recs_by_guest = defaultdict(dict)
    for row in result.output.collect():
        recs_by_guest[row.client_id][row.room_id] = row.offer_rank
    assert set(recs_by_guest) <= set(history)

    num_evaluated = hits = baseline_hits = 0
    for guest, visited in history.items():
        eligible = [room_id for room_id in popularity_ranking if room_id not in visited]
        assert sorted(recs_by_guest[guest].values()) == list(
            range(1, min(5, len(eligible)) + 1)
        )
        assert set(recs_by_guest[guest]) <= set(eligible)
        num_evaluated += bool(holdout[guest] - visited)
        hits += bool(holdout[guest] & set(recs_by_guest[guest]))
        baseline_hits += bool(holdout[guest] & set(eligible[:5]))
    assert result.quality.first()[1:] == pytest.approx(
        (num_evaluated, hits / num_evaluated, baseline_hits / num_evaluated)
    )
    assert tables == "awkward_dir" or hits > 2 * baseline_hits


def test_topics_align_with_catalog_categories(spark, given_dir):
    topics_df = topics.run_description_topics(spark, given_dir)
    rooms = topics_df.join(
        run_room_category_recovery(spark, given_dir), "doc_key"
    ).toPandas()
    assert len(rooms) == len(read_rows(given_dir, "rooms"))
    strong_matches = rooms[rooms.similarity > 0.3]
    assert strong_matches.groupby("topic").category.agg(
        lambda names: names.value_counts().iloc[0]
    ).sum() > 0.7 * len(strong_matches)
    assert (
        "пентхаус"
        in strong_matches[strong_matches.category == "Пентхаус"].telling_terms.mode()[0]
    )


def test_rooms_without_terms_have_no_topic(spark, awkward_dir):
    topic_by_key = {
        row.doc_key: row.topic
        for row in topics.run_description_topics(spark, awkward_dir).collect()
    }
    for row in read_rows(awkward_dir, "rooms"):
        assert (topic_by_key[row["doc_key"]] is None) == (
            not (row["description"] or "").replace("и вот", "").strip()
        )


def test_injected_anomalies_score_highest(spark, given_dir):
    registrations, rooms = read_collections(spark, given_dir)
    outliers = [
        make_registration(1, nights=900),
        make_registration(2, card=DEFAULT_CARD | {"birth_date": day("1850-01-01")}),
        make_registration(3, services=["Баня"] * 40),
    ]
    scores = anomalies.score_registration_anomalies(
        registrations.union(make_df(spark, "registrations", outliers)), rooms
    )
    percentile = scores.toPandas().set_index("doc_key").anomaly_score.rank(pct=True)
    assert (percentile[["g1", "g2", "g3"]] > 0.98).all()


def test_every_edge_case_registration_gets_an_anomaly_score(spark, awkward_dir):
    scores = anomalies.run_registration_anomaly_scores(spark, awkward_dir)
    assert scores.where("anomaly_score BETWEEN 0 AND 100").count() == len(
        read_rows(awkward_dir, "registrations")
    )


def test_forecast_uses_oldest_arrivals_and_is_robust_to_bulk_import(spark):
    def mean_forecast(spike_date: str, extra_arrivals: int) -> float:
        baseline_df = spark.range(5 * 3287).selectExpr(
            "DATE '2015-01-01' + int(id % 3287) AS arrival_date"
        )
        arrivals = baseline_df.union(
            spark.range(extra_arrivals).selectExpr(f"DATE '{spike_date}'")
        )
        return (
            forecast.arrivals_forecast(arrivals, 2024)
            .output.agg(F.avg("forecast"))
            .first()[0]
        )

    assert mean_forecast("2015-06-01", 0) == pytest.approx(5, abs=1e-7)
    assert mean_forecast("2015-06-01", 1) != pytest.approx(5, abs=1e-6)
    assert mean_forecast("2023-06-01", 50_000) == pytest.approx(5, abs=0.1)


def test_segments_separate_guests_differing_only_in_rare_services(spark):
    common_services = [f"услуга {n}" for n in range(600)]
    guests = [
        make_registration(n, n, services=[*common_services, f"редкая {n % 2}"])
        for n in range(8)
    ]
    assignments = segments.cluster_guests(
        segments.compute_service_shares(make_df(spark, "registrations", guests)), 2
    ).collect()
    assert (
        len({row.segment for row in assignments})
        == len({(row.client_id % 2, row.segment) for row in assignments})
        == 2
    )


def test_rare_term_description_is_labelled_with_its_own_terms(spark, given_dir):
    rare_term_rooms = make_df(
        spark,
        "rooms",
        [room(1, 1, "юрта кочевника верблюд"), room(2, 2, "submarine periscope")],
    )
    topics_df = topics.assign_description_topics(
        read_table(spark, given_dir, "rooms").union(rare_term_rooms)
    )
    labels = dict(
        topics_df.where("doc_key IN ('r1', 'r2')")
        .select("doc_key", "telling_terms")
        .collect()
    )
    assert set(labels["r1"].split()) == {"юрт", "кочевник", "верблюд"}
    assert set(labels["r2"].split()) == {"submarine", "periscope"}


def test_outlier_room_is_labelled_with_rarest_terms_regardless_of_position(spark):
    common_texts = [
        "bed desk lamp chair sofa shelf rug mirror",
        "pool sauna gym spa bar lounge terrace garden",
    ]
    generic_terms = "airy big calm clean cosy dry neat quiet"
    rare_terms = "yurt yak wool steppe saddle tent stove"
    texts = [f"{common_texts[n % 2]} wing{n}" for n in range(40)] + [
        generic_terms,
        f"{generic_terms} {rare_terms}",
        f"{rare_terms} {generic_terms}",
    ]
    topics_df = topics.assign_description_topics(
        make_df(spark, "rooms", [room(n, n, text) for n, text in enumerate(texts)]), 2
    )
    expected_label = "saddle steppe stove tent wool yak yurt airy"
    assert_rows_equal(
        topics_df.where("room_id > 40"),
        [(f"r{n}", n, topics.OUTLIER_TOPIC, expected_label) for n in (41, 42)],
    )


def test_recommendations_count_all_shared_guests_regardless_of_history_size(spark):
    rng = Random(1)
    history_sizes = [80, 70, 60, 50, 40, *(rng.randint(1, 3) for _ in range(40))]
    history = {
        guest: set(rng.sample(range(100), size))
        for guest, size in enumerate(history_sizes)
    }
    visits = [
        (room_id, guest) for guest, visited in history.items() for room_id in visited
    ]
    neighbours = brute_force.find_nearest_by_shared_owners(
        visits, recommendations.NUM_NEIGHBOURS
    )

    stays = [
        make_registration(n, guest, room_id)
        for n, (room_id, guest) in enumerate(visits)
    ]
    tables = make_df(spark, "registrations", stays), make_df(
        spark, "rooms", [room(n, n) for n in range(100)]
    )
    recs = sorted(recommendations.recommend_rooms(*tables, CUTOFF).output.collect())
    for guest, visited in history.items():
        affinity = Counter()
        for room_id, _, neighbour_id, shared_count, _ in neighbours:
            if room_id in visited:
                affinity[neighbour_id] += shared_count
        ranked_scores = sorted(
            (
                affinity[candidate]
                for candidate in range(100)
                if candidate not in visited
            ),
            reverse=True,
        )
        assert [
            affinity[row.room_id] for row in recs if row.client_id == guest
        ] == ranked_scores[: recommendations.NUM_RECOMMENDATIONS]


def test_recommendations_avoid_pair_explosion_for_guest_who_visited_every_room(spark):
    """A self-join on this guest's rooms would produce ten billion rows."""
    room_ids = spark.range(100_000).toDF("room_id")
    rooms = room_ids.crossJoin(make_df(spark, "rooms", [room(1, 1)]).drop("room_id"))
    skewed_stays = room_ids.crossJoin(
        make_df(spark, "registrations", [make_registration(1)]).drop("room_id")
    )
    other_stays = make_df(
        spark,
        "registrations",
        [
            make_registration(2, 2, 500),
            make_registration(3, 3, 500),
            make_registration(4, 3, 900),
        ],
    )
    recs = recommendations.recommend_rooms(
        skewed_stays.unionByName(other_stays), rooms, CUTOFF
    ).output
    assert_rows_equal(
        recs.where("client_id = 2"),
        [(2, 1, 900), (2, 2, 0), (2, 3, 1), (2, 4, 2), (2, 5, 3)],
    )


def test_reporting_to_same_path_updates_latest_metrics(spark, tmp_path):
    for num_cases in (1, 2):
        metrics_df = spark.sql(
            f"SELECT 'error' AS metric, {num_cases} AS cases, 0.5 AS model, 1.0 AS baseline"
        )
        EvaluationResult(metrics_df, metrics_df).report(str(tmp_path))
    assert (
        spark.read.json(Versions(spark, str(tmp_path / "quality")).latest())
        .first()
        .cases
        == 2
    )
