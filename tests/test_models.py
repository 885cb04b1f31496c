"""Evaluate the models on held-out trips against simple baselines."""

import math
import random
from collections import defaultdict
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pytest
from pyarrow.dataset import dataset
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, pmod, when

from kerbside.analytics.enrichment import enrich_trips
from kerbside.graph.property_graph import PropertyGraph
from kerbside.models.anomalies import anomaly_scores
from kerbside.models.clusters import cluster_profiles
from kerbside.models.convergence import ConvergenceWarning
from kerbside.models.forecast import forecast_daily_demand
from kerbside.models.loss import score_later_losses
from kerbside.models.new_routes import predict_new_routes, backtest_route_predictions
from kerbside.models.pay import fit_pay_regressions
from kerbside.models.wait import score_later_waits
from kerbside.plans import models
from kerbside.plans.common import read_enriched
from kerbside.plans.reports import enriched_trips
from kerbside.schema import MEASURE_COLUMNS, TRIP_SCHEMA
from kerbside.sources.scratch import shared_folder
from kerbside.sources.tables import read_table
from tests.awkward_tables import EDGE_CASE_ZONES, make_edge_case_trips, write_tables
from tests.support import (
    SECONDS_PER_DAY,
    NEW_YEAR_2023,
    assert_rows_equal,
    collect_rows,
    table,
    make_trip,
)

CUTOFF = date(2024, 1, 1)

pytestmark = pytest.mark.filterwarnings(
    "error::kerbside.models.convergence.ConvergenceWarning"
)


def to_pandas(df):
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def history(spark, data_dir):
    return to_pandas(enriched_trips(spark, data_dir)).dropna(subset="date")


@pytest.fixture
def enriched(spark, zones):
    return lambda rows: enrich_trips(table(spark, rows, TRIP_SCHEMA), zones)


def test_wait_model_beats_median_baseline_on_holdout(spark, data_dir, history):
    labelled = history[
        np.isfinite(history.request_to_pickup) & (history.request_to_pickup >= 0)
    ]
    scored = to_pandas(models.wait_time_model(spark, data_dir))
    assert len(scored) == (labelled.date >= "2024").sum()
    median = labelled[labelled.date < "2024"].request_to_pickup.median()
    mae = (scored.predicted_wait - scored.request_to_pickup).abs().mean()
    assert mae <= 0.85 * (median - scored.request_to_pickup).abs().mean()


def test_loss_model_meets_auc_threshold_and_beats_base_rate_on_holdout(
    spark, data_dir, history
):
    labelled = history[np.isfinite(history.rideshare_profit)]
    scored = to_pandas(models.loss_trip_classifier(spark, data_dir))
    assert len(scored) == (labelled.date >= "2024").sum()
    loss_count = scored.is_loss.sum()
    u_statistic = (
        scored.loss_probability.rank()[scored.is_loss].sum()
        - loss_count * (loss_count + 1) / 2
    )
    assert u_statistic / (loss_count * (len(scored) - loss_count)) >= 0.72
    base_rate = (labelled[labelled.date < "2024"].rideshare_profit < 0).mean()
    brier_score = ((scored.loss_probability - scored.is_loss) ** 2).mean()
    assert brier_score < ((base_rate - scored.is_loss) ** 2).mean()


@pytest.mark.parametrize(
    "score, outcome, revealed, ceiling",
    [
        (score_later_waits, "request_to_pickup", "request_to_pickup", 1e6),
        (score_later_losses, "rideshare_profit", "is_loss", 1),
    ],
)
def test_edge_case_predictions_are_in_range_without_target_leakage(
    spark, awkward_dir, score, outcome, revealed, ceiling
):
    is_holdout = col("date") >= CUTOFF
    target = col(outcome)
    unseen_business = when(is_holdout & (col("business") == "Lyft"), "New").otherwise(
        col("business")
    )
    trips = read_enriched(spark, awkward_dir).withColumn("business", unseen_business)
    scored = collect_rows(score(trips, CUTOFF).drop(revealed))
    assert scored and all(0 <= row[-1] <= ceiling for row in scored)
    perturbed_target = target * (9 if outcome == revealed else -1)
    perturbed_df = trips.withColumn(
        outcome, when(is_holdout, perturbed_target).otherwise(target)
    )
    assert_rows_equal(score(perturbed_df, CUTOFF).drop(revealed), scored)


@pytest.mark.parametrize(
    "earlier, wait, loss", [([], 0, 0.5), ([make_trip()] * 3, 60, 0)]
)
def test_models_handle_empty_or_constant_training_data(enriched, earlier, wait, loss):
    trips = enriched([*earlier, make_trip(date=NEW_YEAR_2023 + 400 * SECONDS_PER_DAY)])
    assert score_later_waits(trips, CUTOFF).first().predicted_wait == pytest.approx(
        wait
    )
    probability = score_later_losses(trips, CUTOFF).first().loss_probability
    assert probability == pytest.approx(loss, abs=1e-3)


def test_frequent_category_keeps_its_effect_with_high_cardinality_features(enriched):
    def make_rare_trips(day):
        return [
            make_trip(time_of_day=n, date=NEW_YEAR_2023 + day * SECONDS_PER_DAY)
            for n in range(4200)
        ]

    slow_fields = {"business": "Slow", "request_to_pickup": 900, "rideshare_profit": -1}
    holdout = [
        make_trip(date=NEW_YEAR_2023 + 371 * SECONDS_PER_DAY, **fields)
        for fields in (slow_fields, {})
    ]
    trips = enriched(
        [
            *make_rare_trips(0),
            *make_rare_trips(1),
            *[make_trip(**slow_fields), make_trip()] * 2000,
            *holdout,
        ]
    )
    waits = dict(
        collect_rows(
            score_later_waits(trips, CUTOFF).select("business", "predicted_wait")
        )
    )
    assert waits == pytest.approx({"Slow": 900, "Uber": 60}, rel=0.02)
    losses = dict(
        collect_rows(
            score_later_losses(trips, CUTOFF).select("business", "loss_probability")
        )
    )
    assert losses == pytest.approx({"Slow": 1, "Uber": 0}, abs=0.05)


def test_fit_warns_when_max_iterations_reached(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr("kerbside.models.categorical._MAX_ITERATIONS", 2)
    with pytest.warns(ConvergenceWarning):
        models.wait_time_model(spark, awkward_dir)


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir, history):
    counts = history.groupby(["pickup_location", "date"]).size().to_dict()
    forecast = collect_rows(models.daily_demand_forecast(spark, data_dir))
    assert (
        len(forecast)
        == 28 * history[history.date < "2024-02"].pickup_location.nunique()
    )
    errors, naive_errors = [], []
    for location, day, actual, predicted in forecast:
        assert actual == counts.get((location, day), 0)
        naive_forecast = counts.get(
            (location, f"2024-01-{25 + (int(day[-2:]) - 1) % 7}"), 0
        )
        errors.append(predicted - actual)
        naive_errors.append(naive_forecast - actual)
    assert math.hypot(*errors) <= 0.95 * math.hypot(*naive_errors)


def test_forecast_follows_weekly_seasonality_and_ignores_future_trips(enriched):
    training_rows = [
        make_trip(date=NEW_YEAR_2023 + day * SECONDS_PER_DAY)
        for day in range(35)
        for _ in range(day % 7)
    ]
    future_rows = [
        make_trip(pickup_location=location, date=NEW_YEAR_2023 + 35 * SECONDS_PER_DAY)
        for location in "112"
    ]
    forecast = forecast_daily_demand(
        enriched(training_rows + future_rows), date(2023, 2, 5), days=7
    )
    expected = [
        ("1", date(2023, 2, 5 + day), 0 if day else 2, float(day)) for day in range(7)
    ]
    assert_rows_equal(forecast, expected)


def test_trip_older_than_one_year_affects_forecast(enriched):
    recent_trips = [
        make_trip(date=NEW_YEAR_2023 + day * SECONDS_PER_DAY) for day in range(330, 365)
    ]
    old_trip = make_trip(pickup_location=2, date=NEW_YEAR_2023 - 55 * SECONDS_PER_DAY)
    forecast = forecast_daily_demand(
        enriched([*recent_trips, old_trip]), CUTOFF, days=1
    )
    assert 0.001 < forecast.where("pickup_location = '2'").first().forecast_trips < 0.1


def test_forecast_is_zero_for_long_inactive_location(enriched):
    forecast = forecast_daily_demand(
        enriched([make_trip(date=0), make_trip(date=None)]), CUTOFF, days=1
    )
    assert_rows_equal(forecast, [("1", CUTOFF, 0, 0.0)])


def test_pay_regression_recovers_coefficients_and_skips_small_or_constant_groups(
    enriched,
):
    linear_rows = [
        make_trip(trip_length=miles, driver_total_pay=3 + 2 * miles)
        for miles in range(1, 31)
    ]
    constant_rows = [make_trip(business="Lyft")] * 30
    small_group_rows = [
        make_trip(business="Other", trip_length=miles) for miles in range(30)
    ]
    (regression,) = collect_rows(
        fit_pay_regressions(enriched(linear_rows + constant_rows + small_group_rows))
    )
    assert regression == pytest.approx(("Uber", "morning", 30, 3, 2, 0), abs=1e-5)


def test_clusters_are_compact_and_most_spots_are_assigned_to_nearest_centroid(
    spark, folder
):
    trips = to_pandas(
        read_table(spark, folder, "spot_trips").dropna(subset=["src", "pickup_at"])
    )
    trips = trips[trips.src.isin(to_pandas(read_table(spark, folder, "spots")).id)]
    counts = (
        trips.groupby(["src", trips.pickup_at.dt.hour // 6])
        .size()
        .unstack(fill_value=0)
    )
    assignments = (
        to_pandas(models.spot_demand_clusters(spark, folder))
        .set_index("id")
        .sort_index()
    )
    assert assignments.trip_count.to_dict() == counts.sum(axis=1).to_dict()

    profiles = counts.div(assignments.trip_count, axis=0)
    centroids = profiles.groupby(assignments.cluster_id).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(assignments)), assignments.cluster_id]
    assert assignments.distance.to_numpy() == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.98
    assert (assigned_distances**2).sum() <= 0.5 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_fewer_profiles_than_clusters(spark):
    rows = [
        (spot, 1, [0.0, 0.0, float(spot < 2), float(spot >= 2)]) for spot in range(3)
    ]
    profiles = table(spark, rows, "id bigint, trip_count bigint, profile array<double>")
    _, _, clusters, distances = zip(*sorted(collect_rows(cluster_profiles(profiles))))
    assert clusters[0] == clusters[1] != clusters[2]
    assert distances == (0, 0, 0)


def test_contextual_anomalies_score_highest(enriched):
    rng = random.Random(0)

    def make_noisy_trip(dropoff, miles, **overrides):
        length, wait, pay_rate, profit_ratio = (
            x * rng.uniform(0.9, 1.1) for x in (miles, 300, 3, 0.2)
        )
        fields = {
            "trip_length": length,
            "request_to_pickup": wait,
            "dropoff_location": dropoff,
        }
        fields |= {
            "driver_total_pay": length * pay_rate,
            "rideshare_profit": length * pay_rate * profit_ratio,
        }
        return make_trip(**fields | overrides)

    normal_trips = [make_noisy_trip(*route) for route in [(2, 2), (3, 20)] * 300]
    # Except for the wait, each injected value is common overall but anomalous given the other fields.
    anomalies = {
        "trip_length": make_noisy_trip(2, 20, date=0),
        "driver_total_pay": make_noisy_trip(
            2, 2, date=SECONDS_PER_DAY, driver_total_pay=60, rideshare_profit=12
        ),
        "rideshare_profit": make_noisy_trip(
            2, 2, date=2 * SECONDS_PER_DAY, rideshare_profit=12
        ),
        "request_to_pickup": make_noisy_trip(
            3, 20, date=3 * SECONDS_PER_DAY, request_to_pickup=3000
        ),
        "route": make_noisy_trip(4, 2, date=4 * SECONDS_PER_DAY),
    }
    scores = anomaly_scores(enriched([*normal_trips, *anomalies.values()]))
    top_df = (
        scores.orderBy(desc("anomaly_score")).limit(5).select("date", "main_reason")
    )
    assert [reason for _, reason in sorted(collect_rows(top_df))] == list(anomalies)
    assert max(collect_rows(top_df))[0] == date(1970, 1, 5)


def test_injected_non_finite_and_tenfold_pay_rank_in_top_five_percent(spark, data_dir):
    trips = read_enriched(spark, data_dir)
    is_typical = "driver_total_pay BETWEEN 5 AND 50 AND trip_length BETWEEN 1 AND 10"
    bucket = when(expr(is_typical), pmod(F.hash(*trips.columns), lit(1000)))
    factor = (
        when(bucket == 0, math.inf)
        .when(bucket == 1, math.nan)
        .when(bucket == 2, 10)
        .otherwise(1)
    )
    perturbed_df = trips.withColumns(
        {"factor": factor, "driver_total_pay": factor * trips[MEASURE_COLUMNS[2]]}
    )
    scored = to_pandas(anomaly_scores(perturbed_df))
    scored["flagged"] = scored.anomaly_score.rank(pct=True) > 0.95
    for mask in (~np.isfinite(scored.factor), scored.factor == 10):
        assert mask.sum() > 20 and scored[mask].flagged.all()
        assert (scored[mask].main_reason == "driver_total_pay").mean() > 0.8


def test_route_predictions_are_unseen_complete_and_meet_recall_threshold(
    spark, folder, data_dir
):
    spots = set(to_pandas(read_table(spark, folder, "spots")).id)
    training_routes = defaultdict(set)
    holdout_routes = defaultdict(set)
    for src, dst, _, pickup_at in collect_rows(read_table(spark, folder, "spot_trips")):
        if pickup_at and src != dst and {src, dst} <= spots:
            (holdout_routes if pickup_at.date() >= CUTOFF else training_routes)[
                src
            ].add(dst)
    predicted = to_pandas(models.new_route_prediction(spark, folder))
    assert set(predicted.src) == training_routes.keys()
    ranked = predicted.sort_values(["score", "dst"], ascending=[False, True])
    for src, rows in ranked.groupby("src"):
        candidates = spots - training_routes[src] - {src}
        assert list(rows.prediction_rank) == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert rows.dst.is_unique and set(rows.dst) <= candidates
        assert list(rows.driven_later) == [
            dst in holdout_routes[src] for dst in rows.dst
        ]
    new_route_count = sum(
        len(holdout_routes[src] - known_dsts)
        for src, known_dsts in training_routes.items()
    )
    assert folder != data_dir or predicted.driven_later.sum() >= 0.4 * new_route_count


def test_two_hop_neighbour_ranks_first_regardless_of_holdout_trips(spark):
    def predict(*holdout_routes):
        trips = [
            (*pair, datetime(2023, 5, 1)) for pair in [(1, 2), (3, 2), (4, 5), (6, 5)]
        ]
        trips += [(*pair, datetime(2024, 1, 1)) for pair in holdout_routes]
        edges = table(spark, trips, "src bigint, dst bigint, pickup_at timestamp_ntz")
        return sorted(
            collect_rows(
                backtest_route_predictions(
                    PropertyGraph(spark.range(1, 7), edges), CUTOFF
                )
            )
        )

    baseline = predict()
    assert [dst for src, _, dst, *_ in baseline if src == 1] == [3, 5, 4, 6]
    assert [row[:-1] for row in predict(*[(1, 6)] * 9)] == [
        row[:-1] for row in baseline
    ]


def brute_force_route_recommendations(history, num_vertices):
    trip_counts = np.zeros((num_vertices, num_vertices))
    for (src, dst), count in history.items():
        trip_counts[src, dst] = count
    undirected_weights = trip_counts + trip_counts.T
    transitions = undirected_weights / np.maximum(
        undirected_weights.sum(axis=1, keepdims=True), 1
    )
    scores = (
        transitions @ transitions
        + 0.1 * transitions
        + 0.3 * (trip_counts > 0).sum(axis=0) / len(history)
    ).round(12)
    for src in {src for src, _ in history}:
        candidates = [
            dst
            for dst in range(num_vertices)
            if dst != src and not trip_counts[src, dst]
        ]
        for rank, dst in enumerate(
            sorted(candidates, key=lambda dst: -scores[src, dst])[:10], 1
        ):
            yield src, rank, dst, float(scores[src, dst])


def test_route_prediction_considers_all_hub_neighbours(any_spark):
    rng = random.Random(3)
    history = {tuple(rng.sample(range(150), 2)): rng.randint(1, 3) for _ in range(200)}
    for hub in range(3):
        for spot in rng.sample(range(3, 150), 100):
            history[rng.choice([(hub, spot), (spot, hub)])] = rng.randint(1, 4)
    # All neighbours of this hub have the same edge weight.
    history |= {(spot, 150): 1 for spot in range(151, 200)}
    # Spot 203 is the lowest-weight neighbour of both hubs, but outscores the others for spot 200.
    for hub, neighbours in {201: range(210, 240), 202: range(240, 270)}.items():
        history |= {(200, hub): 3, (hub, 203): 2} | {
            (hub, spot): 3 for spot in neighbours
        }

    rows = [(*pair, count) for pair, count in history.items()]
    links = table(any_spark, rows, "src bigint, dst bigint, trip_count bigint")
    predicted = collect_rows(predict_new_routes(links, any_spark.range(280)))
    assert min(row for row in predicted if row[0] == 200 and row[2] > 200)[2] == 203
    assert_rows_equal(predicted, brute_force_route_recommendations(history, 280))


def test_route_candidates_are_pruned_before_writing_scratch_tables(spark):
    rng = random.Random(5)
    history = {tuple(rng.sample(range(400), 2)): rng.randint(1, 5) for _ in range(2400)}
    rows = [(*pair, count) for pair, count in history.items()]
    links = table(spark, rows, "src bigint, dst bigint, trip_count bigint")
    scratch_dir = Path(shared_folder(spark))
    existing_paths = set(scratch_dir.glob("table-*"))
    assert_rows_equal(
        predict_new_routes(links, spark.range(400)),
        brute_force_route_recommendations(history, 400),
    )
    row_counts = [
        dataset(path).count_rows()
        for path in set(scratch_dir.glob("table-*")) - existing_paths
    ]
    assert max(row_counts) <= 3 * len(history)


def test_edge_case_trips_get_finite_anomaly_scores(spark, tmp_path):
    extremes = [
        make_trip(**dict.fromkeys(MEASURE_COLUMNS, value))
        for value in ("3e38", "-3e38", "-2e9")
    ]
    folder = write_tables(
        tmp_path, trips=make_edge_case_trips(200) + extremes, zones=EDGE_CASE_ZONES
    )
    scored = to_pandas(models.trip_anomaly_scores(spark, folder))
    assert len(scored) == read_enriched(spark, folder).count()
    assert np.isfinite(scored.anomaly_score).all() and scored.main_reason.notna().all()
