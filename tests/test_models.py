"""Test the models against brute-force results, synthetic ground truth and held-out accounts."""

import math
from datetime import date

import numpy as np
import pytest

from tests.support import (
    at_hour,
    day,
    frame,
    make_profile,
    make_purchase,
    session,
    run_reference_sql,
    collect_sorted,
)
from tierwise import STANDARD_RULES, standings
from tierwise.columns import GROUP_SCORES, MEASURES, METRICS, points_column
from tierwise.models import queries
from tierwise.models.anomalies import detect_profile_anomalies
from tierwise.models.effect import (
    estimate_priority_effect,
    fit_regression_discontinuity,
)
from tierwise.models.lapse import (
    FEATURES,
    LapseModel,
    get_account_measures,
    build_lapse_examples,
)
from tierwise.models.segments import fit_centroids
from tierwise.sources import schemas
from tierwise.sources.warehouse import Warehouse

ACCOUNT_KEY = ["spa_key", "realm_code"]
SCORE_COLUMNS = list(GROUP_SCORES)
WEIGHTED_POINTS_COLUMNS = [
    points_column(metric) for metric in STANDARD_RULES.weighted_metrics
]


@pytest.fixture(scope="module")
def ranked(odd_warehouse):
    return run_reference_sql("rank_all_slices", odd_warehouse).df()


@pytest.fixture(scope="module")
def followed(odd_warehouse, ranked):
    """Return scored standings with their metric points and next-week outcomes."""
    points_pdf = ranked[["record_id", *WEIGHTED_POINTS_COLUMNS]].drop_duplicates()
    standings_pdf = run_reference_sql("followed_standings", odd_warehouse).df()
    return standings_pdf.dropna(subset="score_overall").merge(points_pdf)


@pytest.fixture(scope="module")
def newest(followed):
    return followed[followed.day_id == followed.day_id.max()]


def roc_auc(scores, labels):
    pairwise_diffs = scores[labels][:, None] - scores[~labels][None, :]
    return (np.sign(pairwise_diffs).mean() + 1) / 2


def log_loss(probabilities, labels):
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def test_learned_weights_satisfy_optimality_conditions(spark, odd_warehouse, followed):
    terms_df = queries.learn_score_weights(spark, odd_warehouse)
    weight_by_term = dict(collect_sorted(terms_df, "term", "learned_weight"))

    examples_pdf = followed[followed.day_id == "2017-09-28"]
    features = examples_pdf[WEIGHTED_POINTS_COLUMNS].to_numpy()
    target = np.log1p(examples_pdf.gross_spend.to_numpy(float))
    weights = np.array(
        [weight_by_term[metric] for metric in STANDARD_RULES.weighted_metrics]
    )
    residuals = features @ weights + weight_by_term["intercept"] - target
    gradient = features.T @ residuals / len(residuals) + 0.001 * weights
    assert weights.min() >= 0 and weights.max() > 0
    assert abs(residuals.mean()) < 1e-9
    assert gradient.min() > -1e-9 and np.abs(gradient[weights > 0]).max() < 1e-9


def test_principal_components_are_leading_eigenvectors(spark, odd_warehouse, ranked):
    components_pdf = queries.points_components(spark, odd_warehouse).toPandas()

    complete_pdf = ranked[~ranked.realm_code.isin(["CN_N", "CN_S"])]
    covariance = (
        complete_pdf[[points_column(m) for m in METRICS]].dropna().cov().to_numpy()
    )
    assert len(components_pdf) == 4 * len(METRICS)
    for component, loadings_pdf in components_pdf.groupby("component"):
        eigenvalue = np.linalg.eigvalsh(covariance)[-component]
        eigenvector = loadings_pdf.set_index("metric").loading[list(METRICS)].to_numpy()
        assert covariance @ eigenvector == pytest.approx(eigenvalue * eigenvector)
        assert (
            np.linalg.norm(eigenvector) == pytest.approx(1)
            and max(eigenvector, key=abs) > 0
        )
        assert loadings_pdf.variance_share.to_numpy() == pytest.approx(
            eigenvalue / np.trace(covariance)
        )


def test_missing_sources_are_estimated_by_least_squares(spark, odd_warehouse, newest):
    estimates_pdf = queries.estimate_missing_sources(spark, odd_warehouse).toPandas()

    joined_pdf = newest.merge(
        estimates_pdf[[*ACCOUNT_KEY, "role", "social_estimate", "cs_estimate"]]
    )
    common_metrics = [
        m for m in STANDARD_RULES.weighted_metrics if not STANDARD_RULES.is_ever_off(m)
    ]
    features = (
        joined_pdf[[points_column(m) for m in common_metrics]]
        .assign(one=1.0)
        .to_numpy()
    )
    train_mask = (joined_pdf.role == "train").to_numpy()
    coefficients = np.linalg.lstsq(
        features[train_mask], joined_pdf[["score_social", "score_cs"]][train_mask]
    )[0]
    assert len(joined_pdf) == len(estimates_pdf) == len(newest)
    assert set(joined_pdf.realm_code[joined_pdf.role == "estimate"]) == {"CN_N", "CN_S"}
    assert joined_pdf[["social_estimate", "cs_estimate"]].to_numpy() == pytest.approx(
        features @ coefficients
    )


def test_segments_converge_with_lower_inertia_than_tiers(spark, odd_warehouse, newest):
    segments_pdf = queries.behaviour_segments(spark, odd_warehouse).toPandas()

    centroids = np.stack(segments_pdf.groupby("segment").centre.first())
    squared_distances = (
        (segments_pdf[SCORE_COLUMNS].to_numpy()[:, None] - centroids) ** 2
    ).sum(axis=2)
    tier_residuals = newest[SCORE_COLUMNS] - newest.groupby("priority_class")[
        SCORE_COLUMNS
    ].transform("mean")
    assert len(segments_pdf) == len(newest) and len(centroids) == 6
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment).all()
    assert (
        np.abs(
            segments_pdf.groupby("segment")[SCORE_COLUMNS].mean().to_numpy() - centroids
        ).max()
        < 0.005
    )
    assert (
        squared_distances.min(axis=1).sum() < 0.8 * (tier_residuals**2).to_numpy().sum()
    )


@pytest.mark.parametrize("distinct", [0, 2, 7, 60])
def test_centroids_are_independent_of_row_order(spark, distinct):
    points = np.random.default_rng(2).random((distinct, 4)).tolist()
    schema = ", ".join(f"{column} double" for column in SCORE_COLUMNS)
    rows = points + points[:1] * 100

    centroids = fit_centroids(frame(spark, rows, schema), 6)

    assert len(centroids) == min(distinct, 6)
    assert centroids == fit_centroids(
        frame(spark, rows[::-1], schema).repartition(5), 6
    )


def test_lookalikes_are_approximate_nearest_neighbours_in_top_tier(
    spark, odd_warehouse, newest
):
    matches = queries.lookalike_accounts(spark, odd_warehouse).collect()

    scores_pdf = newest.set_index(ACCOUNT_KEY)[SCORE_COLUMNS]
    top_tier_pdf = newest[newest.priority_class == "Diamond"].set_index("spa_key")
    assert len(matches) == len(newest) - len(top_tier_pdf)
    for row in matches:
        score_diffs = (
            top_tier_pdf[top_tier_pdf.realm_code == row.realm_code][SCORE_COLUMNS]
            - scores_pdf.loc[row[:2]]
        )
        distances = (score_diffs**2).sum(axis=1) ** 0.5
        if distances.empty:
            assert (row.match_key, row.distance) == (None, None)
        else:
            assert row.distance == pytest.approx(distances[row.match_key])
            assert row.distance <= 1.1 * distances.min() + 1e-9


def test_lapse_model_quality_against_baselines_on_held_out_accounts(
    spark, samples, tmp_path
):
    profiles_df = Warehouse(spark, str(samples / "sf0.01")).profiles
    examples_df = build_lapse_examples(profiles_df, date(2017, 9, 24))
    LapseModel(spark, str(tmp_path)).train(examples_df)

    loaded_model = LapseModel(spark, str(tmp_path))
    scored_pdf = loaded_model.score(examples_df).toPandas()

    test_pdf = scored_pdf[scored_pdf.role == "test"]
    probabilities = test_pdf.lapse_chance.to_numpy()
    labels = test_pdf.lapsed.to_numpy()
    base_rate = scored_pdf.lapsed[scored_pdf.role == "train"].mean()
    assert len(test_pdf) >= 200
    assert log_loss(probabilities, labels) <= 0.7 * log_loss(base_rate, labels)
    assert (
        roc_auc(probabilities, labels)
        >= roc_auc(-test_pdf.sessions_7d_cnt.fillna(0).to_numpy(), labels) - 0.02
    )
    assert collect_sorted(loaded_model.quality())[0] == pytest.approx(
        (len(test_pdf), log_loss(probabilities, labels), roc_auc(probabilities, labels))
    )


def test_lapse_model_returns_valid_probability_for_every_row(spark, odd_warehouse):
    scored_pdf = queries.lapse_model(spark, odd_warehouse).toPandas()

    assert scored_pdf.lapse_chance.between(0, 1).all()
    assert (scored_pdf.lapsed.isna() == (scored_pdf.role == "score")).all()
    assert (scored_pdf.spa_key[scored_pdf.role == "test"] % 5 == 0).all()
    assert (scored_pdf.spa_key[scored_pdf.role == "train"] % 5 != 0).all()


def test_lapse_model_smooths_probabilities_when_trained_on_single_class(
    spark, tmp_path
):
    profiles_df = frame(
        spark, [make_profile(key, day_id=day(n)) for key in (1, 2) for n in (0, 7)]
    )
    model = LapseModel(spark, str(tmp_path))

    model.train(build_lapse_examples(profiles_df, day(0)))

    scored_df = model.score(get_account_measures(profiles_df, day(7)))
    assert [row.lapse_chance for row in scored_df.collect()] == pytest.approx(
        [0.75, 0.75]
    )


def test_anomaly_detection_flags_unusual_metric_ratios_but_not_high_activity(
    spark, monkeypatch
):
    monkeypatch.setattr("tierwise.models.anomalies.ACCOUNTS_PER_SHARD", 100)
    rng = np.random.default_rng(4)

    def make_player(key, activity_level, **overrides):
        measures = {
            name: int(activity_level * rng.lognormal(0, 0.2)) for name in MEASURES
        }
        return make_profile(key, loaded_at=at_hour(30), **{**measures, **overrides})

    rows = [make_player(key, rng.lognormal(3.5, 0.8)) for key in range(10, 600)]
    rows += [
        make_player(1, 300),
        make_player(2, 150, sessions_7d_cnt=2),
        make_player(3, 5, num_referrals_total=300),
        make_player(4, 200, battles_7d_cnt=None, rate_of_cs_inter_30d=math.nan),
        make_profile(5, **dict.fromkeys(MEASURES)),
    ]

    scored_df = detect_profile_anomalies(
        frame(spark, rows), STANDARD_RULES, 4.0, "Gold"
    )

    anomalies_df = scored_df.where("is_anomaly").selectExpr(
        "spa_key", "odd_metric", "odd_deviation > 0", "hold_for_review"
    )
    assert scored_df.count() == len(rows)
    assert collect_sorted(anomalies_df) == [
        (2, "sessions_7d_cnt", False, True),
        (3, "num_referrals_total", True, False),
    ]


def test_anomaly_detection_is_robust_to_masking_by_referral_farms(spark):
    rng, rows = np.random.default_rng(5), []
    for farm_size in (0, 20, 50, 100):
        for key in range(1000):
            activity_level, is_payer = rng.lognormal(3.5, 0.8), rng.random() < 0.1
            measures = {
                name: int(activity_level * rng.lognormal(0, 0.2)) for name in MEASURES
            }
            measures["purchased_1d_amt"] *= is_payer
            measures["avg_session_time_in_mins_30d"] = rng.normal(40, 5) * (key % 6 > 0)
            if key < farm_size:
                measures["num_referrals_total"] = 30_000
            rows.append(make_profile(key, str(farm_size), **measures))

    scored_pdf = detect_profile_anomalies(
        frame(spark, rows), STANDARD_RULES, 4.0, "Gold"
    ).toPandas()

    in_farm = scored_pdf.spa_key < scored_pdf.realm_code.astype(int)
    assert scored_pdf[in_farm].groupby("realm_code").is_anomaly.mean().min() >= 0.9
    assert scored_pdf[~in_farm].groupby("realm_code").is_anomaly.mean().max() <= 0.01


def test_log_features_do_not_clip_large_finite_values(spark):
    amounts_df = frame(
        spark, [(1e5,), (1e7,), (math.inf,)], "purchased_total_amt double"
    )

    log_amounts_df = amounts_df.selectExpr(FEATURES["log_purchased_total_amt"])

    assert [value for (value,) in collect_sorted(log_amounts_df)] == pytest.approx(
        [0, math.log1p(1e5), math.log1p(1e7)]
    )


def test_priority_effect_recovers_simulated_effect_from_complete_weeks(spark):
    """Reaching Silver adds 1 to log spend on two days; the third day's outcome week is incomplete."""
    rng = np.random.default_rng(7)
    rows = [
        make_profile(
            key, day_id=day(key % 3), **{m: int(rng.integers(1, 200)) for m in MEASURES}
        )
        for key in range(4500)
    ]
    profiles_df = frame(spark, rows).checkpoint()
    purchases = [
        make_purchase(
            key, at_hour(24 * (key % 3) + 30), round(math.expm1(log_spend), 2)
        )
        for key, score, tier_index in standings(profiles_df, STANDARD_RULES)
        .select("spa_key", "score_overall", "cs_class")
        .collect()
        for log_spend in [
            4 * score + (tier_index >= 2) * (key % 3 < 2) + rng.normal(0, 0.2)
        ]
    ]
    event_dfs = (
        frame(spark, purchases, schemas.PURCHASES),
        frame(spark, [session(0, at_hour(24 * 8))], schemas.SESSIONS),
        frame(spark, [], schemas.TICKETS),
    )

    effects_df = estimate_priority_effect(
        profiles_df, *event_dfs, STANDARD_RULES, 0.05
    ).where("outcome = 'log_spend'")

    effects_by_tier = {row.priority_class: row for row in effects_df.collect()}
    assert effects_by_tier["Silver"].effect == pytest.approx(1, abs=0.06)
    assert effects_by_tier["Gold"].effect == pytest.approx(0, abs=0.08)
    assert 1400 < effects_by_tier["Silver"].accounts <= 1500


def test_regression_discontinuity_detects_jump_but_not_linear_trend(spark):
    rng = np.random.default_rng(6)
    rows = [
        (name, margin, 20 * margin + jump * (margin >= 0) + rng.normal(0, 0.3))
        for name, jump in [("step", 0.5), ("slope", 0.0)]
        for margin in rng.uniform(-0.05, 0.05, 4000)
    ]
    rows += [("few", -0.01, 1.0), ("few", 0.01, 2.0)]
    rows = [(key, *row) for key, row in enumerate(rows)]
    rows += [
        (key, "repeated", *observation)
        for key, name, *observation in rows * 4
        if name == "slope"
    ]
    observations_df = frame(
        spark, rows, "spa_key long, name string, margin double, y double"
    )

    effects_df = fit_regression_discontinuity(observations_df, ["name"])

    effects_by_name = {row.name: row for row in effects_df.collect()}
    assert 0 < effects_by_name["step"].low_95 < 0.5 < effects_by_name["step"].high_95
    assert effects_by_name["slope"].low_95 < 0 < effects_by_name["slope"].high_95
    assert effects_by_name["slope"].standard_error == pytest.approx(
        0.3 * 4 / math.sqrt(4000), rel=0.1
    )
    assert effects_by_name["repeated"].standard_error == pytest.approx(
        effects_by_name["slope"].standard_error
    )
    assert (effects_by_name["few"].effect, effects_by_name["few"].standard_error) == (
        None,
        None,
    )
