"""Test the classifier and its jobs against a NumPy Newton solver and on held-out accounts."""

import hashlib
import random
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from jointstats.operators.classifier import Classifier, FeatureColumns, fit_classifier
from jointstats.operators.tokens import TOKEN
from jointstats.plans.agreement import EXPORT_POLICY
from jointstats.plans.modelling import evaluation, tier_model
from jointstats.plans.modelling.tier_model import DEMOGRAPHIC_FEATURES
from jointstats.plans.parties import Parties
from jointstats.sharing.policy import PolicyViolation
from jointstats.sharing.views import ProtectedView
from jointstats.sources.dataset import Dataset
from jointstats.streaming.users import stream_tier_scoring
from tests.comparison import assert_rows, assert_same_rows, query

LABELS = ["Business", "Free", "Premium"]


def softmax(logits):
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def compute_mle_probabilities(customers, is_training, features=DEMOGRAPHIC_FEATURES):
    """Return each customer's tier probabilities under the maximum-likelihood model."""
    is_training = is_training & customers.account_tier.isin(LABELS)
    numeric_features = customers[list(features.numeric)].astype(float)
    feature_blocks = [
        np.ones((len(customers), 1)),
        (numeric_features - numeric_features[is_training].mean()).fillna(0),
    ]
    feature_blocks += [
        pd.get_dummies(customers[name].map(repr)) for name in features.categorical
    ]
    design_matrix = np.hstack(feature_blocks).astype(float)
    x_train = design_matrix[is_training]
    y_train = customers.account_tier[is_training].to_numpy()[:, None] == LABELS
    weights = np.zeros((3, design_matrix.shape[1]))
    for _ in range(15):
        probs = softmax(x_train @ weights.T)
        hessian = np.block(
            [
                [
                    x_train.T * (probs[:, i] * ((i == j) - probs[:, j])) @ x_train
                    for j in range(3)
                ]
                for i in range(3)
            ]
        )
        gradient = ((probs - y_train).T @ x_train).ravel()
        weights -= np.linalg.solve(
            hessian + 0.01 * np.eye(gradient.size), gradient
        ).reshape(3, -1)
    return pd.DataFrame(softmax(design_matrix @ weights.T), customers.index, LABELS)


def quality(probabilities, actual_tiers, floor=0.0):
    """Return the mean log loss and the accuracy."""
    true_class_probs = probabilities.to_numpy()[
        actual_tiers.to_numpy()[:, None] == LABELS
    ]
    return (
        -np.log(true_class_probs.clip(floor)).mean(),
        (probabilities.idxmax(axis=1) == actual_tiers).mean(),
    )


@pytest.fixture(scope="module")
def customers(sample_dir):
    rows = query(
        """
        SELECT m.*, ln(1 + count(order_id)) AS log_orders,
            ln(1 + (SELECT count(*) FROM merchant_order_items i WHERE i.user_id = m.id))
                AS log_items,
            count(*) FILTER (o.created_at::DATE = '2025-09-23') > 0 AS in_training,
            count(*) FILTER (o.created_at::DATE = '2025-09-24') > 0 AS in_inference
        FROM matched m LEFT JOIN merchant_orders o ON o.user_id = m.id GROUP BY ALL ORDER BY m.id
        """,
        sample_dir,
    )
    customers_pdf = pd.DataFrame(rows).set_index("id")
    hash_prefixes = customers_pdf.email.map(
        lambda email: hashlib.sha256(email.encode()).hexdigest()[0]
    )
    return customers_pdf.assign(
        held_out=hash_prefixes < "4", regular=customers_pdf.account_tier.isin(LABELS)
    )


@pytest.fixture(scope="module")
def trained(spark, sample_dir, tmp_path_factory):
    """Train a model on all matched customers and return its output directory and their scores."""
    output_dir = tmp_path_factory.mktemp("model")
    scores = tier_model.tier_model_train(
        spark, sample_dir, output_dir=output_dir
    ).toPandas()
    column_to_label = {f"p_{label.lower()}": label for label in LABELS}
    return output_dir, scores.set_index("user_id").sort_index().rename(
        columns=column_to_label
    )


def test_classifier_learns_synthetic_signal_and_scores_edge_cases(spark, frame):
    rng = random.Random(8)
    source_to_label = {"ads": "b", "mail": "a", None: "c"}
    sources = rng.choices(list(source_to_label), k=800)
    ages = [None, np.nan, 20.0, 60.0]
    rows = [(rng.choice(ages), source, source_to_label[source]) for source in sources]
    schema = "age double, source string, label string"
    model = fit_classifier(
        frame(schema, *rows[:600]), "label", FeatureColumns(("age",), ("source",))
    )
    assert model.labels == ("a", "b", "c")
    assert Classifier.from_rows(model.to_frame(spark).collect()) == model
    edge_case_rows = [(None, "never seen", None), (1e9, "ads", None)]
    scored_rows = model.predict(frame(schema, *rows[600:], *edge_case_rows)).collect()
    assert len(scored_rows) == 202 and all(
        row.prediction == row.label for row in scored_rows if row.label
    )
    assert all(sum(row.probabilities) == pytest.approx(1) for row in scored_rows)


@pytest.mark.parametrize(
    ("labels", "expected"),
    [("", ([], None)), ("bb", ([1.0], "b")), ("ba", ([0.5, 0.5], "a"))],
)
def test_classifier_handles_no_labels_single_label_and_ties(frame, labels, expected):
    training_df = frame("label string", *[(label,) for label in labels], (None,))
    scored_df = fit_classifier(training_df, "label", FeatureColumns()).predict(
        frame("id int", (1,))
    )
    assert_rows(scored_df.drop("id"), [expected])


def test_training_rejects_too_many_categories(spark, small_dir):
    with pytest.raises(ValueError, match="more than 5 categories"):
        tier_model.tier_model_train(spark, small_dir, max_categories=5)


def test_fit_raises_when_not_converged(frame):
    training_df = frame(
        "city int, label string", *[(n % 7, "ab"[n % 5 < n % 7]) for n in range(70)]
    )
    with pytest.raises(ArithmeticError, match="not converged"):
        fit_classifier(
            training_df,
            "label",
            FeatureColumns(categorical=("city",)),
            max_iterations=2,
        )


def test_training_on_protected_view_requires_egress_permission(spark, small_dir):
    parties = Parties(spark, small_dir)
    salt = "salt made up for the test"
    tiers_df = parties.accounts(salt).select(TOKEN, "account_tier")
    restricted_join = parties.users_view(salt).join(tiers_df, TOKEN)
    for training_data in (restricted_join, restricted_join.rows()):
        with pytest.raises(PolicyViolation):
            tier_model.train(training_data, FeatureColumns())
    exportable_view = ProtectedView(
        "users", parties.tokenised_users(salt), EXPORT_POLICY
    )
    exportable_join = exportable_view.join(tiers_df, TOKEN)
    assert list(tier_model.train(exportable_join, FeatureColumns()).labels) == LABELS


def test_training_converges_to_maximum_likelihood_fit(customers, trained):
    scores = trained[1]
    regular_customers = customers[customers.regular]
    mle_probs = compute_mle_probabilities(regular_customers, regular_customers.regular)
    assert scores.account_tier.to_dict() == regular_customers.account_tier.to_dict()
    assert np.allclose(scores[LABELS].sum(axis=1), 1)
    assert (scores[LABELS] - mle_probs).abs().mean(axis=None) < 0.002
    actual_tiers = regular_customers.account_tier
    assert (
        quality(scores[LABELS], actual_tiers)[0]
        < quality(mle_probs, actual_tiers)[0] + 0.001
    )


def test_reported_weights_reproduce_scores(spark, sample_dir, customers, trained):
    output_dir, scores = trained
    reported_weights = tier_model.tier_model_weights(
        spark, sample_dir, output_dir=output_dir
    ).toPandas()
    weights = reported_weights.pivot(
        index="term", columns="account_tier", values="weight"
    )[LABELS]
    regular_customers = customers[customers.regular]
    customer = regular_customers.dropna().iloc[0]
    terms = [
        "intercept",
        *(f"{name}={customer[name]}" for name in DEMOGRAPHIC_FEATURES.categorical),
    ]
    logits = weights.loc[terms].sum() + weights.loc["age"] * (
        customer.age - regular_customers.age.mean()
    )
    assert np.allclose(
        softmax(logits.to_numpy()[None]), list(scores.loc[customer.name, LABELS])
    )


def test_streaming_scores_match_batch_scores(spark, sample_dir, customers, trained):
    output_dir, batch_scores = trained
    stream_scores = stream_tier_scoring(
        spark, sample_dir, output_dir=output_dir
    ).toPandas()
    assert sorted(stream_scores.user_id) == list(customers.index)
    stream_scores = stream_scores.set_index("user_id").loc[batch_scores.index]
    assert np.allclose(
        stream_scores.probability, batch_scores[LABELS].max(axis=1), rtol=1e-12
    )
    assert list(stream_scores.predicted_account_tier) == list(
        batch_scores[LABELS].idxmax(axis=1)
    )
    assert (
        Dataset(spark, output_dir / "provider").superseded(tier_model.get_model_name())
        == []
    )


def test_inference_cohort_is_scored_with_training_cohort_model(
    spark, sample_dir, customers
):
    rows = sorted(tier_model.tier_model_predict(spark, sample_dir).collect())
    cohort = customers[customers.in_inference]
    assert_rows(
        [row[:3] for row in rows],
        zip(cohort.index, cohort.provider_user_id, cohort.email),
    )
    scores = pd.DataFrame(
        [dict(row.predicted_account_tier_probs) for row in rows], cohort.index
    )
    assert list(scores.columns) == LABELS
    assert [row.predicted_account_tier for row in rows] == list(scores.idxmax(axis=1))
    mle_probs = compute_mle_probabilities(customers, customers.in_training)[
        customers.in_inference
    ]
    assert (scores - mle_probs).abs().mean(axis=None) < 0.01


def test_models_are_isolated_by_training_scope(spark, make_tables, tmp_path):
    order_day_by_user = {0: 23, 1: 22, 2: 24, 3: 22}
    data_dir = make_tables(
        merchant_users=[{"id": n, "email": str(n)} for n in order_day_by_user],
        merchant_orders=[
            {"order_id": n, "user_id": n, "created_at": datetime(2025, 9, day)}
            for n, day in order_day_by_user.items()
        ],
        provider_users=[
            {
                "provider_user_id": n,
                "email": str(n),
                "account_tier": "Premium" if n else "Free",
            }
            for n in order_day_by_user
        ],
    )

    def predict_tiers(job, **options):
        scores_df = job(spark, data_dir, output_dir=tmp_path / "output", **options)
        return {row.predicted_account_tier for row in scores_df.collect()}

    assert predict_tiers(tier_model.tier_model_predict) == {"Free"}
    assert predict_tiers(stream_tier_scoring) == {"Premium"}
    tier_model.tier_model_train(spark, data_dir, output_dir=tmp_path / "output")
    assert predict_tiers(tier_model.tier_model_predict) == {"Free"}
    assert predict_tiers(
        tier_model.tier_model_predict, training_day=date(2025, 9, 22)
    ) == {"Premium"}

    model_store = Dataset(spark, tmp_path / "output" / "provider")
    model_store.write(
        tier_model.get_model_name(),
        model_store[tier_model.get_model_name(date(2025, 9, 22))],
    )
    with pytest.raises(ValueError, match="trained on"):
        tier_model.load_model(model_store)


def test_upsell_targets_are_ranked_in_deciles_and_saved(
    spark, sample_dir, customers, tmp_path
):
    targets_df = tier_model.upsell_targets(spark, sample_dir, output_dir=tmp_path)
    assert_same_rows(
        Dataset(spark, tmp_path / "provider")["upsell_targets"], targets_df
    )
    targets = targets_df.orderBy(
        targets_df.upgrade_score.desc(), "provider_user_id"
    ).toPandas()
    assert list(targets.score_decile) == [
        10 * n // len(targets) + 1 for n in range(len(targets))
    ]
    paid_tier_probs = 1 - compute_mle_probabilities(customers, customers.regular).Free
    probs_by_account = paid_tier_probs[customers.account_tier == "Free"].groupby(
        customers.provider_user_id
    )
    targets = targets.set_index("provider_user_id")
    assert targets.matched_users.to_dict() == probs_by_account.size().to_dict()
    assert (targets.upgrade_score - probs_by_account.mean()).abs().mean() < 0.002


def test_confusion_matrix_matches_reference_model_on_holdout(
    spark, sample_dir, customers
):
    is_test = customers.held_out & customers.regular
    mle_predictions = compute_mle_probabilities(customers, ~customers.held_out)[
        is_test
    ].idxmax(axis=1)
    expected_matrix = pd.crosstab(customers.account_tier[is_test], mle_predictions)
    matrix_rows = evaluation.tier_model_evaluate(spark, sample_dir).collect()
    assert (
        len(matrix_rows) == 9
        and sum(row.predicted_users for row in matrix_rows) == is_test.sum()
    )
    for actual_tier, predicted_tier, tier_users, predicted_users in matrix_rows:
        assert tier_users == expected_matrix.loc[actual_tier].sum()
        assert predicted_users == pytest.approx(
            expected_matrix.loc[actual_tier, predicted_tier], abs=3
        )


def test_holdout_metrics_match_reference_model_for_each_feature_set(
    spark, sample_dir, customers
):
    is_test = customers.held_out & customers.regular
    report = {
        row[0]: row
        for row in evaluation.joint_feature_lift(spark, sample_dir).collect()
    }
    assert report.keys() == evaluation.FEATURE_SETS.keys()
    for name, features in evaluation.FEATURE_SETS.items():
        mle_probs = compute_mle_probabilities(customers, ~customers.held_out, features)[
            is_test
        ]
        expected_metrics = quality(
            mle_probs, customers.account_tier[is_test], floor=0.01
        )
        assert report[name][1:3] == (
            customers.regular.sum() - is_test.sum(),
            is_test.sum(),
        )
        assert report[name][3:] == pytest.approx(expected_metrics, abs=0.004)
    assert report["joint"].accuracy > report["prior"].accuracy + 0.05
