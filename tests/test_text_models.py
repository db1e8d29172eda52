"""Test fitted classifiers and LSA components against exact reference fits on the same data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewsurge.models import latent
from reviewsurge.models.batches import ConvergenceError
from reviewsurge.models.term_reports import explain_scores
from reviewsurge.models.text_model import INTERCEPT_TERM, TextModel
from reviewsurge.models.vocabulary import Vocabulary, featurized
from reviewsurge.plans.training import (
    load_model,
    save_model,
    train_classifiers,
    train_text_model,
)
from reviewsurge.queries import bombing, features, scoring, training
from reviewsurge.schema import MODEL_TERMS, TABLES
from tests import brute_force, made_up
from tests.comparison import values
from tests.corpus import Corpus, to_sorted_pandas


def create_labeled_df(spark, texts, labels=None):
    return made_up.create_df(
        spark, made_up.labeled(texts, labels), TABLES["labeled_reviews"]
    )


def test_logistic_regression_converges_to_optimum(spark, corpus):
    fitted = to_sorted_pandas(
        training.train_logistic(spark, corpus.folder), "term"
    ).set_index("term")
    model = fitted.coefficient[[*corpus.tfidf.terms, INTERCEPT_TERM]].to_numpy()
    expected = brute_force.logistic(corpus.matrix, corpus.labels)

    assert len(fitted) == len(model)
    assert fitted.idf[corpus.tfidf.terms].to_numpy() == pytest.approx(corpus.tfidf.idf)
    assert np.isnan(fitted.idf[INTERCEPT_TERM])
    assert brute_force.logistic_objective(
        corpus.matrix, corpus.labels, model
    ) == pytest.approx(
        brute_force.logistic_objective(corpus.matrix, corpus.labels, expected), rel=1e-4
    )


def test_lsa_components_match_full_svd(spark, corpus):
    actual = to_sorted_pandas(
        features.lsa_components(spark, corpus.folder), "component"
    )
    expected, components = brute_force.svd(corpus.matrix, 100)
    variance_ratios = (corpus.matrix @ components).var(axis=0) / corpus.matrix.var(
        axis=0
    ).sum()

    assert actual.component.tolist() == list(range(1, len(expected) + 1))
    assert actual.singular_value.is_monotonic_decreasing
    assert actual.singular_value.to_numpy() == pytest.approx(expected, rel=0.02)
    assert actual.cumulative_variance_ratio.to_numpy() == pytest.approx(
        variance_ratios.cumsum(), rel=0.02
    )
    assert actual.cumulative_variance_ratio.max() <= 1


def test_lsa_vectors_are_orthogonal_projections(spark, corpus):
    actual = to_sorted_pandas(
        features.lsa_vectors(spark, corpus.folder), "recommendationid"
    )
    coordinates = np.stack(actual.coordinates)
    expected = np.zeros(50)
    singular_values = brute_force.svd(corpus.matrix, 50)[0]
    expected[: len(singular_values)] = singular_values
    gram = coordinates.T @ coordinates
    components = np.linalg.lstsq(corpus.matrix, coordinates)[0]

    assert actual.label.tolist() == corpus.labels.tolist()
    assert np.sqrt(np.diag(gram)) == pytest.approx(expected, rel=0.02)
    assert np.allclose(gram, np.diag(np.diag(gram)), atol=1e-6)
    assert np.allclose(corpus.matrix @ components, coordinates, atol=1e-9)


def slogan(slogan_id, length):
    return " ".join(f"slogan{slogan_id}x{i}" for i in range(length))


@pytest.mark.parametrize(
    "pasted",
    [
        [slogan(0, 40)] * 9,
        [
            slogan(slogan_id, 20)
            for slogan_id in range(40)
            for _ in range(3 + slogan_id // 4)
        ],
        [f"spam{i} " * 300 for i in range(600)],
        [slogan(0, 700)] * 300,
    ],
    ids=[
        "one_rare_slogan",
        "many_rare_slogans",
        "frequent_but_weak_spam",
        "one_long_hot_text",
    ],
)
def test_lsa_finds_dominant_components_outside_most_frequent_terms(spark, pasted):
    rng = np.random.default_rng(0)
    common_terms = [f"word{i}" for i in range(2 * latent.HEAD_FEATURES)]
    texts = [" ".join(rng.choice(common_terms, 60)) for _ in range(600)] + pasted
    with featurized(create_labeled_df(spark, texts).repartition(20), []) as (
        vocabulary,
        examples,
    ):
        latent_space = latent.fit_latent_space(examples, len(vocabulary), 30)

    expected = brute_force.svd(brute_force.Tfidf(texts, []).matrix(texts), 30)[0]
    assert latent_space.singular_values == pytest.approx(expected, rel=0.02)


def test_lsa_logistic_regression_scores_match_reference(spark, corpus):
    actual = to_sorted_pandas(
        training.train_lsa_logistic(spark, corpus.folder), "feed_id"
    )
    components = brute_force.svd(corpus.matrix, 100)[1]
    model = brute_force.logistic(corpus.matrix @ components, corpus.labels)
    expected = brute_force.predict_probabilities(
        corpus.tfidf.matrix(corpus.feed.review) @ components, model
    )

    assert actual.feed_id.tolist() == corpus.feed.feed_id.tolist()
    assert np.abs(actual.probability - expected).mean() < 0.02
    assert (actual.prediction == (actual.probability > 0.5)).all()


def test_save_and_restore_preserves_model_scores(spark, corpus):
    actual = to_sorted_pandas(
        training.save_restore_models(spark, corpus.folder), "feed_id"
    )
    feed_matrix = corpus.tfidf.matrix(corpus.feed.review)
    expected = brute_force.predict_probabilities(
        feed_matrix, brute_force.logistic(corpus.matrix, corpus.labels)
    )
    expected_bayes = brute_force.bayes_predictions(
        corpus.matrix, corpus.labels, feed_matrix
    )

    assert np.allclose(
        actual.probability_restored, actual.probability_fitted, rtol=0, atol=1e-12
    )
    assert np.allclose(actual.probability_restored, expected, atol=0.01)
    assert actual.bayes_prediction.tolist() == expected_bayes.tolist()


def test_classifiers_match_reference_on_same_split(spark, corpus):
    actual = to_sorted_pandas(
        training.train_classifiers(spark, corpus.folder), "recommendationid"
    )
    is_train = (actual.split == "train").to_numpy()
    texts = corpus.labeled.review
    labels = corpus.labels[is_train]
    matrix = brute_force.Tfidf(texts[is_train], corpus.stop_words).matrix(texts)
    lsa_matrix = matrix @ brute_force.svd(matrix[is_train], 100)[1]

    def fit_predict_logistic(vectors):
        return (
            brute_force.predict_probabilities(
                vectors, brute_force.logistic(vectors[is_train], labels)
            )
            > 0.5
        )

    def compute_test_f1(model_name):
        return brute_force.f1(
            actual.label[~is_train], actual[f"{model_name}_prediction"][~is_train]
        )

    assert actual.label.tolist() == corpus.labels.tolist()
    assert (actual.logistic_prediction == fit_predict_logistic(matrix)).mean() >= 0.99
    assert (actual.lsa_prediction == fit_predict_logistic(lsa_matrix)).mean() >= 0.95
    expected_bayes = brute_force.bayes_predictions(matrix[is_train], labels, matrix)
    assert actual.bayes_prediction.tolist() == expected_bayes.tolist()
    assert set(actual.best_model) == {
        max(["logistic", "bayes", "lsa"], key=compute_test_f1)
    }


def test_scorecard_f1_exceeds_all_positive_baseline(spark, awkward_tables):
    scorecard = to_sorted_pandas(
        training.classifier_scorecard(spark, awkward_tables), "model"
    )
    all_positive_f1 = 2 / 7

    assert scorecard.model.tolist() == ["bayes", "logistic", "lsa"]
    assert scorecard.f1.min() > all_positive_f1
    assert scorecard.f1[scorecard.chosen].tolist() == [scorecard.f1.max()]

    predictions = to_sorted_pandas(
        training.train_classifiers(spark, awkward_tables), "recommendationid"
    )
    held_out = predictions[predictions.split == "test"]
    for row in scorecard.itertuples():
        predicted = held_out[f"{row.model}_prediction"]
        assert row.precision == pytest.approx(held_out.label[predicted == 1].mean())
        assert row.recall == pytest.approx(predicted[held_out.label == 1].mean())


def test_grouped_and_stratified_cv_scores_are_out_of_fold(spark, awkward_tables):
    corpus = Corpus(awkward_tables)
    actual = to_sorted_pandas(
        training.unseen_game_scores(spark, awkward_tables), "recommendationid"
    )
    texts = corpus.labeled.review
    labels = corpus.labels

    assert actual.groupby("game").game_fold.nunique().max() == 1
    assert (
        np.ptp(np.bincount(actual.groupby("game").game_fold.first(), minlength=5)) <= 1
    )
    assert all(
        np.ptp(np.bincount(actual.row_fold[labels == label])) <= 1 for label in (0, 1)
    )
    for prefix, folds in [("unseen", actual.game_fold), ("baseline", actual.row_fold)]:
        probs = actual[f"{prefix}_probability"]
        for is_test in ((folds == fold).to_numpy() for fold in range(5)):
            matrix = brute_force.Tfidf(texts[~is_test], corpus.stop_words).matrix(texts)
            model = brute_force.logistic(matrix[~is_test], labels[~is_test])
            assert np.allclose(
                probs[is_test],
                brute_force.predict_probabilities(matrix[is_test], model),
                0,
                0.01,
            )
        assert np.allclose(actual[f"{prefix}_f1"], brute_force.f1(labels, probs > 0.5))


def test_example_reviews_include_scores_and_top_terms(spark, tmp_path):
    texts = [
        None,
        " \n",
        "unknown",
        "refund scam great",
        "fun",
        " ".join(made_up.NEGATIVE_WORDS),
    ]
    model_terms = made_up.make_edge_case_rows()["model_terms"]
    tables = {
        "labeled_reviews": made_up.labeled(texts, [0, 0, 0, 1, 1, 1]),
        "model_terms": model_terms,
    }
    actual = scoring.score_example_reviews(
        spark, made_up.write_tables(tmp_path, tables)
    ).collect()

    assert sorted(row.position for row in actual) == [1, 1, 2, 2, 3, 3]
    for row in actual:
        matched_terms = [
            term
            for term in model_terms
            if term["term"] in brute_force.terms(row.review or "")
        ]
        l2_norm = np.linalg.norm([term["idf"] for term in matched_terms])
        contributions = {
            term["term"]: term["idf"] * term["logistic_weight"] / l2_norm
            for term in matched_terms
        }
        expected_probability = pytest.approx(
            1 / (1 + np.exp(0.8 - sum(contributions.values())))
        )
        assert row.probability == (
            expected_probability if (row.review or "").strip() else None
        )
        assert (
            row.bombing_terms
            == sorted(contributions, key=lambda term: (-contributions[term], term))[:10]
        )
        assert (
            row.normal_terms
            == sorted(contributions, key=lambda term: (contributions[term], term))[:10]
        )
        assert row.normal_contributions == pytest.approx(
            [contributions[term] for term in row.normal_terms]
        )


def test_lsa_raises_when_not_converged(spark):
    with featurized(create_labeled_df(spark, ["great fun", "refund"]), []) as (
        vocabulary,
        examples,
    ):
        with pytest.raises(ConvergenceError, match="after 1 passes"):
            latent.fit_latent_space(examples, len(vocabulary), 2, max_passes=1)


def test_end_to_end_scoring_uses_model_fitted_on_train_split(spark, corpus):
    actual = to_sorted_pandas(
        training.train_and_score_reviews(spark, corpus.folder), "recommendationid"
    )
    expected = corpus.sql(f"{bombing.LABEL_REVIEWS_SQL} ORDER BY recommendationid")
    is_train = (actual.role == "train").to_numpy()
    n_bombing = expected.label.sum()
    n_sampled = min(6 * n_bombing, len(expected))
    matrix = brute_force.Tfidf(expected.review[is_train], corpus.stop_words).matrix(
        expected.review
    )
    model = brute_force.logistic(matrix[is_train], expected.label[is_train].to_numpy())

    assert actual[["game", "day", "label"]].equals(expected[["game", "day", "label"]])
    assert set(actual.role[actual.label == 1]) == {"train", "test"}
    assert (actual.role != "unused").sum() == n_sampled
    assert (actual.role == "test").sum() == -(-n_sampled // 5)
    assert np.allclose(
        actual.probability, brute_force.predict_probabilities(matrix, model), atol=0.01
    )


def test_held_out_texts_do_not_leak_into_saved_model(spark, workspace):
    texts = [f"{'refund' if i % 2 else 'great'} only{i}" for i in range(20)]
    labeled_df = create_labeled_df(spark, texts, [i % 2 for i in range(20)])
    result_df = train_classifiers(labeled_df, [], workspace)
    train_ids = values(result_df.where("split = 'train'"), "recommendationid")

    saved_terms = set(load_model(workspace).vocabulary.terms.to_pylist())
    assert saved_terms == {
        "refund",
        "great",
        *(f"only{review_id}" for review_id in train_ids),
    }
    assert workspace.load("training/classification_reports").count() == 3 * 4
    confusion_df = workspace.load("training/confusion_matrices").where(
        "model = 'logistic'"
    )
    assert values(confusion_df, "label", "prediction", "n_reviews") == [
        (0, 0, 2),
        (0, 1, 0),
        (1, 0, 0),
        (1, 1, 2),
    ]


def test_training_accepts_custom_term_and_component_counts(spark, workspace):
    labeled_df = create_labeled_df(
        spark, ["refund refund now", "great great fun"] * 5, [1, 0] * 5
    )
    train_classifiers(labeled_df, [], workspace, n_terms=2, n_components=1)
    assert load_model(workspace).vocabulary.terms.to_pylist() == ["great", "refund"]


@pytest.mark.parametrize(
    "query",
    [
        training.train_logistic,
        training.train_lsa_logistic,
        training.save_restore_models,
    ],
)
def test_logistic_queries_return_empty_for_single_class(spark, tmp_path, query):
    tables = {
        "labeled_reviews": made_up.labeled(["great fun", "fun story"]),
        "review_feed": made_up.make_feed_rows([made_up.review()]),
    }
    assert query(spark, made_up.write_tables(tmp_path, tables)).isEmpty()


def test_single_class_is_predicted_without_overwriting_saved_model(spark, workspace):
    save_model(
        train_text_model(create_labeled_df(spark, ["calm", "angry"], [0, 1]), []),
        workspace,
    )
    all_bombing_df = create_labeled_df(spark, ["fun", "more fun"] * 3, [1] * 6)
    result_df = train_classifiers(all_bombing_df, [], workspace)

    assert values(result_df, "logistic_prediction", "lsa_prediction") == [(1, 1)] * 6
    assert load_model(workspace).vocabulary.terms.to_pylist() == ["angry", "calm"]


@pytest.mark.parametrize(
    "texts", [[], ["?", "", "x", "\n", "!", "a b"]], ids=["empty", "wordless"]
)
def test_training_handles_empty_vocabulary(spark, tmp_path, texts):
    labeled_rows = made_up.labeled(texts, [0, 1] * (len(texts) // 2))
    folder = made_up.write_tables(tmp_path, {"labeled_reviews": labeled_rows})

    assert features.lsa_components(spark, folder).isEmpty()
    assert values(features.lsa_vectors(spark, folder), "coordinates") == [
        [0.0] * 50
    ] * len(texts)
    predictions = values(
        training.train_classifiers(spark, folder), "logistic_prediction"
    )
    assert predictions == [0] * len(texts)


def test_end_to_end_scoring_returns_null_probabilities_without_bombing(spark, tmp_path):
    folder = made_up.write_tables(
        tmp_path, {"raw_reviews": made_up.history("Calm", [(2, 0)])}
    )
    scored_df = training.train_and_score_reviews(spark, folder)
    assert (
        values(scored_df, "label", "role", "probability") == [(0, "unused", None)] * 2
    )


def test_vocabulary_cutoff_breaks_ties_lexicographically(spark):
    reviews_df = create_labeled_df(spark, ["zz zz the the the bb", "éa aa", None])
    assert Vocabulary.fit(reviews_df, ["the"], size=3).terms.to_pylist() == [
        "zz",
        "aa",
        "bb",
    ]


def test_contributions_and_intercept_sum_to_logit(spark):
    reviews_df = create_labeled_df(
        spark, ["refund scam", "great great fun", "fun, no refund"], [1, 0, 0]
    )
    model = train_text_model(reviews_df, [])
    contributions_df = explain_scores(reviews_df, model, "recommendationid").where(
        "side = 'bombing'"
    )
    totals_df = contributions_df.groupBy("recommendationid").agg(
        F.sum("contribution").alias("total")
    )

    logits = (
        to_sorted_pandas(totals_df, "recommendationid").total + model.logistic.intercept
    )
    predictions = to_sorted_pandas(model.predict(reviews_df), "recommendationid")
    assert np.allclose(predictions.probability, 1 / (1 + np.exp(-logits)))


def test_stored_terms_that_are_invalid_tokens_never_match(spark):
    weights = {"idf": 1.0, "logistic_weight": 1.0, "bayes_weight": 1.0}
    model_terms = [
        {"term": term, **weights} for term in ("", "x", "two words", "don't", "fun")
    ]
    model = TextModel.from_frame(
        made_up.create_df(spark, model_terms, MODEL_TERMS), intercept=0.0
    )
    assert values(
        model.predict(create_labeled_df(spark, [" x, two words don't "])), "n_terms"
    ) == [0]


def test_loading_rejects_oversized_and_incomplete_models(spark):
    model_terms_df = made_up.create_df(
        spark, [{"term": "aa"}, {"term": "bb"}], MODEL_TERMS
    )
    with pytest.raises(ValueError, match="more than 1 terms"):
        TextModel.from_frame(model_terms_df, 0.0, max_terms=1)
    with pytest.raises(ValueError, match="intercept"):
        TextModel.from_frame(model_terms_df)
