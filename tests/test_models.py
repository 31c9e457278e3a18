"""Tests that evaluate the models on held-out data or against a NumPy reference fit."""

import itertools
import random

import numpy as np
import pytest

from reviewprep.models import helpfulness, readable
from reviewprep.models.logistic import LogisticModel
from reviewprep.models.marketplace import fill_marketplace_from_language
from reviewprep.models.readable import INTERPRETABLE_FEATURES
from reviewprep.operators.joins import JoinSide
from reviewprep.plans.preparation import prepare
from reviewprep.queries import models, preparation_sql, streams, streams_sql
from reviewprep.session import session_settings
from reviewprep.sources.tables import read_reviews_and_lookups
from tests import brute_force
from tests.support import (
    assert_same_rows,
    data_dir,
    frame,
    review,
    make_reviews_df,
    run_sql,
    small_lookups,
    collect_tuples,
)


def _features(pdf):
    return pdf[list(INTERPRETABLE_FEATURES)].fillna(0).to_numpy(float)


def _load_features_and_labels(tables_dir, split):
    pdf = run_sql(preparation_sql.PREPARE_LABELLED_TABLE, tables_dir).to_pandas()
    pdf = pdf[(pdf.split == split) & pdf.helpful.notna()]
    return _features(pdf), pdf.helpful.to_numpy(float)


def _mean_loss(weights, features, labels):
    log_odds = weights[0] + features @ weights[1:]
    return float(np.mean(np.logaddexp(0, log_odds) - labels * log_odds))


def test_weights_match_reference_optimum(spark, tables):
    weights = brute_force.logistic_weights(
        *_load_features_and_labels(tables, "train"), 0.001
    )
    assert_same_rows(
        models.helpfulness_feature_weights(spark, tables),
        zip(["intercept", *INTERPRETABLE_FEATURES], weights.tolist()),
        tolerance=1e-6,
    )


def test_tuning_saves_model_with_lowest_validation_loss(spark, tables, tmp_path):
    train = _load_features_and_labels(tables, "train")
    validation = _load_features_and_labels(tables, "validation")
    weights = {e: brute_force.logistic_weights(*train, 10.0**e) for e in range(-4, 1)}
    losses = {
        e: (_mean_loss(w, *train), _mean_loss(w, *validation))
        for e, w in weights.items()
    }
    best_exponent = min(losses, key=lambda exponent: losses[exponent][1])
    assert_same_rows(
        readable.tune_penalty(*read_reviews_and_lookups(spark, tables), str(tmp_path)),
        [
            (exponent, *losses[exponent], exponent == best_exponent)
            for exponent in losses
        ],
        tolerance=1e-7,
    )
    saved_model = LogisticModel.load(spark, str(tmp_path))
    assert list(saved_model.weights.values()) == pytest.approx(
        weights[best_exponent], abs=1e-6
    )


def test_tuning_saves_no_model_with_single_class_or_no_validation_data(spark, tmp_path):
    path = tmp_path / "model"
    lookups = small_lookups(spark)
    single_class_df = make_reviews_df(
        spark, [review(), review(helpful=False, split="validation")]
    )
    assert readable.tune_penalty(single_class_df, lookups, str(path)).isEmpty()
    train_only_df = make_reviews_df(spark, [review(), review(helpful=False)])
    assert_same_rows(
        readable.tune_penalty(train_only_df, lookups, str(path), exponents=[0]),
        [(0, float(np.log(2)), None, False)],
    )
    assert not path.exists()


def test_streaming_scores_use_model_and_statistics_from_train_split(spark, odd_tables):
    weights = brute_force.logistic_weights(
        *_load_features_and_labels(odd_tables, "train"), 0.001
    )
    prepared = run_sql(streams_sql.STREAM_PREPARE_REVIEWS, odd_tables)
    scores = 1 / (
        1 + np.exp(-weights[0] - _features(prepared.to_pandas()) @ weights[1:])
    )
    assert_same_rows(
        streams.stream_score_helpfulness(spark, odd_tables),
        [
            (*row[:3], score)
            for row, score in zip(collect_tuples(prepared), scores.tolist())
        ],
        tolerance=1e-6,
    )


def test_classifier_beats_length_baseline_and_scores_match_after_reload(
    spark, tmp_path
):
    reviews_df, lookups = read_reviews_and_lookups(spark, data_dir("sf0.01"))
    predictions = helpfulness.classify_reviews(reviews_df, lookups, str(tmp_path))
    validation_pdf = predictions.where(
        "split = 'validation' AND helpful IS NOT NULL"
    ).toPandas()
    model_auc = brute_force.area_under_roc(
        validation_pdf.probability, validation_pdf.helpful
    )
    length_auc = brute_force.area_under_roc(
        validation_pdf.body_chars, validation_pdf.helpful
    )
    assert model_auc > length_auc + 0.06

    saved_model = helpfulness.HelpfulnessClassifier.load(spark, f"{tmp_path}/model")
    rescored = saved_model.score(
        prepare(reviews_df, lookups).where("split <> 'train'").drop("_c0")
    )
    columns = ["split", "product_id", "probability", "predicted"]
    assert_same_rows(rescored.select(columns), predictions.select(columns))


def test_evaluation_includes_per_marketplace_and_overall_metrics(spark):
    rows = models.evaluate_helpfulness(spark, data_dir("sf0.01")).collect()
    (overall,) = [row for row in rows if row.marketplace_id is None]
    assert sum(row.n_reviews for row in rows) == 2 * overall.n_reviews
    assert overall.model_auc > overall.length_auc + 0.06
    assert overall.accuracy > 0.65


def test_classifier_scores_all_edge_case_rows(spark, odd_tables):
    predictions = models.classify_helpfulness(spark, odd_tables)
    expected = f"""
        SELECT split, _c0, product_id, helpful, length(review_body)
        FROM ({preparation_sql.PREPARE_LABELLED_TABLE}) WHERE split <> 'train'"""
    assert_same_rows(
        predictions.drop("probability", "predicted"), run_sql(expected, odd_tables)
    )
    for row in predictions.collect():
        assert 0 <= row.probability <= 1 and row.predicted == (row.probability >= 0.5)


def test_classifier_returns_neutral_probability_for_single_class_training_data(
    spark, tmp_path
):
    df = make_reviews_df(spark, [review(), review(split="test", helpful=False)])
    predictions = helpfulness.classify_reviews(df, small_lookups(spark), str(tmp_path))
    assert_same_rows(predictions.select("probability"), [(0.5,)])


def test_metrics_match_pairwise_brute_force(spark):
    rng = random.Random(6)
    rows = [
        (
            rng.choice([1, 1, 2]),
            rng.choice([True, False]),
            round(rng.random(), 2),
            rng.randrange(9),
        )
        for _ in range(500)
    ] + [(3, True, 0.5, 1)]
    expected = []
    for marketplace_id in (None, 1, 2, 3):
        _, labels, scores, lengths = zip(
            *[row for row in rows if marketplace_id in (None, row[0])]
        )
        outcomes = [(score >= 0.5, label) for score, label in zip(scores, labels)]
        tp_fp_counts = outcomes.count((True, True)), outcomes.count((True, False))
        accuracy = sum(predicted == label for predicted, label in outcomes) / len(
            outcomes
        )
        aucs = [
            brute_force.area_under_roc(predictor, labels)
            for predictor in (scores, lengths)
        ]
        expected.append(
            (marketplace_id, len(labels), sum(labels), *tp_fp_counts, accuracy, *aucs)
        )
    schema = "marketplace_id long, helpful boolean, probability double, body_chars int"
    scored_df = frame(spark, schema, [*rows, (4, None, 0.9, 1)])
    scored_df = scored_df.withColumn("predicted", scored_df.probability >= 0.5)
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_settings(spark, no_coalesce_conf):
        assert_same_rows(helpfulness.evaluate_predictions(scored_df), expected)
    assert helpfulness.evaluate_predictions(
        scored_df.where("helpful IS NULL")
    ).isEmpty()


def test_predicts_marketplace_from_language_on_held_out_reviews(spark):
    pdf = models.marketplace_from_language(spark, data_dir("sf0.001")).toPandas()
    held_out_pdf = pdf[
        (pdf.split != "train") & pdf.marketplace_id.isin([1, 2, 3])
    ].dropna()
    assert len(held_out_pdf) > 150
    assert (held_out_pdf.predicted_id == held_out_pdf.marketplace_id).mean() > 0.9


def test_predicts_only_named_marketplaces_and_imputes_only_nulls(spark):
    cases = [
        ("train", 1, "the lamp is good", 1, 1),
        ("train", 2, "die Lampe ist gut", 2, 2),
        *[
            ("train", unnamed_id, "sehr gut", 2, unnamed_id)
            for unnamed_id in (0, 0, 3, 3, 9, 9)
        ],
        ("test", None, "<p>GUT!</p>", 2, 2),
        ("test", 2, "good", 1, 2),
        ("test", None, "<good> 42 日本", None, None),
        ("test", 1, None, None, 1),
    ]
    df = make_reviews_df(
        spark,
        [
            review(split=s, marketplace_id=m, review_body=body)
            for s, m, body, *_ in cases
        ],
    )
    marketplaces = small_lookups(spark).marketplaces
    columns = ["split", "marketplace_id", "review_body", "predicted_id", "filled_id"]
    assert_same_rows(
        fill_marketplace_from_language(df, marketplaces).select(columns), cases
    )
    untrained_df = fill_marketplace_from_language(
        df.where("split = 'test'"), marketplaces
    )
    assert_same_rows(untrained_df.select("predicted_id"), [(None,)] * 4)


def test_classifies_two_hundred_marketplaces(spark):
    words = ["".join(letters) for letters in itertools.product("abcdef", repeat=3)][
        :200
    ]
    rows = [
        review(marketplace_id=n, review_body=f"{w} x{w} y{w}")
        for n, w in enumerate(words)
    ]
    lookup_df = frame(
        spark, "marketplace_id long, marketplace string", enumerate(words)
    )
    filled_df = fill_marketplace_from_language(
        make_reviews_df(spark, rows), JoinSide.stored(lookup_df)
    )
    assert_same_rows(
        filled_df.select("marketplace_id", "predicted_id"), [(n, n) for n in range(200)]
    )
