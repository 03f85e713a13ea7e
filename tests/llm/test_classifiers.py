"""Tests for the quality and language classifiers, including accuracy on held-out data."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, least, lit, when

from assaylake.llm import queries
from assaylake.llm.language_id import identify_languages, train_language_model
from assaylake.llm.quality import (
    FourierFeatures,
    fit_isotonic,
    score_quality,
    train_quality_model,
)
from assaylake.llm.sampling import collect_training_sample
from assaylake.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.helpers import collect_dicts, make_df, get_query_plan, collect_sorted_tuples
from tests.llm.corpus import (
    DOCS_SCHEMA,
    SCHEMAS,
    SYLLABLES,
    make_low_quality_text,
    prose,
)


def test_balanced_sample_is_bounded_deterministic_and_keeps_rare_classes(spark):
    id_col = col("id")
    label_col = (
        when(id_col < 3, "rare").when(id_col < 1000, "middling").otherwise("common")
    )
    df = spark.range(30_000).select(
        label_col.alias("kind"), least(id_col, lit(20_000)).alias("n")
    )
    sample = collect_training_sample(df, 203, balance="kind")
    labels = sample["kind"].to_pylist()
    assert len(set(sample["n"].to_pylist())) == 203
    assert labels.count("rare") == 3 and 75 < labels.count("middling") < 125
    assert collect_training_sample(df.repartition(3), 203, balance="kind") == sample


def test_text_statistics_match_hand_computed_values():
    _, text_stats, empty_stats = compute_text_statistics(
        pa.array(["a", "a a\nBC #1\na a", ""])
    )
    stats = dict(zip(STATISTICS, text_stats))
    char_ratios = [
        stats[name] for name in ("capitals", "digits", "symbols", "white_space")
    ]
    assert char_ratios == pytest.approx([2 / 14, 1 / 14, 1 / 14, 5 / 14])
    assert stats["repeated_words"] == stats["commonest_word"] == 3 / 6
    assert (stats["words_like_the_last"], stats["repeated_word_pairs"]) == (
        2 / 6,
        1 / 6,
    )
    assert (stats["words_opening_with_a_mark"], stats["repeated_lines"]) == (
        1 / 6,
        1 / 3,
    )
    assert not empty_stats.any()


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    scales = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(scales, 20_000, seed=0)(points)
    kernel = np.exp(-np.square((points[:, None] - points) / scales).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_isotonic_regression_pools_by_weight():
    fitted = fit_isotonic(np.array([0, 1, 0, 1, 2]), np.array([1, 1, 3, 2, 2]))
    assert fitted.tolist() == [0, 0.25, 0.25, 0.5, 1]


def test_distributed_training_matches_ridge_solution(spark):
    texts = [
        prose(n, 30 + n) if n % 4 else make_low_quality_text(n, 30 + n)
        for n in range(120)
    ]
    labels = np.array([n % 4 != 0 for n in range(120)], int)
    docs_df = make_df(spark, DOCS_SCHEMA, list(enumerate(texts))).repartition(5)
    labels_df = make_df(spark, SCHEMAS["labels"], list(enumerate(labels.tolist())))
    model = train_quality_model(docs_df, labels_df, n_features=64, ridge=0.5)

    features = model.features(compute_text_statistics(pa.array(texts)))
    residuals = labels - features @ model.weights
    assert features.T @ residuals == pytest.approx(0.5 * model.weights)
    held_out_scores = model.score(
        pa.array([prose(-1, 80), *(make_low_quality_text(-n, 80) for n in (1, 2, 3))])
    ).to_pylist()
    assert held_out_scores[0] > 0.9 and max(held_out_scores[1:]) < 0.1


def test_models_return_defaults_without_training_examples(spark):
    docs_df = make_df(
        spark, f"{DOCS_SCHEMA}, lang string", [(1, "words", None), (2, "123", "aa")]
    )
    scored_df = score_quality(
        docs_df, train_quality_model(docs_df, make_df(spark, SCHEMAS["labels"], []))
    )
    assert collect_sorted_tuples(scored_df, "score") == [(0.5,)] * 2
    languages_df = identify_languages(docs_df, train_language_model(docs_df))
    assert collect_sorted_tuples(languages_df, "lang_pred", "score") == [("und", 0)] * 2
    assert "Exchange" not in get_query_plan(scored_df) + get_query_plan(languages_df)


def test_models_train_on_single_example(spark):
    docs_df = make_df(
        spark, f"{DOCS_SCHEMA}, lang string", [(1, "a", "aa"), (2, "other words", None)]
    )
    model = train_quality_model(docs_df, make_df(spark, SCHEMAS["labels"], [(1, 1)]))
    assert collect_sorted_tuples(score_quality(docs_df, model), "score") == [(1,)] * 2
    languages_df = identify_languages(docs_df, train_language_model(docs_df))
    assert collect_sorted_tuples(languages_df, "lang_pred", "score") == [("aa", 1)] * 2


def test_identifies_word_level_language_spans_in_code_switched_text(spark):
    examples = [(n, prose(n, 100, lang), lang) for n in range(20) for lang in SYLLABLES]
    model = train_language_model(
        make_df(spark, f"{DOCS_SCHEMA}, lang string", examples)
    )
    segments = [
        ("bb", prose(-1, 10, "bb")),
        ("cc", prose(-2, 30, "cc")),
        ("aa", prose(-3, 10)),
    ]
    text = " 42 ".join(segment for _, segment in segments)

    (row,) = collect_dicts(
        identify_languages(make_df(spark, DOCS_SCHEMA, [(1, text)]), model)
    )
    assert [
        (span["lang"], text[span["start"] : span["end"]]) for span in row["lang_spans"]
    ] == segments
    assert (row["lang_pred"], row["score"]) == ("cc", pytest.approx(0.6, abs=0.02))


@pytest.mark.parametrize(
    ("query", "table", "guess", "truth"),
    [
        (queries.quality_scores, "labels", "predicted", "quality"),
        (queries.document_languages, "documents", "lang_pred", "lang"),
    ],
)
def test_held_out_accuracy(spark, data_root, query, table, guess, truth):
    data_dir = f"{data_root}/sf0.01"
    held_out_df = query(spark, data_dir).filter("held_out")
    eval_df = held_out_df.join(queries.load(spark, data_dir, table), "doc_id")
    assert eval_df.agg(avg((col(guess) == col(truth)).cast("int"))).first()[0] >= 0.97
