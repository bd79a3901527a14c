"""Tests for language identification, using synthetic languages."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from scenelake.llm import queries
from scenelake.llm.language_id import (
    identify_language,
    count_ngrams,
    train_language_model,
)
from scenelake.llm.sparse_logistic import Ftrl, fit_temperature, softmax
from scenelake.llm.tables import load
from tests.compare import assert_rows
from tests.llm.corpus import (
    make_documents,
    edge_case_pairs,
    random_sentence,
    with_conflicting_columns,
)

# Languages "aa" and "bb" use the same letters in a different order.
SYLLABLES = {
    "aa": ("ka", "to", "mi"),
    "bb": ("ko", "ti", "ma"),
    "cc": ("жу", "ка", "東"),
}
FAST_FTRL = Ftrl(updates=1500)


def make_samples(seeds, n_words):
    languages = list(enumerate(SYLLABLES))
    return [
        (3 * n + i, random_sentence(n, n_words, SYLLABLES[lang]), lang)
        for n in seeds
        for i, lang in languages
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (900, None, "aa"),
        (901, "123", "zz"),
        (None, "kato", "aa"),
        *edge_case_pairs(),
    ]
    return train_language_model(
        with_conflicting_columns(
            make_documents(spark, make_samples(range(60), 8) + invalid_rows)
        ),
        120,
        FAST_FTRL,
    )


def test_ngrams_are_counted_per_text():
    texts = ["abab", "É😀", random_sentence(1, 30_000, ("a", "b")), "x"]
    batches = count_ngrams(pa.array(texts))
    actual = [
        sorted(counts[start:end])
        for offsets, _, counts in batches
        for start, end in zip(offsets, offsets[1:])
    ]
    padded = [f" {text.lower()} " for text in texts]
    expected = [
        Counter(text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1))
        for text in padded
    ]
    assert actual == [sorted(counts.values()) for counts in expected]


def test_identifies_language_of_unseen_documents_from_full_text(spark, model):
    mostly_bb = f"{random_sentence(1, 2000, SYLLABLES['aa'])} {random_sentence(2, 100_000, SYLLABLES['bb'])}"
    rows = [*make_samples(range(100, 130), 5), (1, mostly_bb, "bb")]
    predictions_df = identify_language(
        make_documents(spark, [row[:2] for row in rows]), model
    )
    assert model.languages == list(SYLLABLES)
    assert_rows(
        predictions_df.where("score BETWEEN 0.5 AND 1").drop("score"),
        [(row[0], row[2]) for row in rows],
    )


def test_texts_without_letters_are_undetermined(spark, model):
    pairs = [*edge_case_pairs(), (1, "12 + 3 😀")]
    predictions_df = identify_language(
        with_conflicting_columns(make_documents(spark, pairs)), model
    )
    expected = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in pairs
    ]
    assert_rows(
        predictions_df.selectExpr("doc_id", "lang_pred = 'und' AND score = 0"), expected
    )
    assert identify_language(make_documents(spark, []), model).isEmpty()


def test_handles_single_language_and_empty_training_sets(spark):
    docs_df = make_documents(spark, [(1, "some text", "xx")])
    assert_rows(
        identify_language(docs_df, train_language_model(docs_df, learner=FAST_FTRL)),
        [(1, "xx", 1.0)],
    )
    assert_rows(
        identify_language(docs_df, train_language_model(docs_df.limit(0))),
        [(1, "und", 0.0)],
    )


def test_l1_penalty_removes_uninformative_features():
    rng = np.random.default_rng(0)
    labels = np.arange(300) % 3
    rows = [
        (np.r_[label, rng.choice(np.arange(3, 200), 5, replace=False)], np.ones(6))
        for label in labels
    ]
    dense_weights, sparse_weights = (
        Ftrl(l1=l1, updates=600).fit(rows, labels, (200, 3)) for l1 in (0, 2)
    )
    assert (sparse_weights[:3].argmax(axis=1) == np.arange(3)).all()
    assert dense_weights[3:].all() and np.count_nonzero(sparse_weights[3:]) < 10


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(20_000, 3))
    labels = (softmax(logits).cumsum(axis=1) > rng.random((20_000, 1))).argmax(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_detected_languages_query_is_accurate_and_calibrated_on_held_out_documents(
    spark, data_dir
):
    predictions_df = queries.detected_languages(spark, data_dir).where(
        "held_out AND lang_pred != 'und'"
    )
    labelled_df = predictions_df.join(load(spark, data_dir, "documents"), "doc_id")
    accuracy, confidence = labelled_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(score)"
    ).first()
    assert accuracy >= 0.98 and confidence == pytest.approx(accuracy, abs=0.03)
