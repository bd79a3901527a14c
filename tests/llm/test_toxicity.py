"""The insults in this module are synthetic test data, some in an invented language."""

import math
import random

import pytest

from scenelake.llm import queries
from scenelake.llm.tables import load
from scenelake.llm.toxicity import Lexicon, drop_toxic, learn_lexicon, score_toxicity
from tests.compare import assert_rows, physical_plan
from tests.llm.corpus import (
    make_documents,
    edge_case_pairs,
    random_words,
    random_sentence,
    with_conflicting_columns,
)
from tests.rows import make_df


@pytest.mark.parametrize(
    "text, term",
    [
        ("you IDIOT!", "idiot*"),
        ("1d10ts", "idiot*"),
        ("id!ot", "idiot*"),
        ("іdіоt", "idiot*"),
        ("ｉｄｉｏｔ", "idiot*"),
        ("id\u200bi\u00adot", "idiot*"),
        ("so $tupid", "stupid"),
        ("stupid$$$ STUPID!!", "stupid"),
        ("«1oser»", "loser"),
        ("shut,\n up", "shut up"),
    ],
)
def test_matches_obfuscated_terms(text, term):
    assert list(Lexicon().rates(text)) == [term]


@pytest.mark.parametrize(
    "text",
    [
        "closer",
        "oxymoron",
        "scumble",
        "pond scum",
        "Knee-jerk",
        "shitake",
        "idiot-proof",
    ],
)
def test_ignores_partial_words_and_exception_phrases(text):
    assert Lexicon().rates(text) == {}


def test_exception_phrase_only_suppresses_matches_within_its_span():
    assert Lexicon().rates("scum pond scum scum") == {"scum": 100 * 2 / 54}


def test_score_depends_on_weight_and_length_without_truncating_text(spark):
    lexicon = Lexicon({"grr": 0.5, "very bad": 2.0}, [])
    pairs = [
        (1, f"{random_sentence(1, 47)} grr very bad"),
        (2, f"{random_sentence(2, 199_949)} grr"),
    ]
    scores_df = score_toxicity(make_documents(spark, pairs), lexicon)
    expected = [
        (1, 1 - math.exp(-2.5), True, ["grr", "very bad"]),
        (2, 1 - math.exp(-0.5 / 2000), False, ["grr"]),
    ]
    assert_rows(scores_df, expected)


def test_edge_case_rows_score_zero_and_are_retained(spark):
    docs = with_conflicting_columns(
        make_documents(spark, [*edge_case_pairs(), (1, "idiot")])
    )
    expected = [(doc_id, 0.0, False, []) for doc_id, _ in edge_case_pairs()]
    assert_rows(score_toxicity(docs, Lexicon()).where("NOT toxic"), expected)
    assert_rows(
        drop_toxic(docs, Lexicon()), docs.where("doc_id IS DISTINCT FROM 1").collect()
    )
    assert drop_toxic(docs, Lexicon({}, [])).count() == docs.count()
    assert score_toxicity(make_documents(spark, []), Lexicon()).isEmpty()


def make_labels(spark, pairs):
    return make_df(
        spark,
        "doc_id bigint, toxic int",
        ({"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in pairs),
    )


def test_learns_new_words_and_stems_and_downweights_benign_terms(spark):
    rng, pairs = random.Random(0), []
    for doc_id in range(600):
        toxic_terms = [
            "blorg",
            f"snarf{rng.choice('abcdefghijk')}{rng.choice('abcdefghijk')}",
        ]
        extra_words = [rng.choice(toxic_terms)] * 2 if doc_id % 6 == 0 else ["jerk"]
        pairs.append((doc_id, " ".join(random_words(doc_id, 80) + extra_words)))
    labels_df = make_labels(
        spark,
        [(n, int(n % 6 == 0)) for n in range(600)]
        + [(None, 1), (1000, 1), (1004, None)],
    )
    lexicon = learn_lexicon(
        with_conflicting_columns(make_documents(spark, pairs + edge_case_pairs())),
        with_conflicting_columns(labels_df),
    )

    def score_with(*extra_words):
        return lexicon.score(
            lexicon.rates(" ".join([*random_words(9999, 80), *extra_words]))
        )

    assert (
        min(
            score_with("bl0rg", "blorg"),
            score_with("snarfzz", "snarfyy"),
            score_with("idiot", "idiot"),
        )
        > 0.6
    )
    assert max(score_with(), score_with("jerk")) < 0.1


def test_does_not_learn_stem_from_single_word(spark):
    insults = ["pathetic", "worthless", "idiot"]
    pairs = [
        (n, " ".join(random_words(n, 80) + [insults[n // 6 % 3]] * 2 * (n % 6 == 0)))
        for n in range(600)
    ]
    lexicon = learn_lexicon(
        make_documents(spark, pairs),
        make_labels(spark, [(n, int(n % 6 == 0)) for n in range(600)]),
    )
    assert lexicon.rates("this path is worth an idiom") == {}
    assert all(
        lexicon.score(lexicon.rates(f"{random_sentence(9999, 80)} {word} {word}")) > 0.6
        for word in insults
    )


def test_returns_initial_lexicon_when_label_class_is_missing(spark):
    initial_lexicon = Lexicon()
    docs = make_documents(spark, [(1, "some words")])
    assert (
        learn_lexicon(docs, make_labels(spark, []), initial_lexicon) is initial_lexicon
    )
    assert (
        learn_lexicon(docs, make_labels(spark, [(1, 1)]), initial_lexicon)
        is initial_lexicon
    )


def test_classifies_held_out_documents_accurately_without_shuffle(spark, data_dir):
    scores_df = queries.toxicity_scores(spark, data_dir)
    assert (
        "Exchange" not in physical_plan(scores_df)
        and physical_plan(scores_df).count("ArrowEvalPython") == 1
    )
    held_out_df = scores_df.where("held_out").join(
        load(spark, data_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] >= 0.85 and positive_rate_by_label[0] <= 0.04
