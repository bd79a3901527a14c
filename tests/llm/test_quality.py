import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from scenelake.llm import dataflow, queries
from scenelake.llm.quality import evaluate_quality, text_statistics
from scenelake.llm.robust_covariance import (
    chi_square_quantile,
    estimate_robust_covariance,
)
from scenelake.llm.tables import load
from tests.compare import assert_rows
from tests.llm import bruteforce
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    edge_case_pairs,
    random_words,
    random_sentence,
    load_text_pairs,
    with_conflicting_columns,
)
from tests.rows import make_df


def test_text_statistics_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        "".join(
            rng.choices(["a", "b", "é#", "😀", " ", " ", "\n", "\r\n", "\u00a0"], k=n)
        )
        for n in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x\n \nx\n \nx ",
        random_sentence(1, 50_000, ("a", "b")) * 2,
    ]
    stats_df = make_documents(spark, enumerate(texts)).select(
        "doc_id", text_statistics(F.col("text"))
    )
    expected = [
        (doc_id, *bruteforce.text_statistics(text)) for doc_id, text in enumerate(texts)
    ]
    assert_rows(stats_df.select(stats_df.columns[:6]), expected)


def test_chi_square_quantiles_match_reference_values():
    actual = [
        chi_square_quantile(0.95, 1),
        chi_square_quantile(0.5, 2),
        chi_square_quantile(0.975, 7),
    ]
    assert actual == pytest.approx([3.8415, 1.3863, 16.0128], abs=1e-4)


def test_robust_covariance_ignores_outlier_cluster(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.9, 0], [0.9, 1, 0], [0, 0, 4]])
    rows = []
    for scope, center in (("near", 0), ("far", 50)):
        outliers = rng.normal([4, -4, 0], 0.5, (900, 3))
        points = np.vstack(
            [rng.multivariate_normal([0, 0, 0], covariance, 4000), outliers]
        )
        rows += [
            {"scope": scope, "x": x} for x in ((points + center) * 64).round() / 64
        ]
    estimates = estimate_robust_covariance(
        make_df(spark, "scope string, x array<double>", rows), [0.01] * 3
    ).collect()
    assert len(estimates) == 2
    for scope, center, precision in estimates:
        assert center == pytest.approx([50 * (scope == "far")] * 3, abs=0.1)
        assert np.linalg.inv(np.reshape(precision, (3, 3))) == pytest.approx(
            covariance, rel=0.1, abs=0.1
        )


def test_quality_is_evaluated_per_language_and_source(spark, monkeypatch):
    def make_table_text(seed):
        return " | ".join(random_words(seed, 60))

    rows = [(n, random_sentence(n, 60 + n % 50), "en", "prose") for n in range(100)]
    rows += [(100 + n, make_table_text(n), None, None) for n in range(100)]
    outliers = [
        (200, make_table_text(1), "en", "prose"),
        (201, random_sentence(1, 80), None, None),
    ]
    outliers.append((202, make_table_text(2), "en", "tiny"))
    duplicates = [
        (300 + n, random_sentence(5, 90).upper(), "en", "prose") for n in range(400)
    ]
    docs = with_conflicting_columns(
        make_documents(
            spark,
            [
                *rows,
                *outliers,
                *duplicates,
                (203, random_sentence(7, 70), "en", "tiny"),
            ],
        )
    )
    quality_df = evaluate_quality(docs)
    assert_rows(
        quality_df.where("kept").select("doc_id"), [(n,) for n in (*range(200), 203)]
    )

    monkeypatch.setattr(dataflow, "MAX_LOOKUP_ROWS", 0)
    assert_rows(evaluate_quality(docs.repartition(7)), quality_df.collect())


def test_small_groups_fall_back_to_fixed_rules(spark):
    half_repeated_words = [f"w{n}" for n in range(50)] + ["r", "s", "t", "u", "v"] * 10
    word_lists = [
        half_repeated_words[:49],
        half_repeated_words[:50],
        half_repeated_words,
        [*half_repeated_words, "r"],
    ]
    pairs = [*enumerate(map(" ".join, word_lists)), *edge_case_pairs()]
    quality_df = evaluate_quality(make_documents(spark, pairs)).select(
        "doc_id", "base_failed", "kept", "distance"
    )
    assert_rows(
        quality_df,
        [(doc_id, doc_id not in (1, 2), doc_id in (1, 2), None) for doc_id, _ in pairs],
    )
    assert evaluate_quality(make_documents(spark, [])).isEmpty()


def test_quality_query_matches_brute_force_and_labels(spark, data_dir):
    quality_df = queries.quality_verdicts(spark, data_dir)
    expected = [
        (doc_id, *bruteforce.text_statistics(text))
        for doc_id, text in load_text_pairs(data_dir)
    ]
    assert_rows(quality_df.select(quality_df.columns[:6]), expected)
    labeled_df = quality_df.where("NOT base_failed").join(
        load(spark, data_dir, "labels"), "doc_id"
    )
    pass_rate_by_label = dict(
        labeled_df.groupBy("quality").agg(F.expr("avg(int(kept))")).collect()
    )
    assert pass_rate_by_label[1] >= 0.98 and pass_rate_by_label[0] <= 0.05
