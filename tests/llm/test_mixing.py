import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from scenelake.llm import dataflow, queries
from scenelake.llm.mixing import Level, MixtureConfig, mix_sources, plan_budgets
from scenelake.llm.tables import load
from tests.compare import assert_rows, physical_plan
from tests.llm import bruteforce
from tests.llm.corpus import (
    make_documents,
    edge_case_pairs,
    random_sentence,
    with_conflicting_columns,
)
from tests.rows import make_df

LEVELS = [
    Level("domain", {"web": 1, "books": 1}),
    Level("lang", {"en": 3}),
    Level("source"),
]


def make_corpus(spark, sizes_by_path):
    """Build a documents DataFrame from a mapping of (domain, lang, source) to document sizes."""
    rows = [(*path, size) for path, sizes in sizes_by_path.items() for size in sizes]
    columns = ("doc_id", "domain", "lang", "source", "size")
    schema = "doc_id bigint, domain string, lang string, source string, size bigint"
    return make_df(
        spark,
        schema,
        [dict(zip(columns, (doc_id, *row))) for doc_id, row in enumerate(rows)],
    )


def compute_quotas(docs_df, config):
    return {
        tuple(row.path): row.quota
        for row in plan_budgets(docs_df, config, F.col("size")).collect()
    }


@pytest.mark.parametrize(
    "total, expected",
    [
        (160, [30, 30, 20, 80]),
        (400, [50, 100, 50, 200]),
        (800, [50, 200, 150, 400]),
        (3000, [50, 200, 300, 2450]),
        (10**9, [50, 200, 300, 10_000]),
        (0, [0, 0, 0, 0]),
    ],
)
def test_redistributes_unfilled_quota_across_sources_then_languages_then_domains(
    spark, total, expected
):
    sizes_by_path = {
        ("books", "en", "a"): [50],
        ("books", "en", "b"): [200],
        ("books", "de", "a"): [300],
    }
    sizes_by_path["web", "en", "a"] = [10_000]
    assert compute_quotas(
        make_corpus(spark, sizes_by_path), MixtureConfig(LEVELS, total, max_epochs=1)
    ) == dict(zip(sizes_by_path, expected))


def test_quotas_handle_path_weights_null_keys_zero_weights_and_rounding(spark):
    paths = [
        ("web", "en", "a"),
        ("web", "en", "b"),
        ("web", "en", None),
        ("web", None, "a"),
        ("spam", "en", "a"),
    ]
    levels = [
        Level("domain", {"spam": 0}),
        Level("lang", {"en": 1, ("web", "en"): 5, None: 2}),
        Level("source"),
    ]
    quotas = compute_quotas(
        make_corpus(spark, dict.fromkeys(paths, [1000])), MixtureConfig(levels, 140)
    )
    assert quotas == dict(zip(paths, [33, 33, 34, 40]))


@pytest.mark.parametrize("broadcast", [True, False])
def test_fills_leaf_quotas_with_full_epochs_then_seeded_sample(
    spark, monkeypatch, broadcast
):
    monkeypatch.setattr(dataflow, "MAX_LOOKUP_ROWS", 100 * broadcast)
    rng, counts = random.Random(0), {
        ("web", "en", "a"): 3000,
        ("web", None, None): 300,
        ("books", "en", "a"): 500,
    }
    counts |= {("books", "de", str(n)): 1 + n % 4 for n in range(100)}
    docs_df = make_corpus(
        spark,
        {path: [rng.randint(1, 99) for _ in range(n)] for path, n in counts.items()},
    )
    config = MixtureConfig(LEVELS, corpus_share=0.7, max_epochs=3, seed=5)

    ranks = F.array(
        *(F.xxhash64(F.lit(5), F.lit(epoch), "doc_id") for epoch in range(3))
    )
    rows = docs_df.withColumn("ranks", ranks).collect()
    expected = []
    for path, remaining_quota in compute_quotas(docs_df, config).items():
        for epoch in range(3):
            for row in sorted(
                (row for row in rows if row[1:4] == path),
                key=lambda row: row.ranks[epoch],
            ):
                if row.size <= 2 * remaining_quota:
                    expected.append((row.doc_id, epoch, row.size))
                remaining_quota -= row.size
    assert set(Counter(doc_id for doc_id, _, _ in expected).values()) == {1, 2, 3}
    assert_rows(
        mix_sources(docs_df.repartition(5), config, F.col("size")).select(
            "doc_id", "epoch", "n_tokens"
        ),
        expected,
    )
    if broadcast:
        reseeded_df = mix_sources(
            docs_df, replace(config, seed=6), F.col("size")
        ).select("doc_id", "epoch", "n_tokens")
        assert set(map(tuple, reseeded_df.collect())) != set(expected)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    pairs = [*edge_case_pairs(), (1, random_sentence(1, 100_000))]
    docs_df = with_conflicting_columns(make_documents(spark, pairs))
    two_epoch_config = MixtureConfig([Level("lang")], corpus_share=2)
    mixed_df = mix_sources(docs_df, two_epoch_config)
    assert mixed_df.columns == [
        *docs_df.drop("epoch", "n_tokens").columns,
        "epoch",
        "n_tokens",
    ]
    sizes = [(doc_id, len(bruteforce.words(text))) for doc_id, text in pairs]
    expected = [
        (doc_id, epoch, size, "the caller's")
        for doc_id, size in sizes
        if size
        for epoch in (0, 1)
    ]
    assert_rows(mixed_df.select("doc_id", "epoch", "n_tokens", "path"), expected)
    assert mix_sources(docs_df.limit(0), two_epoch_config).isEmpty()
    with pytest.raises(ValueError):
        Level("lang", {"en": -1})


def test_training_mix_query_meets_quotas_without_python_udfs_or_text_shuffle(
    spark, data_dir
):
    mixed_df = queries.training_mix(spark, data_dir)
    docs_df = load(spark, data_dir, "documents")
    assert "Python" not in physical_plan(
        mixed_df
    ) and "hashpartitioning" not in physical_plan(mixed_df)
    quotas_df = (
        plan_budgets(docs_df, queries.training_mixture_config())
        .groupBy(F.expr("path[1]"))
        .sum("quota")
    )
    assert dict(mixed_df.groupBy("lang").sum("n_tokens").collect()) == pytest.approx(
        dict(quotas_df.collect()), rel=0.1
    )
