import random

import pytest

from scenelake.llm import queries
from scenelake.llm.jaccard_join import (
    PrefixIndex,
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tests.compare import assert_rows
from tests.llm import bruteforce
from tests.llm.corpus import (
    make_documents,
    edge_case_pairs,
    random_words,
    random_sentence,
    load_text_pairs,
    with_conflicting_columns,
)


def make_near_duplicates(seed):
    """Generate documents by making small edits to earlier ones, so that many pairs fall near any threshold."""
    rng = random.Random(seed)
    texts = [
        random_words(seed * 100 + n, rng.choice([2, 6, 15, 40, 120]), ("a", "b"))
        for n in range(20)
    ]
    for _ in range(280):
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            start = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[start : start + rng.randint(0, 2)] = random_words(
                rng.random(), rng.randint(0, 2), ("a", "b", "C")
            )
        texts.append(words)
    return list(zip(rng.sample(range(-50, 900), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    "width, threshold, max_matches",
    [(4, 0.85, 6), (2, 0.5, 3), (1, 0.8, 1), (3, 1.0, 40)],
)
def test_near_duplicate_groups_match_bruteforce(spark, width, threshold, max_matches):
    pairs = make_near_duplicates(width) + edge_case_pairs()
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(make_documents(spark, pairs)),
        SimilarityConfig(width, threshold, max_matches),
    )
    assert_rows(groups_df, bruteforce.near_duplicate_groups(pairs, width, threshold))


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    pairs = make_near_duplicates(7)
    id_by_shingles = {}
    for doc_id, text in sorted(pairs):
        id_by_shingles.setdefault(bruteforce.shingles(text, 3), doc_id)
    ids = list(id_by_shingles.values())
    edges_df, members_df = find_similar_pairs(
        make_documents(spark, pairs), SimilarityConfig(3, 0.7)
    )
    assert_rows(
        edges_df,
        [
            (ids[i], ids[j], jaccard)
            for (i, j), jaccard in bruteforce.find_jaccard_pairs(
                id_by_shingles, 0.7
            ).items()
        ],
    )
    assert_rows(
        members_df,
        [
            (doc_id, id_by_shingles[bruteforce.shingles(text, 3)])
            for doc_id, text in pairs
            if text
        ],
    )


def test_threshold_is_inclusive_and_lowercasing_is_ascii_only(spark):
    a_words = [f"a{n}" for n in range(103)]
    b_words = [f"b{n}" for n in range(103)]
    long_text = random_sentence(1, 100_000)
    texts = [
        a_words,
        a_words[:88],
        b_words,
        b_words[:87],
        ["Été"],
        ["éTÉ"],
        ["ÉTé"],
        [long_text],
        [long_text, "and more"],
    ]
    groups_df = find_near_duplicate_groups(
        make_documents(spark, enumerate(map(" ".join, texts))),
        SimilarityConfig(4, 0.85),
    )
    assert_rows(
        groups_df.select("doc_id", "component_id"),
        list(enumerate([0, 0, 2, 3, 4, 5, 4, 7, 7])),
    )


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark):
    template = random_sentence(0, 200)
    near_duplicates = [
        (n, f"{template} {random_sentence(n + 1, 3)} {n}") for n in range(1500)
    ]
    index = PrefixIndex(make_documents(spark, near_duplicates), SimilarityConfig())
    assert 1499 <= index.verified(index.leader_candidates()).count() <= 2 * 1500
    assert index.candidates(
        index.sets.selectExpr("set_id", "0L AS component")
    ).isEmpty()


def test_extends_prefixes_only_when_cost_is_low(spark):
    boilerplate = random_sentence(0, 300)
    near_duplicates = [f"{random_sentence(n // 2 + 1, 300)} end{n}" for n in range(4)]
    boilerplate_texts = [
        f"{random_sentence(n // 2 + 10, 38)} {boilerplate} end{n}" for n in range(400)
    ]
    index = PrefixIndex(
        make_documents(spark, enumerate(near_duplicates + boilerplate_texts)),
        SimilarityConfig(),
    )
    max_matches_by_size = dict(index.sets.groupBy("size").max("matches").collect())
    assert max_matches_by_size[297] == 6 and max_matches_by_size[335] <= 2


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_sentence(1, 60)
    pairs = [(5, text), (3, f"{text} more"), (3, f"{text} more"), (None, text)]
    pairs += [(5, "other"), (8, None), (9, None), (7, "")]
    docs_df = with_conflicting_columns(make_documents(spark, pairs))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df,
        docs_df.where(f"text IS DISTINCT FROM '{text}'").distinct().collect(),
    )


def test_tie_breaking_is_independent_of_row_order(spark):
    rows = [
        (1, random_sentence(1, 60), source, {"seen": source})
        for source in ("b", "a", "c")
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id bigint, text string, `the.source` string, row map<string,string>"
    )
    assert drop_near_duplicates(docs_df.coalesce(1)).collect() == [rows[1]]


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)


def test_near_duplicates_query_matches_bruteforce(spark, data_dir):
    expected = bruteforce.near_duplicate_groups(load_text_pairs(data_dir), 4, 0.85)
    assert_rows(queries.near_duplicates(spark, data_dir), expected)
