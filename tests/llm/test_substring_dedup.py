import hashlib
import random

import pyarrow as pa
import pytest

from scenelake.llm import block_anchors, queries
from scenelake.llm.substring_dedup import remove_repeated_passages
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


def assert_matches_brute_force(result, pairs, min_words):
    actual_df = result.selectExpr(
        "doc_id",
        r"regexp_extract_all(nvl(text, ''), r'\S+', 0)",
        "flatten(transform(spans, span -> sequence(span.start, span.end - 1)))",
        "n_removed",
    )
    actual = sorted(map(tuple, actual_df.collect()), key=repr)
    assert actual == sorted(
        ((*row, len(row[2])) for row in bruteforce.repeated_passages(pairs, min_words)),
        key=repr,
    )


@pytest.mark.parametrize("min_words, partitions", [(1, 2), (7, 1), (8, 24), (50, 24)])
def test_removed_passages_match_brute_force(spark, min_words, partitions):
    rng = random.Random(min_words)
    word_lists = [random_words(0, 200)]
    for _ in range(150):
        words = []
        for _ in range(rng.randint(0, 3)):
            source = rng.choice(word_lists)
            start = rng.randint(0, len(source) // 2)
            words += (
                random_words(rng.random(), rng.randint(0, 30))
                + source[start : start + min_words + rng.randint(-2, 3)]
            )
        word_lists.append(words)
    doc_ids = [rng.choice([None, *range(-20, 100)]) for _ in word_lists]
    pairs = [*zip(doc_ids, map(" ".join, word_lists)), *edge_case_pairs()]
    result = remove_repeated_passages(
        with_conflicting_columns(make_documents(spark, pairs, partitions)), min_words
    )
    assert_matches_brute_force(result, pairs, min_words)


def test_detects_duplicate_passage_at_every_offset_across_partitions(spark):
    passages = [[f"p{offset}-{n}" for n in range(50)] for offset in range(26)]
    originals = [
        (offset, " ".join(random_words(offset, offset) + words))
        for offset, words in enumerate(passages)
    ]
    duplicates = [
        (100 + offset, " ".join(["x", *words, "y"]))
        for offset, words in enumerate(passages)
    ]
    result = remove_repeated_passages(
        make_documents(spark, originals, 1).union(make_documents(spark, duplicates, 2))
    )
    assert_rows(
        result.where("n_removed > 0"),
        [(doc_id, "x y", 50, [(1, 51)]) for doc_id, _ in duplicates],
    )


def test_preserves_whitespace_and_repeats_within_long_document(spark):
    passage = random_sentence(1, 60)
    long_text = random_sentence(2, 100_000)
    pairs = [
        (1, f"{long_text} {passage} {passage}"),
        (2, f" Title\n\n{passage}\n\tEnd \n"),
    ]
    result = remove_repeated_passages(make_documents(spark, pairs))
    assert_rows(result.select("doc_id", "text"), [pairs[0], (2, " Title\n\nEnd \n")])
    assert remove_repeated_passages(make_documents(spark, [])).isEmpty()


def test_batch_deduplicates_common_passage_before_shuffle():
    batch = pa.record_batch(
        {"doc_id": range(500), "text": [random_sentence(1, 25)] * 500}
    )
    blocks, probes, anchors = block_anchors._build_shuffle_batches(
        batch, width=25, n_buckets=8
    )
    assert (blocks["doc_ids"].to_pylist(), probes["doc_ids"].to_pylist()) == (
        [[0]],
        [[499]],
    )
    assert max(map(len, anchors["doc_ids"].to_pylist())) < 100


def test_repeated_passages_query_matches_brute_force(spark, data_dir):
    expected = [
        (
            doc_id,
            len(kept_words) + len(removed_positions),
            len(removed_positions),
            hashlib.sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for doc_id, kept_words, removed_positions in bruteforce.repeated_passages(
            load_text_pairs(data_dir)
        )
    ]
    assert_rows(queries.repeated_passages(spark, data_dir), expected)
