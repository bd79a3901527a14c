import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from scenelake.llm import decontamination, queries
from scenelake.llm.decontamination import (
    ContaminationRule,
    remove_benchmark_passages,
    drop_contaminated,
    find_contamination,
)
from tests.compare import assert_rows, physical_plan
from tests.llm import bruteforce
from tests.llm.corpus import (
    make_documents,
    edge_case_pairs,
    random_sentence,
    load_text_pairs,
    with_conflicting_columns,
)
from tests.rows import make_df

HIT_OFFSETS_EXPR = (
    "flatten(transform(spans, span -> sequence(span.start, span.end - 1)))"
)


def make_benchmark(spark, items):
    return make_df(
        spark,
        "item_id bigint, text string",
        [{"item_id": item_id, "text": text} for item_id, text in items],
    )


@pytest.mark.parametrize("max_index_bytes", [1 << 20, 150])
def test_single_and_multi_pass_scans_match_bruteforce(spark, max_index_bytes):
    rng = random.Random(1)

    def make_noisy_text(n_words):
        return "".join(
            rng.choice("aAbcé") + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(n_words)
        )

    items = [(n, make_noisy_text(rng.randint(3, 12))) for n in range(25)]
    items += [
        items[0],
        (100, items[1][1]),
        (2, "One"),
        (None, "no id"),
        (101, None),
        (102, "?!"),
    ]
    pairs = [(n, make_noisy_text(n)) for n in range(120)] + edge_case_pairs()
    rule = ContaminationRule(window=6, max_index_bytes=max_index_bytes)
    result_df = find_contamination(
        with_conflicting_columns(make_documents(spark, pairs)),
        with_conflicting_columns(make_benchmark(spark, items)),
        rule,
    )
    expected = bruteforce.contamination(pairs, items, 6)
    assert_rows(
        result_df.selectExpr("doc_id", "n_words", HIT_OFFSETS_EXPR, "item_ids"),
        expected,
    )


def test_hash_collisions_do_not_count_as_matches(monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "window_hashes",
        lambda codes, width: np.zeros(len(codes), np.uint64),
    )
    index = decontamination._BenchmarkIndex(
        pa.table({"item_id": ["1"], "text": ["a b"]}), window=2
    )
    assert [
        result["n_hit"] for result in index.scan(pa.array(["b a", "a b"]), [None, None])
    ] == [0, 2]


def test_drops_documents_at_five_percent_overlap_or_removes_matching_spans(spark):
    item = " ".join(f"q{n}" for n in range(13))
    lengths = {1: 247, 2: 248, 3: 100_000}
    pairs = [
        (doc_id, f"{random_sentence(1, n - 1)}\n{item.upper()}; End")
        for doc_id, n in lengths.items()
    ] + edge_case_pairs()
    docs_df = with_conflicting_columns(make_documents(spark, pairs))
    benchmark_df = make_benchmark(spark, [(1, item)])
    assert_rows(
        drop_contaminated(docs_df, benchmark_df),
        docs_df.where("doc_id IS DISTINCT FROM 1").collect(),
    )

    cleaned_df = remove_benchmark_passages(docs_df, benchmark_df)
    assert cleaned_df.columns == docs_df.columns
    expected = [
        (doc_id, f"{random_sentence(1, n - 1)}\nEnd") for doc_id, n in lengths.items()
    ]
    assert_rows(cleaned_df.select("doc_id", "text"), expected + edge_case_pairs())


def test_handles_empty_inputs(spark):
    docs_df = make_documents(spark, edge_case_pairs())
    benchmark_df = make_benchmark(spark, [(1, "one")])
    assert_rows(drop_contaminated(docs_df, benchmark_df.limit(0)), docs_df.collect())
    assert find_contamination(docs_df.limit(0), benchmark_df).isEmpty()


def test_benchmark_overlap_query_matches_bruteforce_without_shuffle(spark, data_dir):
    expected = [
        (
            doc_id,
            n,
            len(hits),
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            20 * len(hits) >= max(n, 1),
        )
        for doc_id, n, hits, ids in bruteforce.contamination(
            load_text_pairs(data_dir), load_text_pairs(data_dir, "benchmark")
        )
    ]
    overlap_df = queries.benchmark_overlap(spark, data_dir)
    assert (
        "Exchange" not in physical_plan(overlap_df)
        and physical_plan(overlap_df).count("ArrowEvalPython") == 1
    )
    assert_rows(overlap_df, expected)
