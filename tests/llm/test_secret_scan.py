"""All credentials in this module are fake test data and grant no access."""

import hashlib
import random
import string

import pytest
from pyspark.sql import functions as F

from scenelake.llm import queries
from scenelake.llm.secret_scan import (
    CLASSES,
    CharacterClass,
    SecretRules,
    max_window_entropy,
    redact_secrets,
    scan_secrets,
)
from tests.compare import assert_rows, physical_plan
from tests.llm import bruteforce
from tests.llm.corpus import (
    make_documents,
    edge_case_pairs,
    load_text_pairs,
    with_conflicting_columns,
)

RANDOM_KEY = "q7Zx2LmV9tRw4KpB8nYs3HdG"


def scan_secret_spans(docs, rules=SecretRules(), kinds="true"):
    spans_expr = (
        f"transform(filter(spans, s -> {kinds}), s -> struct(s.kind, s.start, s.end))"
    )
    return scan_secrets(docs, rules).selectExpr("doc_id", spans_expr)


def test_pattern_matches_use_code_point_offsets(spark):
    rng = random.Random(0)
    fragments = ["token", "PassWD", "api_key", "ſecret", "=", " : ", '"', "'"]
    fragments += ["AKIA", "0123456", "ABCDEFG", "abcdef12", "😀", "\n"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    texts += ["token=secret: abcdefghijklmnop", "secret=" + "x" * 11]
    texts += ["AKIA" + "Z" * 13, "AKIA" + "Z" * 14, "a" * 15, "a" * 16]
    pairs = [*enumerate(texts), *edge_case_pairs()]
    expected = [
        (doc_id, bruteforce.find_secrets_by_pattern(text)) for doc_id, text in pairs
    ]
    assert {kind for _, spans in expected for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert_rows(
        scan_secret_spans(
            with_conflicting_columns(make_documents(spark, pairs)),
            kinds="s.kind != 'entropy'",
        ),
        expected,
    )


@pytest.mark.parametrize("members", CLASSES)
def test_incremental_entropy_matches_brute_force(spark, members):
    rng = random.Random(1)
    tokens = [
        "".join(rng.choices(members.characters[: n + 1], k=members.window + n))
        for n in range(70)
    ]
    entropy_df = make_documents(spark, enumerate(tokens)).select(
        "doc_id", max_window_entropy(F.col("text"), members)
    )
    assert_rows(
        entropy_df,
        [
            (n, bruteforce.peak_entropy(token, members.window))
            for n, token in enumerate(tokens)
        ],
    )


def test_entropy_scan_stops_at_first_window_reaching_threshold(spark):
    char_class = CharacterClass("abcd", window=4, min_bits=1.0)
    docs = make_documents(spark, enumerate(["aaaabbabcd", "abcdaaaa", "aaaaaaaa"]))
    assert_rows(
        docs.select("doc_id", max_window_entropy(F.col("text"), char_class, 1.0)),
        [(0, 1.0), (1, 2.0), (2, 0.0)],
    )


def test_entropy_is_exact_at_max_window_size_and_larger_window_is_rejected(spark):
    token = "a" * 300 + "b" * 300 + "abc" * 20
    entropy_df = make_documents(spark, [(1, token)]).select(
        max_window_entropy(F.col("text"), CharacterClass("abc", 255, 1.0))
    )
    assert_rows(entropy_df, [(bruteforce.peak_entropy(token, 255),)])
    with pytest.raises(ValueError):
        CharacterClass("abc", 256, 1.0)


def test_entropy_scan_detects_bare_keys_and_skips_allow_listed_tokens(spark):
    secrets = [RANDOM_KEY, "9F3A7C1E5B2D8046FACE", "z" * 300 + RANDOM_KEY + "z" * 300]
    allow_listed = [
        "3f2b8c1e-7a94-4d06-b5e2-91c0d7f6a483",
        "sha256-" + RANDOM_KEY,
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "/usr/lib/jvm/openjdk-17/x86_64/bugfix",
        string.ascii_letters + string.digits,
        "EXAMPLE" + RANDOM_KEY,
    ]
    docs = make_documents(
        spark, enumerate(f"é {token}." for token in secrets + allow_listed)
    )
    expected = [
        (n, [("entropy", 2, 2 + len(token))] * (token in secrets))
        for n, token in enumerate(secrets + allow_listed)
    ]
    assert_rows(scan_secret_spans(docs), expected)
    assert (
        scan_secrets(docs, SecretRules(allow_list=()))
        .where("size(spans) = 0")
        .isEmpty()
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_content(spark):
    cases = {
        f'😀 token = "{"ab12" * 10}" and {RANDOM_KEY}': '😀 token = "[REDACTED]" and [REDACTED]',
        f"{'a' * 16} password:x{'1' * 16}x{'2' * 16}x end": "[REDACTED] password:[REDACTED] end",
        "secret=EXAMPLE_PLACEHOLDER": "secret=[REDACTED]",
    }
    docs = with_conflicting_columns(
        make_documents(spark, [*enumerate(cases), *edge_case_pairs()])
    )
    redacted_df = redact_secrets(docs)
    assert (
        redacted_df.columns == docs.columns and redact_secrets(docs.limit(0)).isEmpty()
    )
    assert_rows(
        redacted_df.select("doc_id", "text"),
        [*enumerate(cases.values()), *edge_case_pairs()],
    )


def test_redacts_long_document_with_many_secrets(spark):
    docs = make_documents(spark, [(1, "é ".join(["a1" * 8] * 50_000))])
    assert_rows(
        redact_secrets(docs).select("text"), [("é ".join(["[REDACTED]"] * 50_000),)]
    )


def test_secret_findings_query_scans_once_without_python_udf_or_shuffle(
    spark, data_dir
):
    findings_df = queries.secret_findings(spark, data_dir)
    expected = []
    plan = physical_plan(findings_df)
    assert (
        "Python" not in plan and "Exchange" not in plan and plan.count("Generate") == 1
    )
    for doc_id, text in load_text_pairs(data_dir):
        spans = bruteforce.find_secrets_by_pattern(text)
        digest = hashlib.sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()
        ).hexdigest()
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        expected.append((doc_id, *counts, digest))
    assert_rows(findings_df.select(findings_df.columns[:5]), expected)
