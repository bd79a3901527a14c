"""The insults and the credential in this module are synthetic test data."""

import pytest

import corpus_pipeline
from scenelake.llm.tables import SCHEMAS
from scenelake.scaling import stage_as_parquet
from tests.compare import assert_rows
from tests.llm.corpus import (
    make_documents,
    edge_case_pairs,
    random_sentence,
    with_conflicting_columns,
)
from tests.rows import make_df

QUESTION = " ".join(f"q{n}" for n in range(20))
CLEAN_DOCS = [(n, random_sentence(n, 60), "en", "web") for n in range(20)] + [
    (20, random_sentence(20, 50_000), "en", "web")
]
DIRTY_DOCS = [
    (30, f"{random_sentence(30, 60)} idiot moron", "en", "web"),
    (31, f"{random_sentence(3, 60)} and", "en", "web"),
    (32, f"{random_sentence(32, 60)} {QUESTION}", "en", "web"),
    (33, f"{random_sentence(33, 60)} password=hunter2hunter2", "en", "web"),
    # Deduplication keeps this document because its earlier near-duplicate is already dropped as toxic.
    (34, random_sentence(30, 60), "en", "web"),
]


@pytest.fixture
def folder(spark, tmp_path):
    def write_input_tables(docs):
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        for name, rows in {
            "labels": [],
            "benchmark": [{"item_id": 1, "text": QUESTION}],
        }.items():
            make_df(spark, SCHEMAS[name], rows).write.parquet(
                f"{tmp_path}/{name}.parquet"
            )
        return str(tmp_path)

    return write_input_tables


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs = with_conflicting_columns(
        make_documents(spark, CLEAN_DOCS + DIRTY_DOCS + edge_case_pairs())
    )
    data_dir, dropped_ids = folder(docs), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stage_as_parquet(stage(spark, docs, data_dir))
        assert output_df.dtypes == docs.dtypes
        dropped_ids.append(
            sorted(
                row.doc_id
                for row in docs.select("doc_id")
                .exceptAll(output_df.select("doc_id"))
                .collect()
            )
        )
        docs = output_df
    assert dropped_ids == [[30], [31, 1004, 1005], [32], []]
    redacted_text = f"{random_sentence(33, 60)} password=[REDACTED]"
    assert_rows(
        docs.where("doc_id = 33").select("text", "n_chars"),
        [(redacted_text, len(redacted_text))],
    )

    mixed_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert (
        mixed_df.count() > 20
        and mixed_df.select("doc_id", "text")
        .subtract(docs.select("doc_id", "text"))
        .isEmpty()
    )


def test_interrupted_run_resumes_and_returns_clean_documents(
    spark, folder, tmp_path, monkeypatch
):
    def failing_stage(*_):
        raise OSError("made-up crash")

    run_args = (
        spark,
        folder(make_documents(spark, CLEAN_DOCS + DIRTY_DOCS)),
        f"{tmp_path}/work",
    )
    stages = corpus_pipeline.STAGES
    failing_stages = [(name, failing_stage) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(OSError):
        corpus_pipeline.run(*run_args)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    mixed_df = corpus_pipeline.run(*run_args)
    assert_rows(
        mixed_df.select("doc_id", "epoch"),
        [(doc_id, 0) for doc_id in (*range(21), 33, 34)],
    )

    make_documents(spark, CLEAN_DOCS).write.parquet(
        f"{tmp_path}/other/documents.parquet"
    )
    with pytest.raises(ValueError, match="holds results for"):
        corpus_pipeline.run(spark, f"{tmp_path}/other", f"{tmp_path}/work")


def test_run_handles_empty_input(spark, folder):
    assert corpus_pipeline.run(spark, folder(make_documents(spark, []))).isEmpty()
