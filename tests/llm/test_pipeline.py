"""Test that each corpus pipeline stage drops exactly the bad documents injected for it."""

import pytest

import corpus_pipeline
from tests.helpers import Stopped, assert_same_rows, stopping_at
from tests.llm.corpus import documents, generate_text
from tillstar.llm.inputs import SCHEMAS
from tillstar.llm.packing import read_sequences
from tillstar.sources.inputs import input_path, create_literal_df
from tillstar.sources.scratch import materialize
from tillstar.sources.table import Table

BENCHMARK_ITEM = generate_text("benchmark item", 30)


@pytest.fixture
def data_folder(spark, tmp_path):
    create_literal_df(spark, [(1, BENCHMARK_ITEM)], SCHEMAS["benchmark"]).write.parquet(
        input_path(str(tmp_path), "benchmark")
    )
    return str(tmp_path)


def test_bad_documents_are_dropped_at_expected_stage_across_restart(
    spark, data_folder, monkeypatch, plain_ids
):
    clean_rows = [
        (doc_id, generate_text(doc_id, 3000, lang), lang)
        for doc_id, lang in enumerate(["aa", "bb"] * 5)
    ]
    bad_rows = [
        (10, "12 345 !"),
        (11, clean_rows[0][1]),
        (12, f"{clean_rows[2][1]} kata"),
        (13, f"{generate_text(13)} {BENCHMARK_ITEM}"),
    ]
    documents(spark, clean_rows + bad_rows).write.parquet(
        input_path(data_folder, "documents")
    )

    work_dir = f"{data_folder}/work"
    with stopping_at(monkeypatch, corpus_pipeline, "drop_contaminated"), pytest.raises(
        Stopped
    ):
        corpus_pipeline.run(spark, data_folder, work_dir)
    with stopping_at(monkeypatch, corpus_pipeline, "drop_near_duplicates"):
        chunks_df = corpus_pipeline.run(spark, data_folder, work_dir)

    for stages_completed, (stage_name, _) in enumerate(
        corpus_pipeline.STAGES[:-1], start=1
    ):
        assert_same_rows(
            Table(spark, f"{work_dir}/{stage_name}").read(),
            documents(spark, clean_rows + bad_rows[stages_completed:]),
        )
    token_counts = [
        (doc_id, len(plain_ids(text)) + 1) for doc_id, text, _ in clean_rows
    ]
    assert_same_rows(chunks_df.groupBy("doc_id").sum("length"), token_counts)
    assert read_sequences(spark, chunks_df.first().folder).count() == chunks_df.count()


@pytest.mark.parametrize("table", ["odd_documents", "no_documents"])
def test_stages_handle_edge_cases_and_empty_input(spark, data_folder, request, table):
    docs_df = input_df = request.getfixturevalue(table)
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        docs_df = materialize(stage(spark, docs_df, data_folder), "stage")
    expected_ids = (
        [4, 5, 6, 7, 8, None, None, 2**63 - 1] if table == "odd_documents" else []
    )
    assert_same_rows(
        docs_df.filter("start = 0").select("doc_id"),
        [(doc_id,) for doc_id in expected_ids],
    )


def test_checkpoints_are_not_reused_for_different_input_dir(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("unchanged", lambda spark, docs, sf_dir: docs)]
    )
    for name in ("first", "second"):
        docs_df = documents(spark, [generate_text(name)])
        input_dir = str(tmp_path / name)
        docs_df.write.parquet(input_path(input_dir, "documents"))
        assert_same_rows(
            corpus_pipeline.run(spark, input_dir, str(tmp_path / "work")), docs_df
        )
