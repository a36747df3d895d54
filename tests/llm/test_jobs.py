"""Test the jobs and the pipeline on sample tables and a synthetic corpus with seeded defects."""

import random
from pathlib import Path
from zlib import crc32

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from tests.support.plain import group_rows_by
from tillcast.llm import jobs, jobs_sql
from tillcast.llm.tables import SCHEMAS, read_table

SQL_BY_JOB = {
    jobs.quality_report: jobs_sql.QUALITY_REPORT,
    jobs.line_dedup_report: jobs_sql.LINE_DEDUP_REPORT,
    jobs.near_duplicates: jobs_sql.NEAR_DUPLICATES,
}

RNG = random.Random(18)
FOOTER = "Share this page"
QUESTION = generate_text(RNG, 2)
ORIGINAL = generate_text(RNG, 20)
SEEDED_DOCS = {
    **{doc_id: f"{generate_text(RNG, 6)}\n{FOOTER}" for doc_id in range(30)},
    **{
        doc_id: f"{generate_text(RNG, 3)} You zworple! {generate_text(RNG, 3)}"
        for doc_id in range(100, 112)
    },
    200: FOOTER.upper(),
    300: ORIGINAL,
    301: ORIGINAL.upper(),
    302: f"{ORIGINAL} One more.",
    400: f"{generate_text(RNG, 6)} {QUESTION.replace('The', 'A')}",
    500: generate_text(RNG, 2_000),
    **dict(enumerate(EDGE_CASE_TEXTS, 600)),
}
EXPECTED_KEPT_IDS = {*range(30), 300, 500, *range(600, 600 + len(EDGE_CASE_TEXTS))}


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("planted")
    rows_by_table = {
        "documents": [
            (doc_id, text, None, "made-up", len(text or ""))
            for doc_id, text in SEEDED_DOCS.items()
        ],
        "labels": [
            (doc_id, None, int(doc_id >= 100))
            for doc_id in [*range(20), *range(100, 110)]
        ],
        "benchmark": [(7, QUESTION)],
    }
    for name, rows in rows_by_table.items():
        pq.write_table(
            table(spark, SCHEMAS[name], rows).toArrow(), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.mark.parametrize("job", SQL_BY_JOB)
@pytest.mark.parametrize("tables", ["planted_dir", "sample_dir"])
def test_job_matches_reference_sql(spark, request, tables, job):
    folder = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        assert_same_rows(
            job(spark, folder), connection.sql(SQL_BY_JOB[job]).to_arrow_table()
        )


def test_chat_digests_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/conversations.parquet").create_view(
            "conversations"
        )
        expected = connection.sql(jobs_sql.CHAT_DIGESTS).to_arrow_table()
    assert_same_rows(jobs.chat_digests(spark, sample_dir), expected)


def test_packing_plan_and_token_counts_cover_all_tokens(spark, sample_dir, tokenizer):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    token_ids = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }
    pieces = jobs.packing_plan(spark, sample_dir).collect()
    for row in pieces:
        piece_ids = token_ids[row.doc_id][row.start : row.start + row.length]
        assert row.ids_crc32 == crc32(np.array(piece_ids, "<u4").tobytes())
    assert sum(row.length for row in pieces) == sum(map(len, token_ids.values()))
    assert (
        len(group_rows_by(pieces, "sequence_id"))
        < sum(map(len, token_ids.values())) / 2048 + 2
    )

    token_counts = (
        jobs.line_token_counts(spark, sample_dir).groupBy("doc_id").sum("n_tokens")
    )
    assert dict(token_counts.collect()) == {
        doc_id: len(ids) - 1 for doc_id, ids in token_ids.items()
    }


def test_contamination_report_includes_all_verbatim_matches(spark, sample_dir):
    items = read_table(spark, sample_dir, "benchmark").collect()
    docs = read_table(spark, sample_dir, "documents").collect()
    verbatim = {(d.doc_id, i.item_id) for d in docs for i in items if i.text in d.text}
    report = jobs.contamination_report(spark, sample_dir).collect()
    assert len(report) == len(docs) and all(
        row.contaminated == bool(row.leaks) for row in report
    )
    assert verbatim and verbatim <= {
        (r.doc_id, leak.item_id) for r in report for leak in r.leaks
    }


def test_url_verdicts_returns_one_row_per_page(spark, sample_dir):
    verdicts = jobs.url_verdicts(spark, sample_dir).collect()
    assert len(verdicts) == read_table(spark, sample_dir, "pages").count()
    assert {row.verdict for row in verdicts if row.rule == "net/"} == {"block"}


def test_licence_report_lists_base_phrases_separately(spark, tmp_path):
    texts = ["MIT License. Also CC BY-NC; all rights reserved", "nothing", None]
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    table(spark, SCHEMAS["documents"], rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted(map(tuple, jobs.licence_report(spark, str(tmp_path)).collect())) == [
        (0, 9, 2, 3, 6, "cc-by,reserved", "cc-by,cc-by-nc,mit,reserved", 1.0),
        (1, 1, 0, None, None, "", "", 0.0),
        (2, 0, 0, None, None, "", "", 0.0),
    ]


def test_predicts_toxicity_for_held_out_documents(spark, sample_dir):
    folder = str(Path(sample_dir).with_name("sf0.01"))
    scores = jobs.toxicity_scores(spark, folder).join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    rows = scores.collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    held_out = group_rows_by([row for row in rows if row.held_out], "toxic")
    assert np.mean([row.predicted for row in held_out[1]]) > 0.75
    assert np.mean([row.predicted for row in held_out[0]]) < 0.03


def test_each_pipeline_stage_removes_seeded_defects(spark, planted_dir, output):
    packed = corpus_pipeline.run(spark, planted_dir, output)
    remaining_ids = set(SEEDED_DOCS)
    removed_by_stage = []
    for name, _ in corpus_pipeline.STAGES[:-1]:
        docs = spark.read.parquet(str(next(Path(output, name).iterdir())))
        assert docs.dtypes == read_table(spark, planted_dir, "documents").dtypes
        rows_by_id = {row.doc_id: row for row in docs.collect()}
        removed_by_stage.append(remaining_ids - set(rows_by_id))
        remaining_ids = set(rows_by_id)
    assert removed_by_stage == [set(range(100, 112)), {200}, {301, 302}, {400}]
    for doc_id, row in rows_by_id.items():
        assert row.text == (
            SEEDED_DOCS[doc_id] and SEEDED_DOCS[doc_id].removesuffix(f"\n{FOOTER}")
        )
        assert row.n_chars == len(row.text or "")
    assert {row.doc_id for row in packed.collect()} == EXPECTED_KEPT_IDS

    written_paths = set(Path(output).rglob("*"))
    assert_same_rows(corpus_pipeline.run(spark, planted_dir, output), packed)
    assert set(Path(output).rglob("*")) == written_paths


def test_pipeline_recomputes_when_input_changes(spark, tmp_path, output, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[3:4])
    for name in corpus_pipeline.INPUTS:
        table(spark, SCHEMAS[name], []).write.parquet(str(tmp_path / f"{name}.parquet"))
    for doc_id in (1, 2):
        new_docs = table(spark, SCHEMAS["documents"], [(doc_id, "new", None, None, 3)])
        new_docs.write.parquet(str(tmp_path / "documents.parquet"), mode="append")
        assert corpus_pipeline.run(spark, str(tmp_path), output).count() == doc_id


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_nulls_duplicates_column_conflicts_and_empty_input(
    spark, planted_dir, name, stage
):
    rows = [(1, "twice", None, None, None)] * 2 + [
        (None,) * 5,
        (2, "", "en", "made-up", 0),
    ]
    docs = table(spark, SCHEMAS["documents"], rows)
    docs = add_conflicting_columns(docs, "is_toxic n_dropped length was_null")
    result_df = stage(spark, docs, planted_dir).orderBy("doc_id")
    expected = [None, 1, 2] if name == "ngram_jaccard_join" else [None, 1, 1, 2]
    assert [row.doc_id for row in result_df.collect()] == expected
    assert result_df.columns == corpus_pipeline.COLUMNS or name == "best_fit_packing"
    assert (
        stage(spark, table(spark, SCHEMAS["documents"], []), planted_dir).collect()
        == []
    )
