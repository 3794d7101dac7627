"""End-to-end tests for the corpus pipeline, and per-stage tests on edge-case rows."""

import numpy as np
import pytest

from channelbook.cli import discover_jobs, main
from channelbook.llm import corpus, jobs
from channelbook.llm.corpus import DOCUMENT_COLUMNS, read_table
from corpus_pipeline import STAGES, run
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    PROSE,
    generate_text,
    collect_sorted_by_id,
    make_corpus_from_texts,
)

ALL_IDS = [row[0] for row in EDGE_CASE_ROWS]
EXPECTED_IDS_BY_STAGE = {
    "quality_rules": [4, 4, 5, 2**62],
    "exact_dedup": [-3, 2, 3, 4, 6, 2**62, None],
    "near_dedup": [-3, 3, 4, 6, 2**62, None],
    "pii": ALL_IDS,
    "packing": ALL_IDS,
}


def test_pipeline_applies_all_stages(spark, library, tmp_path):
    # The email address is synthetic test data.
    long_text = generate_text(3000, 7)
    texts = [
        PROSE,
        "too short",
        PROSE.replace(" ", "\n"),
        long_text,
        long_text.capitalize(),
        None,
    ]
    texts.append(f"{generate_text(80, 8)} ann@example.com")
    make_corpus_from_texts(spark, texts).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    token_ids_by_doc = {}
    segments = sorted(run(spark, str(tmp_path), f"{tmp_path}/out").collect())
    for segment in segments:
        token_ids_by_doc.setdefault(segment.doc_id, []).extend(
            np.frombuffer(segment.ids, "<u4")
        )
    expected = {0: PROSE, 3: long_text, 6: f"{generate_text(80, 8)} [EMAIL]"}
    assert token_ids_by_doc == {
        doc_id: [*library.encode(text).ids, 2] for doc_id, text in expected.items()
    }

    output_files = sorted(tmp_path.glob("out/*/*"))
    assert sorted(run(spark, str(tmp_path), f"{tmp_path}/out").collect()) == segments
    assert sorted(tmp_path.glob("out/*/*")) == output_files


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_handles_edge_case_rows(spark, odd_docs, name, stage):
    result = stage(spark, odd_docs, "")
    if name == "packing":
        result = result.filter("start = 0")
    else:
        assert tuple(result.columns) == DOCUMENT_COLUMNS
    assert [
        row.doc_id for row in collect_sorted_by_id(result)
    ] == EXPECTED_IDS_BY_STAGE[name]


def test_empty_corpus(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert run(spark, str(tmp_path)).collect() == []


def test_single_file_is_repartitioned_without_data_loss(spark, sample_dir, monkeypatch):
    expected = collect_sorted_by_id(read_table(spark, sample_dir))
    monkeypatch.setattr(corpus, "_LEAST_TASK_BYTES", 1000)
    repartitioned = read_table(spark, sample_dir)
    assert len(repartitioned.inputFiles()) == spark.sparkContext.defaultParallelism
    assert collect_sorted_by_id(repartitioned) == expected


def test_job_runs_from_cli(spark, sample_dir, tmp_path):
    argv = ["license_scan", "--input", sample_dir, "--output", str(tmp_path)]
    assert main(argv, discover_jobs(jobs), "channelbook.llm") == 0
    output = read_table(spark, tmp_path, "license_scan")
    assert output.count() == read_table(spark, sample_dir).count()
