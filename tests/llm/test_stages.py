"""Tests for resuming an interrupted pipeline run and rejecting stale stage outputs."""

import pytest

from channelbook.errors import InputError
from channelbook.llm.corpus import table_path
from channelbook.llm.stages import count_rows_by_stage, run_stages
from tests.llm.documents import collect_sorted_by_id, make_corpus_from_texts
from tests.support import SimulatedInterruption

EVEN_ID_STAGE = ("even", lambda spark, docs, folder: docs.filter("doc_id % 2 = 0"))
POSITIVE_ID_STAGE = ("late", lambda spark, docs, folder: docs.filter("doc_id > 0"))


def stop(spark, docs, folder):
    raise SimulatedInterruption


@pytest.fixture
def folders(spark, tmp_path):
    make_corpus_from_texts(spark, "abcde").write.parquet(table_path(tmp_path))
    return str(tmp_path), str(tmp_path / "out")


def test_interrupted_run_resumes_after_last_completed_stage(spark, folders):
    with pytest.raises(SimulatedInterruption):
        run_stages(spark, [EVEN_ID_STAGE, ("late", stop)], *folders)
    resumed = run_stages(spark, [("even", stop), POSITIVE_ID_STAGE], *folders)
    assert [row.text for row in collect_sorted_by_id(resumed)] == ["c", "e"]
    counts = count_rows_by_stage(spark, ["even", "late"], *folders).collect()
    assert counts == [("documents", 5), ("even", 3), ("late", 2)]


def test_rejects_stage_outputs_when_input_has_changed(spark, folders):
    run_stages(spark, [EVEN_ID_STAGE], *folders)
    make_corpus_from_texts(spark, ["f"]).write.mode("append").parquet(
        table_path(folders[0])
    )
    with pytest.raises(InputError, match="other documents"):
        run_stages(spark, [EVEN_ID_STAGE], *folders)


def test_rejects_stage_output_when_upstream_output_is_missing(spark, folders):
    run_stages(spark, [POSITIVE_ID_STAGE], *folders)
    with pytest.raises(InputError, match="stale tables .*: late$"):
        run_stages(spark, [EVEN_ID_STAGE, POSITIVE_ID_STAGE], *folders)
