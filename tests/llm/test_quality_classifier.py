"""Tests for boosted trees against a reference traversal, and the classifier on held-out labels."""

import math
import zlib

import numpy as np
import pytest

from channelbook.llm import jobs, quality_classifier
from channelbook.llm.boosting import fit_forest
from channelbook.llm.corpus import read_table
from channelbook.llm.quality_classifier import extract_features, score_quality
from channelbook.operators.frames import with_columns
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    collect_sorted_by_id,
    make_corpus_from_texts,
)
from tests.support import table

LABELS_SCHEMA = "doc_id long, quality int"


def reference_predict_proba(forest, row):
    margin = forest.bias
    for features, thresholds, leaves in zip(*forest[:3], strict=True):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        margin += leaves[node - len(features)]
    return 1 / (1 + math.exp(-margin))


def test_forest_learns_xor_and_matches_reference_traversal():
    features = np.random.default_rng(1).normal(size=(3000, 4))
    targets = (features[:, 0] > 0.3) ^ (features[:, 1] > -0.2)
    forest = fit_forest(features[:2500], targets[:2500].astype(float))
    probabilities = forest.predict(features[2500:])
    assert ((probabilities > 0.5) == targets[2500:]).mean() > 0.97
    assert probabilities[:50] == pytest.approx(
        [reference_predict_proba(forest, row) for row in features[2500:2550]]
    )


def test_constant_features_predict_base_rate():
    forest = fit_forest(np.ones((1000, 3)), (np.arange(1000) < 250).astype(float))
    assert forest.predict(np.zeros((1, 3))) == pytest.approx([0.25], abs=0.01)


def test_statistics_match_hand_computed_values(spark):
    stats = (
        extract_features(make_corpus_from_texts(spark, ["AB cd, 12\nAB cd, 12\n#"]))
        .first()
        .statistics
    )
    assert (stats.words, stats.mean_word_length) == (7, pytest.approx(15 / 7))
    assert (stats.distinct_word_share, stats.top_word_share) == pytest.approx(
        (4 / 7, 2 / 7)
    )
    assert (stats.duplicate_line_share, stats.symbol_share) == pytest.approx(
        (1 / 3, 1 / 21)
    )
    assert (stats.symbol_word_share, stats.letterless_word_share) == pytest.approx(
        (1 / 7, 3 / 7)
    )
    assert (stats.shouted_word_share, stats.echoed_word_share) == pytest.approx(
        (2 / 7, 0)
    )
    assert (stats.upper_case_share, stats.comma_share) == pytest.approx(
        (4 / 21, 2 / 21)
    )


def test_held_out_accuracy(spark, larger_dir):
    rows = collect_sorted_by_id(jobs.quality_scores(spark, larger_dir))
    labels = read_table(spark, larger_dir, "labels").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    predictions = {row.doc_id: row.predicted for row in rows if row.held_out}
    for quality in (0, 1):
        ids = [
            row.doc_id
            for row in labels
            if row.quality == quality and row.doc_id in predictions
        ]
        assert np.mean([predictions[doc_id] == quality for doc_id in ids]) >= 0.9


def test_held_out_labels_and_metadata_do_not_affect_scores(spark, sample_dir, tmp_path):
    docs = with_columns(read_table(spark, sample_dir), lang="'x'", source="'y'")
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    flipped_label_expr = (
        "IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    labels = read_table(spark, sample_dir, "labels").selectExpr(
        "doc_id", flipped_label_expr
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    before, after = (
        collect_sorted_by_id(jobs.quality_scores(spark, path))
        for path in (sample_dir, tmp_path)
    )
    assert before == after


def test_caps_training_rows_and_scores_all_rows(spark, sample_dir, monkeypatch):
    training_sizes = []

    def fit_forest_spy(features, targets):
        training_sizes.append(len(features))
        return fit_forest(features, targets)

    monkeypatch.setattr(quality_classifier, "fit_forest", fit_forest_spy)
    docs = read_table(spark, sample_dir)
    labels = read_table(spark, sample_dir, "labels")
    assert score_quality(docs, labels, max_training_rows=10).count() == docs.count()
    assert training_sizes == [10]


def test_edge_case_rows_and_labels(spark, odd_docs):
    labels = table(
        spark,
        LABELS_SCHEMA,
        [(4, 1), (4, 1), (1, 0), (2, 0), (3, None), (None, 1), (6, 7)],
    )
    rows = collect_sorted_by_id(score_quality(odd_docs, labels))
    assert [row.doc_id for row in rows] == [row[0] for row in EDGE_CASE_ROWS]
    scores = dict(rows)
    assert 0 < scores[-3] == scores[1] < 0.3 < scores[4] == scores[5] < 1


def test_empty_labels_or_documents(spark, no_docs):
    assert (
        score_quality(
            make_corpus_from_texts(spark, ["a"]), table(spark, LABELS_SCHEMA, [])
        )
        .first()
        .score
        == 0.5
    )
    assert score_quality(no_docs, table(spark, LABELS_SCHEMA, [(1, 1)])).collect() == []
