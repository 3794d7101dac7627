"""Document quality scoring with gradient-boosted trees over text statistics.

The texts are scanned once into a narrow feature table. The model is trained on a bounded sample of
the labelled rows, then scores the whole table without a shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from channelbook.errors import require_at_least
from channelbook.llm.boosting import Forest, fit_forest
from channelbook.llm.corpus import materialize_table
from channelbook.llm.text_statistics import STATISTICS, statistics
from channelbook.llm.texts import TokenizedWords, to_struct_array, map_texts
from channelbook.operators.frames import aggregate
from channelbook.operators.lookups import broadcast_if_small

MAX_TRAINING_ROWS = 50_000


def score_quality(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Return ``doc_id`` and ``score``, the predicted probability of a ``quality`` label of 1.

    Trains on at most ``max_training_rows`` labelled documents, sampled by a hash of their id. A
    score depends only on the text. Every input row is scored, including duplicates and rows with a
    null id, and null text is treated as empty. Labels other than 0 and 1 are ignored, and multiple
    labels for a document are averaged. With no labels, every score is 0.5.
    """
    features = materialize_table(extract_features(docs), "statistics")
    return apply_forest(features, train_forest(features, labels, max_training_rows))


def extract_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``statistics`` struct computed over the full text."""

    def compute_features(texts: pa.Array) -> pa.Array:
        stats = statistics(TokenizedWords(texts))
        return to_struct_array(
            {name: stats[name].astype(np.float32) for name in STATISTICS}
        )

    schema = ", ".join(f"{name} float" for name in STATISTICS)
    return docs.select(
        "doc_id", map_texts(compute_features, schema).alias("statistics")
    )


def train_forest(
    features: DataFrame, labels: DataFrame, max_training_rows: int
) -> Forest:
    """Fit the trees on at most ``max_training_rows`` documents with both features and labels."""
    require_at_least(1, max_training_rows=max_training_rows)
    valid_labels = labels.select("doc_id", "quality").filter("quality IN (0, 1)")
    targets = aggregate(valid_labels, ["doc_id"], target="avg(quality)")
    targets = materialize_table(
        targets.join(features.select("doc_id").distinct(), "doc_id"), "targets"
    )

    # Downsample first so the input to the top-k step stays near the limit at any corpus size.
    sample_fraction = (2 * max_training_rows + 100) / max(targets.count(), 1)
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    sampled_targets = (
        targets.filter(sample_key <= sample_fraction)
        .orderBy(sample_key, "doc_id")
        .limit(max_training_rows)
    )
    joined = features.join(broadcast_if_small(sampled_targets), "doc_id")
    sample = aggregate(
        joined, ["doc_id", "target"], statistics="min(statistics)"
    ).toArrow()
    sample = sample.sort_by("doc_id")
    return fit_forest(
        _to_feature_matrix(sample["statistics"]), sample["target"].to_numpy()
    )


def apply_forest(features: DataFrame, forest: Forest) -> DataFrame:
    """Return ``doc_id`` and the predicted ``score`` for each row of ``features``."""

    def predict_batch(rows: pa.Array) -> pa.Array:
        return pa.array(forest.predict(_to_feature_matrix(rows)))

    return features.select(
        "doc_id", arrow_udf(predict_batch, "double")("statistics").alias("score")
    )


def _to_feature_matrix(rows: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.column_stack([column.to_numpy() for column in rows.flatten()]).astype(
        float
    )
