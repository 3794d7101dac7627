"""Predict a new customer's repeat purchase probability from their first day's purchases."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from channelbook.functions.sql import literal
from channelbook.operators.customers import purchase_rank, decode_purchase_rank
from channelbook.operators.frames import aggregate, with_columns, window_clause
from channelbook.settings.verticals import LABELS, VERTICALS
from channelbook.sources.sinks import materialize

REPEAT_WINDOW_DAYS = 30

# First-day features, each with the values to one-hot encode.
CATEGORICAL_FEATURES = {
    "first_label": LABELS,
    "first_vertical": tuple(VERTICALS),
    "flagged_new": (True, False),
    "paid_search": (True,),
    "several_orders": (True,),
}

# Regularization strength as an equivalent customer count, so it weakens as the training set grows.
PRIOR_CUSTOMERS = 20


def build_first_purchase_features(purchases: DataFrame) -> DataFrame:
    """Return each customer's first-day features and whether they ``repeated`` within the window."""
    customer_days = aggregate(
        with_columns(
            purchases,
            order_hash="IF(order_id IS NULL, NULL, xxhash64(vertical, order_id))",
        ),
        ["mobile", "order_date"],
        rank=f"min({purchase_rank('order_date')})",
        flagged_new="bool_or(new_customer)",
        paid_search="bool_or(is_paid)",
        several_orders="min(order_hash) != max(order_hash)",
    )
    window = window_clause(["mobile"], "order_date")
    days_to_next = f"datediff(lead(order_date) {window}, order_date)"
    visits = with_columns(
        customer_days,
        visit=f"row_number() {window}",
        repeated=f"coalesce({days_to_next} <= {REPEAT_WINDOW_DAYS}, false)",
    )
    first_visits = with_columns(
        visits.filter("visit = 1"), **decode_purchase_rank("rank")
    )
    return first_visits.select(
        "mobile", "first_date", *CATEGORICAL_FEATURES, "repeated"
    )


def _with_features(df: DataFrame) -> DataFrame:
    one_hot = (
        f"double({name} <=> {literal(value)})"
        for name in CATEGORICAL_FEATURES
        for value in CATEGORICAL_FEATURES[name]
    )
    return df.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(one_hot)})"))
    )


def score(customers: DataFrame, training: DataFrame) -> DataFrame:
    """Add each customer's ``score`` from a logistic regression fitted on ``training``.

    The features have low cardinality, so the training data is pre-aggregated by combination. The
    optimizer then iterates over a few thousand weighted rows, regardless of the customer count.
    """
    grouped = materialize(
        aggregate(training, [*CATEGORICAL_FEATURES, "repeated"], weight="count(*)"),
        "cells",
    )
    class_counts = dict(
        aggregate(grouped, ["repeated"], weight="sum(weight)").collect()
    )
    n_samples = sum(class_counts.values())
    if len(class_counts) < 2:
        return with_columns(
            customers, score=literal((class_counts.get(True, 0) + 1) / (n_samples + 2))
        )
    estimator = LogisticRegression(
        weightCol="weight", regParam=PRIOR_CUSTOMERS / n_samples, tol=1e-4
    )
    model = estimator.fit(
        _with_features(with_columns(grouped, label="double(repeated)"))
    )
    scored = model.transform(_with_features(customers))
    return scored.select(
        *customers.columns, vector_to_array("probability")[1].alias("score")
    )


def score_new_customers(
    purchases: DataFrame, train_before: date, score_from: date
) -> DataFrame:
    """Train on customers acquired before ``train_before``; score those from ``score_from`` onward.

    Leave at least ``REPEAT_WINDOW_DAYS`` between the two dates to avoid label leakage.
    """
    customers = materialize(build_first_purchase_features(purchases), "first-days")
    return score(
        customers.filter(f"first_date >= {literal(score_from)}"),
        customers.filter(f"first_date < {literal(train_before)}"),
    ).select("mobile", "first_date", "first_label", "repeated", "score")
