"""Predict a voucher code's channel from its text.

A code's features are its character trigrams and its punctuation pattern. The model is a hierarchy
of smoothed label counts. It starts from the class priors over all training codes, updates them with
the counts of the code's most predictive feature, and then updates them again with the most
predictive feature within the code's family (its prefix). An unseen family therefore backs off to
the global feature counts, while suffixes disambiguate a family that spans several channels.
"""

from datetime import date

from pyspark.sql import DataFrame

from channelbook.functions.numbers import fill_zero
from channelbook.functions.sql import case_when, literal
from channelbook.functions.text import text_prefix
from channelbook.operators.frames import aggregate, with_columns, union_by_name
from channelbook.operators.lookups import broadcast_if_small
from channelbook.settings.verticals import CODE_FAMILY_LENGTH
from channelbook.sources.sinks import materialize

# Sorted alphabetically; this order breaks ties.
CHANNELS = ("affiliate", "campaign", "crm", "loyalty")

# Smoothing strength: the pseudo-count, in codes, given to the parent context's distribution.
PRIOR_WEIGHT = 0.5

_CODE = "trim(discount_code)"
_FAMILY = text_prefix(_CODE, CODE_FAMILY_LENGTH)

_PADDED_CODE = f"concat('^', {_CODE}, {literal('$')})"
_TRIGRAMS = f"transform(sequence(1, greatest(length({_CODE}), 1)), n -> substring({_PADDED_CODE}, n, 3))"

# The full code's punctuation pattern, which distinguishes personal from public codes in a family.
_SHAPE = rf"concat('shape ', regexp_replace({_CODE}, r'[\p{{L}}\p{{N}}]+', 'x'))"

_COUNT_COLUMNS = ("codes", *CHANNELS)


def _argmax_channel(columns: list[str]) -> str:
    max_value = f"greatest({', '.join(columns)})"
    return case_when(
        (f"{column} > 0 AND {column} = {max_value}", literal(channel))
        for column, channel in zip(columns, CHANNELS, strict=True)
    )


def label_codes(facts: DataFrame, cutoff: date) -> DataFrame:
    """Label each code with its most frequent channel, if any.

    Labeled codes first used before ``cutoff`` are flagged as training data.
    """
    usage = aggregate(
        facts.filter("discount_code IS NOT NULL AND order_date IS NOT NULL"),
        ["discount_code"],
        first_use="min(order_date)",
        **{channel: f"count_if(label = {literal(channel)})" for channel in CHANNELS},
    )
    return with_columns(usage, known_label=_argmax_channel(list(CHANNELS))).selectExpr(
        "discount_code",
        "known_label",
        f"known_label IS NOT NULL AND first_use < {literal(cutoff)} AS is_training",
    )


def _explode_contexts(codes: DataFrame) -> DataFrame:
    """Explode each code into one row per feature and ``level``: 0 is global, 1 is per family."""
    features = with_columns(
        codes, piece=f"explode(array_union({_TRIGRAMS}, array({_SHAPE})))"
    )
    contexts = f"posexplode(array(xxhash64(piece), xxhash64({_FAMILY}, piece))) AS (level, context)"
    return features.selectExpr(*codes.columns, contexts)


def train_channel_classifier(codes: DataFrame) -> DataFrame:
    """Train the model by counting codes per channel for each ``level`` and ``context``.

    The row with a null context holds the totals over all codes.
    """
    counts = {
        channel: f"count_if(known_label = {literal(channel)})" for channel in CHANNELS
    }
    contexts = union_by_name([_explode_contexts(codes), codes])
    return aggregate(contexts, ["level", "context"], codes="count(*)", **counts)


def predict(codes: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_label`` and its probability as ``confidence``. An empty model yields no rows."""
    sums = {name: fill_zero(f"sum({name})") for name in _COUNT_COLUMNS}
    totals = aggregate(model.filter("context IS NULL"), [], **sums).first()
    contexts = _explode_contexts(codes.filter(literal(totals.codes > 0)))
    purity = f"(greatest({', '.join(CHANNELS)}) + 1) / (codes + {len(CHANNELS)})"
    best_feature = f"max(struct({purity}, {', '.join(_COUNT_COLUMNS)}))"
    feature_counts = aggregate(
        contexts.join(broadcast_if_small(model), ["level", "context"], "left"),
        codes.columns,
        anywhere=f"{best_feature} FILTER (WHERE level = 0)",
        in_family=f"{best_feature} FILTER (WHERE level = 1)",
    )

    prob_columns = {f"p_{channel}": channel for channel in CHANNELS}
    alpha = literal(PRIOR_WEIGHT)
    scored = with_columns(
        feature_counts,
        **{
            p: literal(totals[channel] / max(totals.codes, 1))
            for p, channel in prob_columns.items()
        },
    )
    for feature in ("anywhere", "in_family"):
        posteriors = {
            p: f"coalesce(({feature}.{channel} + {alpha} * {p}) / ({feature}.codes + {alpha}), {p})"
            for p, channel in prob_columns.items()
        }
        scored = with_columns(scored, **posteriors)
    return scored.selectExpr(
        *codes.columns,
        f"{_argmax_channel(list(prob_columns))} AS predicted_label",
        f"greatest({', '.join(prob_columns)}) AS confidence",
    )


def suggest_channels(facts: DataFrame, cutoff: date) -> DataFrame:
    """Train on labeled codes first used before ``cutoff``, then classify newer and unlabeled codes."""
    codes = materialize(label_codes(facts, cutoff), "codes")
    model = materialize(
        train_channel_classifier(codes.filter("is_training")), "code-model"
    )
    return predict(codes.filter("NOT is_training").drop("is_training"), model)
