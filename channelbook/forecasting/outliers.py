"""Detection of one-day spikes and level shifts, which the forecast model does not capture."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from channelbook.forecasting.series import MARKET_KEYS, MIN_DATES
from channelbook.functions.numbers import ratio
from channelbook.functions.sql import literal
from channelbook.operators.frames import (
    aggregate,
    with_columns,
    with_columns_no_pushdown,
    window_clause,
)
from channelbook.settings.periods import WEEK

# A day's peers are the same weekday up to four weeks either side. A baseline needs at least four.
PEER_WEEKS = 4
MIN_PEERS = 4

# A spike is more than twice the baseline and at least five units above it.
SPIKE_FACTOR = 2
SPIKE_EXCESS = 5

# Splits within this tolerance of the best explained variance are tied; the earliest is selected.
_TIE_TOLERANCE = 1e-9


def flag_spikes(series_df: DataFrame, keys: Sequence[str] = MARKET_KEYS) -> DataFrame:
    """Add ``baseline``, the median of the same weekday in nearby weeks, and ``is_spike``."""
    weekday_window = window_clause([*keys, "weekday"], "sale_date")
    peer_exprs = (
        f"IF(abs(datediff({window_func}(sale_date, {offset}) {weekday_window}, sale_date)) "
        f"<= {PEER_WEEKS * WEEK}, {window_func}(y, {offset}) {weekday_window}, NULL)"
        for window_func in ("lag", "lead")
        for offset in range(1, PEER_WEEKS + 1)
    )
    # Repartition by series key so this window and later per-series steps share one shuffle.
    daily_df = with_columns(series_df, weekday="weekday(sale_date)").repartition(*keys)
    peers_df = with_columns(daily_df, peers=f"array({', '.join(peer_exprs)})")
    # Sort descending so that nulls (missing peers) come last.
    sorted_peers_df = with_columns_no_pushdown(
        peers_df,
        ranked="sort_array(peers, false)",
        n=" + ".join(f"int(peers[{i}] IS NOT NULL)" for i in range(2 * PEER_WEEKS)),
    )
    median = "(ranked[int((n - 1) / 2)] + ranked[int(n / 2)]) / 2"
    baseline_df = with_columns(
        sorted_peers_df, baseline=f"IF(n >= {MIN_PEERS}, {median}, NULL)"
    )
    is_spike = f"y > {SPIKE_FACTOR} * baseline AND y - baseline >= {SPIKE_EXCESS}"
    return baseline_df.selectExpr(
        *keys, "sale_date", "y", "baseline", f"coalesce({is_spike}, false) AS is_spike"
    )


def find_spikes(series_df: DataFrame, keys: Sequence[str] = MARKET_KEYS) -> DataFrame:
    """Return the spike days with their ``excess`` over the baseline."""
    spikes_df = flag_spikes(series_df, keys).filter("is_spike")
    return spikes_df.selectExpr(
        *keys, "sale_date", "y", "baseline", "y - baseline AS excess"
    )


def find_level_shifts(
    series_df: DataFrame, keys: Sequence[str] = MARKET_KEYS
) -> DataFrame:
    """Find the best single change point in the mean of each non-constant series.

    ``explained`` is the fraction of variance explained by the two segment means. Cumulative sums
    score every split in one pass. Both segments must be long enough to forecast from.
    """
    series_window = window_clause(keys)
    date_window = window_clause(keys, "sale_date")
    non_constant_df = with_columns(
        series_df,
        n=f"count(*) {series_window}",
        mean=f"avg(y) {series_window}",
        varies=f"min(y) {series_window} < max(y) {series_window}",
    ).filter("varies")
    splits_df = with_columns(
        non_constant_df,
        earlier=f"row_number() {date_window} - 1",
        surplus=f"sum(y - mean) {date_window} - (y - mean)",
        variation=f"sum(pow(y - mean, 2)) {series_window}",
    ).filter(f"least(earlier, n - earlier) >= {MIN_DATES}")
    scored_df = splits_df.selectExpr(
        *keys,
        "sale_date AS shift_date",
        "mean + surplus / earlier AS mean_before",
        "mean - surplus / (n - earlier) AS mean_after",
        f"{ratio('surplus * surplus * n', 'variation * earlier * (n - earlier)')} AS explained",
    )
    candidates_df = with_columns(
        scored_df, shortfall=f"max(explained) {series_window} - explained"
    )
    output_cols = ("shift_date", "mean_before", "mean_after", "explained")
    return aggregate(
        candidates_df.filter(f"shortfall <= {literal(_TIE_TOLERANCE)}"),
        keys,
        **{name: f"min_by({name}, shift_date)" for name in output_cols},
    )
