"""Streaming alerts for overspent monthly budgets, updated as ledger entries arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from channelbook.functions.dates import month_start
from channelbook.functions.numbers import fill_zero
from channelbook.functions.sql import is_in
from channelbook.operators.frames import aggregate, with_columns, window_clause
from channelbook.operators.planning import plan_targets
from channelbook.settings.layout import LEDGER_CHANNELS, VOUCHER_CHANNELS
from channelbook.sources.stored import VersionedTable
from channelbook.streaming.running import (
    SMALL_STATE_CONF,
    make_idempotent_batch_handler,
    start,
    stream_settings,
)

# Channels whose spend is recorded entirely in the ledger.
MONITORED_CHANNELS = tuple(
    name for name in LEDGER_CHANNELS if name not in VOUCHER_CHANNELS
)

_BUDGET_KEYS = ["month_start", "vertical", "channel"]


def aggregate_daily_spend(spend_df: DataFrame) -> DataFrame:
    """Sum cost by vertical, monitored channel and day. This is the stream's only state."""
    return aggregate(
        spend_df.filter(is_in("channel_type", MONITORED_CHANNELS)),
        ["vertical", "channel_type AS channel", "spend_date"],
        cost="sum(cost)",
    )


def find_overspent_budgets(daily_spend_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Return each overspent monthly budget and the date on which it was first exceeded.

    A line missing from the plan has a budget of 0. A refund can bring a month back within budget.
    """
    spend_with_month_df = with_columns(
        daily_spend_df, month_start=month_start("spend_date")
    )
    cumulative_spend_df = with_columns(
        spend_with_month_df.join(
            plan_targets(plan_df, _BUDGET_KEYS), _BUDGET_KEYS, "left"
        ),
        budget=fill_zero("plan_spend"),
        so_far=f"double(sum(cost) {window_clause(_BUDGET_KEYS, 'spend_date')})",
    )
    return aggregate(
        cumulative_spend_df,
        _BUDGET_KEYS,
        spent="double(sum(cost))",
        budget="max(budget)",
        crossed_on="min(IF(so_far > round(budget, 2), spend_date, NULL))",
    ).filter("spent > round(budget, 2)")


def start_budget_alerts_stream(
    spend_df: DataFrame,
    plan_df: DataFrame,
    output: str,
    every: str | None = None,
    vacuum: bool = False,
) -> StreamingQuery:
    """Start a stream that recomputes all alerts after each micro-batch of cleaned spend."""

    def overwrite_alerts(
        alerts_table: VersionedTable, daily_spend_df: DataFrame, batch: int
    ) -> None:
        alerts_table.replace(
            find_overspent_budgets(daily_spend_df, plan_df).coalesce(1), batch
        )

    writer = aggregate_daily_spend(spend_df).writeStream.outputMode("complete")
    with stream_settings(spend_df.sparkSession, SMALL_STATE_CONF):
        return start(
            writer.foreachBatch(
                make_idempotent_batch_handler(output, overwrite_alerts, vacuum)
            ),
            output,
            every,
        )
