"""Output writers. Each overwrites existing output and returns the written data as a DataFrame."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from channelbook.functions.numbers import format_plain_number
from channelbook.sources.folders import scratch_folder
from channelbook.sources.readers import CSV_DIALECT


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table, optionally partitioned."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return written_df.select(*rows.columns) if partition_by else written_df


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write CSV with a header, preserving surrounding whitespace, quotes, line breaks and nulls."""
    rows.write.mode("overwrite").csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return rows.sparkSession.read.schema(rows.schema).options(**CSV_DIALECT).csv(path)


def write_report(
    report: DataFrame,
    path: str,
    order_by: Sequence[str],
    first_column: str | None = None,
) -> DataFrame:
    """Write a summary (one row per report line or vertical) as a single sorted CSV file."""
    format_exprs = (
        f"{format_plain_number(name)} AS {name}" if dtype == "double" else name
        for name, dtype in sorted(
            report.dtypes, key=lambda column: column[0] != first_column
        )
    )
    written_df = write_csv(
        report.coalesce(1).sortWithinPartitions(*order_by).selectExpr(*format_exprs),
        path,
    )
    cast_exprs = (f"CAST({name} AS {dtype}) AS {name}" for name, dtype in report.dtypes)
    return written_df.selectExpr(*cast_exprs)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame to shared storage for reuse by downstream steps.

    The copy survives executor loss and truncates lineage. It also gives Spark accurate size
    statistics for choosing between a broadcast join and a shuffle join with skew handling.
    """
    return write_table(rows, f"{scratch_folder(rows.sparkSession, purpose)}/rows")
