"""Streaming file sources for input tables."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from channelbook.errors import InputError
from channelbook.functions.sql import case_when, literal
from channelbook.sources.readers import (
    CSV_DIALECT,
    STRICT_CSV_OPTIONS,
    TablePart,
    read_csv_parts,
    read_parquet_parts,
    quote_identifier,
)
from channelbook.sources.schemas import Schema, to_ddl


@dataclass(frozen=True)
class Feed:
    """Source, trigger and cleanup settings for a streaming job.

    Attributes:
        arrivals_dir: The landing directory for new files. Defaults to the input directory.
        files_per_batch: The maximum number of files per table in a micro-batch.
        every: A trigger interval, such as ``"5 minutes"``, at which to poll for files until the job
            is stopped. If unset, the job processes the available files and exits.
        vacuum: Whether to delete result versions that this run wrote and then superseded.
            Readers still using a deleted version will fail.
    """

    arrivals_dir: str | None = None
    files_per_batch: int | None = None
    every: str | None = None
    vacuum: bool = False


AVAILABLE_NOW = Feed()

# Sentinels, by data type, that mark a column missing from a Parquet file. No export contains them.
_MISSING_COLUMN_SENTINELS = {
    "string": "'<no such column in this file>'",
    "bigint": "-9223372036854775783L",
    "double": "-1.23456789E308D",
    "date": "DATE'9876-05-04'",
    "timestamp_ntz": "TIMESTAMP_NTZ'9876-05-04 03:02:01'",
}


def read_stream(
    spark: SparkSession,
    path: str,
    schema: Schema,
    config: Feed,
    optional: Collection[str] = (),
) -> TablePart:
    """Stream Parquet with a fixed schema, or CSV as strings using the header of the existing files.

    Existing files are validated before the stream starts. If a later file is missing a column, the
    stream fails with an error naming that file.
    """
    parent, basename = path.rsplit("/", 1)
    # A glob pattern lets the name match either a single file or a directory.
    path_glob = f"{parent}/{{{basename}}}"
    reader = spark.readStream
    if config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", config.files_per_batch)
    if basename.endswith(".csv"):
        return _read_csv_stream(reader, path_glob, read_csv_parts(spark, path))
    required = [name for name in schema if name not in optional]
    _check_required_columns(spark, path, required)
    return TablePart(_read_parquet_stream(reader, path_glob, schema, required), path)


def _read_parquet_stream(
    reader: DataStreamReader, path_glob: str, schema: Schema, required: list[str]
) -> DataFrame:
    """Stream Parquet, using sentinel defaults to distinguish missing required columns from nulls."""
    sentinels = {
        name: _MISSING_COLUMN_SENTINELS[schema[name]]
        for name in required
        if schema[name] in _MISSING_COLUMN_SENTINELS
    }
    read_schema = StructType.fromDDL(to_ddl(schema))
    for name, sentinel in sentinels.items():
        read_schema[name].metadata = {"EXISTS_DEFAULT": sentinel}
    branches = (
        (f"{quote_identifier(name)} = {sentinel}", literal(name))
        for name, sentinel in sentinels.items()
    )
    missing_column = case_when(branches)
    error_expr = (
        f"raise_error(_metadata.file_path || ' lacks the column ' || {missing_column})"
    )
    df = reader.schema(read_schema).parquet(path_glob)
    return df.filter(f"IF({missing_column} IS NULL, true, {error_expr} IS NULL)")


def _read_csv_stream(
    reader: DataStreamReader, path_glob: str, existing_parts: list[TablePart]
) -> TablePart:
    first, *others = existing_parts
    for other in others:
        if other.rows.columns != first.rows.columns:
            raise InputError(
                f"A stream needs one header, but {first.file} and {other.file} differ"
            )
    reader = reader.schema(first.rows.schema).options(
        **CSV_DIALECT, **STRICT_CSV_OPTIONS
    )
    df = reader.csv(path_glob, enforceSchema=False)

    # An unclosed quote in the last column pulls later records into it without changing the field count.
    embedded_record_regex = literal(
        rf"\n(?:[^,\n]*+,){{{len(df.columns) - 1}}}[^\n]*+\n?\z"
    )
    error_expr = "raise_error(_metadata.file_path || ' has a malformed record with an unclosed quote')"
    is_valid = f"IF({quote_identifier(df.columns[-1])} RLIKE {embedded_record_regex}, {error_expr} IS NULL, true)"
    return TablePart(df.filter(is_valid), first.file, is_unsplit=True)


def _check_required_columns(
    spark: SparkSession, path: str, required: list[str]
) -> None:
    """Check the footers of existing Parquet files for the required columns."""
    try:
        parts = read_parquet_parts(spark, path)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return
        raise
    for part in parts:
        columns = {name.lower() for name in part.rows.columns}
        if missing := [name for name in required if name.lower() not in columns]:
            raise InputError(f"{part.file} lacks the column(s) {', '.join(missing)}")
