"""Parquet and CSV readers that resolve columns by name and cast them to a fixed schema."""

import re
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from channelbook.errors import InputError
from channelbook.functions.dates import DATE_PATTERNS, parse_date, parse_timestamp
from channelbook.functions.numbers import nan_as_null
from channelbook.functions.sql import Value, literal
from channelbook.functions.text import is_present, missing_as_null
from channelbook.operators.frames import union_by_name
from channelbook.sources import schemas
from channelbook.sources.inspection import (
    CsvFileGroup,
    escape_glob_paths,
    inspect_csv,
    inspect_parquet,
)
from channelbook.sources.schemas import Schema

# Quoted fields may contain quotes, commas and line breaks. nullValue is a sentinel that matches no
# real text, so a quoted empty string stays distinct from a blank field.
CSV_DIALECT = {"header": True, "escape": '"', "multiLine": True, "nullValue": "\0"}

# Fail the job when a record's field count differs from the header's.
STRICT_CSV_OPTIONS = {"mode": "FAILFAST", "columnPruning": False}


class TablePart(NamedTuple):
    """Rows read from the subset of a table's files that share a schema.

    Attributes:
        file: A representative file path for error messages.
        is_unsplit: Whether each file is parsed by a single task, as multiline CSV requires.
    """

    rows: DataFrame
    file: str
    is_unsplit: bool = False


def normalize_header(header: str) -> str:
    """Normalize a header to a column name, e.g. ``" Booking ID"`` to ``booking_id``."""
    return re.sub(r"\W+", "_", header.lower()).strip("_")


def read_parquet_parts(spark: SparkSession, path: str) -> list[TablePart]:
    """Read a Parquet file or folder, returning one part per distinct file schema."""
    df = spark.read.parquet(path)
    uris = df.inputFiles()
    groups = inspect_parquet(spark, uris) if len(uris) > 1 else [[path]]
    if len(groups) == 1:
        return [TablePart(df, groups[0][0])]
    reader = spark.read.option("basePath", path)
    return [
        TablePart(reader.parquet(*escape_glob_paths(files)), files[0])
        for files in groups
    ]


def read_csv_parts(
    spark: SparkSession, path: str, is_sheet: bool = False
) -> list[TablePart]:
    """Read a CSV file or folder as string columns, allowing headers to differ between files.

    Files without multiline fields are split across tasks.

    Raises:
        InputError: A file has a malformed record.
    """
    groups = inspect_csv(spark, path, ragged=is_sheet) or [
        CsvFileGroup("", False, [path])
    ]
    parts = []
    for _, has_line_breaks, files in groups:
        strict_options = STRICT_CSV_OPTIONS if has_line_breaks and not is_sheet else {}
        reader = spark.read.options(
            **CSV_DIALECT | strict_options | {"multiLine": has_line_breaks}
        )
        df = reader.csv(escape_glob_paths(files) if len(groups) > 1 else path)
        parts.append(TablePart(df, files[0], has_line_breaks))
    return parts


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with headers as string columns and union them by column name."""
    return union_by_name(part.rows for part in read_csv_parts(spark, path))


def select_columns(
    parts: Iterable[TablePart],
    schema: Schema,
    source: str,
    defaults: Mapping[str, Value] | None = None,
    patterns: Mapping[str, str | None] | None = None,
) -> DataFrame:
    """Select the schema's columns by name and cast them, dropping all other columns.

    An unparseable value fails the job with an error that names its table, column and file.

    Args:
        source: Table name to use in error messages.
        defaults: Default values for optional columns.
        patterns: Datetime patterns, by column, for date or timestamp strings that are not ISO.

    Raises:
        InputError: A file is missing a column that has no default.
    """
    return union_by_name(
        _apply_schema(part, schema, source, defaults or {}, patterns or {})
        for part in parts
    )


def _apply_schema(
    part: TablePart,
    schema: Schema,
    source: str,
    defaults: Mapping[str, Value],
    patterns: Mapping,
) -> DataFrame:
    select_exprs, missing_columns = [], []
    for name, dtype in schema.items():
        if column := _find_column(part.rows, name):
            expr = _cast_column_expr(*column, dtype, patterns.get(name), source)
            select_exprs.append(f"{expr} AS {quote_identifier(name)}")
        elif name in defaults:
            select_exprs.append(
                f"CAST({literal(defaults[name])} AS {dtype}) AS {quote_identifier(name)}"
            )
        else:
            missing_columns.append(name)
    if missing_columns:
        raise InputError(
            f"{source} lacks the column(s) {', '.join(missing_columns)} in {part.file}; "
            f"that has {', '.join(part.rows.columns)}"
        )
    df = part.rows.selectExpr(*select_exprs)
    if part.is_unsplit and df.isStreaming:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df.hint("rebalance") if part.is_unsplit else df


def _find_column(df: DataFrame, name: str) -> tuple[str, str] | None:
    """Return the header and data type of the first column matching ``name`` or its alias."""
    columns_by_name = {
        normalize_header(header): (header, dtype)
        for header, dtype in reversed(df.dtypes)
    }
    return columns_by_name.get(normalize_header(name)) or columns_by_name.get(
        schemas.HEADER_ALIASES.get(name)
    )


def quote_identifier(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def _cast_column_expr(
    header: str, input_type: str, target_type: str, pattern: str | None, source: str
) -> str:
    expr = quote_identifier(header)
    if input_type == "string" and target_type != "string":
        error_context = literal(
            f'" as {pattern or target_type} in the column {header} of '
        )
        message_expr = (
            f"concat({literal(f'{source}: cannot read "')}, {expr}, {error_context})"
        )
        error_expr = f"raise_error({message_expr} || _metadata.file_path)"
        parsed_expr = _parse_text_expr(missing_as_null(expr), target_type, pattern)
        expr = f"coalesce({parsed_expr}, IF({is_present(expr)}, {error_expr}, NULL))"
    elif input_type != target_type:
        expr = f"CAST({expr} AS {target_type})"
    return nan_as_null(expr) if target_type == "double" else expr


def _parse_text_expr(expr: str, target_type: str, pattern: str | None) -> str:
    if target_type in ("date", "timestamp_ntz"):
        return (parse_date if target_type == "date" else parse_timestamp)(expr, pattern)
    if target_type == "bigint":
        # Parse via decimal: export tools write integers as 2.0 when a column contains blanks.
        expr = f"try_cast({expr} AS decimal(38, 18))"
    return f"try_cast({expr} AS {target_type})"


def infer_date_pattern(
    parts: Sequence[TablePart], name: str, source: str
) -> str | None:
    """Infer the pattern that best matches a column's dates. Return None for ISO or no match.

    Raises:
        InputError: Day-first and month-first match equally well but disagree on some date.
    """
    columns = ((part.rows, _find_column(part.rows, name)) for part in parts)
    text_dfs = [
        df.selectExpr(f"{quote_identifier(column[0])} AS text").filter(
            is_present("text")
        )
        for df, column in columns
        if column and column[1] == "string" and not df.isStreaming
    ]
    first_row = (
        union_by_name(text_dfs).selectExpr(parse_date("text")).first()
        if text_dfs
        else None
    )
    if first_row is None or first_row[0] is not None:
        return None
    parse_exprs = [parse_date("text", pattern) for pattern in DATE_PATTERNS]
    count_exprs = [f"count({expr})" for expr in parse_exprs]
    conflict_expr = f"bool_or({parse_exprs[0]} != {parse_exprs[1]})"
    *match_counts, has_conflict = (
        union_by_name(text_dfs)
        .distinct()
        .selectExpr(*count_exprs, conflict_expr)
        .first()
    )
    if has_conflict and match_counts[0] == match_counts[1] == max(match_counts):
        raise InputError(
            f"{source} may be day-first or month-first; set its date pattern"
        )
    return (
        DATE_PATTERNS[match_counts.index(max(match_counts))]
        if any(match_counts)
        else None
    )


def read_sheet_export(
    spark: SparkSession, path: str, max_columns: int | None = None
) -> list[TablePart]:
    """Read a spreadsheet's CSV export as strings, with each row's position in ``row_pos``.

    Args:
        max_columns: Number of leading columns to keep. Users put notes in the remaining ones.

    Raises:
        InputError: The sheet spans multiple files and has no ``row_pos`` column.
    """
    parts = read_csv_parts(spark, path, is_sheet=True)
    return [
        _add_row_position(part, max_columns, is_alone=len(parts) == 1) for part in parts
    ]


def _add_row_position(
    part: TablePart, max_columns: int | None, is_alone: bool
) -> TablePart:
    sheet_df = part.rows
    position_headers = [
        header for header in sheet_df.columns if normalize_header(header) == "row_pos"
    ]
    data_columns = [
        col(quote_identifier(name)).alias(header)
        for header, name in _resolve_original_headers(sheet_df.columns).items()
        if name not in position_headers
    ][:max_columns]
    if position_headers:
        position_column = col(quote_identifier(position_headers[0])).alias("row_pos")
        return part._replace(rows=sheet_df.select(position_column, *data_columns))
    if not is_alone or len(sheet_df.inputFiles()) > 1:
        raise InputError(f"{part.file} is one of several, so it needs a row_pos column")
    # A file read in multiLine mode is never split, so the generated ids follow its row order.
    reader = sheet_df.sparkSession.read.options(**CSV_DIALECT)
    unsplit_df = reader.csv(escape_glob_paths([part.file]), sheet_df.schema)
    position_column = (monotonically_increasing_id() + 1).alias("row_pos")
    return TablePart(
        unsplit_df.select(position_column, *data_columns), part.file, is_unsplit=True
    )


def _resolve_original_headers(names: Sequence[str]) -> dict[str, str]:
    """Map each header to its first column. Spark appends the column index to duplicate headers."""
    base_names = [name.removesuffix(str(index)) for index, name in enumerate(names)]
    headers: dict[str, str] = {}
    for base_name, name in zip(base_names, names, strict=True):
        headers.setdefault(
            (
                base_name
                if base_names.count(base_name) > 1 and base_name not in headers
                else name
            ),
            name,
        )
    return headers


def read_daily_sales(
    spark: SparkSession,
    path: str,
    vertical: str,
    date_header: str,
    value_header: str,
    date_pattern: str | None = None,
) -> DataFrame:
    """Read a CSV of dates and values as sales history, inferring the date pattern if omitted.

    A file without ``vertical`` and ``market_id`` columns is read as one series for ``vertical``.
    """
    schema = {
        "vertical": "string",
        "market_id": "bigint",
        date_header: "date",
        value_header: "double",
    }
    defaults = {"vertical": vertical, "market_id": schemas.ALL_MARKETS_ID}
    parts = read_csv_parts(spark, path)
    source = f"daily_sales/{vertical}"
    patterns = {
        date_header: date_pattern or infer_date_pattern(parts, date_header, path)
    }
    return select_columns(parts, schema, source, defaults, patterns).toDF(
        *schemas.SALES_HISTORY_SCHEMA
    )


def create_constant_table(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence[Value]]
) -> DataFrame:
    """Create an inline table of settings, such as report lines, with exact size statistics."""
    values = ", ".join(f"({', '.join(map(literal, row))})" for row in rows)
    return spark.sql(f"SELECT * FROM VALUES {values} AS settings({', '.join(columns)})")
