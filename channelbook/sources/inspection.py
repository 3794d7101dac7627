"""Schema inspection and validation of a table's files before they are read.

Spark infers a table's schema from a single file, and its CSV parser silently accepts unclosed
quotes. A Spark job therefore first groups the files by schema and checks for malformed records.
Like Spark's own file listing, it collects one row per file to the driver.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from functools import partial
from itertools import batched
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Row, SparkSession
from pyspark.sql.functions import arrow_udf

from channelbook.errors import InputError
from channelbook.functions.sql import literal
from channelbook.operators.frames import aggregate, with_columns
from channelbook.session import run_concurrently

# A valid line is either a complete record or the start, middle or end of a multiline record.
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_CSV_FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"|[^",][^,]*+|)'
_CSV_LINE_PATTERNS = {
    "is_whole": f"(?:{_CSV_FIELD_PATTERN},)*+{_CSV_FIELD_PATTERN}",
    "opens": f'(?:{_CSV_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}',
    "continues": f'{_QUOTED_CONTENT_PATTERN}(?:",(?:{_CSV_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN})?',
    "closes": f'{_QUOTED_CONTENT_PATTERN}"(?:,{_CSV_FIELD_PATTERN})*+',
}

# Maximum number of Parquet footers read concurrently with Spark's reader.
_FOOTER_READ_CONCURRENCY = 8


class CsvFileGroup(NamedTuple):
    """CSV files that share a header line."""

    header: str
    has_line_breaks: bool
    files: list[str]


def inspect_csv(
    spark: SparkSession, path: str, ragged: bool = False
) -> list[CsvFileGroup]:
    """Group a table's CSV files by header and by whether they contain multiline fields.

    Files are read as text lines, so a file of any size can be split across tasks.

    Args:
        ragged: Allow records with more or fewer fields than the header, as in spreadsheet exports.

    Raises:
        InputError: A file has a malformed record.
    """
    lines_df = with_columns(
        spark.read.text(path).filter("trim(value) != ''"),
        file="_metadata.file_path",
        place="IF(_metadata.file_block_start = 0, monotonically_increasing_id(), NULL)",
        quotes=_char_count_expr("value", '"'),
    )
    line_type_exprs = {
        name: f"quotes > 0 AND value RLIKE {literal(rf'\A{pattern}\z')}"
        for name, pattern in _CSV_LINE_PATTERNS.items()
    }
    strip_quoted_expr = f"""regexp_replace(value, {literal(f'(?<![^,])"{_QUOTED_CONTENT_PATTERN}"')}, '')"""
    lines_df = with_columns(
        lines_df,
        **line_type_exprs,
        commas=_char_count_expr(f"IF(quotes > 0, {strip_quoted_expr}, value)", ","),
    )
    file_stats = aggregate(
        lines_df,
        ["file"],
        header="min_by(value, place)",
        broken="count_if(quotes > 0 AND NOT (is_whole OR opens OR continues OR closes))",
        opening="count_if(opens)",
        only_opening="count_if(opens AND NOT (closes OR continues))",
        switching="count_if(quotes % 2 = 1 AND (opens OR closes))",
        is_ragged="min(commas) < max(commas)",
        # An aggregate with an object buffer makes Spark use ObjectHashAggregate, not SortAggregate.
        unsorted="collect_set(true)",
    ).collect()

    groups = defaultdict(list)
    for stats in sorted(file_stats, key=lambda row: row.file):
        _validate_csv_structure(stats, ragged)
        groups[stats.header, stats.opening > 0].append(unquote(stats.file))
    return [CsvFileGroup(*key, paths) for key, paths in groups.items()]


def _char_count_expr(text_expr: str, char: str) -> str:
    return f"octet_length({text_expr}) - octet_length(replace({text_expr}, {literal(char)}, ''))"


def _validate_csv_structure(stats: Row, ragged: bool) -> None:
    """Check quoting and field counts. Lines that open or close a multiline field must pair up."""
    has_unbalanced_quotes = (
        stats.switching % 2 or 2 * stats.only_opening > stats.switching
    )
    if stats.broken or (stats.opening and has_unbalanced_quotes):
        reason = "an unclosed or misplaced quote"
    elif stats.is_ragged and not (ragged or stats.opening):
        reason = "more or fewer cells than the header"
    else:
        return
    raise InputError(f"{unquote(stats.file)} has a malformed record with {reason}")


def inspect_parquet(spark: SparkSession, uris: list[str]) -> list[list[str]]:
    """Group Parquet files by the schema in their footers."""
    schema_by_uri = dict.fromkeys(sorted(uris))
    if len(uris) > _FOOTER_READ_CONCURRENCY:
        files_df = spark.createDataFrame(pa.table({"uri": uris}))
        files_df = files_df.repartition(
            min(len(uris) // 100 + 1, spark.sparkContext.defaultParallelism)
        )
        schema_by_uri |= dict(
            files_df.select(
                "uri", arrow_udf(_read_footer_schemas, "string")("uri")
            ).collect()
        )

    def read_schema_with_spark(uri: str) -> str:
        return spark.read.parquet(
            *escape_glob_paths([unquote(uri)])
        ).schema.simpleString()

    for uri_batch in batched(
        [uri for uri in schema_by_uri if schema_by_uri[uri] is None],
        _FOOTER_READ_CONCURRENCY,
    ):
        batch_schemas = run_concurrently(
            spark, *(partial(read_schema_with_spark, uri) for uri in uri_batch)
        )
        schema_by_uri.update(zip(uri_batch, batch_schemas, strict=True))

    groups = defaultdict(list)
    for uri, schema in schema_by_uri.items():
        groups[schema].append(unquote(uri))
    return list(groups.values())


def _read_footer_schemas(uris: pa.Array) -> pa.Array:
    """Return each file's schema, or null if unreadable (e.g. storage only Spark can access)."""

    def read_schema(uri: str) -> str | None:
        try:
            filesystem, path = FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
            return str(pq.read_schema(path, filesystem=filesystem).remove_metadata())
        except (OSError, pa.ArrowException):
            return None

    return pa.array(map(read_schema, uris.to_pylist()), pa.string())


def escape_glob_paths(paths: Iterable[str]) -> list[str]:
    """Escape glob characters, because Spark's readers treat paths as glob patterns."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
