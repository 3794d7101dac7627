"""Run pipeline stages sequentially, checkpointing each result so that a run can be resumed."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from channelbook.errors import InputError
from channelbook.llm.corpus import read_table, materialize_table, table_path
from channelbook.operators.frames import union_by_name
from channelbook.sources.folders import Folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_MANIFEST_FILE = "_origin.txt"


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    input_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply the stages to the input documents, materializing each stage's result as a table.

    Tables are written to ``output_dir``, or to scratch space if it is not set. A rerun with the
    same ``output_dir`` resumes from the first incomplete stage. Nothing is ever overwritten, so the
    directories of an interrupted stage and of any later stages must be cleared first.

    Raises:
        InputError: ``output_dir`` was built from different input, or has partial or stale tables.
    """
    names = [name for name, _ in stages]
    n_completed = (
        _count_completed_stages(spark, names, input_dir, output_dir)
        if output_dir
        else 0
    )
    docs = (
        read_table(spark, output_dir, names[n_completed - 1])
        if n_completed
        else read_table(spark, input_dir)
    )
    for name, stage in stages[n_completed:]:
        docs = materialize_table(
            stage(spark, docs, input_dir),
            name,
            output_dir and table_path(output_dir, name),
        )
    return docs


def count_rows_by_stage(
    spark: SparkSession, names: Sequence[str], input_dir: str, output_dir: str
) -> DataFrame:
    """Count the ``rows`` in the input and in each completed ``stage``, in execution order."""
    tables = [("documents", input_dir), *((name, output_dir) for name in names)]
    counts = (
        spark.read.parquet(table_path(folder, name)).select(
            lit(index).alias("place"),
            lit(name).alias("stage"),
            F.count("*").alias("rows"),
        )
        for index, (name, folder) in enumerate(tables)
    )
    return union_by_name(counts).orderBy("place").drop("place")


def _count_completed_stages(
    spark: SparkSession, names: list[str], input_dir: str, output_dir: str
) -> int:
    """Count the leading stages that can be skipped. The first run records the input fingerprint."""
    folder = Folder(spark, output_dir)
    fingerprint = _fingerprint_files(spark, table_path(input_dir))
    if _MANIFEST_FILE not in folder.names():
        folder.publish_text(_MANIFEST_FILE, fingerprint)
    elif folder.read_text(_MANIFEST_FILE) != fingerprint:
        raise InputError(
            f"{output_dir} was made from other documents; choose a new output folder"
        )

    listings = [Folder(spark, table_path(output_dir, name)).names() for name in names]
    n_completed = [*("_SUCCESS" in files for files in listings), False].index(False)
    if stale := [
        name
        for name, files in zip(names[n_completed:], listings[n_completed:], strict=True)
        if files
    ]:
        raise InputError(
            f"Clear these unfinished or stale tables in {output_dir}: {', '.join(stale)}"
        )
    return n_completed


def _fingerprint_files(spark: SparkSession, path: str) -> str:
    """Fingerprint files by path, size and modification time, without reading their contents."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    checksum = "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    count, size, checksum = files.selectExpr(
        "count(*)", "sum(length)", checksum
    ).first()
    return f"{count} files, {size} bytes, checksum {checksum}\n"
