"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    *(
        "row_key",
        "row_id",
        "document",
        "kept",
        "spans",
        "span",
        "start",
        "end",
        "hash",
        "ids",
    ),
    *(
        "score",
        "measures",
        "fingerprint",
        "queue",
        "m",
        "word",
        "chars",
        "quality",
        "a.b c",
    ),
)

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sho",
    "vi",
    "bel",
    "dor",
    "an",
    "que",
    "zi",
)

PROSE = (
    "The harbour town wakes slowly in winter. Fishing boats return before dawn, and their crews "
    "carry crates up the stone steps to a market that has stood there for three centuries. By "
    "nine o'clock the bakers have sold their bread, children are on their way to school, and "
    "visitors wander along the quay looking for somewhere warm to drink coffee."
)


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(num_words: int, seed: int) -> str:
    """Generate random pseudo-words. Texts with different seeds have no passages in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_corpus(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a corpus from rows of ``doc_id``, ``text`` and optional ``lang`` and ``source``."""
    padded_rows = ((*row, *("en", "web")[len(row) - 2 :]) for row in rows)
    return table(
        spark, SCHEMA, [(*row, row[1] and len(row[1]) or 0) for row in padded_rows]
    )


def make_corpus_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    """Create a corpus with sequential document IDs starting at 0."""
    return make_corpus(spark, enumerate(texts))


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect rows sorted by ``doc_id``, nulls last."""
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns with conflicting names that every operator must tolerate."""
    return docs.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


# Exceeds the size of a single text slice.
LONG_TEXT = generate_text(170_000, seed=1)

# Sorted by ID. Covers nulls in every column, blank and very long text, and duplicate IDs and text.
EDGE_CASE_ROWS = [
    (-3, None, "en", "web"),
    (1, "", None, "web"),
    (2, " \t\n\x0b\x0c\r ", "de", None),
    (3, "one", "en", "books"),
    (4, PROSE, "en", "web"),
    (4, PROSE, "en", "web"),
    (5, PROSE, None, None),
    (6, "Ünïcödé\u00a0text 漢字 😀 İstanbul ΟΔΟΣ e\u0301 \x00 end", "fr", "books"),
    (2**62, LONG_TEXT, "en", "web"),
    (None, "a row without an id", "en", "web"),
]
