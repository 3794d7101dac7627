"""Test Grace hash deduplication against a dictionary-based reference implementation."""

import hashlib
import re
from collections import Counter, defaultdict

from channelbook.llm import exact_dedup, jobs
from channelbook.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_first_occurrences,
)
from channelbook.llm.jobs_sql import EXACT_DUPLICATES
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    generate_text,
    collect_sorted_by_id,
    make_corpus,
    make_corpus_from_texts,
)
from tests.support import assert_matches_sql


def reference_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return Counter(
        (
            doc_id,
            ids[0],
            len(ids),
            index == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for index, doc_id in enumerate(ids)
    )


def collect_dedup_results(docs, **options):
    return Counter(row[:5] for row in find_exact_duplicates(docs, **options).collect())


def test_hash_table_compares_content_when_all_hashes_collide():
    contents = [b"a", b"b", b"a", b"", b"ab", b"b", b""]
    assert find_first_occurrences([-1] * 7, contents).tolist() == [0, 1, 0, 3, 4, 1, 3]


def test_normalization_only_collapses_ascii_whitespace(spark):
    texts = ["a b", "a \t\r\n b", " a b", "a b ", " a\x0bb", "A b", "a\u00a0b"]
    texts += ["", None, " ", "\n\n"]
    assert collect_dedup_results(
        make_corpus_from_texts(spark, texts)
    ) == reference_dedup(enumerate(texts))


def test_recursive_partitioning_of_skewed_data_matches_reference(spark, monkeypatch):
    spill_levels = []
    original_spill = exact_dedup._spill
    monkeypatch.setattr(
        exact_dedup,
        "_spill",
        lambda *args: spill_levels.append(args[1]) or original_spill(*args),
    )
    rows = [
        (n, generate_text(400, 0) if n % 3 == 2 else generate_text(5, n % 200))
        for n in range(600, 0, -1)
    ]
    assert collect_dedup_results(
        make_corpus(spark, rows).repartition(4), bucket_bytes=2000
    ) == reference_dedup(rows)
    assert max(spill_levels) >= 3


def test_edge_case_rows(odd_docs):
    assert collect_dedup_results(odd_docs) == reference_dedup(EDGE_CASE_ROWS)
    deduped_df = drop_exact_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes
    assert [row.doc_id for row in collect_sorted_by_id(deduped_df)] == [
        -3,
        2,
        3,
        4,
        6,
        2**62,
        None,
    ]


def test_null_and_duplicate_ids(spark):
    rows = [
        (None, "a"),
        (9, "a"),
        (None, "b"),
        (None, "b"),
        (9, "c"),
        (1, "d"),
        (9, "d"),
    ]
    actual = Counter(
        row[:2] for row in drop_exact_duplicates(make_corpus(spark, rows)).collect()
    )
    assert actual == Counter([(9, "a"), (None, "b"), (9, "c"), (1, "d")])


def test_empty_table(no_docs):
    assert drop_exact_duplicates(no_docs).collect() == []


def test_sample_matches_sql(spark, larger_dir):
    assert_matches_sql(
        jobs.exact_duplicates(spark, larger_dir), EXACT_DUPLICATES, larger_dir
    )
