"""Tests for PII detection against a regex reference, and pattern bootstrapping on small corpora.

All addresses, numbers and credentials here are synthetic test data.
"""

import hashlib
import random
import re

from channelbook.llm import jobs
from channelbook.llm.corpus import read_table
from channelbook.llm.pii import find_personal_data, redact_personal_data
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    collect_sorted_by_id,
    make_corpus,
    make_corpus_from_texts,
    with_conflicting_columns,
)
from tests.support import table

CARD = "4111111111111111"
KINDS = ("email", "ip", "card", "phone")
PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def is_valid(kind, value):
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain_spans(text):
    matches = sorted(
        (match.start(), kind_index, match.end())
        for kind_index, pattern in enumerate(PATTERNS)
        for match in re.finditer(pattern, text)
        if is_valid(KINDS[kind_index], match[0])
    )
    return [(KINDS[kind_index], start, end) for start, kind_index, end in matches]


def collect_non_base_spans(findings, texts):
    return {
        text[span.start : span.end]: span.kind
        for row, text in zip(
            collect_sorted_by_id(findings.documents), texts, strict=True
        )
        for span in row.spans
        if not span.is_base
    }


def test_base_spans_match_regex_reference(spark):
    fragments = [
        *" .-+@()0179a😀\n",
        "a@b.c",
        "x.y",
        "10.0.0.1",
        "256",
        "00000000000",
        CARD,
    ]
    fragments += ["4111 1111-1111 1111", "+1 (555) 010-0199", "30569309025904"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(1500)]
    texts.append("a@b.c_d@e.f")
    rows = collect_sorted_by_id(
        find_personal_data(make_corpus_from_texts(spark, texts), rounds=0).documents
    )
    actual = [
        [(s.kind, s.start, s.end) for s in row.spans if s.is_base] for row in rows
    ]
    assert actual == list(map(plain_spans, texts))
    assert {kind for spans in actual for kind, *_ in spans} == set(KINDS)


def test_bootstrapping_learns_new_patterns_from_discovered_identifiers(spark):
    local_numbers = [f"0700/9001{n}" for n in range(8)]
    texts = [f"Please ring +1 555 010 01{n:02d}" for n in range(40)]
    texts += [f"ring {number}" for number in local_numbers] + [
        f"Telefon: {number}" for number in local_numbers
    ]
    texts += ["TELEFON: 0800/12345", "Invoice 2024/00017 and version 1.22.333"]
    docs = make_corpus_from_texts(spark, texts)
    assert collect_non_base_spans(
        find_personal_data(docs, rounds=1), texts
    ) == dict.fromkeys(local_numbers, "phone")
    findings = find_personal_data(docs)
    assert collect_non_base_spans(findings, texts) == dict.fromkeys(
        [*local_numbers, "0800/12345"], "phone"
    )
    patterns = {row.pattern for row in findings.patterns.collect()}
    assert patterns == {"ring _", "please ring _", "telefon: _"}


def test_bootstrapping_ignores_ambiguous_contexts_and_duplicates(spark):
    texts = [f"see user{n}@example.com" for n in range(20)]
    texts += [f"see 10.0.0.{n}" for n in range(20)]
    texts += ["mail same@example.com"] * 50 + ["see chapter-12", "mail order-12345"]
    assert (
        collect_non_base_spans(
            find_personal_data(make_corpus_from_texts(spark, texts)), texts
        )
        == {}
    )


def test_custom_seeds_define_new_pii_kind(spark):
    texts = [f"Patient no. PX-{n:05d} was discharged" for n in range(12)] + [
        "Room PX-99999"
    ]
    seed_rows = [(f"PX-{n:05d}", "patient") for n in range(9)]
    seeds = table(spark, "value string, kind string", seed_rows)
    actual = collect_non_base_spans(
        find_personal_data(make_corpus_from_texts(spark, texts), seeds), texts
    )
    assert actual == {f"PX-{n:05d}": "patient" for n in range(12)}


def test_redaction(spark):
    expected = {
        "😀 ann@example.com, 10.1.2.3.": "😀 [EMAIL], [IP].",
        "root@10.0.0.1 twice": "[EMAIL] twice",
        f"+1 (555) 010-0199 {CARD}": "[PHONE] [CARD]",
        'token = "0a1b2c3d4e" password=hunter22': 'token = "[SECRET]" password=[SECRET]',
        "4111111111111112 in 1999, 300.1.1.1": "4111111111111112 in 1999, 300.1.1.1",
    }
    rows = collect_sorted_by_id(
        redact_personal_data(make_corpus_from_texts(spark, expected))
    )
    assert [(row.text, row.n_chars) for row in rows] == [
        (t, len(t)) for t in expected.values()
    ]


def test_redaction_handles_long_runs_and_many_spans(spark):
    texts = [
        "7" * 300_000,
        "1 " * 100_000,
        "a" * 300_000 + " @",
        "é 10.0.0.1 " * 10_000,
    ]
    rows = collect_sorted_by_id(
        redact_personal_data(
            make_corpus_from_texts(spark, [*texts, "a@b" + ".c" * 100_000])
        )
    )
    assert [row.text for row in rows] == [*texts[:3], "é [IP] " * 10_000, "[EMAIL]"]


def test_edge_case_rows(spark, odd_docs):
    pii_rows = [
        (None, "x a@b.c"),
        (7, "y a@b.c"),
        (7, "y a@b.c"),
        (7, "same id, no address"),
    ]
    docs = odd_docs.union(with_conflicting_columns(make_corpus(spark, pii_rows)))
    redacted = redact_personal_data(docs)
    assert redacted.dtypes == docs.dtypes
    rows = EDGE_CASE_ROWS + pii_rows
    expected = [
        (doc_id, text and text.replace("a@b.c", "[EMAIL]")) for doc_id, text, *_ in rows
    ]
    assert sorted((row[:2] for row in redacted.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_empty_table(no_docs):
    assert redact_personal_data(no_docs).collect() == []


def test_sample_counts_and_digests_match_reference(spark, larger_dir):
    rows = collect_sorted_by_id(jobs.personal_data(spark, larger_dir))
    for row, doc in zip(
        rows, collect_sorted_by_id(read_table(spark, larger_dir)), strict=True
    ):
        spans = plain_spans(doc.text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
