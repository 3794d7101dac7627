"""Test the license scan against a brute-force comparison of every segment with every template."""

import random
from functools import cache
from itertools import pairwise

import pytest
import regex

from channelbook.errors import InputError
from channelbook.llm import jobs
from channelbook.llm.corpus import read_table
from channelbook.llm.license_templates import STANDARD_TEXTS, TEMPLATES, TERMS, Template
from channelbook.llm.licenses import scan_licenses
from tests.llm.documents import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    PROSE,
    generate_text,
    collect_sorted_by_id,
    make_corpus_from_texts,
)
from tests.support import physical_plan


def tokenize(text):
    return regex.findall(r"[\p{L}\p{N}]+", text.lower())


def bigrams(text):
    return set(pairwise(tokenize(text)))


TEMPLATE_BIGRAMS = [
    (bigrams(template.text), TERMS.index(template.terms), template.license)
    for template in TEMPLATES
]
LONG_TEMPLATE_TOKENS = [
    words for template in TEMPLATES if len(words := tokenize(template.text)) >= 20
]
NOTICES = [template for template in TEMPLATES if len(tokenize(template.text)) < 20]


def find_candidate_passages(text):
    tokens = tokenize(text)
    return {
        " ".join(tokens[offset : offset + len(template_tokens)])
        for template_tokens in LONG_TEMPLATE_TOKENS
        for offset in range(len(tokens))
        if tokens[offset : offset + 4] == template_tokens[:4]
    }


def closest(part):
    part_bigrams = bigrams(part)
    return max(
        (
            2
            * len(part_bigrams & template_bigrams)
            / (len(part_bigrams) + len(template_bigrams)),
            *metadata,
        )
        for template_bigrams, *metadata in TEMPLATE_BIGRAMS
    )


@cache
def naming_bigrams(notice):
    license_counts = {
        bigram: len(
            {
                template.license
                for template in NOTICES
                if bigram in bigrams(template.text)
            }
        )
        for bigram in bigrams(notice)
    }
    return {
        bigram
        for bigram, count in license_counts.items()
        if count == min(license_counts.values())
    }


def find_notice_matches(text):
    tokens, matches = tokenize(text), {}
    text_bigrams = set(pairwise(tokens))
    for notice in NOTICES:
        size = len(tokenize(notice.text))
        anchor_bigrams = naming_bigrams(notice.text) & text_bigrams
        for offset in range(len(tokens) - size + 1 if anchor_bigrams else 0):
            if anchor_bigrams.intersection(pairwise(tokens[offset : offset + size])):
                matches[offset, offset + size] = closest(
                    " ".join(tokens[offset : offset + size])
                )
    return [
        match
        for (start, end), match in matches.items()
        if match
        == max(
            other
            for (other_start, other_end), other in matches.items()
            if other_start < end and start < other_end
        )
    ]


def reference_scan(text, min_dice=0.8):
    delimiters = (r"\n[^\p{L}\p{N}\n]*\n", r"\n", r"[.!?]\s")
    segments = {
        text,
        *(
            segment
            for delimiter in delimiters
            for segment in regex.split(delimiter, text)
        ),
    }
    candidates = [
        *map(closest, segments | find_candidate_passages(text)),
        *find_notice_matches(text),
    ]
    matches = [candidate for candidate in candidates if candidate[0] >= min_dice]
    dice, _, best_license = max(matches, default=(0, None, None))
    return best_license, dice, sorted({name for *_, name in matches})


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_pruning_preserves_all_matches(spark, min_dice):
    # Synthetic license texts with words randomly dropped or replaced.
    rng, texts = random.Random(0), []
    for template in rng.choices(TEMPLATES, k=200):
        corruption_rate = rng.random() * 0.4
        words = template.text.split(" ")
        corrupted_words = (
            rng.choice(["", "x"]) if rng.random() < corruption_rate else word
            for word in words
        )
        texts.append(" ".join(corrupted_words))
    rows = collect_sorted_by_id(
        scan_licenses(make_corpus_from_texts(spark, texts), min_dice=min_dice)
    )
    assert [row[1:4] for row in rows] == [
        reference_scan(text, min_dice) for text in texts
    ]
    assert 20 < sum(row.license is None for row in rows) < 180


def test_detects_licenses_with_realistic_formatting(spark):
    # The copyright holders are fictional.
    header = "\n".join(f"# {line}" for line in STANDARD_TEXTS["GPL-2.0"].splitlines())
    texts = {
        "MIT": f"MIT License\n\nCopyright (c) 2020 Ada Example\n\n{STANDARD_TEXTS['MIT']}",
        "BSD-3-Clause": STANDARD_TEXTS["BSD-3-Clause"].replace(
            "the copyright holder", "Exampleco"
        ),
        "BSD-2-Clause": STANDARD_TEXTS["BSD-2-Clause"].upper(),
        "GPL-2.0": f"# Copyright Ada Example\n#\n{header}\n\nimport sys\n{PROSE}",
        "Apache-2.0": f"{LONG_TEXT}\nLicenced under the Apache Licence, version 2.0",
        "ISC": f"{PROSE} Released under the ISC License. {PROSE}",
        None: f"She got her driving license under the old rules. {PROSE}",
    }
    rows = collect_sorted_by_id(
        scan_licenses(make_corpus_from_texts(spark, texts.values()))
    )
    assert [row.license for row in rows] == list(texts)


def test_detects_multi_paragraph_license_embedded_in_text(spark):
    license_names = ["MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause"]
    comments = (STANDARD_TEXTS[name].replace("\n", "\n * ") for name in license_names)
    texts = [
        f"{generate_text(300, 1)}\n/* {comment}\n */\n{generate_text(900, 2)}"
        for comment in comments
    ]
    texts.append(
        f"Permission is hereby granted to leave early. {generate_text(300, 3)}"
    )
    rows = collect_sorted_by_id(scan_licenses(make_corpus_from_texts(spark, texts)))
    assert [row[1:4] for row in rows] == [
        *((name, 1.0, [name]) for name in license_names),
        (None, 0, []),
    ]


def test_detects_short_notice_embedded_in_sentence(spark):
    # The copyright holder is fictional.
    copyright_prefix = "Copyright 2020 Acme Corp and all of its many friends,"
    texts = [
        f"{copyright_prefix} {notice.text.rstrip('.')} unless noted otherwise"
        for notice in NOTICES
    ]
    expected = [(notice.license, 1.0, [notice.license]) for notice in NOTICES]
    for suffix, expected_result in {
        "licensed under the MIT License or released under the ISC License": (
            ("MIT", 1.0, ["ISC", "MIT"])
        ),
        "made available under the GNU General Public License, version 2": (
            ("GPL-2.0", 0.875, ["GPL-2.0"])
        ),
        "this work is licensed under the terms agreed with each buyer": (None, 0, []),
    }.items():
        texts.append(f"{copyright_prefix} {suffix}")
        expected.append(expected_result)
    assert [
        row[1:4]
        for row in collect_sorted_by_id(
            scan_licenses(make_corpus_from_texts(spark, texts))
        )
    ] == expected


def test_loads_additional_templates_from_directory(spark, tmp_path):
    # The license text is synthetic.
    license_text = generate_text(3000, 4)
    templates_dir = tmp_path / "templates"
    texts = [
        f"{PROSE} {license_text} {generate_text(3000, 5)}",
        STANDARD_TEXTS["MIT"],
        PROSE,
    ]
    make_corpus_from_texts(spark, texts).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    with pytest.raises(InputError, match="no .txt file"):
        jobs.license_scan(spark, str(tmp_path), str(templates_dir))
    (templates_dir / "copyleft").mkdir(parents=True)
    (templates_dir / "copyleft" / "House-1.0.txt").write_text(license_text)
    rows = collect_sorted_by_id(
        jobs.license_scan(spark, str(tmp_path), str(templates_dir))
    )
    expected = [("House-1.0", "copyleft"), ("MIT", "permissive"), (None, None)]
    assert [(row.license, row.terms) for row in rows] == expected


def test_more_restrictive_license_breaks_ties_and_determines_terms(spark):
    text = "Released under the MIT License.\nLicensed under CC BY-NC 4.0."
    assert scan_licenses(make_corpus_from_texts(spark, [text])).first()[1:] == (
        "CC-BY-NC-4.0",
        1.0,
        ["CC-BY-NC-4.0", "MIT"],
        "non_commercial",
    )


def test_custom_template_at_size_boundary(spark):
    custom_templates = [Template("House", "proprietary", "for our eyes")]
    docs = make_corpus_from_texts(spark, ["our eyes for our", "our eyes only for our"])
    assert [
        row.dice for row in collect_sorted_by_id(scan_licenses(docs, custom_templates))
    ] == [0.8, 0]
    docs = make_corpus_from_texts(
        spark, ["for our eyes only", "for our eyes only please"]
    )
    assert [
        row.dice for row in collect_sorted_by_id(scan_licenses(docs, custom_templates))
    ] == [1, 1]
    with pytest.raises(InputError, match="two words"):
        scan_licenses(docs, [Template("Short", "permissive", "free")])


def test_scans_edge_case_rows_without_python_udf_or_shuffle(odd_docs, no_docs):
    scanned_df = scan_licenses(odd_docs)
    assert collect_sorted_by_id(scanned_df) == [
        (row[0], None, 0, [], None) for row in EDGE_CASE_ROWS
    ]
    assert not regex.search("Python|Arrow|Exchange", physical_plan(scanned_df))
    assert scan_licenses(no_docs).collect() == []


def test_sample_matches_reference(spark, sample_dir):
    expected = [
        reference_scan(doc.text)
        for doc in collect_sorted_by_id(read_table(spark, sample_dir))
    ]
    assert [
        row[1:4] for row in collect_sorted_by_id(jobs.license_scan(spark, sample_dir))
    ] == expected
    assert any(name for name, *_ in expected)
