"""Test the quality rules against pure Python counts and the reference tokenizers."""

import base64
import math
import random
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from channelbook.errors import InputError
from channelbook.llm import fertility, jobs
from channelbook.llm.corpus import read_table, resolve_vocabulary_path
from channelbook.llm.fertility import (
    DEFAULT_THRESHOLDS,
    SENTENCEPIECE_FILE,
    QualityThresholds,
    drop_low_quality,
    fit_thresholds,
    evaluate_quality,
)
from channelbook.llm.text_statistics import compute_base_counts
from channelbook.llm.texts import TokenizedWords
from channelbook.operators.frames import aggregate
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    PROSE,
    generate_text,
    collect_sorted_by_id,
    make_corpus,
    make_corpus_from_texts,
    words_of,
)
from tests.support import physical_plan

FRAGMENTS = ["a ", "b ", "é", "#", "\n", "\r", "a " * 8]

OTHER_SCRIPTS = {
    "Cyrillic": "Зимой портовый город просыпается медленно. Рыбацкие лодки возвращаются до "
    "рассвета, и рыбаки несут ящики по каменным ступеням на рынок, который стоит здесь три века.",
    "Greek": "Η πόλη του λιμανιού ξυπνά αργά τον χειμώνα. Οι ψαρόβαρκες επιστρέφουν πριν από την "
    "αυγή και οι ψαράδες ανεβάζουν τα κιβώτια στην παλιά αγορά της πλατείας.",
    "Arabic": "تستيقظ مدينة الميناء ببطء في فصل الشتاء. تعود قوارب الصيد قبل الفجر، ويحمل "
    "الصيادون الصناديق إلى السوق القديم الذي يقف هناك منذ ثلاثة قرون.",
    "Hangul": "항구 도시는 겨울에 천천히 깨어난다. 어선은 해가 뜨기 전에 돌아오고 어부들은 무거운 "
    "상자를 들고 돌 계단을 올라 삼백 년 동안 그 자리에 있던 시장으로 간다.",
}


def plain_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)), min_size=1))
def test_base_counts_match_reference(fragment_lists):
    texts = list(map("".join, fragment_lists))
    counts = compute_base_counts(TokenizedWords(pa.array(texts)))
    assert list(zip(*counts.values(), strict=True)) == list(map(plain_counts, texts))


def test_base_rule_threshold_boundaries(spark):
    words = PROSE.split()
    repeated_prefix = words[:9] + ["gull"] + words[:9]
    word_lists = [
        words[:19],
        words[:20],
        repeated_prefix + words[9:49],
        repeated_prefix + words[9:50],
    ]
    rows = collect_sorted_by_id(
        evaluate_quality(make_corpus_from_texts(spark, map(" ".join, word_lists)))
    )
    assert [
        (row.n_words, row.n_repeat_words, row.base_failed, row.reason) for row in rows
    ] == [
        (19, 0, True, "too_short"),
        (20, 0, False, None),
        (59, 18, True, "repetitive"),
        (60, 18, False, None),
    ]


def test_token_metrics_match_full_text_tokenization(spark):
    text = f"{PROSE} 🦀🦞"
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=str(resolve_vocabulary_path(SENTENCEPIECE_FILE))
    )
    ids = tokenizer.encode(text)
    row = evaluate_quality(make_corpus_from_texts(spark, [text])).first()
    probabilities = [count / len(ids) for count in Counter(ids).values()]
    assert row.n_tokens == len(ids)
    assert row.byte_fallback_share == pytest.approx(8 / len(ids))
    assert row.token_entropy == pytest.approx(
        -sum(p * math.log2(p) for p in probabilities)
    )
    assert sum(map(str.isalnum, text)) / len(ids) <= row.chars_per_token < 5


def test_rejects_low_quality_text_with_expected_reason(spark):
    # Synthetic texts that are deliberately corrupted or meaningless.
    rng = random.Random(0)
    jargon = "international responsibility communication understanding environmental development"
    words_by_reason = {
        "short_tokens": (
            base64.b64encode(rng.randbytes(12)).decode() for _ in range(40)
        ),
        "byte_fallback": (f"{word}\ue000" for word in PROSE.split()),
        "low_entropy": rng.choices(
            ["buy", "cheap", "now", "best", "price", "sale"], k=60
        ),
        "long_tokens": rng.choices(jargon.split(), k=40),
        "no_letters": map(str, range(1000, 1040)),
    }
    rows = collect_sorted_by_id(
        evaluate_quality(
            make_corpus_from_texts(spark, map(" ".join, words_by_reason.values()))
        )
    )
    assert [(row.base_failed, row.kept, row.reason) for row in rows] == [
        (False, False, reason) for reason in words_by_reason
    ]


def test_non_latin_text_uses_script_specific_thresholds(spark):
    rows = collect_sorted_by_id(
        evaluate_quality(
            make_corpus_from_texts(spark, OTHER_SCRIPTS.values()).drop("lang")
        )
    )
    assert [(row.script, row.reason) for row in rows] == [
        (script, None) for script in OTHER_SCRIPTS
    ]
    assert (
        rows[-1].chars_per_token < DEFAULT_THRESHOLDS["Latin", "en"].min_chars_per_token
    )


def test_language_thresholds_override_script_thresholds(spark):
    thresholds = {
        ("Latin", None): QualityThresholds(1, 7, 1),
        ("Latin", "xx"): QualityThresholds(6, 7, 1),
    }
    docs = make_corpus(
        spark, [(n, PROSE, lang) for n, lang in enumerate(["xx", "en", None])]
    )
    assert [
        row.kept
        for row in collect_sorted_by_id(evaluate_quality(docs, bands=thresholds))
    ] == [False, True, True]


@pytest.mark.parametrize(
    ("words", "reasons"), [(20, [None] * 2), (50, ["short", "long"])]
)
def test_ten_percent_threshold_deviation_is_allowed_only_for_short_text(
    spark, words, reasons
):
    text = " ".join(PROSE.split()[:words])
    docs = make_corpus(spark, [(1, text, "above"), (2, text, "below")])
    chars_per_token = evaluate_quality(docs).first().chars_per_token
    high_thresholds = QualityThresholds(chars_per_token * 1.1, 9, 1)
    low_thresholds = QualityThresholds(1, chars_per_token / 1.1, 1)
    rows = collect_sorted_by_id(
        evaluate_quality(
            docs,
            bands={
                ("Latin", "above"): high_thresholds,
                ("Latin", "below"): low_thresholds,
            },
        )
    )
    assert [row.reason for row in rows] == [
        reason and f"{reason}_tokens" for reason in reasons
    ]


def test_edge_case_rows(odd_docs):
    rows = collect_sorted_by_id(evaluate_quality(odd_docs))
    assert [row[:6] for row in rows] == [
        (row[0], *plain_counts(row[1])) for row in EDGE_CASE_ROWS
    ]
    filtered_df = drop_low_quality(odd_docs)
    assert filtered_df.columns == odd_docs.columns
    assert [row.doc_id for row in collect_sorted_by_id(filtered_df)] == [4, 4, 5, 2**62]
    assert [row.doc_id for row in rows if row.kept] == [4, 4, 5, 2**62]
    assert physical_plan(filtered_df).count("over_slices") == 1


def test_empty_table(no_docs):
    assert (
        evaluate_quality(no_docs).collect() == drop_low_quality(no_docs).collect() == []
    )


def test_sample_retention_rates_by_quality_label(spark, larger_dir):
    evaluated_df = jobs.quality_rules(spark, larger_dir).filter("NOT base_failed")
    labeled_df = evaluated_df.join(read_table(spark, larger_dir, "labels"), "doc_id")
    retention_rates = dict(
        aggregate(labeled_df, ["quality"], share="avg(int(kept))").collect()
    )
    assert retention_rates[1] > 0.99
    assert retention_rates[0] < 0.3


def test_thresholds_fitted_on_english_reject_pseudo_words(spark, tmp_path):
    rng = random.Random(0)
    english_texts = [" ".join(rng.sample(PROSE.split(), 45)) for _ in range(330)]
    trusted_dir = tmp_path / "trusted"
    input_dir = tmp_path / "given"
    make_corpus_from_texts(spark, english_texts[30:]).write.parquet(
        f"{trusted_dir}/documents.parquet"
    )
    make_corpus_from_texts(
        spark, [*english_texts[:30], generate_text(45, 1)]
    ).write.parquet(f"{input_dir}/documents.parquet")
    assert all(row.kept for row in jobs.quality_rules(spark, input_dir).collect())
    rows = collect_sorted_by_id(
        jobs.quality_rules(spark, input_dir, trusted_dir=str(trusted_dir))
    )
    assert [row.reason for row in rows] == [None] * 30 + ["short_tokens"]


def test_fit_thresholds_edge_cases(spark, odd_docs, no_docs, monkeypatch):
    thresholds = fit_thresholds(odd_docs, tail=0, margin=0, min_documents=1)
    valid_rows = evaluate_quality(odd_docs).filter("NOT base_failed").collect()
    chars_per_token, fallback_rates, entropies = zip(
        *(row[-3:] for row in valid_rows), strict=True
    )
    expected_bounds = (
        min(chars_per_token),
        max(chars_per_token),
        max(fallback_rates),
        min(entropies),
        max(entropies),
    )
    assert thresholds == {
        **DEFAULT_THRESHOLDS,
        ("Latin", "en"): pytest.approx(expected_bounds, abs=0.0101),
    }
    assert fit_thresholds(no_docs) == DEFAULT_THRESHOLDS
    monkeypatch.setattr(fertility, "MAX_FITTED_BANDS", 0)
    with pytest.raises(InputError, match="min_documents"):
        fit_thresholds(make_corpus_from_texts(spark, [PROSE]), min_documents=1)
