"""Test rank-order language profiles against a pure Python reference and on held-out documents."""

from collections import Counter

import pytest
import regex

from channelbook.errors import InputError
from channelbook.llm import jobs
from channelbook.llm.corpus import read_table
from channelbook.llm.language_id import MAX_LANGUAGES, identify_languages, fit_profiles
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    PROSE,
    collect_sorted_by_id,
    make_corpus,
    make_corpus_from_texts,
)
from tests.support import physical_plan

TRAINING_TEXTS = {
    "de": "Die Hafenstadt erwacht im Winter nur langsam, und die Fischer tragen ihre Kisten.",
    "en": PROSE,
    "ru": "Зимой портовый город просыпается медленно, и рыбаки несут ящики на рынок.",
    "zh": "冬天的港口小镇醒得很慢，渔民把箱子搬到市场𠮷。",
}


def reference_profile(text, profile_size):
    """Rank the most frequent n-grams, each keyed by its (previous, current, next) characters."""
    counts = Counter()
    for word in regex.findall(r"\p{L}+", text.lower()):
        padded = f" {word} "
        counts[" ", word[0], ""] += 1
        for prev_char, char, next_char in zip(padded, word, padded[2:], strict=False):
            counts.update(
                [("", char, ""), ("", char, next_char), (prev_char, char, next_char)]
            )
    ranked_ngrams = sorted(counts, key=lambda ngram: (-counts[ngram], ngram))
    return {ngram: rank for rank, ngram in enumerate(ranked_ngrams[:profile_size])}


def reference_score(text, training_text, profile_size, doc_grams):
    doc_profile = reference_profile(text, doc_grams)
    lang_profile = reference_profile(training_text, profile_size)
    distance = sum(
        abs(lang_profile[ngram] - rank) if ngram in lang_profile else profile_size
        for ngram, rank in doc_profile.items()
    )
    return 1 - distance / (profile_size * len(doc_profile))


def test_scores_match_reference_out_of_place_measure(spark):
    training_df = make_corpus(
        spark, [(0, text, lang) for lang, text in TRAINING_TEXTS.items()]
    ).repartition(3)
    texts = [
        "Die Kisten der Fischer",
        "THE boats, the town; 12 and there",
        "город и рынок",
        "市场𠮷",
    ]
    predictions_df = identify_languages(
        make_corpus_from_texts(spark, texts),
        fit_profiles(training_df, 120),
        doc_grams=25,
    )
    for row, text, lang in zip(
        collect_sorted_by_id(predictions_df), texts, TRAINING_TEXTS, strict=True
    ):
        *_, second_best, best = sorted(
            reference_score(text, training_text, 120, 25)
            for training_text in TRAINING_TEXTS.values()
        )
        assert row[1:] == (lang, pytest.approx(best), pytest.approx(best - second_best))
    assert "Exchange" not in physical_plan(predictions_df)


def test_prediction_uses_full_text(spark):
    profiles = fit_profiles(
        make_corpus(spark, [(0, text, lang) for lang, text in TRAINING_TEXTS.items()])
    )
    # The German training text is so short that a larger doc_grams would include English n-grams.
    mostly_german_df = make_corpus_from_texts(
        spark, [PROSE * 30 + TRAINING_TEXTS["de"] * 3000]
    )
    assert (
        identify_languages(mostly_german_df, profiles, doc_grams=100).first().lang_pred
        == "de"
    )


def test_ties_are_broken_alphabetically_by_language(spark):
    profiles = fit_profiles(make_corpus(spark, [(0, PROSE, "zz"), (1, PROSE, "aa")]))
    rows = collect_sorted_by_id(
        identify_languages(
            make_corpus_from_texts(spark, [PROSE, "ж", "12 !"]), profiles
        )
    )
    assert [row[1:] for row in rows] == [("aa", 1, 0), ("aa", 0, 0), ("und", 0, 0)]


def test_edge_case_rows(odd_docs):
    profiles = fit_profiles(odd_docs)
    assert profiles.languages == ["en", "fr"]
    rows = collect_sorted_by_id(identify_languages(odd_docs, profiles))
    assert [row.doc_id for row in rows] == [row[0] for row in EDGE_CASE_ROWS]
    assert [row.lang_pred for row in rows if row.doc_id in (-3, 1, 2)] == ["und"] * 3
    assert [row.lang_pred for row in rows if row.doc_id in (6, 2**62)] == ["fr", "en"]
    assert all(0 <= row.score <= 1 for row in rows)


def test_empty_training_set_and_empty_input(spark, no_docs):
    profiles = fit_profiles(no_docs)
    assert identify_languages(no_docs, profiles).collect() == []
    for text in (PROSE, None):
        assert identify_languages(
            make_corpus_from_texts(spark, [text]), profiles
        ).first()[1:] == ("und", 0, 0)


def test_rejects_too_many_languages(spark):
    with pytest.raises(InputError, match="different values"):
        fit_profiles(
            make_corpus(spark, [(n, "a", str(n)) for n in range(MAX_LANGUAGES + 1)])
        )


def test_held_out_accuracy(spark, larger_dir):
    predictions_df = jobs.document_languages(spark, larger_dir).join(
        read_table(spark, larger_dir), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.98
    )
