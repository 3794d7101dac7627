"""Licence detection using the Dice coefficient over word bigrams, in pure Spark SQL.

A licence may be a whole document or a small part of one, so the full text and each paragraph, line
and sentence are compared with the templates. This misses a long licence embedded in other text,
such as a source file header, so a span of the template's length is also compared wherever its
prefix occurs. Short notices may be embedded too, so every span of a notice's length around one of
its distinctive bigrams is also a candidate. Two lossless filters prune nearly all comparisons:

* Prefix filter: a candidate that meets the threshold must contain at least one of the longest third
  of a template's bigrams. Texts with none of these key bigrams are skipped.
* Length filter: Dice >= t requires the two bigram set sizes to be within a factor of (2 - t) / t.

The templates are a literal in the query plan, so the scan is a projection with no join or shuffle.
"""

import json
import math
from collections.abc import Sequence
from itertools import pairwise

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import from_json, lit

from channelbook.errors import InputError
from channelbook.functions.sql import literal, lookup, is_in
from channelbook.llm.expressions import concat_all, let, struct_of
from channelbook.llm.license_templates import TEMPLATES, TERMS, Template
from channelbook.operators.frames import with_columns_no_pushdown
from channelbook.operators.lookups import BROADCAST_LIMIT_BYTES

_WORD = r"[\p{L}\p{N}]+"
_BOUNDARIES = (r"\n[^\p{L}\p{N}\n]*+\n", r"\n", r"[.!?]\s")
_CATALOGUE_SCHEMA = (
    "array<struct<license string, strictness int, bigrams array<string>, "
    "opening array<string>, names array<string>, n_words int>>"
)
# Minimum word count of a long template, and the length of the prefix used to locate it.
_LONG_WORDS, _OPENING_WORDS = 20, 4
_FLOAT_TOLERANCE = 1e-9


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_dice: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, the best ``license`` and its ``dice``, all ``licenses`` and ``terms``.

    Texts are tokenised into lowercase runs of letters and digits, with "licence" normalised to
    "license". Each candidate span matches its most similar template if the score is at least
    ``min_dice``. Ties go to the stricter terms, then to the name that sorts last. Notices differ by
    only a few words, so only the best of any overlapping notice matches is kept. ``terms`` holds
    the most restrictive terms among the detected licences.

    Returns one row per input row, including duplicates and null ids. Texts with no licence,
    including null or empty texts, get an empty list, ``dice`` 0, and null ``license`` and ``terms``.
    """
    if not 0 < min_dice <= 1:
        raise InputError(f"min_dice must be above 0 and at most 1, not {min_dice}")
    min_ratio = min_dice / (2 - min_dice) - _FLOAT_TOLERANCE
    template_tokens = [_tokenize_template(template) for template in templates]
    key_bigrams = sorted(
        {
            pair
            for words in template_tokens
            for pair in _select_key_bigrams(words, min_ratio)
        }
    )
    is_bigram_start = is_in("word", dict.fromkeys(first for first, _ in key_bigrams))
    is_key_bigram = is_in(
        "word || ' ' || get(words, at + 1)", map(" ".join, key_bigrams)
    )
    has_key_bigram = (
        f"size(filter(words, (word, at) -> {is_bigram_start} AND {is_key_bigram})) > 0"
    )

    splits = (f"split(text, {literal(boundary)})" for boundary in _BOUNDARIES)
    candidates = f"array_distinct({concat_all(['array(text)', *splits, _candidate_spans(template_tokens)])})"
    best_match = f"IF({has_key_bigram}, {_closest_template('words', min_ratio)}, NULL)"
    scored = f"transform({candidates}, part -> {let('words', _tokenize_text('part'), best_match)})"
    meets_threshold = f"dice >= {literal(float(min_dice))}"
    notice_matches = _match_notices(
        templates, template_tokens, best_match, meets_threshold
    )
    matches = concat_all(
        [f"filter({scored}, hit -> hit.{meets_threshold})", notice_matches]
    )
    texts_df = docs.select(
        "doc_id",
        "text",
        _build_catalogue(templates, template_tokens).alias("catalogue"),
    )
    passes_prefilter = let("words", _tokenize_text("text"), has_key_bigram)
    scanned_df = with_columns_no_pushdown(
        texts_df, hits=f"IF({passes_prefilter}, {matches}, array())"
    )
    return scanned_df.selectExpr(
        "doc_id",
        "array_max(hits).license AS license",
        "coalesce(array_max(hits).dice, 0D) AS dice",
        "array_sort(array_distinct(hits.license)) AS licenses",
        f"{lookup('array_max(hits.strictness)', dict(enumerate(TERMS)))} AS terms",
    )


def _tokenize_text(text: str) -> str:
    return f"regexp_extract_all(replace(lower({text}), 'licence', 'license'), {literal(_WORD)}, 0)"


def _tokenize_template(template: Template) -> list[str]:
    words = regex.findall(_WORD, template.text.lower().replace("licence", "license"))
    if len(words) < 2 or template.terms not in TERMS:
        raise InputError(
            f"The template of {template.license} needs two words and known terms"
        )
    return words


def _select_key_bigrams(words: list[str], min_ratio: float) -> list[tuple[str, str]]:
    """Select enough of a template's longest bigrams that any match must contain at least one."""
    bigrams = set(pairwise(words))
    min_overlap = math.ceil(min_ratio * len(bigrams))
    return sorted(bigrams, key=lambda pair: (len("".join(pair)), pair))[
        max(min_overlap - 1, 0) :
    ]


def _candidate_spans(template_tokens: Sequence[list[str]]) -> str:
    """Build SQL that extracts a template-length span wherever a long template's prefix occurs."""
    first_words = sorted(
        {words[0] for words in template_tokens if len(words) >= _LONG_WORDS}
    )
    if not first_words:
        return "array()"
    prefix_matches = f"filter(catalogue, known -> known.opening = slice(words, at + 1, {_OPENING_WORDS}))"
    spans = f"transform({prefix_matches}, known -> array_join(slice(words, at + 1, known.n_words), ' '))"
    spans_at_word = f"IF({is_in('word', first_words)}, {spans}, array())"
    return let(
        "words",
        _tokenize_text("text"),
        f"flatten(transform(words, (word, at) -> {spans_at_word}))",
    )


def _find_distinctive_bigrams(
    templates: Sequence[Template], template_tokens: Sequence[list[str]]
) -> list[list[str]]:
    """Return each short template's bigrams that appear in the notices of the fewest licences.

    Boilerplate bigrams, as in "this work is licensed under the", can meet the threshold on their
    own without identifying a specific licence.
    """
    notice_bigrams = [
        set(pairwise(words)) if len(words) < _LONG_WORDS else set()
        for words in template_tokens
    ]
    licenses_by_bigram = {}
    for template, bigrams in zip(templates, notice_bigrams, strict=True):
        for pair in bigrams:
            licenses_by_bigram.setdefault(pair, set()).add(template.license)
    min_counts = (
        min((len(licenses_by_bigram[pair]) for pair in bigrams), default=0)
        for bigrams in notice_bigrams
    )
    return [
        sorted(
            " ".join(pair) for pair in bigrams if len(licenses_by_bigram[pair]) == count
        )
        for bigrams, count in zip(notice_bigrams, min_counts, strict=True)
    ]


def _match_notices(
    templates: Sequence[Template],
    template_tokens: Sequence[list[str]],
    best_match: str,
    meets_threshold: str,
) -> str:
    """Build SQL that matches spans around distinctive bigrams, dropping any that overlap a better match."""
    distinctive = sorted(
        {
            pair
            for pairs in _find_distinctive_bigrams(templates, template_tokens)
            for pair in pairs
        }
    )
    if not distinctive:
        return "array()"
    bigram = "word || ' ' || get(words, at + 1)"
    is_bigram_start = is_in(
        "word", dict.fromkeys(pair.split()[0] for pair in distinctive)
    )
    span_lengths = (
        f"filter(catalogue, known -> array_contains(known.names, {bigram})).n_words"
    )
    span = struct_of(start="start", end="start + n")
    spans_lambda = f"n -> transform(sequence(at + 2 - n, at), start -> {span})"
    covering_spans = (
        f"flatten(transform(array_distinct({span_lengths}), {spans_lambda}))"
    )
    spans_at_word = f"IF({is_bigram_start} AND {is_in(bigram, distinctive)}, {covering_spans}, array())"
    spans = f"sort_array(flatten(transform(words, (word, at) -> {spans_at_word})))"
    is_new_valid_span = "span.start >= 0 AND span.end <= size(words) AND NOT span <=> get(spans, nth - 1)"
    distinct_spans = let(
        "spans", spans, f"filter(spans, (span, nth) -> {is_new_valid_span})"
    )

    span_match = let(
        "words", "slice(words, span.start + 1, span.end - span.start)", best_match
    )
    scored = (
        f"transform({distinct_spans}, span -> {struct_of(span='span', hit=span_match)})"
    )
    matches = let(
        "words",
        _tokenize_text("text"),
        f"filter({scored}, one -> one.hit.{meets_threshold})",
    )
    # Spans are sorted and unique by start and length, so overlaps fall within a bounded index range.
    notice_lengths = {
        len(words) for words in template_tokens if len(words) < _LONG_WORDS
    }
    search_radius = max(notice_lengths) * len(notice_lengths)
    nearby_matches = f"slice(matches, greatest(nth - {search_radius}, 0) + 1, {2 * search_radius + 1})"
    overlaps = "rival.span.start < one.span.end AND one.span.start < rival.span.end"
    is_suppressed = (
        f"exists({nearby_matches}, rival -> {overlaps} AND rival.hit > one.hit)"
    )
    return let(
        "matches", matches, f"filter(matches, (one, nth) -> NOT {is_suppressed}).hit"
    )


def _build_catalogue(
    templates: Sequence[Template], template_tokens: Sequence[list[str]]
) -> Column:
    distinctive_bigrams = _find_distinctive_bigrams(templates, template_tokens)
    entries = [
        {
            "license": template.license,
            "strictness": TERMS.index(template.terms),
            "bigrams": sorted(set(map(" ".join, pairwise(words)))),
            "opening": words[:_OPENING_WORDS] if len(words) >= _LONG_WORDS else None,
            "names": distinctive,
            "n_words": len(words),
        }
        for template, words, distinctive in zip(
            templates, template_tokens, distinctive_bigrams, strict=True
        )
    ]
    if len(catalogue_json := json.dumps(entries)) > BROADCAST_LIMIT_BYTES:
        raise InputError(
            "The templates are too large for one scan; scan with a part at a time"
        )
    return from_json(lit(catalogue_json), _CATALOGUE_SCHEMA)


def _closest_template(words: str, min_ratio: float) -> str:
    """Build SQL for the best template that passes the length filter.

    The result is a struct of ``dice``, ``strictness`` and ``license``.
    """
    bigrams = f"transform(slice({words}, 2, size({words})), (word, at) -> {words}[at] || ' ' || word)"
    sizes = "size(own), size(template.bigrams)"
    length_filter = f"least({sizes}) >= {literal(min_ratio)} * greatest({sizes})"
    candidates = f"filter(catalogue, template -> {length_filter})"
    intersection_size = "size(array_intersect(own, template.bigrams))"
    match_struct = struct_of(
        dice=f"2 * {intersection_size} / (size(own) + size(template.bigrams))",
        strictness="template.strictness",
        license="template.license",
    )
    best_match = f"array_max(transform({candidates}, template -> {match_struct}))"
    return let("own", f"array_distinct({bigrams})", best_match)
