"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams (n = 1 to 3) by descending count, taken from
space-padded runs of lowercase letters. A document's distance to a language is the sum of the
out-of-place distances of its n-grams in that language's profile.

Training counts n-grams in all input documents and shuffles only the counts, partitioned by n-gram.
Each language is ranked in shards, and only each shard's top n-grams are merged. Prediction is a
projection.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from channelbook.errors import InputError, require_at_least
from channelbook.llm.arrays import (
    count_distinct,
    offsets_of,
    sequence_indices,
    concat_ranges,
    run_starts,
)
from channelbook.llm.texts import (
    WHOLE_TEXT,
    to_struct_array,
    code_points,
    map_record_batches,
    map_texts,
)
from channelbook.operators.frames import aggregate, with_columns, window_clause

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# Every letter's code point fits in 18 bits. An n-gram packs three code points: the previous
# character, the letter and the next character, with 0 for an unused position. This leaves ten bits
# of a 64-bit key for the row index within a slice.
_CHAR_BITS = 18
_CHAR_MASK = 2**_CHAR_BITS - 1
_SPACE = 0x20
_RANKING_SHARDS = 256


class LanguageProfiles(NamedTuple):
    """``ranks[g, l]`` is the rank of ``grams[g]`` in language l, or ``size`` if it is absent."""

    languages: list[str]
    grams: pd.Index
    ranks: np.ndarray
    size: int


def fit_profiles(docs: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Fit a profile of the top ``size`` n-grams for each ``lang``, breaking ties by code point.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time.
    To bound the profiles' size, more than ``MAX_LANGUAGES`` languages raise an ``InputError``.
    """
    require_at_least(1, size=size)
    labelled_df = docs.selectExpr("string(lang) AS lang", f"{WHOLE_TEXT} AS text")
    labelled_df = labelled_df.where("lang IS NOT NULL")
    if labelled_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise InputError(
            f"The column lang has more than {MAX_LANGUAGES} different values"
        )
    kernel = partial(_count_ngrams_by_language, _build_letter_table())
    counts_df = map_record_batches(
        labelled_df, kernel, "lang string, gram long, uses long"
    )
    totals_df = aggregate(counts_df, ["lang", "gram"], uses="sum(uses)")
    shard_top_df = _select_top_ngrams(
        totals_df, ["lang", f"pmod(xxhash64(gram), {_RANKING_SHARDS})"], size
    )
    top_ngrams = _select_top_ngrams(shard_top_df, ["lang"], size).toArrow()

    languages, columns = np.unique(top_ngrams["lang"].to_numpy(), return_inverse=True)
    ngrams, rows = np.unique(top_ngrams["gram"].to_numpy(), return_inverse=True)
    # The extra last row handles n-grams that are not in any profile.
    ranks = np.full((len(ngrams) + 1, len(languages)), size, dtype=np.int32)
    ranks[rows, columns] = top_ngrams["place"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), pd.Index(ngrams), ranks, size)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, doc_grams: int = 300
) -> DataFrame:
    """Return ``doc_id``, the predicted language ``lang_pred``, its ``score`` and its ``margin``.

    Compares the ``doc_grams`` most frequent n-grams of the full text. The score ranges from 0 (none
    are in the profile) to 1 (all ranks match); the margin is the difference from the second-best
    score. Ties are broken alphabetically. Returns one row per input row, including duplicates and
    null ids. The result is ``und`` with score 0 if the text is null or has no letters, or if the
    profiles are empty.
    """
    require_at_least(1, doc_grams=doc_grams)
    kernel = partial(
        _identify_batch, _build_letter_table(), profiles, min(doc_grams, profiles.size)
    )
    prediction = map_texts(kernel, "lang_pred string, score double, margin double")
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def _select_top_ngrams(totals_df: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Return the ``size`` most frequent n-grams per key, with their rank in ``place``."""
    ranked_df = with_columns(
        totals_df, place=f"row_number() {window_clause(keys, 'uses DESC, gram')}"
    )
    return ranked_df.where(f"place <= {size}")


def _build_letter_table() -> np.ndarray:
    """Build a code point lookup that maps letters to lowercase and everything else to a space."""
    letters = regex.findall(r"\p{L}", "".join(map(chr, range(_CHAR_MASK))))
    table = np.full(_CHAR_MASK + 1, _SPACE, dtype=np.uint32)
    table[list(map(ord, letters))] = [ord(letter.lower()[0]) for letter in letters]
    return table


def _count_ngrams(letters: np.ndarray, texts: pa.Array, group_ids: np.ndarray) -> tuple:
    """Return parallel arrays of group, n-gram and count; ``group_ids`` gives each text's group.

    Only trigrams are sorted, by letter, next character and previous character. Counts of shorter
    n-grams are summed over contiguous runs of trigrams.
    """
    points = code_points(texts)
    chars = np.insert(letters.take(points.values, mode="clip"), points.offsets, _SPACE)
    keys = np.repeat(group_ids.astype(np.uint64), points.lengths + 1)[:-1]
    for shifted_chars in (chars[1:-1], chars[2:], chars[:-2]):
        keys = keys << _CHAR_BITS | shifted_chars
    keys, counts = count_distinct(keys[chars[1:-1] != _SPACE])

    group, letter, next_char, prev_char = (
        (keys >> (position * _CHAR_BITS) & _CHAR_MASK).view(np.int64)
        for position in (3, 2, 1, 0)
    )
    letter, prev_char, is_word_start = (
        letter << _CHAR_BITS,
        prev_char << 2 * _CHAR_BITS,
        prev_char == _SPACE,
    )
    bigram_idx = run_starts(keys >> _CHAR_BITS)
    unigram_idx = run_starts(keys >> 2 * _CHAR_BITS)
    word_start_bigrams = _SPACE << 2 * _CHAR_BITS | letter[unigram_idx]
    table = np.hstack(
        [
            (group, prev_char | letter | next_char, counts),
            (
                group[bigram_idx],
                letter[bigram_idx] | next_char[bigram_idx],
                np.add.reduceat(counts, bigram_idx),
            ),
            (
                group[unigram_idx],
                word_start_bigrams,
                np.add.reduceat(counts * is_word_start, unigram_idx),
            ),
            (
                group[unigram_idx],
                letter[unigram_idx],
                np.add.reduceat(counts, unigram_idx),
            ),
        ]
    )
    return tuple(column[table[2] > 0] for column in table)


def _count_ngrams_by_language(
    letters: np.ndarray, docs: pa.RecordBatch
) -> pa.RecordBatch:
    languages = docs["lang"].dictionary_encode()
    group_ids, ngrams, counts = _count_ngrams(
        letters, docs["text"], languages.indices.to_numpy()
    )
    return pa.record_batch(
        {"lang": languages.dictionary.take(group_ids), "gram": ngrams, "uses": counts}
    )


def _identify_batch(
    letters: np.ndarray, profiles: LanguageProfiles, doc_grams: int, texts: pa.Array
) -> pa.Array:
    doc_idx, ngrams, counts = _count_ngrams(letters, texts, np.arange(len(texts)))
    codes, uniques = pd.factorize(ngrams, sort=True)
    max_count = counts.max(initial=0)
    ranked_codes = np.sort(
        (doc_idx * max_count + max_count - counts) * len(uniques) + codes
    ) % max(len(uniques), 1)
    n_distinct = np.bincount(doc_idx, minlength=len(texts))
    n_compared = np.minimum(n_distinct, doc_grams)
    rows = profiles.grams.get_indexer(uniques)[
        ranked_codes[concat_ranges(offsets_of(n_distinct)[:-1], n_compared)]
    ]
    compared_doc_idx = sequence_indices(n_compared)
    doc_rank = concat_ranges(0, n_compared)

    scores = np.zeros((len(texts), len(profiles.languages) + 2))
    for lang_idx, ranks in enumerate(profiles.ranks.T):
        profile_rank = ranks[rows]
        out_of_place = np.where(
            profile_rank == profiles.size, profile_rank, np.abs(profile_rank - doc_rank)
        )
        similarity = np.bincount(
            compared_doc_idx, profiles.size - out_of_place, len(texts)
        )
        scores[:, lang_idx] = similarity / (profiles.size * np.maximum(n_compared, 1))
    best_idx = np.where(n_compared > 0, scores.argmax(axis=1), len(profiles.languages))
    second_score, top_score = np.sort(scores, axis=1)[:, -2:].T
    labels = pa.array([*profiles.languages, UNDETERMINED], pa.string())
    return to_struct_array(
        {
            "lang_pred": labels.take(best_idx),
            "score": top_score,
            "margin": top_score - second_score,
        }
    )
