"""An inverted shingle index that finds every earlier candidate match for a given window.

A frequent line gives many dissimilar windows the same signature, and comparing all pairs would be
quadratic. Two exact filters avoid that. A source must contain a window's first and last shingle.
The minimum overlap also means it must contain one of the rarest (prefix filtering). A window is
looked up by whichever is more selective, and skipped if too few of its shingles occur in earlier
documents.

Runs of one word and reordered frequent lines have no rare shingle to use as a lookup key. Each
window therefore also lists partner shingles, one of which must occur nearby in a source, and can be
looked up by the pair. Near duplicates match both, so those that are equivalent for every open
(unresolved) window are deduplicated to one representative.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from channelbook.llm.arrays import coverage_mask, run_starts, window_hashes
from channelbook.llm.compact_windows import Shingles
from channelbook.llm.corpus import materialize_table
from channelbook.llm.expressions import let, struct_of
from channelbook.llm.similar_pieces import FLOAT_TOLERANCE, min_shared_tokens
from channelbook.llm.texts import map_record_batches
from channelbook.operators.frames import aggregate, with_columns, window_clause
from channelbook.operators.lookups import broadcast_if_small, join_with_prefilter

_REGION_KEYS = ["doc_id", "text_hash", "region"]
_BLOCK_KEYS = [*_REGION_KEYS, "block"]
_SPAN_KEYS = [*_REGION_KEYS, "origin"]
_INDEX_SCHEMA = pa.schema(
    dict.fromkeys(("shingle", "context", "doc_id", "text_hash"), pa.int64())
    | dict.fromkeys(
        ("region", "place", "gap", "start", "end", "needed", "low", "high"), pa.int32()
    )
    | {"is_open": pa.bool_()}
)


def index_shingles(
    texts: DataFrame, shingle_words: int, length: int, least: float
) -> DataFrame:
    """Build an index with one row per position in the texts' ``regions``, with its ``shingle``.

    The window of ``length`` shingles from that position spans ``start`` to ``end``. ``end`` is null
    if the window overruns the region or lies within one of the text's ``settled`` spans, which must
    be disjoint and sorted. ``is_open`` marks positions covered by a window with a non-null end.
    ``low`` and ``high`` bound the context that a window could match, and a source must contain at
    least ``needed`` of the window's distinct shingles. ``gap`` is the distance to the shingle's
    previous occurrence in the region, or 0. ``context`` hashes the surrounding shingles and gaps.
    """
    build_entries = partial(_entries, shingle_words, length, least)
    return materialize_table(
        map_record_batches(texts, build_entries, _INDEX_SCHEMA), "shingles"
    )


def find_shared_shingles(index: DataFrame) -> DataFrame:
    """Return shingles shared by an open window and an earlier text, with frequency ``uses``."""
    counts = aggregate(
        index,
        ["shingle"],
        uses="count(*)",
        first_doc_id="min(doc_id)",
        last_open="max(doc_id) FILTER (WHERE is_open)",
    )
    return materialize_table(
        counts.filter("first_doc_id < last_open").drop("last_open"), "shared-shingles"
    )


def build_window_lookups(
    index: DataFrame, shared_shingles: DataFrame, length: int, least: float
) -> DataFrame:
    """Return each open window's lookup shingles, one of which must occur in any source.

    ``uses`` is the shingle's frequency. A source must also contain one of the ``partners``: the
    rarest distinct shingles if those are more selective, or else an endpoint of the window. There
    are no partners if no earlier text can be similar.
    """
    open_postings = join_with_prefilter(
        index.filter("is_open"), shared_shingles, ["shingle"]
    )
    entry = "struct(place, start, end, needed, low, high, struct(uses, shingle) AS key)"
    min_overlap = min_shared_tokens(length, least)
    text_keys = ["doc_id", "text_hash"]
    regions = aggregate(
        open_postings.filter("first_doc_id < doc_id"),
        [*text_keys, "region"],
        known=f"sort_array(collect_set({entry}))",
    ).filter(f"size(known) >= {min_overlap}")

    is_candidate = f"size(held) >= {min_overlap} AND element_at(held, -1).place = head.place + {length - 1}"
    window_entries = f"filter(slice(known, nth + 1, {length}), item -> item.place < head.place + {length})"
    lookup = let(
        "held",
        window_entries,
        f"IF({is_candidate}, {_window_lookup(min_overlap)}, NULL)",
    )
    has_min_overlap = (
        f"get(known, nth + {min_overlap - 1}).place < head.place + {length}"
    )
    guarded_lookup = f"IF(head.end IS NOT NULL AND {has_min_overlap}, {lookup}, NULL)"
    lookups = f"array_compact(transform(known, (head, nth) -> {guarded_lookup}))"
    windows = regions.selectExpr(*text_keys, f"inline({lookups})")
    bounds = (f"head.{name}" for name in ("start", "end", "low", "high"))
    return windows.selectExpr(*text_keys, *bounds, "partners", "inline(keys)")


def find_postings(index: DataFrame, lookups: DataFrame, shard: range) -> DataFrame:
    """Return one shard of each lookup shingle's postings, about one per slot in ``shard``."""
    requested = materialize_table(
        lookups.select("shingle", "uses").distinct(), "asked-shingles"
    )
    postings = join_with_prefilter(index, requested, ["shingle"]).filter(
        _in_shard(shard)
    )
    return materialize_table(
        postings.select("shingle", "doc_id", "low", "high"), "asked-places"
    )


def find_paired_postings(
    index: DataFrame,
    shared_shingles: DataFrame,
    lookups: DataFrame,
    shard: range,
    radius: int,
) -> DataFrame:
    """Return the postings of ``find_postings`` with a ``partner`` nearby, one row per partner.

    A shingle's postings within the same block of a region are merged. Any position within
    ``radius`` of them lies in that block or an adjacent one.
    """
    pairs = lookups.selectExpr("*", "inline(partners) AS (partner_uses, partner)")
    pair_keys = ["shingle", "uses", "partner", "partner_uses"]
    pairs = materialize_table(
        aggregate(pairs, pair_keys, last_asker="max(doc_id)"), "asked-pairs"
    )
    index = with_columns(index, block=f"place DIV {radius}")
    candidates = _filter_near_rarer_shingle(index, pairs, shard)
    unpivot_expr = "stack(2, shingle, uses, partner, NULL) AS (shingle, uses)"
    postings = aggregate(
        _select_requested_postings(
            candidates, pairs.selectExpr(unpivot_expr, "last_asker"), shard
        ),
        [*_BLOCK_KEYS, "shingle", "is_partner"],
        has_turn=f"bool_or({_in_shard(shard)})",
        first=f"greatest(min(place) - {radius}, 0)",
        last=f"max(place) + {radius}",
        low="min(low)",
        high="max(high)",
        context="xxhash64(min_by(context, place), max_by(context, place), max(place) - min(place))",
    )
    adjacent_blocks = window_clause(
        _REGION_KEYS, "block RANGE BETWEEN 1 PRECEDING AND 1 FOLLOWING"
    )
    postings = with_columns(
        postings, nearby=f"collect_set(IF(is_partner, shingle, NULL)) {adjacent_blocks}"
    )
    paired = with_columns(postings.filter("has_turn"), partner="explode(nearby)")
    matched = join_with_prefilter(paired, pairs, ["shingle", "partner"]).filter(
        "doc_id < last_asker"
    )
    return _deduplicate_equivalent_contexts(
        _deduplicate_by_context(matched), index, shared_shingles, radius
    )


def context_radius(length: int, least: float) -> int:
    """Return the number of context shingles on each side of a position."""
    return math.ceil(length / least)


def _filter_near_rarer_shingle(
    index: DataFrame, pairs: DataFrame, shard: range
) -> DataFrame:
    """Prefilter the index to rows that could be in a pair, looking up only its rarer shingle.

    Candidates lie in a block containing the rarer shingle or in an adjacent one. Each such block
    has a 64-bit Bloom filter, ``bits``, of its requested shingles, which prunes most other rows.
    """
    rarer_shingles = with_columns(
        pairs,
        shingle="IF(partner_uses < uses, partner, shingle)",
        uses="IF(partner_uses < uses, NULL, uses)",
        bits=f"{_shingle_bit('shingle')} | {_shingle_bit('partner')}",
    )
    postings = _select_requested_postings(
        index, rarer_shingles, shard, bits="bit_or(bits)"
    )
    expanded = with_columns(postings, block="explode(sequence(block - 1, block + 1))")
    blocks = materialize_table(
        aggregate(expanded, _BLOCK_KEYS, bits="bit_or(bits)"), "asked-blocks"
    )
    return join_with_prefilter(index, blocks, _BLOCK_KEYS).filter(
        f"(bits & {_shingle_bit('shingle')}) != 0"
    )


def _select_requested_postings(
    index: DataFrame, shingles: DataFrame, shard: range, **extra_aggs: str
) -> DataFrame:
    """Return each shingle's postings in the shard that precede the last document requesting it.

    Partner shingles have null ``uses``, and their postings are included regardless of shard.
    """
    requested = aggregate(
        shingles,
        ["shingle"],
        uses="max(uses)",
        is_partner="bool_or(uses IS NULL)",
        last_asker="max(last_asker)",
        **extra_aggs,
    )
    postings = join_with_prefilter(
        index, materialize_table(requested, "asked-shingles"), ["shingle"]
    )
    return postings.filter(
        f"doc_id < last_asker AND (is_partner OR {_in_shard(shard)})"
    )


def _deduplicate_by_context(postings: DataFrame) -> DataFrame:
    """Keep the earliest posting for each shingle pair and context hash."""
    earliest = "min(struct(doc_id, low, high, text_hash, region, first, last))"
    deduplicated = aggregate(
        postings, ["shingle", "partner", "context"], earliest=earliest
    )
    return deduplicated.select("shingle", "partner", "earliest.*")


def _assign_span_origins(postings: DataFrame) -> DataFrame:
    """Add ``origin``, the start of each span of overlapping contexts (gaps and islands)."""
    preceding_rows = window_clause(
        _REGION_KEYS, "first, last ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    with_starts = with_columns(
        postings, origin=f"IF(first <= max(last) {preceding_rows}, NULL, first)"
    )
    return with_columns(
        with_starts, origin=f"max(origin) {window_clause(_REGION_KEYS, 'first, last')}"
    )


def _get_context_rows(postings: DataFrame, index: DataFrame, radius: int) -> DataFrame:
    """Return index rows in the postings' context spans, which may be a small part of a region."""
    spans = aggregate(postings, _SPAN_KEYS, last="max(last)")
    blocks = with_columns(
        spans, block=f"explode(sequence(origin DIV {radius}, last DIV {radius}))"
    )
    entries = join_with_prefilter(
        index, materialize_table(blocks, "partnered-blocks"), _BLOCK_KEYS
    )
    return entries.filter("place BETWEEN origin AND last")


def _deduplicate_equivalent_contexts(
    postings: DataFrame, index: DataFrame, shared_shingles: DataFrame, radius: int
) -> DataFrame:
    """Keep the earliest of the postings whose contexts are equally similar to every open window.

    An unshared shingle occurs in no such window, so only the positions of its repeats matter.
    """
    postings = materialize_table(_assign_span_origins(postings), "partnered-places")
    entries = _get_context_rows(postings, index, radius)
    entries = entries.join(
        broadcast_if_small(shared_shingles.select("shingle", "uses")), "shingle", "left"
    )
    canonical_token = "struct(place, IF(uses IS NULL, gap, shingle) AS mark)"
    canonical_spans = aggregate(
        entries, _SPAN_KEYS, marks=f"sort_array(collect_set({canonical_token})).mark"
    )
    signature = (
        "xxhash64(slice(marks, first - origin + 1, last - first + 1)) AS pattern"
    )
    deduplicated = aggregate(
        postings.join(canonical_spans, _SPAN_KEYS),
        ["shingle", "partner", signature],
        earliest="min(struct(doc_id, low, high))",
    )
    return materialize_table(
        deduplicated.select("shingle", "partner", "earliest.*"), "asked-places"
    )


def _window_lookup(min_overlap: int) -> str:
    """Build SQL for the keys and partners of the window at ``head`` with shared entries ``held``."""
    endpoints = "head.key, element_at(held, -1).key"
    prefix = f"array_distinct(slice(ranked, 1, size(held) - {min_overlap - 1}))"
    is_cheaper = f"{_total_uses('rarest')} < least({endpoints}).uses"
    keys = let("rarest", prefix, f"IF({is_cheaper}, rarest, array(least({endpoints})))")

    distinct_keys = "filter(ranked, (key, at) -> key.shingle IS DISTINCT FROM get(ranked, at - 1).shingle)"
    distinct_prefix = let(
        "kinds",
        distinct_keys,
        "slice(kinds, 1, greatest(size(kinds) - head.needed + 1, 0))",
    )
    other_endpoint = f"IF(array_contains(keys, least({endpoints})), greatest({endpoints}), least({endpoints}))"
    is_more_selective = f"{_total_uses('scarce')} < {_total_uses('keys')}"
    partners = let(
        "scarce",
        distinct_prefix,
        f"IF({is_more_selective}, scarce, array({other_endpoint}))",
    )
    lookup = let("keys", keys, struct_of(head="head", keys="keys", partners=partners))
    return let("ranked", "sort_array(held.key)", lookup)


def _total_uses(keys: str) -> str:
    return f"aggregate({keys}, 0L, (total, key) -> total + key.uses)"


def _shingle_bit(shingle: str) -> str:
    return f"shiftleft(1L, int({shingle} & 63))"


def _in_shard(shard: range) -> str:
    """Build a SQL predicate for whether a posting's hash slot in ``[0, uses)`` is in ``shard``."""
    slot = f"pmod(xxhash64(doc_id, region), {2**40}) / {2**40} * uses"
    return f"{slot} >= {shard.start} AND {slot} < {shard.stop}"


def _entries(
    shingle_words: int, length: int, least: float, docs: pa.RecordBatch
) -> pa.RecordBatch:
    texts = docs["text"].to_pylist()
    regions = docs["regions"].flatten()
    doc_indices = np.repeat(np.arange(len(docs)), docs["regions"].value_lengths())
    spans = zip(doc_indices, regions.to_pylist(), strict=True)
    region_texts = [
        texts[doc_index][span["start"] : span["end"]] for doc_index, span in spans
    ]
    shingles = Shingles(pa.array(region_texts, pa.string()), shingle_words)
    region_indices = shingles.owners
    offsets = shingles.tokens.offsets
    positions = np.arange(len(region_indices))
    first = offsets[region_indices]
    last = offsets[region_indices + 1] - 1
    region_starts = regions.field("start").to_numpy()[region_indices]
    window_last = positions + length - 1
    starts = region_starts + shingles.starts
    ends = region_starts + shingles.ends[np.minimum(window_last, last)]
    is_open_window = (window_last <= last) & ~_within_spans(
        docs["settled"], doc_indices[region_indices], starts, ends
    )
    gaps = _previous_occurrence_gaps(shingles)
    radius = context_radius(length, least)
    min_overlap = np.ceil(least * _count_distinct_ahead(gaps, length) - FLOAT_TOLERANCE)
    columns = {
        "shingle": shingles.tokens.values.view(np.int64),
        "context": _hash_contexts(shingles, gaps, radius).view(np.int64),
        "doc_id": docs["doc_id"].take(doc_indices[region_indices]),
        "text_hash": docs["text_hash"].take(doc_indices[region_indices]),
        "region": region_starts,
        "place": positions - first,
        "gap": gaps,
        "start": starts,
        "end": pa.array(ends, mask=~is_open_window),
        "needed": pa.array(min_overlap, mask=~is_open_window),
        "low": region_starts + shingles.starts[np.maximum(positions - radius, first)],
        "high": region_starts + shingles.ends[np.minimum(positions + radius, last)],
        "is_open": coverage_mask(
            np.flatnonzero(is_open_window), length, len(positions)
        ),
    }
    return pa.record_batch(columns).cast(_INDEX_SCHEMA)


def _previous_occurrence_gaps(shingles: Shingles) -> np.ndarray:
    """Return each token's distance to its previous occurrence in the same text, or 0 if none."""
    order = np.argsort(shingles.tokens.values, kind="stable")
    gaps = np.zeros(len(order), dtype=np.int64)
    gaps[order[1:]] = np.diff(order)
    gaps[order[run_starts(shingles.tokens.values[order], shingles.owners[order])]] = 0
    return gaps


def _hash_contexts(shingles: Shingles, gaps: np.ndarray, radius: int) -> np.ndarray:
    """Hash the tokens and gaps within ``radius`` of each token in the same text."""
    starts = np.arange(len(gaps)) + radius * shingles.owners
    padded = np.zeros(starts.max(initial=0) + 2 * radius + 1, dtype=np.uint64)
    padded[starts + radius] = shingles.tokens.values + gaps.view(np.uint64)
    return window_hashes(padded, 2 * radius + 1)[starts]


def _count_distinct_ahead(gaps: np.ndarray, length: int) -> np.ndarray:
    """Count distinct tokens in each sliding window of ``length``; valid only for full windows."""
    repeats = np.flatnonzero((gaps > 0) & (gaps < length))
    bounds = np.maximum(repeats - length + 1, 0), repeats - gaps[repeats] + 1
    start_counts, end_counts = (
        np.bincount(positions, minlength=len(gaps)) for positions in bounds
    )
    return length - np.cumsum(start_counts - end_counts)


def _within_spans(
    spans: pa.Array, doc_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return whether each interval is contained in one of its document's spans."""
    doc_offsets = (
        np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0)) << 32
    )
    span_starts, span_ends = (
        doc_offsets + spans.flatten().field(name).to_numpy()
        for name in ("start", "end")
    )
    insertion_points = np.searchsorted(
        span_starts, (doc_indices << 32) + starts, side="right"
    )
    return (doc_indices << 32) + ends <= np.append(-1, span_ends)[insertion_points]
