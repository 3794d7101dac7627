"""Substring deduplication: find passages that a document shares with an earlier one.

1. Group each text's subsequences of the minimum passage length into compact windows by signature,
   using several MinHash bands. Identical subsequences match in every band, and similar ones are
   likely to match in at least one.
2. Link each window only to the first window with the same signature. This avoids all-pairs
   matching, so even a passage that appears in a third of the corpus costs one link per copy.
3. Use an interval join to merge links that overlap in both documents into candidate passages.
4. Extract the candidates from the texts and verify them by the Jaccard similarity of their
   shingles. Split any span that is below the threshold into the pieces that meet it.
5. The first window may have the same signature but different words. Match anything that is not
   verbatim in the candidate's source by content hash, so that no exact duplicate is missed.
6. A near-duplicate's source may be any other window with the same signature. Search those windows
   by the rarest shingles of each uncovered span, until it is covered or no candidates remain.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from channelbook.errors import InputError, require_at_least
from channelbook.llm.arrays import (
    RaggedArray,
    coverage_mask,
    offsets_of,
    concat_ranges,
    run_starts,
    mix64,
    window_hashes,
)
from channelbook.llm.compact_windows import (
    Shingles,
    compute_signature_runs,
    subsequence_starts,
)
from channelbook.llm.corpus import (
    rewrite_texts,
    row_key,
    limit_arrow_batch_size,
    materialize_table,
)
from channelbook.llm.salting import join_salted
from channelbook.llm.shingle_index import (
    index_shingles,
    build_window_lookups,
    find_paired_postings,
    find_postings,
    context_radius,
    find_shared_shingles,
)
from channelbook.llm.similar_pieces import SourceMatcher, min_shared_tokens
from channelbook.llm.texts import WHOLE_TEXT, map_record_batches, iter_record_slices
from channelbook.operators.frames import aggregate, with_columns, window_clause
from channelbook.operators.lookups import broadcast_if_small, join_with_prefilter

_BLOCK_CHARS = 8192

# Growth factor for the number of sources compared in each pass over the unmatched windows.
_WIDENING_FACTOR = 32

_TEXT_KEYS = ["doc_id", "text_hash"]
_LOCATION_STRUCT = "struct(doc_id, start, end)"
_PASSAGE_COLUMNS = (
    "doc_id",
    "start",
    "end",
    "source_doc_id",
    "source_start",
    "source_end",
    "similarity",
)
_WINDOW_SCHEMA = "signature long, doc_id long, start int, end int, is_repeated boolean, is_envoy boolean"
_VERIFIED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "source_doc_id": pa.int64(),
        "source_start": pa.int32(),
        "source_end": pa.int32(),
        "similarity": pa.float64(),
        "signature": pa.int64(),
        "checksum": pa.int64(),
        "is_open": pa.bool_(),
    }
)


@dataclass(frozen=True)
class PassageSettings:
    """Thresholds for repeated passages and MinHash LSH settings for near-duplicate detection.

    A passage of exactly ``min_words`` words with similarity s becomes a candidate with probability
    1 - (1 - s^hashes_per_band)^bands: 95% at 0.8 by default. Recall is higher for longer passages.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_similarity: float = 0.8
    bands: int = 3
    hashes_per_band: int = 2

    def __post_init__(self) -> None:
        require_at_least(1, shingle_words=self.shingle_words, bands=self.bands)
        require_at_least(1, hashes_per_band=self.hashes_per_band)
        require_at_least(self.shingle_words, min_words=self.min_words)
        if not 0 < self.min_similarity <= 1:
            raise InputError("min_similarity must be above 0 and at most 1")

    @property
    def length(self) -> int:
        """The minimum passage length, in shingles."""
        return self.min_words - self.shingle_words + 1


def find_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return one row per passage that duplicates one in a document with a smaller ``doc_id``.

    Each row has ``doc_id``, ``start`` and ``end`` (in code points), the same columns for its source,
    ``similarity`` and ``row_key``. Passages in a document may overlap. Every run of ``min_words``
    words that also appears in an earlier document is contained in a passage; a passage merged from
    such runs has similarity 1. Matching ignores whitespace differences and ASCII case.

    Documents with no duplicate passage, including null, empty or short ones, produce no rows.
    Duplicates within a document, or between rows with the same id, are not reported. Rows with a
    null id cannot be ordered and are excluded. Passages of duplicate rows are reported once.
    """
    texts = (
        docs.select("doc_id", "text")
        .filter("doc_id IS NOT NULL")
        .select(row_key(), "text")
    )
    texts = texts.selectExpr("row_key.*", f"{WHOLE_TEXT} AS text")
    with limit_arrow_batch_size(docs.sparkSession):
        passages = _materialize_passages(texts, settings)
    return passages.selectExpr(
        *_PASSAGE_COLUMNS, "struct(doc_id, text_hash) AS row_key"
    )


def remove_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Remove ``find_repeated_passages`` matches from each text, keeping all rows and columns."""
    passages = find_repeated_passages(docs, settings)
    spans = aggregate(
        passages, ["row_key"], spans="array_sort(collect_set(struct(start, end)))"
    )
    return rewrite_texts(docs, spans, "''")


def _materialize_passages(texts: DataFrame, settings: PassageSettings) -> DataFrame:
    windows = texts.drop("text_hash").mapInArrow(
        partial(_generate_windows, settings), _WINDOW_SCHEMA
    )
    windows = materialize_table(_filter_repeated_signatures(windows), "windows")
    links = _link_windows(windows)
    candidates = materialize_table(
        _merge_overlapping(links, ["doc_id", "source_doc_id"]), "candidates"
    )

    excerpts = _with_excerpts(candidates, texts)
    verified = materialize_table(
        map_record_batches(
            excerpts, partial(_verify_candidates, settings), _VERIFIED_SCHEMA
        ),
        "verified",
    )
    content_links = _link_by_content(verified.filter("signature IS NOT NULL"))
    exact = _merge_overlapping(content_links, ["doc_id", "text_hash", "source_doc_id"])
    similar = verified.filter("similarity IS NOT NULL").select(
        *_PASSAGE_COLUMNS, "text_hash"
    )
    passages = materialize_table(
        similar.unionByName(with_columns(exact, similarity="1D")).distinct(), "passages"
    )
    return _add_alternate_source_passages(
        passages, _find_multi_match_regions(windows, passages), texts, settings
    )


def _generate_windows(
    settings: PassageSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield compact windows with their MinHash signatures.

    Among nearby windows in a task that share a signature, ``is_envoy`` marks one representative.
    """
    recent_signatures = np.empty(0, dtype=np.int64)
    band_size = settings.hashes_per_band
    for docs in iter_record_slices(batches):
        shingles = Shingles(docs["text"], settings.shingle_words)
        seeds = (
            range(band * band_size, (band + 1) * band_size)
            for band in range(settings.bands)
        )
        runs = [
            compute_signature_runs(shingles.tokens, settings.length, band)
            for band in seeds
        ]
        signature, first, last = np.hstack(runs)
        encoded = pa.array(np.append(recent_signatures, signature)).dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_repeated = np.bincount(codes)[codes][len(recent_signatures) :] > 1
        is_representative = (
            np.diff(np.maximum.accumulate(codes), prepend=-1)[len(recent_signatures) :]
            > 0
        )
        recent_signatures = np.unique(signature[is_repeated])
        yield pa.record_batch(
            {
                "signature": signature,
                "doc_id": docs["doc_id"].take(shingles.owners[first]),
                "start": shingles.starts[first].astype(np.int32),
                "end": shingles.ends[last].astype(np.int32),
                "is_repeated": is_repeated,
                "is_envoy": is_representative,
            }
        )


def _filter_repeated_signatures(windows: DataFrame) -> DataFrame:
    """Keep the few windows whose signature occurs more than once.

    Only representatives are counted across documents, which avoids hot partition keys.
    """
    over_clause = window_clause(["signature", "IF(is_envoy, NULL, doc_id)"])
    counted = with_columns(windows, met=f"count(*) {over_clause}")
    return counted.filter("is_repeated OR met > 1").select(
        "signature", "doc_id", "start", "end"
    )


def _link_windows(windows: DataFrame) -> DataFrame:
    """Link each window to the first with the same signature, if it occurs in multiple documents.

    Most signatures have only two windows, which are linked without a join.
    """
    groups = aggregate(
        windows,
        ["signature"],
        source=f"min({_LOCATION_STRUCT})",
        last=f"max({_LOCATION_STRUCT})",
        size="count(*)",
    )
    groups = materialize_table(
        groups.filter("source.doc_id < last.doc_id"), "signatures"
    )
    pair_links = groups.filter("size = 2").select("signature", "last.*", "source")
    first_occurrences = materialize_table(
        groups.filter("size > 2").select("signature", "source"), "first-occurrences"
    )
    group_links = join_with_prefilter(windows, first_occurrences, ["signature"]).filter(
        f"{_LOCATION_STRUCT} != source"
    )
    return _with_source_columns(pair_links.unionByName(group_links))


def _link_by_content(spans: DataFrame) -> DataFrame:
    """Link each unmatched span to the first span with the same content in an earlier document."""
    keys = ["signature", "checksum"]
    last_unmatched_expr = "max(doc_id) FILTER (WHERE is_open)"
    groups = aggregate(
        spans, keys, source=f"min({_LOCATION_STRUCT})", last=last_unmatched_expr
    )
    first_occurrences = materialize_table(
        groups.filter("source.doc_id < last").drop("last"), "first-occurrences"
    )
    linked = join_with_prefilter(spans.filter("is_open"), first_occurrences, keys)
    return _with_source_columns(linked.filter("source.doc_id < doc_id"))


def _with_source_columns(links: DataFrame) -> DataFrame:
    return with_columns(
        links, **{f"source_{name}": f"source.{name}" for name in _PASSAGE_COLUMNS[:3]}
    )


def _merge_overlapping(links: DataFrame, pair_keys: list[str]) -> DataFrame:
    """Merge consecutive links between two documents when their spans overlap in both."""
    over_clause = window_clause(pair_keys, "start, end, source_start, source_end")
    overlaps = (
        f"start < lag(end) {over_clause} AND source_start < lag(source_end) {over_clause}"
        f" AND source_end > lag(source_start) {over_clause}"
    )
    flagged = with_columns(links, opens=f"IF({overlaps}, 0, 1)")
    return aggregate(
        with_columns(flagged, passage=f"sum(opens) {over_clause}"),
        [*pair_keys, "passage"],
        start="min(start)",
        end="max(end)",
        source_start="min(source_start)",
        source_end="max(source_end)",
    ).drop("passage")


def _union_spans(spans: DataFrame, keys: list[str], **aggregations: str) -> DataFrame:
    """Merge overlapping spans into disjoint intervals for each key."""
    over_clause = window_clause(keys, "start, end")
    flagged = with_columns(
        spans, opens=f"IF(start < {_max_preceding_end(keys, 'start, end')}, 0, 1)"
    )
    numbered = with_columns(flagged, part=f"sum(opens) {over_clause}")
    merged = aggregate(
        numbered, [*keys, "part"], start="min(start)", end="max(end)", **aggregations
    )
    return merged.drop("part")


def _max_preceding_end(keys: list[str], order_by: str) -> str:
    """Return a SQL window expression for the maximum ``end`` of all preceding spans."""
    return f"max(end) {window_clause(keys, f'{order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING')}"


def _filter_uncovered_spans(spans: DataFrame, passages: DataFrame) -> DataFrame:
    """Keep the spans that are not fully covered by the passages found in their text."""
    covered_spans = aggregate(
        _union_spans(passages, _TEXT_KEYS),
        _TEXT_KEYS,
        settled="collect_list(struct(start, end))",
    )
    is_covered = "exists(settled, span -> span.start <= start AND end <= span.end)"
    return (
        spans.join(covered_spans, _TEXT_KEYS, "left")
        .filter(f"{is_covered} IS NOT TRUE")
        .drop("settled")
    )


def _find_multi_match_regions(windows: DataFrame, passages: DataFrame) -> DataFrame:
    """Return each document's ``regions`` of windows whose signature occurs more than twice.

    ``settled`` holds the spans already covered by the document's passages, if any.
    """
    is_frequent = "count(*) > 2 AND min(doc_id) < max(doc_id)"
    groups = aggregate(windows, ["signature"], is_crowded=is_frequent).filter(
        "is_crowded"
    )
    frequent_signatures = broadcast_if_small(
        materialize_table(groups.select("signature"), "crowded-signatures")
    )
    spans = _union_spans(windows.join(frequent_signatures, "signature"), ["doc_id"])
    regions = aggregate(spans, ["doc_id"], regions="collect_list(struct(start, end))")
    sorted_spans_expr = "sort_array(collect_list(struct(start, end, text_hash)))"
    covered_spans = aggregate(
        _union_spans(passages, _TEXT_KEYS), ["doc_id"], settled=sorted_spans_expr
    )
    return materialize_table(
        regions.join(covered_spans, "doc_id", "left"), "crowded-regions"
    )


def _add_alternate_source_passages(
    passages: DataFrame, regions: DataFrame, texts: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Add passages in ``regions`` whose source is not the first window with their signature.

    A window with many candidate sources usually matches one of the first few. Sources are therefore
    searched in hash-based shards of increasing size, and a window is dropped once it is covered or
    has been compared with all of them.
    """
    length = settings.length
    min_similarity = settings.min_similarity
    region_texts = texts.join(broadcast_if_small(regions), "doc_id")
    region_texts = with_columns(
        region_texts, settled="filter(settled, span -> span.text_hash = text_hash)"
    )
    index = index_shingles(region_texts, settings.shingle_words, length, min_similarity)
    shared_shingles = find_shared_shingles(index)
    lookups = materialize_table(
        build_window_lookups(index, shared_shingles, length, min_similarity), "lookups"
    )
    shard_start, shard_end = 0, _WIDENING_FACTOR
    while not lookups.isEmpty():
        links = _link_source_shard(
            index,
            shared_shingles,
            lookups,
            range(shard_start, shard_end),
            context_radius(length, min_similarity),
        )
        new_passages = _filter_uncovered_spans(
            _find_maximal_passages(links, texts, settings), passages
        )
        passages = passages.unionByName(materialize_table(new_passages, "passages"))
        pending = lookups.filter(f"uses > {shard_end} AND size(partners) > 0")
        lookups = materialize_table(
            _filter_uncovered_spans(pending, passages), "lookups"
        )
        shard_start = shard_end
        shard_end = shard_end * _WIDENING_FACTOR
    return passages


def _link_source_shard(
    index: DataFrame,
    shared_shingles: DataFrame,
    lookups: DataFrame,
    shard: range,
    radius: int,
) -> DataFrame:
    """Link the context around each unmatched window to one shard of its candidate sources.

    The first shard is small for every shingle. Later shards grow with the corpus, so they only use
    postings that also contain one of the window's partner shingles, and equivalent postings are
    deduplicated.
    """
    spans = with_columns(lookups, start="low", end="high")
    join_keys = ["shingle"]
    if shard.start == 0:
        queries = _union_spans(spans, ["doc_id", "shingle"])
        postings = with_columns(
            find_postings(index, lookups, shard), start="low", end="high"
        )
    else:
        partners_expr = "array_distinct(flatten(collect_list(partners.shingle)))"
        queries = _union_spans(spans, ["doc_id", "shingle"], partners=partners_expr)
        queries = with_columns(queries, partner="explode(partners)")
        join_keys = ["shingle", "partner"]
        postings = find_paired_postings(index, shared_shingles, lookups, shard, radius)
        postings = _union_spans(
            with_columns(postings, start="low", end="high"), ["doc_id", *join_keys]
        )
    sources = postings.selectExpr(
        *join_keys, *(f"{name} AS source_{name}" for name in _PASSAGE_COLUMNS[:3])
    )
    return queries.join(sources, join_keys).filter("source_doc_id < doc_id")


def _find_maximal_passages(
    links: DataFrame, texts: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return the verified passages for ``links``, excluding any contained in another passage."""
    candidates = materialize_table(
        _merge_overlapping(links, ["doc_id", "source_doc_id"]), "candidates"
    )
    doc_ids = candidates.selectExpr(
        "explode(array(doc_id, source_doc_id)) AS doc_id"
    ).distinct()
    candidate_texts = texts.join(
        broadcast_if_small(materialize_table(doc_ids, "involved")),
        "doc_id",
        "left_semi",
    )
    excerpts = _with_excerpts(candidates, candidate_texts)
    verified = map_record_batches(
        excerpts, partial(_verify_candidates, settings), _VERIFIED_SCHEMA
    )
    similar = verified.filter("similarity IS NOT NULL").select(
        *_PASSAGE_COLUMNS, "text_hash"
    )
    order_by = (
        "start, end DESC, source_doc_id, source_start, source_end, similarity DESC"
    )
    with_max_end = with_columns(similar, reach=_max_preceding_end(_TEXT_KEYS, order_by))
    return with_max_end.filter("reach IS NULL OR end > reach").drop("reach")


def _with_excerpts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each candidate's ``text`` and ``source_text`` excerpts and their full-text hashes.

    Texts are joined in blocks, so a short excerpt does not incur the cost of its whole document.
    The join is salted to replicate heavily referenced blocks across tasks.
    """
    split_expr = f"regexp_extract_all(text, '(?s).{{1,{_BLOCK_CHARS}}}', 0)"
    blocks_expr = f"IF(octet_length(text) > {_BLOCK_CHARS}, {split_expr}, array(text))"
    blocks = texts.selectExpr(
        "doc_id AS owner", "text_hash", f"posexplode({blocks_expr}) AS (block, text)"
    )
    unpivot_expr = "stack(2, false, doc_id, start, end, true, source_doc_id, source_start, source_end)"
    requests = with_columns(
        candidates.selectExpr("*", f"{unpivot_expr} AS (is_source, owner, low, high)"),
        block=f"explode(sequence(int(low DIV {_BLOCK_CHARS}), int((high - 1) DIV {_BLOCK_CHARS})))",
    )
    offset_expr = f"block * {_BLOCK_CHARS}"
    piece_expr = f"substring(left(text, high - {offset_expr}), greatest(low - {offset_expr}, 0) + 1) AS piece"
    excerpts = aggregate(
        join_salted(requests, blocks, ["owner", "block"]),
        candidates.columns,
        pieces=f"sort_array(collect_set(struct(is_source, text_hash, block, {piece_expr})))",
    )
    # If several texts share an id, emit one excerpt per text.
    for prefix, is_source in (("", False), ("source_", True)):
        side_expr = f"filter(pieces, part -> part.is_source = {is_source})"
        hash_col = f"{prefix}text_hash"
        text_col = f"{prefix}text"
        excerpts = with_columns(
            excerpts, **{hash_col: f"explode(array_distinct({side_expr}.text_hash))"}
        )
        text_expr = f"array_join(filter({side_expr}, part -> part.text_hash = {hash_col}).piece, '')"
        excerpts = with_columns(excerpts, **{text_col: text_expr})
    return excerpts.drop("pieces")


class _Excerpts(Shingles):
    """Shingled excerpts for the target or source side of a candidate batch, chosen by ``prefix``."""

    def __init__(
        self, candidates: pa.RecordBatch, prefix: str, settings: PassageSettings
    ) -> None:
        super().__init__(candidates[f"{prefix}text"], settings.shingle_words)
        self._ids = {
            name: candidates[prefix + name] for name in ("doc_id", "text_hash")
        }
        self._origins = candidates[f"{prefix}start"].to_numpy()
        self._length = settings.length
        self.subsequences = subsequence_starts(self.tokens, self._length)
        self._contents = window_hashes(self.tokens.values, self._length)
        salts = mix64(self.owners.view(np.uint64))
        self.token_keys = self.tokens.values + salts
        self.content_keys = self._contents[self.subsequences] + salts[self.subsequences]

    def locate(self, first: np.ndarray, last: np.ndarray) -> dict:
        """Return the document keys and character span of each ``first`` to ``last`` token range."""
        rows = self.owners[first]
        offsets = self._origins[rows]
        ids = {name: column.take(rows) for name, column in self._ids.items()}
        return ids | {
            "start": offsets + self.starts[first],
            "end": offsets + self.ends[last],
        }

    def by_content(self, starts: np.ndarray, is_unmatched: np.ndarray) -> dict:
        """Return subsequences with 128-bit content hashes; ``is_open`` marks those needing a source."""
        checksums = window_hashes(~self.tokens.values, self._length)
        return self.locate(starts, starts + self._length - 1) | {
            "signature": self._contents[starts].view(np.int64),
            "checksum": checksums[starts].view(np.int64),
            "is_open": is_unmatched,
        }


def _verify_candidates(
    settings: PassageSettings, candidates: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the verified passages and the remaining subsequences to match by content hash."""
    target, source = (
        _Excerpts(candidates, prefix, settings) for prefix in ("", "source_")
    )
    is_cross_doc = np.asarray(
        pc.not_equal(candidates["doc_id"], candidates["source_doc_id"])
    )
    bounds, similarity = _find_similar_spans(target, source, is_cross_doc, settings)
    passages = {
        f"source_{name}": value for name, value in source.locate(*bounds[2:]).items()
    }
    passages |= target.locate(*bounds[:2]) | {"similarity": similarity}

    is_unmatched = np.ones(len(target.owners), dtype=bool)
    is_unmatched[
        concat_ranges(bounds[0], bounds[1] - bounds[0] + 2 - settings.length)
    ] = False
    is_unmatched = is_unmatched[target.subsequences]
    match_idx = (
        pc.index_in(target.content_keys, pa.array(source.content_keys))
        .fill_null(-1)
        .to_numpy()
    )
    is_remaining = is_unmatched | (match_idx < 0)
    source_starts = source.subsequences[match_idx[is_unmatched & (match_idx >= 0)]]
    outputs = (
        passages,
        target.by_content(
            target.subsequences[is_remaining], is_unmatched[is_remaining]
        ),
        source.by_content(source_starts, np.zeros(len(source_starts), dtype=bool)),
    )
    return pa.concat_batches(list(map(_to_verified_batch, outputs)))


def _to_verified_batch(columns: dict) -> pa.RecordBatch:
    null_column = pa.nulls(len(columns["doc_id"]))
    all_columns = {
        name: columns.get(name, null_column) for name in _VERIFIED_SCHEMA.names
    }
    return pa.record_batch(all_columns).cast(_VERIFIED_SCHEMA)


def _find_similar_spans(
    target: _Excerpts,
    source: _Excerpts,
    is_cross_doc: np.ndarray,
    settings: PassageSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the inclusive token bounds of each passage and its source, and their similarity.

    A span is a maximal range in which every subsequence shares enough shingles with the source,
    trimmed to start and end on a shared shingle. A span below the similarity threshold is split
    into the pieces that meet it.
    """
    length = settings.length
    min_similarity = settings.min_similarity
    ids = (
        pa.array(np.append(source.token_keys, target.token_keys))
        .dictionary_encode()
        .indices
    )
    ids = ids.to_numpy()
    source_size = len(source.owners)
    first_pos = np.full(len(ids), source_size)
    last_pos = np.full(len(ids), -1)
    np.minimum.at(first_pos, ids[:source_size], np.arange(source_size))
    np.maximum.at(last_pos, ids[:source_size], np.arange(source_size))
    first_pos = first_pos[ids[source_size:]]
    last_pos = last_pos[ids[source_size:]]

    is_shared = (last_pos >= 0) & is_cross_doc[target.owners]
    shared_cumsum = offsets_of(is_shared)
    shared_counts = (
        shared_cumsum[target.subsequences + length] - shared_cumsum[target.subsequences]
    )
    min_shared = min_shared_tokens(length, min_similarity)
    is_covered = coverage_mask(
        target.subsequences[shared_counts >= min_shared], length, len(is_shared)
    )
    matched_pos = np.flatnonzero(is_covered & is_shared)
    group_starts = run_starts(
        np.cumsum(~is_covered)[matched_pos], target.owners[matched_pos]
    )
    bounds = np.array(
        [
            np.minimum.reduceat(matched_pos, group_starts),
            np.maximum.reduceat(matched_pos, group_starts),
            np.minimum.reduceat(first_pos[matched_pos], group_starts),
            np.maximum.reduceat(last_pos[matched_pos], group_starts),
        ]
    )

    lengths = (bounds[1::2] - bounds[::2] + 1).T
    starts = np.column_stack([bounds[0] + source_size, bounds[2]])
    span_tokens = RaggedArray(
        ids[concat_ranges(starts.ravel(), lengths.ravel())], offsets_of(lengths.ravel())
    )
    set_size_sums = np.bincount(span_tokens.frequencies()[0] // 2)
    union_sizes = np.bincount(
        RaggedArray(span_tokens.values, span_tokens.offsets[::2]).frequencies()[0]
    )
    similarity = (set_size_sums - union_sizes) / union_sizes
    is_valid = (similarity >= min_similarity) & (lengths >= length).all(axis=1)
    spans_to_split = bounds[:2, ~is_valid & (lengths[:, 0] >= length)]
    pieces, similarities = _split_into_passages(
        target, source, spans_to_split, settings
    )
    return np.hstack([bounds[:, is_valid], pieces]), np.append(
        similarity[is_valid], similarities
    )


def _split_into_passages(
    target: _Excerpts,
    source: _Excerpts,
    token_spans: np.ndarray,
    settings: PassageSettings,
) -> tuple[np.ndarray, list[float]]:
    """Return the bounds and similarities of the passages within the given token spans."""
    bounds, similarities = [], []
    for row, spans in groupby(token_spans.T, key=lambda span: target.owners[span[0]]):
        source_start, source_end = source.tokens.offsets[row : row + 2]
        source_tokens = source.tokens.values[source_start:source_end].tolist()
        matcher = SourceMatcher(source_tokens, settings.length, settings.min_similarity)
        for first, last in spans:
            target_tokens = target.tokens.values[first : last + 1].tolist()
            for piece, similarity in matcher.pieces_of(target_tokens):
                bounds.append(np.add(piece, (first, first, source_start, source_start)))
                similarities.append(similarity)
    return np.array(bounds, dtype=np.int64).reshape(-1, 4).T, similarities
