"""Pack documents into fixed-length context windows with a target mixture of sources.

Each source is a token queue scheduled by deficit round-robin (Shreedhar and Varghese, 1995). In
each round, a queue is credited its share of one window, emits as many whole tokens as its credit
covers and carries the remainder (its deficit) into the next round. The output is split into windows.

Documents can be split at any token, so a queue's credit after any number of rounds has a closed
form. Each task can therefore resume the schedule at any round with exactly the deficits that a
sequential packer would have, which makes the result independent of partitioning.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, xxhash64

from channelbook.errors import InputError, require_at_least
from channelbook.functions.sql import case_when, literal
from channelbook.llm.arrays import (
    RaggedArray,
    offsets_of,
    sequence_indices,
    concat_ranges,
)
from channelbook.llm.corpus import materialize_table
from channelbook.llm.texts import (
    SLICE_ROWS,
    Slices,
    to_struct_array,
    from_bytes,
    slice_bounds,
    transform_texts,
    utf8_bytes,
)
from channelbook.llm.vocabularies import Vocabulary
from channelbook.operators.frames import aggregate, with_columns, window_clause

# Fixed-point scale for credit, so that deficits are exact integers.
CREDIT_PER_TOKEN = 2**16

_BLOCK_TOKENS = 2**15
_MAX_BLOCK_BITS = 18
_SLICE_TOKENS = 2**19
_PIECE_SCHEMA = (
    "doc_id long, source string, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)


class DeficitRoundRobin:
    """A deficit round-robin schedule that can be evaluated at any round.

    The quanta change only when a queue is exhausted and its share is redistributed, so there is at
    most one phase per queue. Queues with weight 0 are served after all others are exhausted.
    """

    def __init__(
        self, totals: Sequence[int], weights: Sequence[float], window: int
    ) -> None:
        self.totals = np.array(totals, dtype=np.int64)
        self.window = window
        required_credit = self.totals * CREDIT_PER_TOKEN
        phases = []
        first_round = 0
        credit = np.zeros_like(required_credit)
        while (is_active := credit < required_credit).any():
            shares = np.where(is_active, weights, 0.0)
            shares = shares if shares.any() else is_active * self.totals
            quanta = np.ceil(shares / shares.sum() * window * CREDIT_PER_TOKEN).astype(
                np.int64
            )
            phases.append((first_round, credit, quanta))
            rounds = (
                -((credit - required_credit)[quanta > 0] // quanta[quanta > 0])
            ).min()
            first_round = first_round + rounds
            credit = credit + rounds * quanta
        phases.append((first_round, credit, np.zeros_like(credit)))
        self._first_round, self._credit, self._quanta = map(
            np.array, zip(*phases, strict=True)
        )

    def sent_before(self, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has emitted before each given round."""
        phase = np.searchsorted(self._first_round, rounds, side="right") - 1
        accrued_credit = (rounds - self._first_round[phase])[:, None] * self._quanta[
            phase
        ]
        return np.minimum(
            (self._credit[phase] + accrued_credit) // CREDIT_PER_TOKEN, self.totals
        )

    def round_of(self, queues: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the round in which each queue emits the token at the given position."""
        required_credit = (positions + 1) * CREDIT_PER_TOKEN
        phase = (self._credit[:, queues] < required_credit).sum(axis=0) - 1
        shortfall = required_credit - self._credit[phase, queues]
        return self._first_round[phase] + (shortfall - 1) // self._quanta[phase, queues]

    def place(self, queues: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple:
        """Split queue spans into pieces; return their span indices, output positions and lengths."""
        first_round = self.round_of(queues, starts)
        num_rounds = self.round_of(queues, ends - 1) - first_round + 1
        span_idx, rounds = sequence_indices(num_rounds), concat_ranges(
            first_round, num_rounds
        )
        before = self.sent_before(rounds)
        after = self.sent_before(rounds + 1)
        queue_idx = np.arange(len(rounds)), queues[span_idx]
        low = np.maximum(before[queue_idx], starts[span_idx])
        high = np.minimum(after[queue_idx], ends[span_idx])
        served_earlier = np.arange(len(self.totals)) < queues[span_idx, None]
        out_start = (
            np.where(served_earlier, after, before).sum(axis=1)
            + low
            - before[queue_idx]
        )
        span_idx, out_start, out_end = (
            column[high > low]
            for column in (span_idx, out_start, out_start + high - low)
        )

        num_windows = (out_end - 1) // self.window - out_start // self.window + 1
        chunk_idx = sequence_indices(num_windows)
        window_start = (
            concat_ranges(out_start // self.window, num_windows) * self.window
        )
        position = np.maximum(out_start[chunk_idx], window_start)
        return (
            span_idx[chunk_idx],
            position,
            np.minimum(out_end[chunk_idx], window_start + self.window) - position,
        )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    window: int = 4096,
    end_id: int = 2,
    weights: Mapping[str | None, float] | None = None,
    max_queues: int = 64,
) -> DataFrame:
    """Tokenize and pack documents, appending ``end_id`` to each, and return one row per piece.

    A piece holds ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``. It is
    placed at ``offset`` in window ``sequence_id``, and ``ids`` stores its tokens as little-endian
    32-bit integers. Only the last window can be partially filled.

    ``weights`` are the target proportions by ``source``. They hold in every window until a source
    is exhausted; unlisted sources are packed last. Without weights, every window follows the corpus
    distribution: the ``max_queues`` largest sources each get a queue and the rest share one.

    Null or blank text produces only ``end_id``. A null source is treated like any other source.
    Duplicate rows and rows with a null id are all packed. Within a queue, documents are ordered by
    a hash of their id and text, which also shuffles them for training.
    """
    require_at_least(1, window=window, max_queues=max_queues)
    weight_values = (weights or {}).values()
    if len(weight_values) > max_queues or not all(
        0 <= weight < math.inf for weight in weight_values
    ):
        raise InputError(
            f"Give at most {max_queues} weights, all finite and none negative"
        )
    id_type = np.dtype("<u2" if max(len(vocabulary) - 1, end_id) < 2**16 else "<u4")
    tokenized = materialize_table(
        _tokenize(docs, vocabulary, end_id, id_type), "tokens"
    )

    sources = list(weights) if weights else _get_largest_sources(tokenized, max_queues)
    queue_cases = (
        (f"source <=> {literal(name)}", str(queue))
        for queue, name in enumerate(sources)
    )
    queued = with_columns(tokenized, queue=case_when(queue_cases, str(len(sources))))
    totals_by_queue = dict(
        aggregate(queued, ["queue"], total="sum(doc_tokens)").collect()
    )
    totals = [totals_by_queue.get(queue, 0) for queue in range(len(sources) + 1)]
    schedule = DeficitRoundRobin(
        totals, [*weights.values(), 0] if weights else totals, window
    )
    return _assign_queue_positions(queued, totals).mapInArrow(
        partial(_split_into_pieces, schedule, id_type), _PIECE_SCHEMA
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each piece's ids so that readers can verify them."""
    trailing_columns = ("doc_tokens", "sequence_id", "offset", "source", "ids")
    return pieces.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", *trailing_columns
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into training rows: ``sequence_id``, ``piece_lengths`` and binary ``ids``.

    A short sequence is padded to the window size unless its length is a power of two.
    """
    parts_expr = "array_sort(collect_list(struct(offset, length, ids)))"
    windows = aggregate(pieces, ["sequence_id"], parts=parts_expr, filled="sum(length)")
    pad_length_expr = f"IF(bit_count(filled) = 1, 0, {window} - filled)"
    padding_expr = (
        f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', int({pad_length_expr})))"
    )
    ids_expr = f"concat(aggregate(parts.ids, X'', (head, part) -> concat(head, part)), {padding_expr})"
    return windows.selectExpr(
        "sequence_id", "parts.length AS piece_lengths", f"{ids_expr} AS ids"
    )


def _tokenize(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, id_type: np.dtype
) -> DataFrame:
    def tokenize_slices(slices: Slices) -> Slices:
        for tokens in vocabulary.encode_slices(slices):
            values = np.insert(
                tokens.values.astype(id_type), tokens.offsets[1:], end_id
            )
            with_eos = RaggedArray(values, offsets_of(tokens.lengths + 1))
            yield to_struct_array(
                {
                    "doc_tokens": with_eos.lengths,
                    "ids": from_bytes(with_eos, pa.binary()),
                }
            )

    return docs.select(
        col("doc_id").cast("long"),
        col("source").cast("string"),
        xxhash64("doc_id", "text").alias("ticket"),
        transform_texts(tokenize_slices, "doc_tokens long, ids binary").alias("tokens"),
    ).select("doc_id", "source", "ticket", "tokens.*")


def _get_largest_sources(tokenized: DataFrame, count: int) -> list[str | None]:
    source_totals = aggregate(tokenized, ["source"], total="sum(doc_tokens)")
    return [
        row.source for row in source_totals.orderBy(desc("total"), "source").take(count)
    ]


def _assign_queue_positions(queued: DataFrame, totals: Sequence[int]) -> DataFrame:
    """Add ``position``, each document's token offset within its queue.

    The running total is computed within each block and then across the block totals. Larger queues
    get more blocks, so a dominant source does not cause partition skew.
    """
    block_bits = [
        min((total // _BLOCK_TOKENS).bit_length(), _MAX_BLOCK_BITS) or 1
        for total in totals
    ]
    shifts = ", ".join(str(64 - bits) for bits in block_bits)
    with_blocks = with_columns(
        queued, block=f"shiftright(ticket, array({shifts})[queue])"
    )
    block_totals = aggregate(with_blocks, ["queue", "block"], total="sum(doc_tokens)")
    block_offset_expr = (
        f"sum(total) {window_clause(['queue'], 'block')} - total AS earlier_blocks"
    )
    block_window = window_clause(
        ["queue", "block"], "ticket, doc_id ROWS UNBOUNDED PRECEDING"
    )
    with_offsets = with_columns(
        with_blocks, earlier_docs=f"sum(doc_tokens) {block_window} - doc_tokens"
    )
    joined = with_offsets.join(
        block_totals.selectExpr("queue", "block", block_offset_expr), ["queue", "block"]
    )
    position_expr = "earlier_blocks + earlier_docs AS position"
    return joined.selectExpr(
        "doc_id", "source", "queue", position_expr, "doc_tokens", "ids"
    )


def _split_into_pieces(
    schedule: DeficitRoundRobin, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_bounds(
            batch["doc_tokens"].to_numpy(), _SLICE_TOKENS, SLICE_ROWS
        ):
            docs = batch[rows]
            sizes = docs["doc_tokens"].to_numpy()
            starts = docs["position"].to_numpy()
            doc_idx, position, length = schedule.place(
                docs["queue"].to_numpy(), starts, starts + sizes
            )
            ids = utf8_bytes(docs["ids"]).values.view(id_type).astype("<u4")
            pieces = RaggedArray(ids, offsets_of(length))
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"].take(doc_idx),
                    "source": docs["source"].take(doc_idx),
                    "start": pieces.offsets[:-1] - offsets_of(sizes)[doc_idx],
                    "length": length,
                    "doc_tokens": sizes[doc_idx],
                    "sequence_id": position // schedule.window,
                    "offset": position % schedule.window,
                    "ids": from_bytes(pieces, pa.binary()),
                }
            )
