"""Test speculative BPE against the ``tokenizers`` library."""

import hashlib
import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from channelbook.errors import InputError
from channelbook.llm import bpe, jobs
from channelbook.llm.corpus import read_table, resolve_vocabulary_path
from channelbook.llm.vocabularies import read_vocabulary
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    PROSE,
    generate_text,
    collect_sorted_by_id,
    make_corpus_from_texts,
)
from tests.support import physical_plan, table

FRAGMENTS = [
    *"aeinst!.'1 \n",
    "'s",
    "'ll",
    "é",
    "e\u0301",
    "İ",
    "Σ",
    "ß",
    "\u00a0",
    "\x85",
    "\x1c",
]
FRAGMENTS += ["½", "漢", "😀", "\u1100", "\u1161"]
FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>", "<|start", "oftext|>"]
FRAGMENTS += ["  ", "\t", "\r\n", "\u2003", "\u3000", " the", "The"]


@pytest.fixture(scope="module", params=[bpe.WORD_BPE_FILE, bpe.BYTE_BPE_FILE])
def either_kind(request):
    """A word or byte BPE vocabulary and a reference tokenizer loaded from the same file."""
    path = resolve_vocabulary_path(request.param)
    return read_vocabulary(path), Tokenizer.from_file(str(path))


def encode_locally(vocabulary, texts):
    (tokens,) = vocabulary.encode_slices(iter([pa.array(texts, pa.string())]))
    return tokens.to_arrow().to_pylist()


def expected_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_encode_matches_reference_for_arbitrary_text(either_kind, texts):
    vocabulary, tokenizer = either_kind
    assert encode_locally(vocabulary, texts) == expected_ids(tokenizer, texts)


def test_latin_character_classification_matches_reference(either_kind):
    vocabulary, tokenizer = either_kind
    texts = [
        f"a{char}b {char}{char} 1{char}! '{char}" for char in map(chr, range(0x400))
    ]
    assert encode_locally(vocabulary, texts) == expected_ids(tokenizer, texts)


def test_tied_merges_and_very_long_words(either_kind):
    vocabulary, tokenizer = either_kind
    texts = [
        unit * count for unit in ("a", "!", "ha", "😂", "-") for count in range(1, 80)
    ]
    texts += [generate_text(5000, 2).replace(" ", ""), "o" * 30_001]
    assert encode_locally(vocabulary, texts) == expected_ids(tokenizer, texts)


def test_verification_rejects_exactly_the_incorrect_proposals(vocabulary, library):
    words = sorted(
        set(generate_text(3000, 3).split() + PROSE.lower().replace("'", "").split())
    )
    words = [word.strip(".,") for word in words]
    proposals = vocabulary.merges.propose(vocabulary.merges.symbols(pa.array(words)))
    pairs = zip(
        proposals.to_arrow().to_pylist(), expected_ids(library, words), strict=True
    )
    mismatch_indices = np.flatnonzero(
        [proposed != expected for proposed, expected in pairs]
    )
    assert 0 < len(mismatch_indices) < len(words)
    assert (
        vocabulary.merges.failing_words(proposals).tolist() == mismatch_indices.tolist()
    )


def test_encode_and_decode_match_reference_for_edge_case_rows(odd_docs, either_kind):
    vocabulary, tokenizer = either_kind
    encoded_df = bpe.encode(odd_docs, vocabulary)
    rows = collect_sorted_by_id(
        encoded_df.withColumn("text", bpe.decode("ids", vocabulary))
    )
    ids = expected_ids(tokenizer, [row[1] for row in EDGE_CASE_ROWS])
    assert [row.ids for row in rows] == ids
    assert [row.text for row in rows] == tokenizer.decode_batch(
        ids, skip_special_tokens=False
    )
    assert collect_sorted_by_id(bpe.encode_and_decode(odd_docs, vocabulary)) == rows
    assert "Exchange" not in physical_plan(encoded_df)


def test_readable_text_encodes_to_the_same_ids(spark, vocabulary):
    encoded_df = bpe.encode(
        make_corpus_from_texts(spark, ["It's  CAFÉ-time, 漢字!<|endoftext|>42"]),
        vocabulary,
    )
    decoded_df = encoded_df.withColumn(
        "text", bpe.decode("ids", vocabulary, readable=True)
    )
    assert decoded_df.first().text == "it 's café - time , 漢字 ! <|endoftext|> 4 2"
    assert bpe.encode(decoded_df, vocabulary).first().ids == encoded_df.first().ids


def test_byte_vocabulary_round_trip_is_lossless(odd_docs):
    rows = collect_sorted_by_id(
        bpe.encode_and_decode(odd_docs, bpe.load_byte_vocabulary())
    )
    assert [row.decoded for row in rows] == [row[1] or "" for row in EDGE_CASE_ROWS]


def test_decode_matches_reference_for_partial_characters(spark, either_kind):
    vocabulary, tokenizer = either_kind
    (ids,) = expected_ids(tokenizer, ["漢字 😀 Ω"])
    id_slices = [
        ids[start:end]
        for start in range(len(ids))
        for end in range(start, len(ids) + 1)
    ]
    decoded_df = table(spark, "ids array<int>", zip(id_slices)).select(
        bpe.decode("ids", vocabulary)
    )
    assert [text for (text,) in decoded_df.collect()] == tokenizer.decode_batch(
        id_slices
    )


def test_encodes_slice_of_empty_texts(either_kind):
    assert encode_locally(either_kind[0], ["", ""]) == [[], []]


def test_decoding_skips_null_and_unknown_ids(spark, vocabulary):
    ids_df = table(
        spark, "ids array<int>", [(None,), ([0, None, 10**6, -1, 1],), ([],)]
    )
    assert [
        text for (text,) in ids_df.select(bpe.decode("ids", vocabulary)).collect()
    ] == [
        "",
        '! "',
        "",
    ]


def test_empty_table(no_docs, vocabulary):
    assert (
        bpe.encode(no_docs, vocabulary).select(bpe.decode("ids", vocabulary)).collect()
        == []
    )


@pytest.mark.parametrize(
    "change",
    [
        {"normalizer": {"type": "NFKC"}},
        {"pre_tokenizer": {"type": "Whitespace"}},
        {"model": {"type": "WordPiece"}},
        {"added_tokens": [{"id": 50256, "content": "<mask>", "lstrip": True}]},
    ],
)
def test_rejects_unsupported_vocabulary(tmp_path, change):
    spec = json.loads(
        resolve_vocabulary_path(bpe.BYTE_BPE_FILE).read_text(encoding="utf-8")
    )
    (path := tmp_path / "changed.json").write_text(json.dumps(spec | change))
    with pytest.raises(InputError, match="neither"):
        read_vocabulary(path)


def test_missing_vocabulary_error_mentions_tokenizer_dir(tmp_path):
    with pytest.raises(InputError, match="TOKENIZER_DIR"):
        bpe.load_word_vocabulary(str(tmp_path))


def test_sample_token_digests_match_reference(spark, sample_dir, library):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs = collect_sorted_by_id(read_table(spark, sample_dir))
    expected = [
        (
            doc.doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(library.decode(ids, False)),
        )
        for doc, ids in zip(
            docs, expected_ids(library, [doc.text for doc in docs]), strict=True
        )
    ]
    assert collect_sorted_by_id(jobs.token_digests(spark, sample_dir)) == expected
