"""Test the jobs that export full text and token IDs. All identifiers are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from channelbook.cli import discover_jobs, main
from channelbook.errors import InputError
from channelbook.llm import exports
from channelbook.llm.bpe import BYTE_BPE_FILE
from channelbook.llm.corpus import read_table, table_path, resolve_vocabulary_path
from tests.llm.documents import (
    PROSE,
    generate_text,
    collect_sorted_by_id,
    make_corpus,
    make_corpus_from_texts,
)
from tests.support import table


@pytest.fixture(scope="module")
def byte_library():
    return Tokenizer.from_file(str(resolve_vocabulary_path(BYTE_BPE_FILE)))


def test_sample_token_ids_match_reference(spark, sample_dir, byte_library):
    texts = [doc.text for doc in collect_sorted_by_id(read_table(spark, sample_dir))]
    expected = [encoding.ids for encoding in byte_library.encode_batch(texts)]
    assert [
        row.ids for row in collect_sorted_by_id(exports.token_ids(spark, sample_dir))
    ] == expected


def test_cli_training_windows_decode_to_original_corpus(spark, byte_library, tmp_path):
    texts = [PROSE, "Tabs\tand  CASE\n\nstay 漢字 ", None, generate_text(300, 4)]
    make_corpus_from_texts(spark, texts).write.parquet(table_path(tmp_path))
    path_args = ["--input", str(tmp_path), "--output", str(tmp_path)]
    argv = ["training_windows", "--window", "50", *path_args]
    assert main(argv, discover_jobs(exports), "channelbook.llm") == 0
    windows = sorted(read_table(spark, tmp_path, "training_windows").collect())
    ids = np.frombuffer(b"".join(row.ids for row in windows), "<u4")
    unpadded_length = sum(sum(row.piece_lengths) for row in windows)
    decoded_text = byte_library.decode(
        ids[:unpadded_length].tolist(), skip_special_tokens=False
    )
    assert sorted(decoded_text.split("<|endoftext|>")[:-1]) == sorted(
        text or "" for text in texts
    )


def test_training_windows_respect_mixture_weights(spark, byte_library, tmp_path):
    rows = [(1, " cat" * 100, "en", "books"), (2, " dog" * 100, "en", "web")]
    make_corpus(spark, rows).write.parquet(table_path(tmp_path))
    first_window = min(
        exports.training_windows(spark, tmp_path, 8, "books=1, web=3").collect()
    )
    assert (
        byte_library.decode(np.frombuffer(first_window.ids, "<u4").tolist())
        == " cat" * 2 + " dog" * 6
    )


@pytest.mark.parametrize(
    "options",
    [
        {"mixture": "web"},
        {"mixture": "web=x"},
        {"mixture": "web=nan"},
        {"end_token": ""},
    ],
)
def test_rejects_invalid_options(spark, sample_dir, options):
    with pytest.raises(InputError):
        exports.training_windows(spark, sample_dir, **options)


def test_redacts_pii_type_learned_from_seed_directory(spark, tmp_path):
    texts = [f"Customer no. C-{n:05d} wrote" for n in range(12)]
    make_corpus_from_texts(spark, texts).write.parquet(table_path(tmp_path))
    seed_rows = [(f"C-{n:05d}", "customer") for n in range(9)]
    table(spark, "value string, kind string", seed_rows).write.parquet(
        table_path(tmp_path, "seeds")
    )
    redacted_rows = exports.redacted_documents(spark, tmp_path, str(tmp_path)).collect()
    assert [row.text for row in redacted_rows] == ["Customer no. [CUSTOMER] wrote"] * 12


def test_trims_duplicate_passages_with_custom_min_words(spark, tmp_path):
    shared_passage = generate_text(25, 1)
    make_corpus_from_texts(
        spark, [f"first {shared_passage}", f"{shared_passage} second"]
    ).write.parquet(table_path(tmp_path))
    trimmed_rows = collect_sorted_by_id(
        exports.trimmed_documents(spark, tmp_path, min_words=20)
    )
    assert [row.text for row in trimmed_rows] == [f"first {shared_passage}", " second"]
