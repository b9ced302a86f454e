"""Tests that packed pieces reassemble into the token IDs produced by the tokenizer."""

import os
import zlib
from dataclasses import replace

import numpy as np
import pytest
from tokenizers import Tokenizer

from spotrisk.llm import packing, queries
from tests.comparison import assert_rows_equal
from tests.llm.samples import (
    edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)

TOKENIZER_EDGE_CASES = [
    "it 's it's I'LL 'll",
    "ΟΔΟΣ ΟΔΟΣ. İ ß",
    "e ́ é ᄀ ᅡ",
    "a<|endoftext|>b <|startoftext|>",
    "12 3.5!? ...",
]
TOKENIZER_EDGE_CASES += [
    "<|ENDOFTEXT|> Dogs' İstanbul, Éé?! a\u00a0b \u00a0 ǅ ªº 漢字。"
]


def expected_pieces(rows, vocabulary, max_length):
    tokenizer = Tokenizer.from_file(vocabulary.path)
    for doc_id, text, *_ in rows:
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            vocabulary.end_id,
        ]
        start = 0
        while start < len(ids):
            length = min(max_length, 1 << (len(ids) - start).bit_length() - 1)
            yield doc_id, start, length, len(ids), np.array(
                ids[start : start + length], "<u4"
            ).tobytes()
            start += length


def test_pieces_cover_each_token_once_and_have_unique_sequence_ids(
    spark, sample_rows, folder_of
):
    rows = [*sample_rows, *edge_case_rows(), *enumerate(TOKENIZER_EDGE_CASES, 10_000)]
    actual = queries.packed_pieces(spark, folder_of(rows)).collect()
    pieces = expected_pieces(rows, queries.training_vocabulary(), 4096)
    assert_rows_equal(
        [row[:5] for row in actual],
        [(*span, zlib.crc32(ids), token_count) for *span, token_count, ids in pieces],
    )
    assert len({row.sequence_id for row in actual}) == len(actual)
    assert all(row.offset == 0 and row.length == 2**row.bucket for row in actual)
    lengths = [row.length for row in sorted(actual, key=lambda row: row.sequence_id)]
    assert lengths == sorted(lengths)


def test_whitespace_sensitive_tokenizer_encodes_whole_texts(spark):
    vocabulary = packing.Vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=50256
    )
    rows = list(enumerate([*TOKENIZER_EDGE_CASES, None, "two  spaces\n\nand lines "]))
    assert_rows_equal(
        packing.decompose(table(spark, rows), vocabulary, 4),
        expected_pieces(rows, vocabulary, 4),
    )


def test_word_cache_eviction_does_not_change_token_ids(spark, monkeypatch):
    monkeypatch.setattr(packing, "BATCH_BYTES", 500)
    monkeypatch.setattr(packing, "REMEMBERED_BYTES", 5000)
    rows = [(n, generate_text(n % 9, 40)) for n in range(90)]
    vocabulary = queries.training_vocabulary()
    docs = table(spark, rows)
    assert_rows_equal(
        packing.decompose(docs, vocabulary),
        packing.decompose(docs, replace(vocabulary, by_words=False)),
    )


def test_written_buckets_have_uniform_length_regardless_of_input_layout(
    spark, tmp_path
):
    docs = table(spark, [(n, generate_text(n, n)) for n in range(20)] * 2)
    vocabulary = queries.training_vocabulary()
    sequences = packing.pack(docs, vocabulary, 16)
    packing.write_buckets(
        packing.pack(with_conflicting_columns(docs).repartition(5), vocabulary, 16),
        f"{tmp_path}/out",
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out").select(sequences.columns), sequences
    )
    assert {
        len(row.ids) for row in spark.read.parquet(f"{tmp_path}/out/bucket=3").collect()
    } == {8 * 4}


def test_max_length_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        packing.pack(table(spark, []), queries.training_vocabulary(), 3000)
