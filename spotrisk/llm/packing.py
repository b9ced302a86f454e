"""Packing by power-of-two decomposition (Pouransari et al., 2024).

A document's tokens are cut into pieces of the longest length and then one piece for each binary digit of the
rest. Every piece is a training sequence of its own, so none is padded and none crosses documents. Sequences of
one length form a bucket, from which a trainer draws batches with a constant number of tokens.

A null or empty text is the end token alone. Every row is packed, also a repeated one or one without an id, and
texts of any length are packed whole. Other columns are not read, and an empty table gives an empty result.
"""

import os
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spotrisk.llm import corpus
from spotrisk.llm.batches import Ragged, map_text_batches, map_words, split_batches

PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
BATCH_BYTES = 4 << 20
REMEMBERED_BYTES = 64 << 20
ENCODE_BATCH_SIZE = 4096
# A call of the tokenizer costs as much per text as per word, so plain words are encoded in lines of this many.
WORDS_PER_LINE = 128
# Each bucket is numbered in this many separate lanes, so that its size does not matter to any task.
NUM_HASH_BUCKETS = 1 << 16
# A sequence id holds the bucket above this many bits.
POSITION_BITS = 48


@dataclass(frozen=True)
class Vocabulary:
    """A file of the ``tokenizers`` library, which only the submitting machine needs, and the id that ends a text.

    Set ``by_words`` for a BPE with word ends that ignores blanks and case and ends a word before punctuation.
    Each task then encodes a distinct word only once, which gives the same ids several times faster.
    """

    path: str
    end_id: int
    by_words: bool = False


def pack(
    docs: DataFrame, vocabulary: Vocabulary, max_length: int = 4096, seed: int = 0
) -> DataFrame:
    """The pieces of :func:`decompose`, numbered by :func:`into_buckets`."""
    return assign_length_buckets(decompose(docs, vocabulary, max_length), seed)


def decompose(
    docs: DataFrame, vocabulary: Vocabulary, max_length: int = 4096
) -> DataFrame:
    """One row per piece, with the columns of ``PIECES``. ``ids`` are little-endian unsigned 32-bit numbers."""
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}.")
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(vocabulary.path).read_text(encoding="utf-8")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches(batches, BATCH_BYTES):
            encoder = encoder or (_WordEncoder if vocabulary.by_words else _Encoder)(
                definition.value
            )
            yield _split_into_pieces(
                batch["doc_id"],
                encoder.encode(batch["text"]).padded(1, vocabulary.end_id),
                max_length,
            )

    return map_text_batches(
        docs.select(corpus.doc_id(), corpus.text().alias("text")), cut, PIECES_SCHEMA
    )


def assign_length_buckets(pieces: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``bucket``, the binary logarithm of the length, and a unique ``sequence_id``.

    In the order of their ids, the sequences come bucket by bucket and each bucket is shuffled. The ids have holes,
    and do not depend on how the input is partitioned.
    """
    bucket = F.bit_count(F.col("length") - 1)
    lane = F.pmod(F.xxhash64(F.lit(seed), *pieces.columns), F.lit(NUM_HASH_BUCKETS))
    rank = (
        F.row_number()
        .over(Window.partitionBy("bucket", "lane").orderBy(*pieces.columns))
        .cast("bigint")
        - 1
    )
    sequence_id = (
        F.shiftleft(F.col("bucket").cast("bigint"), POSITION_BITS)
        + rank * NUM_HASH_BUCKETS
        + F.col("lane")
    )
    return (
        pieces.withColumns({"bucket": bucket, "lane": lane})
        .withColumn("sequence_id", sequence_id)
        .drop("lane")
    )


def write_buckets(sequences: DataFrame, folder: str) -> None:
    """Write the result of :func:`pack` to a new ``folder``, with one subfolder per bucket."""
    sequences.write.partitionBy("bucket").parquet(folder)


class _Encoder:
    def __init__(self, definition: str):
        # A task has one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> Ragged:
        values, lengths = [np.empty(0, np.uint32)], []
        for start in range(0, len(texts), ENCODE_BATCH_SIZE):
            some = texts.slice(start, ENCODE_BATCH_SIZE).to_pylist()
            ids = [
                each.ids
                for each in self.tokenizer.encode_batch_fast(
                    some, add_special_tokens=False
                )
            ]
            values.append(np.fromiter(chain.from_iterable(ids), np.uint32))
            lengths += map(len, ids)
        return Ragged.of(np.concatenate(values), np.array(lengths, np.int64))


class _WordEncoder:
    """Encodes texts word by word, with a bounded memory of the words that it has seen."""

    def __init__(self, definition: str):
        self.encoder = _Encoder(definition)
        tokens = self.encoder.tokenizer.get_vocab()
        word_end = self.encoder.tokenizer.model.end_of_word_suffix
        self.ends_word = np.zeros(max(tokens.values()) + 1, bool)
        self.ends_word[
            [number for token, number in tokens.items() if token.endswith(word_end)]
        ] = True
        self._forget()

    def encode(self, texts: pa.Array) -> Ragged:
        return map_words(texts, self._ids_of)

    def _ids_of(self, words: pa.Array) -> pa.LargeListArray:
        parts = _split_trailing_punctuation(words).dictionary_encode()
        ids = self._recall(parts.dictionary).take(parts.indices)
        return pa.LargeListArray.from_arrays(ids.offsets.to_numpy()[::2], ids.values)

    def _recall(self, words: pa.Array) -> pa.LargeListArray:
        if self.words.nbytes + self.ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        places = (
            pc.index_in(words, value_set=self.words).fill_null(-1).to_numpy().copy()
        )
        is_new = places < 0
        is_plain = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        for chosen, encode in (
            (is_new & is_plain, self._encode_plain),
            (is_new & ~is_plain, self.encoder.encode),
        ):
            new = words.filter(chosen)
            places[chosen] = len(self.words) + np.arange(len(new))
            self.words = pa.concat_arrays([self.words, new])
            self.ids = pa.concat_arrays([self.ids, encode(new).to_arrow()])
        return self.ids.take(places)

    def _encode_plain(self, words: pa.Array) -> Ragged:
        """Every word of letters has a word end. Unless some have several, those tell their ids apart."""
        lines = pa.LargeListArray.from_arrays(
            [*range(0, len(words), WORDS_PER_LINE), len(words)], words
        )
        ids = self.encoder.encode(
            pc.binary_join(lines, pa.scalar(" ", words.type))
        ).values
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        return (
            Ragged(ids, np.concatenate([[0], ends]))
            if len(ends) == len(words)
            else self.encoder.encode(words)
        )

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_list(pa.uint32())
        )


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Two strings per word: its letters in lower case and the punctuation after them, or else itself and ``""``."""
    stems = pc.ascii_rtrim(words, string.punctuation)
    sizes = pc.binary_length(words).to_numpy()
    cuts = np.where(pc.utf8_is_alpha(stems), pc.binary_length(stems), sizes)
    bounds = np.concatenate(
        [[0], np.column_stack([cuts, sizes - cuts]).cumsum(dtype=np.int64)]
    )
    parts = pa.LargeStringArray.from_buffers(
        2 * len(words), pa.py_buffer(bounds), words.buffers()[2]
    )
    return pc.if_else(pc.utf8_is_alpha(parts), pc.ascii_lower(parts), parts)


def _split_into_pieces(
    doc_ids: pa.Array, ids: Ragged, max_length: int
) -> pa.RecordBatch:
    """The pieces lie one after another in ``ids``, so cutting only computes their bounds."""
    sizes = max_length >> np.arange(max_length.bit_length())
    counts = ids.lengths[:, None] // sizes
    counts[:, 1:] %= 2
    lengths = np.repeat(np.tile(sizes, len(counts)), counts.ravel())
    owners = np.repeat(np.arange(len(counts)), counts.sum(axis=1))
    pieces = Ragged.of(ids.values.astype("<u4", copy=False), lengths)
    buffers = [
        None,
        pa.array(4 * pieces.bounds, pa.int32()).buffers()[1],
        pa.py_buffer(pieces.values),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(owners),
            "start": pieces.bounds[:-1] - ids.bounds[owners],
            "length": lengths,
            "doc_tokens": ids.lengths[owners],
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
    )
