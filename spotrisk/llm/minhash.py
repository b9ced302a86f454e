"""Word shingles, MinHash signatures and band keys for a batch of texts, inside a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from spotrisk.llm.batches import Ragged

# An odd multiplier with well-mixed bits: 2^64 over the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: pa.Array) -> pa.LargeListArray:
    """For each word a list with its 64-bit hash; for the empty string an empty list."""
    is_word = pc.binary_length(words).to_numpy() > 0
    spellings = (
        words.filter(is_word).cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    return Ragged.of(
        np.fromiter(map(xxhash.xxh3_64_intdigest, spellings), np.uint64), is_word
    ).to_arrow()


def shingles(words: Ragged, width: int) -> Ragged:
    """A hash of every ``width`` words in a row, in order. A shorter text, even an empty one, is one shingle."""
    words = words.padded(np.maximum(width - words.lengths, 0), 0)
    count = len(words.values) - width + 1
    hashes = words.values[:count] * HASH_MULTIPLIER
    within_text = np.ones(len(words.values), bool)
    for ahead in range(1, width):
        hashes += words.values[ahead : ahead + count]
        hashes *= HASH_MULTIPLIER
        within_text[words.bounds[1:] - ahead] = False
    return Ragged.of(hashes[within_text[:count]], words.lengths - width + 1)


def hash_multipliers(count: int) -> np.ndarray:
    """The same ``count`` random odd 64-bit numbers in every process."""
    return np.array(
        [xxhash.xxh3_64_intdigest(b"", seed) | 1 for seed in range(count)], np.uint64
    )


def signatures(sets: Ragged, multipliers: np.ndarray) -> np.ndarray:
    """For each row, none of them empty, its lowest 32-bit value under the permutation of each multiplier."""
    values = (sets.values >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    lowest = np.empty((len(multipliers), len(sets.lengths)), np.uint32)
    permuted = np.empty_like(values)
    for multiplier, row in zip(multipliers.astype(np.uint32), lowest):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), sets.bounds[:-1], out=row
        )
    return np.ascontiguousarray(lowest.T)


def band_keys(
    signed: np.ndarray, multipliers: np.ndarray, bands: int, rows: int
) -> np.ndarray:
    """One 64-bit key per signature and band of ``rows`` values. Keys of different bands differ."""
    used = bands * rows
    return (
        (signed[:, :used] * multipliers[:used])
        .reshape(len(signed), bands, rows)
        .sum(axis=2)
    )


def collision_probability(similarity: float, bands: int, rows: int) -> float:
    """How likely two sets of this Jaccard similarity are to share a band key."""
    return 1 - (1 - similarity**rows) ** bands
