"""Bloom filtering to drop unmatched rows before a join's shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the bitmap.
WORDS = 1 << 20


def bloom_join(rows: DataFrame, build_side: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key``, optimized for when few ``rows`` have a match. ``build_side`` is read twice."""
    return bloom_filter(rows, build_side, key).join(build_side, key)


def bloom_filter(rows: DataFrame, build_side: DataFrame, key: str) -> DataFrame:
    """Return a superset of the ``rows`` whose ``key`` is in ``build_side``, without shuffling them.

    A bitmap of the build side's key hashes is broadcast, and rows whose bit is not set are dropped map-side.
    The bitmap's size is bounded, so false positives become increasingly common beyond about ten million keys.
    """
    key_hash = F.xxhash64(key)
    word = F.pmod(F.shiftright(key_hash, 6), F.lit(WORDS))
    bit = F.pmod(key_hash, F.lit(64)).cast("int")
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit))
    bitmap = F.broadcast(
        build_side.groupBy(word.alias("sieve_word")).agg(bits.alias("sieve_bits"))
    )
    might_contain = (word == F.col("sieve_word")) & (F.bit_get("sieve_bits", bit) == 1)
    return rows.join(bitmap, might_contain, "left_semi")
