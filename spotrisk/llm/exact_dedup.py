"""Exact deduplication that avoids shuffling the largest duplicate groups.

A Misra-Gries sketch identifies candidate hot digests. These are counted exactly, and the canonical row of each is
broadcast so that its duplicates are resolved map-side. All other digests have small groups and are shuffled as
usual.

Texts are compared after collapsing each run of whitespace to one space; null is treated as empty. Exactly one row
per duplicate group is kept, even if rows are fully identical: one with the smallest id, with null ids ordered
last. Texts are hashed without truncation, and empty input produces an empty result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotrisk.llm import corpus
from spotrisk.llm.frequent import frequent_values
from spotrisk.session import staged

MAX_HOT_DIGESTS = 4096


def find_exact_duplicates(
    docs: DataFrame, heavy_digests: int = MAX_HOT_DIGESTS
) -> DataFrame:
    """Return each row's ``doc_id``, canonical ``keep_id``, ``group_size``, ``kept`` flag and SHA-256 ``digest``.

    At most ``heavy_digests`` canonical rows are broadcast, and no shuffled group exceeds 2/``heavy_digests`` of the
    rows. Only ``doc_id`` and ``text`` are read.
    """
    digests = staged(
        docs.select(
            corpus.doc_id(),
            _text_digest(),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    digests = digests.withColumn(
        "claim", F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "serial")
    )
    hot_winners = F.broadcast(heavy_winners(digests, heavy_digests))

    digest_window = Window.partitionBy("digest")
    hot_rows = digests.join(hot_winners, "digest")
    cold_rows = digests.join(hot_winners, "digest", "left_anti").withColumns(
        {
            "winner": F.min("claim").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    is_kept = F.col("claim") == F.col("winner")
    return hot_rows.unionByName(cold_rows).select(
        "doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        is_kept.alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, heavy_digests: int = MAX_HOT_DIGESTS
) -> DataFrame:
    """Return the deduplicated rows with all columns. Duplicates of hot digests are filtered before the shuffle."""
    sort_key = corpus.document_sort_key(corpus.document_key()).alias("claim")
    rows = corpus.pack_rows(
        docs, F.struct(_text_digest(), sort_key).alias("key")
    ).select("key.*", "row")
    hot_winners = F.broadcast(
        heavy_winners(staged(docs.select(_text_digest(), sort_key)), heavy_digests)
    )
    candidates = rows.join(hot_winners, "digest", "left").filter(
        F.isnull("winner") | (F.col("winner") == F.col("claim"))
    )
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("claim"))
    return corpus.unpack_rows(
        candidates.withColumn("place", row_number).filter("place = 1")
    )


def heavy_winners(digests: DataFrame, limit: int) -> DataFrame:
    """Return the minimum ``claim`` as ``winner``, and the ``group_size``, of each hot digest.

    A digest is hot if an exact count confirms that it occurs in more than 1/``limit`` of the rows.
    """
    digest_hash = F.xxhash64("digest")
    candidates = F.broadcast(frequent_values(digests, digest_hash, limit))
    exact_counts = (
        digests.join(candidates, digest_hash == F.col("candidate"), "left_semi")
        .groupBy("digest")
        .agg(F.min("claim").alias("winner"), F.count("*").alias("group_size"))
    )
    return staged(
        exact_counts.filter(F.col("group_size") > max(digests.count() / limit, 1))
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(corpus.collapse_whitespace(corpus.text()), 256)).alias(
        "digest"
    )
