"""Jaccard similarity self-join on word shingles, with Bayesian pruning of candidate pairs.

Implements BayesLSH-Lite (Satuluri and Parthasarathy, 2012) without materialising a row per pair:

1. Compute a MinHash signature for each text, and collapse texts with the same words into one *node*.
2. Nodes that share an LSH band are candidates. Each node is assigned to its largest bucket (its ``home``), which is
   split into *blocks* of bounded size. The nodes through which two blocks share buckets form a *tile*, so each
   candidate pair belongs to exactly one tile, and a large group of near duplicates is spread across many tasks.
3. Within a tile, compare signatures incrementally. A pair is pruned as soon as the posterior probability that it
   meets the threshold falls below the tolerance.
4. Fetch texts only for nodes with remaining pairs, and verify those pairs exactly. Each tile returns the link count
   per node and a spanning forest, whose connected components are the clusters.

Counting links requires every pair in a group, but clustering does not. :func:`drop_near_duplicates` first compares
each block of an oversized bucket with itself and a few *anchor* nodes sampled from that bucket. A large component
found this way is a *family*, whose blocks are then compared only with nodes outside it. The clusters are the same,
and the number of tiles grows linearly with the group size.

Words are not normalised. A text shorter than one shingle is linked only to texts with the same words; null is
treated as empty. Texts are compared without truncation. Identical rows are linked like any other duplicates, and a
row with a null id represents its cluster only if all ids in the cluster are null. Other columns are ignored, and
empty input produces an empty result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotrisk.llm import corpus, minhash
from spotrisk.llm.batches import Ragged, map_text_batches, map_words, split_batches
from spotrisk.llm.components import connected_components
from spotrisk.llm.sieve import bloom_filter, bloom_join
from spotrisk.operators.keyed import union_all
from spotrisk.session import staged

BATCH_BYTES = 1 << 20
# Signature values are truncated to 16 bits. The occasional collision can only prevent a pair from being pruned.
SIGNATURE_DTYPE = np.dtype("<u2")
# Shingle intersections are computed as a product of binary matrices, built in chunks of this many cells.
MAX_MATRIX_CELLS = 1 << 22
TILE_KEYS = ["left_block", "right_block"]
# Anchors per oversized bucket. A single anchor might not be similar to any other node.
NUM_ANCHORS = 4
NO_FAMILY = -1


@dataclass(frozen=True)
class Settings:
    """Join parameters. The default false-negative rate at the threshold is about 1 in 10,000; see ``miss_chance``."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 6
    values_per_step: int = 32
    tolerance: float = 1e-5
    # Approximate limits on nodes and shingles per block. Neither affects the result.
    block_nodes: int = 512
    block_shingles: int = 1 << 19

    @property
    def values(self) -> int:
        return self.bands * self.band_rows

    def least_matches(self) -> dict[int, int]:
        """Map the number of values compared at each step to the minimum matches for a posterior of ``tolerance``.

        Under a uniform prior, P(similarity >= t | m of n match) equals P(Binomial(n + 1, t) <= m).
        """
        steps = [
            *range(self.values_per_step, self.values, self.values_per_step),
            self.values,
        ]
        return {
            n: sum(posterior < self.tolerance for posterior in self._at_most(n + 1))
            for n in steps
        }

    def miss_chance(self) -> float:
        """Return an upper bound on the probability that banding or pruning misses a pair that meets the threshold."""
        prune_prob = sum(
            self._at_most(n)[required - 1]
            for n, required in self.least_matches().items()
            if required
        )
        return (
            1
            - minhash.collision_probability(self.threshold, self.bands, self.band_rows)
            + prune_prob
        )

    def _at_most(self, n: int) -> list[float]:
        t = self.threshold
        return list(
            accumulate(
                math.comb(n, m) * t**m * (1 - t) ** (n - m) for m in range(n + 1)
            )
        )


def find_similarity_clusters(
    docs: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return the cluster assignment for each row of ``docs``, without its text.

    ``n_links`` counts the other rows whose similarity to it meets the threshold, and ``best_similarity`` is the
    highest of those similarities. ``class_id`` is the smallest id in the connected component, and ``leads`` flags
    that representative ``document``.
    """
    return _build_clusters(docs, settings, every_link=True)


def drop_near_duplicates(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Return exactly one row per cluster, with all columns."""
    leaders = staged(
        _build_clusters(docs, settings, every_link=False)
        .filter("leads")
        .select("document")
        .distinct()
    )
    rows = corpus.pack_rows(docs, corpus.document_key()).dropDuplicates(["document"])
    return corpus.unpack_rows(rows.join(leaders, "document"))


def _build_clusters(docs: DataFrame, settings: Settings, every_link: bool) -> DataFrame:
    """Build the output of :func:`find_similarity_clusters`, omitting link statistics unless ``every_link`` is set."""
    texts = docs.select(corpus.document_key(), corpus.text().alias("text"))
    signatures = staged(
        _sign(texts, settings).withColumn("serial", F.monotonically_increasing_id())
    )
    nodes = staged(
        signatures.groupBy("digest", "signature", "shingles").agg(
            F.min("serial").alias("node"),
            F.min(corpus.document_sort_key(F.col("document"))).alias("first"),
            F.count("*").alias("copies"),
        )
    )
    verified_links = _verified_links(nodes, texts, settings, every_link)
    link_stats = verified_links.groupBy("node").agg(
        F.sum("links").alias("links"), F.max("best").alias("best")
    )
    components = connected_components(verified_links.select("node", "neighbour"))
    linked_nodes = staged(
        link_stats.join(components, "node").join(nodes.select("node", "first"), "node")
    )
    # Spark's skew join handling splits a large cluster only if the other side is a table, not an aggregate.
    leaders = staged(
        linked_nodes.groupBy("component").agg(F.min("first").alias("leader"))
    )
    clusters = nodes.join(
        linked_nodes.drop("first").join(leaders, "component"), "node", "left"
    ).select(
        "digest",
        F.coalesce("leader", "first")["document"].alias("leader"),
        (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
        F.when(F.col("copies") > 1, 1.0)
        .otherwise(F.col("best"))
        .alias("best_similarity"),
    )
    assignments = signatures.join(clusters, "digest").select(
        "document",
        "document.doc_id",
        F.col("leader.doc_id").alias("class_id"),
        "n_links",
        "best_similarity",
        (F.col("document") == F.col("leader")).alias("leads"),
    )
    return assignments if every_link else assignments.drop("n_links", "best_similarity")


def _verified_links(
    nodes: DataFrame, texts: DataFrame, settings: Settings, every_link: bool
) -> DataFrame:
    def compare_blocks(candidate_blocks: DataFrame) -> DataFrame:
        candidates = staged(
            _prune(_build_tiles(nodes, staged(candidate_blocks)), settings)
        )
        return staged(
            _verify(
                candidates.join(
                    _fetch_candidate_texts(candidates, nodes, texts), "node"
                ),
                settings,
            )
        )

    entries = _shared_buckets(nodes, settings)
    largest_bucket = F.max(F.struct("count", "bucket"))["bucket"]
    home_buckets = entries.groupBy("node", "shingles").agg(largest_bucket.alias("home"))
    blocks = _assign_blocks(
        home_buckets.withColumn("family", F.lit(NO_FAMILY)), settings
    )
    anchor_links = []
    if not every_link and not (split_blocks := blocks.filter("blocks > 1")).isEmpty():
        anchor_links.append(compare_blocks(_with_anchors(split_blocks, entries)))
        blocks = _assign_blocks(
            _regroup_by_component(blocks, anchor_links[0], settings), settings
        )
    return union_all(
        [*anchor_links, compare_blocks(_find_candidate_blocks(entries, blocks))]
    )


def prune_candidate_pairs(
    signatures: np.ndarray, candidates: np.ndarray, min_matches: dict[int, int]
) -> np.ndarray:
    """Return the adjacency matrix ``candidates`` without pairs whose signatures miss ``min_matches`` at any step."""
    left, right = np.nonzero(candidates)
    matches, start = np.zeros(len(left), np.int64), 0
    for end, required in min_matches.items():
        chunk = signatures[:, start:end]
        matches += np.count_nonzero(chunk[left] == chunk[right], axis=1)
        keep_mask = matches >= required
        left = left[keep_mask]
        right = right[keep_mask]
        matches = matches[keep_mask]
        start = end
    remaining_pairs = np.zeros_like(candidates)
    remaining_pairs[left, right] = True
    return remaining_pairs


def _shingle_texts(texts: pa.Array, settings: Settings) -> Ragged:
    return minhash.shingles(
        map_words(texts, minhash.hash_words), settings.shingle_words
    )


def _sign(texts: DataFrame, settings: Settings) -> DataFrame:
    multipliers = minhash.hash_multipliers(settings.values)

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            shingles = _shingle_texts(batch["text"], settings)
            signatures = (minhash.signatures(shingles, multipliers) >> 1).astype(
                SIGNATURE_DTYPE
            )
            yield pa.record_batch(
                {
                    "document": batch["document"],
                    "digest": [
                        xxhash.xxh3_128_digest(row.tobytes()) for row in shingles.rows()
                    ],
                    "signature": [row.tobytes() for row in signatures],
                    "shingles": shingles.lengths,
                }
            )

    schema = "document struct<doc_id: long, content: long>, digest binary, signature binary, shingles long"
    return map_text_batches(texts, compute_signatures, schema)


def _shared_buckets(nodes: DataFrame, settings: Settings) -> DataFrame:
    """Return a row per ``node`` and LSH ``bucket`` shared with other nodes, with the bucket's node ``count``."""
    band_bytes = settings.band_rows * SIGNATURE_DTYPE.itemsize
    band_starts = range(1, settings.bands * band_bytes, band_bytes)
    band_keys = [
        F.xxhash64(F.lit(start), F.substring("signature", start, band_bytes))
        for start in band_starts
    ]
    entries = nodes.select(
        "node", "shingles", F.explode(F.array(*band_keys)).alias("bucket")
    )
    shared_buckets = staged(entries.groupBy("bucket").count().filter("count > 1"))
    return staged(bloom_join(entries, shared_buckets, "bucket"))


def _find_oversized_buckets(home_buckets: DataFrame, settings: Settings) -> DataFrame:
    """Return each ``home`` bucket that exceeds the block size limits, with the number of ``blocks`` it needs."""
    num_blocks = F.greatest(
        F.count("*") / settings.block_nodes, F.sum("shingles") / settings.block_shingles
    )
    return staged(
        home_buckets.groupBy("home")
        .agg(F.ceil(num_blocks).alias("blocks"))
        .filter("blocks > 1")
    )


def _assign_blocks(home_buckets: DataFrame, settings: Settings) -> DataFrame:
    """Add each node's ``block`` and, if its home bucket is split, the number of ``blocks`` in that bucket."""
    block = F.xxhash64("home", F.pmod(F.xxhash64("node"), "blocks"))
    return staged(
        home_buckets.join(
            _find_oversized_buckets(home_buckets, settings), "home", "left"
        ).withColumn("block", block)
    )


def _with_anchors(split_blocks: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the bucket's anchors to each block in ``split_blocks``, and pair each block only with itself.

    The result has the same schema as :func:`_find_candidate_blocks`.
    """
    bucket_blocks = staged(
        split_blocks.select(F.col("home").alias("bucket"), "block").distinct()
    )
    groups = bloom_filter(entries, bucket_blocks, "bucket").groupBy(
        "bucket", F.pmod(F.hash("node"), F.lit(NUM_ANCHORS))
    )
    anchors = groups.agg(F.min_by("node", F.xxhash64("node")).alias("node")).join(
        bucket_blocks, "bucket"
    )
    members = union_all(df.select("node", "block") for df in (split_blocks, anchors))
    return members.distinct().withColumn("others", F.array("block"))


def _regroup_by_component(
    home_buckets: DataFrame, links: DataFrame, settings: Settings
) -> DataFrame:
    """Set ``family`` and ``home`` to the component id for nodes whose component in ``links`` needs multiple blocks."""
    components = connected_components(links.select("node", "neighbour")).toDF(
        "node", "home"
    )
    members = staged(components.join(home_buckets.select("node", "shingles"), "node"))
    families = members.join(
        _find_oversized_buckets(members, settings), "home", "left_semi"
    ).selectExpr("node", "home AS kin")
    home = F.coalesce("kin", "home").alias("home")
    family = F.coalesce("kin", "family").alias("family")
    return staged(
        home_buckets.join(families, "node", "left").select(
            "node", "shingles", home, family
        )
    )


def _find_candidate_blocks(entries: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return each ``node``, its ``block`` and the blocks it shares a bucket with (``others``), excluding its family."""
    block_entries = entries.join(blocks.select("node", "block", "family"), "node")
    family = F.col("family")
    non_family_blocks = F.filter(
        "present", lambda other: (family == NO_FAMILY) | (family != other["family"])
    )
    bucket_candidates = staged(
        block_entries.groupBy("bucket")
        .agg(F.collect_set(F.struct("block", "family")).alias("present"))
        .withColumn("family", F.explode(F.array_distinct("present.family")))
        .select("bucket", "family", non_family_blocks["block"].alias("others"))
        .filter(F.size("others") > 0)
    )
    candidate_blocks = F.array_distinct(F.flatten(F.collect_list("others"))).alias(
        "others"
    )
    return (
        block_entries.join(bucket_candidates, ["bucket", "family"])
        .groupBy("node", "block")
        .agg(candidate_blocks)
    )


def _build_tiles(nodes: DataFrame, candidate_blocks: DataFrame) -> DataFrame:
    """Return a row per tile and node, with the node's ``block`` and ``signature``."""
    members = bloom_join(
        nodes.select("node", "signature"), candidate_blocks, "node"
    ).withColumn("other", F.explode("others"))
    tile_keys = F.least("block", "other").alias("left_block"), F.greatest(
        "block", "other"
    ).alias("right_block")
    return members.select(*tile_keys, "node", "block", "signature")


def _prune(tiles: DataFrame, settings: Settings) -> DataFrame:
    """Return each tile's nodes that have pairs after pruning. Bit i of ``partners`` is the node at ``place`` i."""
    min_matches = settings.least_matches()
    multipliers = minhash.hash_multipliers(settings.values)

    def prune_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        signatures = _to_matrix(tile["signature"], SIGNATURE_DTYPE)
        band_keys = minhash.band_keys(
            signatures, multipliers, settings.bands, settings.band_rows
        )
        left, right = (
            np.flatnonzero(tile["block"].to_numpy() == block.as_py()) for block in key
        )
        candidates = np.zeros((len(tile), len(tile)), bool)
        candidates[np.ix_(left, right)] = (
            band_keys[left, None] == band_keys[right]
        ).any(axis=2)
        pairs = prune_candidate_pairs(
            signatures, np.triu(candidates | candidates.T, 1), min_matches
        )
        pairs = pairs | pairs.T
        paired = np.flatnonzero(pairs.any(axis=1))
        partner_bitmaps = np.packbits(pairs[np.ix_(paired, paired)], axis=1)
        result = (
            tile.select([*TILE_KEYS, "node"])
            .take(paired)
            .append_column("place", pa.array(np.arange(len(paired))))
        )
        return result.append_column(
            "partners",
            pa.array([row.tobytes() for row in partner_bitmaps], pa.binary()),
        )

    schema = "left_block long, right_block long, node long, place long, partners binary"
    return tiles.groupBy(TILE_KEYS).applyInArrow(prune_tile, schema)


def _fetch_candidate_texts(
    candidates: DataFrame, nodes: DataFrame, texts: DataFrame
) -> DataFrame:
    candidate_docs = staged(
        nodes.join(candidates, "node", "left_semi").select(
            "first.document", "node", "copies"
        )
    )
    return (
        bloom_join(texts, candidate_docs, "document")
        .drop("document")
        .dropDuplicates(["node"])
    )


def _verify(tiles: DataFrame, settings: Settings) -> DataFrame:
    """Verify candidate pairs with exact Jaccard similarity.

    Returns a row per tile and linked ``node``, with its number of ``links``, its ``best`` similarity and a
    ``neighbour`` in the same cluster.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("place")
        pairs = np.unpackbits(
            _to_matrix(tile["partners"], np.uint8), axis=1, count=len(tile)
        ).astype(bool)
        similarity = _pairwise_jaccard(
            _shingle_texts(tile["text"].combine_chunks(), settings)
        )
        links = pairs & (similarity >= settings.threshold)
        nodes = tile["node"].to_numpy()
        columns = {
            "node": nodes,
            "neighbour": _min_reachable_nodes(nodes, links),
            "links": links @ tile["copies"].to_numpy(),
            "best": (similarity * links).max(axis=1),
        }
        return pa.table(columns).filter(links.any(axis=1))

    return tiles.groupBy(TILE_KEYS).applyInArrow(
        verify_tile, "node long, neighbour long, links long, best double"
    )


def _to_matrix(rows: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_pylist()), dtype).reshape(len(rows), -1)


def _pairwise_jaccard(shingles: Ragged) -> np.ndarray:
    """Compute exact Jaccard similarity between different rows. Only shared shingles enter the matrix product."""
    sets = [np.unique(row) for row in shingles.rows()]
    sizes = np.array([len(row) for row in sets])
    _, shingle_ids, doc_freq = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = (doc_freq > 1)[shingle_ids]
    row_indices = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    col_indices = (np.cumsum(doc_freq > 1) - 1)[shingle_ids[is_shared]]

    intersections = np.zeros((len(sets), len(sets)))
    num_shared = np.count_nonzero(doc_freq > 1)
    chunk_size = max(MAX_MATRIX_CELLS // len(sets), 1)
    for start in range(0, num_shared, chunk_size):
        in_chunk = (col_indices >= start) & (col_indices < start + chunk_size)
        incidence = np.zeros(
            (len(sets), min(chunk_size, num_shared - start)), np.float32
        )
        incidence[row_indices[in_chunk], col_indices[in_chunk] - start] = 1
        intersections += incidence @ incidence.T
    return intersections / (sizes[:, None] + sizes - intersections)


def _min_reachable_nodes(nodes: np.ndarray, links: np.ndarray) -> np.ndarray:
    labels, prev_labels = nodes, None
    while not np.array_equal(labels, prev_labels):
        labels, prev_labels = (
            np.where(links, labels, labels[:, None]).min(axis=1),
            labels,
        )
    return labels
