"""Co-locate linked documents in evenly sized shards using balanced label propagation (Ugander and Backstrom, 2013).

Documents are initially assigned to shards by hash. In each sweep, a linked document proposes a move to the shard
that holds most of its neighbours, and the best moves are approved within quotas that respect each shard's capacity.
A group too large for one shard is therefore split. Documents with no neighbour in their shard are *unattached* and
are moved first in the final rebalance: overloaded shards give up their smallest unattached documents, and attached
ones only if that is not enough. Each shard then differs from the mean size by at most the size of one document.

A document's size is the UTF-8 byte length of its full text (0 if null) plus 1. Every row gets its own slot, including
duplicate rows. Rows with a null id have no links. Duplicate links, links to unknown ids and self-links have no
effect. Existing ``shard`` and ``slot`` columns are overwritten, and empty input produces an empty result.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotrisk.llm import corpus
from spotrisk.llm.arrays import array_literal, let
from spotrisk.operators.ordered import add_row_index, running_sums
from spotrisk.session import staged

# Moves of equal priority are approved in this many hash buckets, so they can be aggregated instead of sorted.
NUM_HASH_BUCKETS = 64
# Up to about this many moves towards the same neighbour share a bucket, so that a small group moves together.
SMALL_GROUP_SIZE = 8


def text_size_bytes(text: Column) -> Column:
    return F.octet_length(text).cast("bigint") + 1


def link_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Link each duplicate document's ``doc_id`` to ``other_id``, the smallest id with the same text."""
    hashed = staged(
        docs.select(corpus.doc_id(), corpus.hash128(corpus.text()).alias("hash"))
    )
    groups = hashed.groupBy("hash").agg(
        F.min("doc_id").alias("other_id"), F.count("*").alias("members")
    )
    return hashed.join(staged(groups.filter("members > 1")), "hash").select(
        "doc_id", "other_id"
    )


def shard_documents(
    docs: DataFrame, links: DataFrame, shards: int = 16, sweeps: int = 10, seed: int = 0
) -> DataFrame:
    """Return ``docs`` with a ``shard`` and a ``slot``, the row's zero-based index in its shard in seeded random order.

    ``links`` has the columns ``doc_id`` and ``other_id``. The quotas add ``shards ** 2`` values to the query plan.
    """
    if shards < 1:
        raise ValueError(f"There must be at least one shard, not {shards}.")
    doc_sizes = staged(
        docs.select(
            corpus.row_key(),
            corpus.doc_id(),
            text_size_bytes(corpus.text()).alias("size"),
        )
    )
    (capacity,) = doc_sizes.agg(F.zeroifnull(F.sum("size")) / shards).first()

    labels = propagate_labels(doc_sizes, links, shards, capacity, sweeps, seed)
    row_hash = F.xxhash64(F.lit(seed), "document")
    assigned = doc_sizes.join(labels, "doc_id", "left").select(
        "document",
        "size",
        F.coalesce("is_attached", F.lit(False)).alias("is_attached"),
        F.coalesce("shard", F.pmod(row_hash, F.lit(shards)).cast("int")).alias("shard"),
    )
    ranked = add_row_index(
        staged(_rebalance_shards(staged(assigned), shards)),
        ["shard", row_hash, "document"],
        "place",
    )
    shard_offsets = F.broadcast(
        ranked.groupBy("shard").agg(F.min("place").alias("front"))
    )
    joined = corpus.join_distinct_rows(docs, ranked.join(shard_offsets, "shard"))
    return corpus.unpack_rows(
        joined, shard=F.col("shard"), slot=F.col("place") - F.col("front")
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write Parquet files to a new ``folder``, partitioned by shard and sorted by slot."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(folder)


def propagate_labels(
    doc_sizes: DataFrame,
    links: DataFrame,
    shards: int,
    capacity: float,
    sweeps: int,
    seed: int = 0,
) -> DataFrame:
    """Return ``shard`` and ``is_attached`` for each linked ``doc_id``. Only attached ones count towards ``capacity``."""
    both_ways = F.stack(
        F.lit(2),
        *(
            F.col(name).cast("bigint")
            for name in ("doc_id", "other_id", "other_id", "doc_id")
        ),
    )
    edges = staged(
        links.filter("doc_id != other_id")
        .select(both_ways)
        .toDF("doc_id", "other_id")
        .distinct()
    )
    id_hash = F.xxhash64(F.lit(seed), "doc_id")
    nodes = staged(
        doc_sizes.groupBy("doc_id")
        .agg(F.sum("size").alias("size"))
        .join(edges.groupBy("doc_id").count(), "doc_id")
        .select(
            "doc_id",
            "size",
            (F.col("count") + F.shiftrightunsigned(id_hash, 32) / 2**32).alias(
                "standing"
            ),
            F.pmod(id_hash, F.lit(shards)).cast("int").alias("shard"),
        )
    )
    proposals = staged(_propose_moves(nodes, edges))
    for sweep in range(sweeps):
        if proposals.isEmpty():
            break
        # Two neighbours that both move would just swap shards, so the higher-degree one waits on alternate sweeps.
        allow_all = sweep % 2 == 1
        headroom = [
            capacity - load
            for load in _get_shard_loads(
                _with_attachment(nodes, proposals).filter("is_attached"), shards
            )
        ]
        moves = _approve_moves(
            proposals if allow_all else proposals.filter("pull > standing"),
            headroom,
            seed + sweep,
        )
        if not moves.isEmpty():
            reassigned = nodes.join(moves, "doc_id", "left").withColumn(
                "shard", F.coalesce("target", "shard")
            )
            nodes = staged(reassigned.drop("target"))
            proposals = staged(_propose_moves(nodes, edges))
        elif allow_all:
            break
    return _with_attachment(nodes, proposals).select("doc_id", "shard", "is_attached")


def _with_attachment(nodes: DataFrame, proposals: DataFrame) -> DataFrame:
    return nodes.join(
        proposals.select("doc_id", "is_attached"), "doc_id", "left"
    ).fillna(True, ["is_attached"])


def _propose_moves(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the nodes that have ``gain`` more neighbours in a ``target`` shard than in their current shard.

    ``pull`` is the highest ``standing`` (degree plus a hash tiebreaker) among a node's neighbours in the target.
    """
    neighbours = nodes.select(
        F.col("doc_id").alias("other_id"), F.col("shard").alias("target"), "standing"
    )
    votes = edges.join(neighbours, "other_id").groupBy("doc_id", "target")
    vote_counts = votes.agg(
        F.count("*").alias("votes"), F.max("standing").alias("pull")
    ).join(nodes, "doc_id")
    local_votes = F.max(
        F.when(F.col("target") == F.col("shard"), F.col("votes")).otherwise(0)
    )
    # A node whose neighbours will move to its shard counts as attached, even while it has none there.
    is_attached = (F.col("gain") < F.col("best.votes")) | (
        F.col("best.pull") < F.col("standing")
    )
    return (
        vote_counts.groupBy(nodes.columns)
        .agg(
            F.max(F.struct("votes", "pull", "target")).alias("best"),
            (F.max("votes") - local_votes).alias("gain"),
        )
        .filter("gain > 0")
        .select(
            *nodes.columns,
            "gain",
            "best.pull",
            "best.target",
            is_attached.alias("is_attached"),
        )
    )


def _approve_moves(proposals: DataFrame, headroom: list[float], seed: int) -> DataFrame:
    """Return the ``doc_id`` and ``target`` of the moves that fit, prioritizing high gains, then small target groups.

    The quota from one shard to another is the number of bytes that attached nodes vacate in the opposite direction.
    The remaining moves compete for their target's ``headroom``.
    """
    net_inflow = [0] * len(headroom)
    vacated = [[0] * len(headroom) for _ in headroom]
    for source, target, is_attached, size in (
        proposals.groupBy("shard", "target", "is_attached").sum("size").collect()
    ):
        net_inflow[target] += size
        if is_attached:
            net_inflow[source] -= size
            vacated[source][target] = size
    if all(
        inflow <= max(available, 0) for inflow, available in zip(net_inflow, headroom)
    ):
        return proposals.select("doc_id", "target")

    subgroup = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("pull") / SMALL_GROUP_SIZE))
    bucket_key = F.struct(
        (-F.floor(F.log2("gain"))).alias("merit"),
        F.floor(F.log2("pull")).alias("crowd"),
        F.pmod(
            F.xxhash64("pull", subgroup, F.lit(seed)), F.lit(NUM_HASH_BUCKETS)
        ).alias("draw"),
    )
    proposals = proposals.withColumn("lot", bucket_key)
    buckets = proposals.groupBy("shard", "target", "lot").agg(
        F.sum("size").alias("size")
    )
    pair_cumsum = F.sum("size").over(
        Window.partitionBy("target", "shard").orderBy("lot")
    )
    overflow = F.sum(F.when(~F.col("traded"), F.col("size"))).over(
        Window.partitionBy("target").orderBy("lot", "shard")
    )
    approved = (
        buckets.withColumn(
            "traded",
            pair_cumsum
            <= array_literal(vacated, "array<bigint>")[F.col("target")][F.col("shard")],
        )
        .withColumn(
            "fits",
            F.col("traded")
            | (overflow <= array_literal(headroom, "double")[F.col("target")]),
        )
        .filter("fits")
    )
    return staged(
        proposals.join(approved, ["shard", "target", "lot"], "left_semi").select(
            "doc_id", "target"
        )
    )


def _get_shard_loads(assigned: DataFrame, shards: int) -> list[int]:
    loads = dict(assigned.groupBy("shard").sum("size").collect())
    return [loads.get(shard, 0) for shard in range(shards)]


def _rebalance_shards(assigned: DataFrame, shards: int) -> DataFrame:
    """Return each ``document`` with its final ``shard``.

    The excess of all overloaded shards is concatenated, then split into ranges that fill the underloaded shards.
    """
    loads = _get_shard_loads(assigned, shards)
    excess = [load - sum(loads) / shards for load in loads]

    def lookup_by_shard(values: list[float]) -> Column:
        return array_literal(values, "double")[F.col("shard")]

    cumulative = running_sums(
        assigned, F.struct("shard", "is_attached", "size", "document"), ["size"]
    )
    midpoint = (
        F.col("size_so_far")
        - F.col("size") / 2
        - lookup_by_shard(list(accumulate(loads, initial=0)))
    )
    excess_offset = midpoint + lookup_by_shard(
        list(accumulate((max(x, 0) for x in excess), initial=0))
    )
    deficit_bounds = array_literal(
        list(accumulate(max(-x, 0) for x in excess))[:-1], "double"
    )
    target = let(
        excess_offset,
        lambda offset: F.size(F.filter(deficit_bounds, lambda bound: bound <= offset)),
    )
    return cumulative.select(
        "document",
        F.when(midpoint < lookup_by_shard(excess), target)
        .otherwise(F.col("shard"))
        .alias("shard"),
    )
