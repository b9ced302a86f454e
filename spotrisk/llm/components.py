"""Connected components for graphs of any size, using randomized contraction (Bögeholz et al., 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotrisk.session import staged


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` that has an edge to another node.

    ``edges_df`` must have bigint ``node`` and ``neighbour`` columns. Each iteration contracts every node into the
    lowest-ranked of itself and its neighbours, until no edges remain. The first iteration ranks by node ID, which
    resolves every star centred on its lowest node. Later iterations rank by a newly seeded hash, which shrinks any
    graph, even a long chain, by a constant fraction in expectation.
    """
    edges_df = _symmetrize_edges(edges_df)
    mappings = []
    while not mappings or not edges_df.isEmpty():
        seed = F.lit(len(mappings))
        node_rank, neighbour_rank = (
            F.xxhash64(seed, name) if mappings else F.col(name)
            for name in ("node", "neighbour")
        )
        representative = F.when(node_rank <= neighbour_rank, F.col("node")).otherwise(
            F.col("neighbour")
        )
        mapping_df = staged(
            edges_df.groupBy("node").agg(
                F.min_by(representative, F.least(node_rank, neighbour_rank)).alias(
                    "component"
                )
            )
        )
        mappings.append(mapping_df)
        contracted_df = (
            edges_df.filter("node < neighbour")
            .join(mapping_df, "node")
            .join(mapping_df.toDF("neighbour", "other"), "neighbour")
            .selectExpr("component AS node", "other AS neighbour")
        )
        edges_df = staged(_symmetrize_edges(contracted_df).distinct())

    components_df = mappings.pop()
    for mapping_df in reversed(mappings):
        joined_df = mapping_df.join(
            components_df.toDF("component", "final"), "component", "left"
        )
        components_df = joined_df.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components_df


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    both_directions = F.stack(F.lit(2), "node", "neighbour", "neighbour", "node")
    return (
        edges_df.filter("node != neighbour")
        .select(both_directions)
        .toDF("node", "neighbour")
    )
