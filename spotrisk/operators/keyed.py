"""Deduplication and lookup joins that tolerate skewed keys."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotrisk.session import checkpoint

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
NUM_SALTS = 64


def first_per_key(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep the row with the lowest ``order`` per key. Partial aggregation reduces duplicates before the shuffle."""
    return _deduplicate_by_key(rows, keys, order, F.min_by)


def last_per_key(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep the row with the highest ``order`` per key. Partial aggregation reduces duplicates before the shuffle."""
    return _deduplicate_by_key(rows, keys, order, F.max_by)


def _deduplicate_by_key(
    rows: DataFrame,
    keys: list[str],
    order: list[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = F.struct(*(name for name in rows.columns if name not in keys))
    return (
        rows.groupBy(keys)
        .agg(agg_func(values, F.struct(*order)).alias("_row"))
        .select(*keys, "_row.*")
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with one row per key; ``how`` is inner or any left join.

    The lookup is broadcast if its estimated size is at most ``broadcast_limit`` bytes. Otherwise the join is
    salted: the lookup is replicated once per salt, and ``rows`` is salted by a hash of its ``spread_by`` column.
    """
    lookup = checkpoint(lookup)
    (size_bytes,) = lookup.select(
        F.zeroifnull(F.sum(F.octet_length(F.to_json(F.struct("*")))))
    ).first()
    if size_bytes <= broadcast_limit:
        return rows.join(F.broadcast(lookup), key, how)
    salted_rows = rows.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(NUM_SALTS)))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
    )
    return salted_rows.join(replicated_lookup.hint("merge"), [key, "_salt"], how).drop(
        "_salt"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
