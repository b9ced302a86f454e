"""Helpers to evaluate expensive text parsing once per row and parallelize it across all cores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(rows: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add new columns that are evaluated only once per row.

    Predicate pushdown duplicates a regular column's expression for every reference in a downstream filter.
    Generator output acts as an optimization barrier, so the columns are inlined from a single-element array.
    """
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
        ),
    )


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` if its compressed input is too small for Spark to split. Large inputs are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if df.rdd.getNumPartitions() <= parallelism // 2
        else df
    )
