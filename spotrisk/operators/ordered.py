"""Distributed running sums, running maxima and row numbers for data too large for a single window partition.

Rows are range-partitioned, so a large group or a skewed range of values is spread over many tasks.
Each partition is accumulated independently and then offset by a summary of the preceding partitions. Range
boundaries are resampled on every evaluation, so the rows are checkpointed before they are summarised.
"""

import json
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from spotrisk.functions import ColumnOrName
from spotrisk.session import checkpoint


def running_sums(
    df: DataFrame,
    order_by: ColumnOrName,
    count_columns: Sequence[str],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add ``<name>_so_far`` (inclusive running sum) and ``<name>_total`` per group for each of ``count_columns``."""
    partitioned_df = _range_partition(df, groups, order_by)
    with_offsets_df = (
        _with_group_offsets(partitioned_df, count_columns, groups)
        if groups
        else _with_partition_offsets(partitioned_df, count_columns)
    )
    window = _within_partition_window(groups, order_by)
    cumulative_sums = {
        f"{name}_so_far": F.col(f"{name}_so_far") + F.sum(name).over(window)
        for name in count_columns
    }
    return with_offsets_df.withColumns(cumulative_sums).drop("_range")


def running_max(
    df: DataFrame, order_by: ColumnOrName, column: str, groups: Sequence[str]
) -> DataFrame:
    """Add ``<column>_so_far``, the group's maximum up to and including the current row."""
    output_column = f"{column}_so_far"
    partitioned_df = _range_partition(df, groups, order_by)
    partition_max_df = partitioned_df.groupBy(*groups, "_range").agg(
        F.max(column).alias(output_column)
    )
    preceding_max_df = partition_max_df.withColumn(
        output_column, F.max(output_column).over(_preceding_partitions_window(groups))
    )
    cumulative_max = F.greatest(
        output_column, F.max(column).over(_within_partition_window(groups, order_by))
    )
    return (
        partitioned_df.join(preceding_max_df, [*groups, "_range"])
        .withColumn(output_column, cumulative_max)
        .drop("_range")
    )


def add_row_index(
    df: DataFrame, order_by: Sequence[ColumnOrName], index_column: str
) -> DataFrame:
    """Sort the rows and prepend ``index_column``, a consecutive zero-based row index."""
    id_columns = {
        "_range": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    partitioned_df = checkpoint(df.orderBy(*order_by).withColumns(id_columns))
    summaries = _collect_partition_summaries(
        partitioned_df, F.count("*").alias("size"), F.min("_row").alias("first_row")
    )
    start_indices = accumulate((summary.size for summary in summaries), initial=0)
    offset = _lookup_by_partition(
        summaries,
        (start - summary.first_row for summary, start in zip(summaries, start_indices)),
    )
    return partitioned_df.select(
        (F.col("_row") + offset).alias(index_column), *df.columns
    )


def with_chronological_position(intervals: DataFrame) -> DataFrame:
    """Sort by settlement date and region, and add the row index as ``position``."""
    return add_row_index(intervals, ["settlement_date", "region"], "position")


def _range_partition(
    df: DataFrame, groups: Sequence[str], order_by: ColumnOrName
) -> DataFrame:
    return checkpoint(
        df.repartitionByRange(*groups, order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )


def _with_partition_offsets(
    partitioned_df: DataFrame, count_columns: Sequence[str]
) -> DataFrame:
    """Add each column's sum over preceding partitions as ``<name>_so_far``, and its total as ``<name>_total``."""
    summaries = _collect_partition_summaries(
        partitioned_df, *(F.sum(name).alias(name) for name in count_columns)
    )
    columns = {}
    for name in count_columns:
        *offsets, total = accumulate(
            (summary[name] for summary in summaries), initial=0
        )
        columns |= {
            f"{name}_so_far": _lookup_by_partition(summaries, offsets),
            f"{name}_total": F.lit(total).cast("bigint"),
        }
    return partitioned_df.withColumns(columns)


def _with_group_offsets(
    partitioned_df: DataFrame, count_columns: Sequence[str], groups: Sequence[str]
) -> DataFrame:
    """Add the same columns as :func:`_with_partition_offsets` per group, for any number of groups."""
    partition_sums_df = partitioned_df.groupBy(*groups, "_range").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    offsets_df = partition_sums_df.select(
        *groups,
        "_range",
        *(
            F.zeroifnull(F.sum(name).over(_preceding_partitions_window(groups))).alias(
                f"{name}_so_far"
            )
            for name in count_columns
        ),
        *(
            F.sum(name).over(Window.partitionBy(*groups)).alias(f"{name}_total")
            for name in count_columns
        ),
    )
    return partitioned_df.join(offsets_df, [*groups, "_range"])


def _collect_partition_summaries(
    partitioned_df: DataFrame, *aggregates: Column
) -> list[Row]:
    """Collect one aggregated row per partition, sorted by partition id."""
    return sorted(partitioned_df.groupBy("_range").agg(*aggregates).collect())


def _lookup_by_partition(summaries: list[Row], values: Iterable[int]) -> Column:
    """Look up the value for each row's partition, using a single literal regardless of the partition count."""
    value_by_partition = {
        summary["_range"]: value for summary, value in zip(summaries, values)
    }
    lookup_array = [
        value_by_partition.get(partition_id)
        for partition_id in range(max(value_by_partition, default=0) + 1)
    ]
    return F.from_json(F.lit(json.dumps(lookup_array)), "array<bigint>")[
        F.col("_range")
    ]


def _preceding_partitions_window(groups: Sequence[str]) -> WindowSpec:
    """Return a window over preceding partitions. Use only on summaries, with at most one row per group and partition."""
    return (
        Window.partitionBy(*groups)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _within_partition_window(
    groups: Sequence[str], order_by: ColumnOrName
) -> WindowSpec:
    return (
        Window.partitionBy(*groups, "_range")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
