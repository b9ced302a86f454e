"""Window operations over each region's time series that avoid processing a whole region in one task.

A series is partitioned by region and week, giving 2,016 rows per partition at five-minute intervals. History from
earlier weeks is either copied in as overlap rows or carried forward as a weekly summary, so results match those of
a single window over the region, even across gaps.
Results keep the ``week`` column and stay partitioned by it, which later steps reuse without a shuffle.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spotrisk.functions.clock import MICROSECOND, epoch_micros, moment, week_of

REGION_WEEK = ["region", "week"]


def with_week(df: DataFrame, time_column: str = "settlement_date") -> DataFrame:
    """Add ``week`` if it is missing. An existing column is kept so its partitioning can be reused."""
    return df if "week" in df.columns else df.withColumn("week", week_of(time_column))


def row_window() -> WindowSpec:
    """Return the window spec for columns passed to :func:`with_row_window_columns`."""
    return Window.partitionBy(*REGION_WEEK).orderBy("settlement_date")


def time_range_window(max_lag: timedelta | None, min_lag: timedelta) -> WindowSpec:
    """Return a window spec for :func:`with_time_window_columns`, from ``max_lag`` to ``min_lag`` ago, inclusive.

    If ``max_lag`` is None, all frames in a partition start at the same arbitrary earlier row, so only the
    difference between two such sums is meaningful. In exchange, the cost is O(1) per row for any frame length.
    """
    start = Window.unboundedPreceding if max_lag is None else -(max_lag // MICROSECOND)
    return (
        Window.partitionBy(*REGION_WEEK)
        .orderBy("_micros")
        .rangeBetween(start, -(min_lag // MICROSECOND))
    )


def latest_rows_per_group(df: DataFrame, groups: list[str], limit: int) -> DataFrame:
    """Return the latest ``limit`` rows per group. Spark applies the limit to each input partition before the shuffle."""
    recency_rank = F.row_number().over(
        Window.partitionBy(*groups).orderBy(F.desc("settlement_date"))
    )
    return (
        df.withColumn("_age", recency_rank).filter(F.col("_age") <= limit).drop("_age")
    )


def with_row_window_columns(
    df: DataFrame,
    columns: dict[str, Column],
    lookback_rows: int,
    input_columns: list[str],
    since: datetime | None = None,
) -> DataFrame:
    """Add window ``columns`` that read ``input_columns`` from up to ``lookback_rows`` preceding rows.

    If ``since`` is set, only rows at or after it are returned; older rows provide history without a full shuffle.
    """
    df = with_week(df)
    history_df = df.select(*REGION_WEEK, "settlement_date", *input_columns)
    overlap_df = (
        _last_row_before_each_week(history_df)
        if lookback_rows == 1
        else _last_rows_before_each_week(history_df, lookback_rows)
    )
    is_output_row = F.lit(True)
    if since is not None:
        df = df.filter(F.col("settlement_date") >= moment(since - timedelta(weeks=1)))
        overlap_df = overlap_df.filter(F.col("week") >= week_of(moment(since)))
        is_output_row = F.col("settlement_date") >= moment(since)
    return (
        df.withColumn("_returned", is_output_row)
        .unionByName(overlap_df, allowMissingColumns=True)
        .withColumns(columns)
        .filter("_returned")
        .drop("_returned")
    )


def _last_row_before_each_week(df: DataFrame) -> DataFrame:
    """Return the last row before each region-week, labelled with that week. Uses ``max_by`` to avoid sorting the input."""
    value_columns = [name for name in df.columns if name not in REGION_WEEK]
    last_rows_df = df.groupBy(REGION_WEEK).agg(
        *(F.max_by(name, "settlement_date").alias(name) for name in value_columns)
    )
    return last_rows_df.withColumns(
        {name: F.lag(name).over(_weekly_summary_window()) for name in value_columns}
    ).dropna(subset="settlement_date")


def _last_rows_before_each_week(df: DataFrame, lookback_rows: int) -> DataFrame:
    """Return the last ``lookback_rows`` rows before each region-week, labelled with that week.

    Every week in the data has at least one row, so the tails of the preceding ``lookback_rows`` weeks always suffice.
    """
    row_struct = F.struct(*(name for name in df.columns if name not in REGION_WEEK))
    tails_df = (
        latest_rows_per_group(df, REGION_WEEK, lookback_rows)
        .groupBy(REGION_WEEK)
        .agg(F.collect_list(row_struct).alias("tail"))
    )
    preceding_rows = F.flatten(
        F.collect_list("tail").over(
            _weekly_summary_window().rowsBetween(-lookback_rows, -1)
        )
    )
    latest_rows = F.slice(F.sort_array(preceding_rows, asc=False), 1, lookback_rows)
    return tails_df.withColumn("nearest", latest_rows).select(
        *REGION_WEEK, F.inline("nearest")
    )


def with_time_window_columns(
    df: DataFrame, columns: dict[str, Column], lookback: timedelta
) -> DataFrame:
    """Add window ``columns`` whose time range extends back by at most ``lookback``."""
    target_weeks = F.sequence(week_of(), week_of(F.col("settlement_date") + lookback))
    return (
        df.withColumn("_micros", epoch_micros())
        .withColumn("week", F.explode(target_weeks))
        .withColumns(columns)
        .filter(F.col("week") == week_of())
        .drop("_micros")
    )


def forward_fill(df: DataFrame, output_column: str, value: Column) -> DataFrame:
    """Add ``output_column``, the region's latest non-null ``value`` at or before each row, with no lookback limit.

    At most one row per region and timestamp may have a non-null value.
    """
    df = with_week(df)
    non_null_timestamp = F.when(value.isNotNull(), F.col("settlement_date"))
    closing_values_df = df.groupBy(REGION_WEEK).agg(
        F.max_by(value, non_null_timestamp).alias("closing")
    )
    preceding_weeks_window = _weekly_summary_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    opening_values_df = closing_values_df.select(
        *REGION_WEEK,
        F.last("closing", True).over(preceding_weeks_window).alias("_opening")
    )
    return (
        df.withColumn(output_column, F.last(value, True).over(row_window()))
        .join(opening_values_df, REGION_WEEK, "left")
        .withColumn(output_column, F.coalesce(output_column, "_opening"))
        .drop("_opening")
    )


def with_region_start(df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Add ``region_start``, the region's earliest timestamp in ``history_df``, joining on region and week."""
    weekly_df = (
        with_week(history_df)
        .groupBy(REGION_WEEK)
        .agg(F.min("settlement_date").alias("region_start"))
    )
    region_starts_df = weekly_df.withColumn(
        "region_start", F.min("region_start").over(Window.partitionBy("region"))
    )
    return with_week(df).join(region_starts_df, REGION_WEEK, "left")


def _weekly_summary_window() -> WindowSpec:
    """Return an ordered window over a region's weekly summaries: 52 rows a year, however dense the series."""
    return Window.partitionBy("region").orderBy("week")
