"""Plain Parquet exports for downstream tools. Existing output is replaced only after the new write completes."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from spotrisk.functions.clock import week_of, year_month
from spotrisk.operators.ordered import with_chronological_position
from spotrisk.session import run_concurrently
from spotrisk.sources import folders


def write_result(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with ``rows`` and return a DataFrame over the written files."""
    spark = rows.sparkSession
    with folders.published(spark, folder, replace=True) as staging:
        rows.write.parquet(staging)
    return spark.read.schema(rows.schema).parquet(folders.literal(folder))


def read_result(spark: SparkSession, folder: str) -> DataFrame:
    """Read the last complete output of :func:`write_result`, first recovering from any interrupted overwrite."""
    folders.recover_replacement(spark, folder)
    return spark.read.parquet(folders.literal(folder))


def write_reports(
    spark: SparkSession, reports: dict[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write each report to ``folder/<name>`` concurrently and return DataFrames over the written files."""
    write_steps = (
        partial(write_result, df, f"{folder}/{name}") for name, df in reports.items()
    )
    return dict(zip(reports, run_concurrently(spark, write_steps)))


def write_chronological(rows: DataFrame, folder: str) -> DataFrame:
    """Write rows sorted by time, then region, with a ``position`` column. File names follow the same order."""
    return write_result(with_chronological_position(rows), folder)


def build_monthly_writer(
    rows: DataFrame, time_column: str, *outer_partition_columns: str
) -> DataFrameWriter:
    """Return a writer that partitions by ``year_month`` and sorts files by time to enable data skipping.

    Rows are rebalanced by week, so Spark coalesces small weeks into one file and splits skewed weeks across tasks.
    """
    partition_columns = [*outer_partition_columns, "year_month"]
    rebalanced_df = (
        rows.withColumn("_week", week_of(time_column))
        .hint("rebalance", "_week")
        .drop("_week")
    )
    with_month_df = rebalanced_df.withColumn("year_month", year_month(time_column))
    return with_month_df.sortWithinPartitions(
        *partition_columns, time_column
    ).write.partitionBy(partition_columns)


def overwrite_month_partitions(
    rows: DataFrame, folder: str, time_column: str = "settlement_date"
) -> None:
    """Overwrite the month partitions present in ``rows``, leaving all other partitions unchanged."""
    spark = rows.sparkSession
    staging = folders.new_staging_path(folder)
    build_monthly_writer(rows, time_column).parquet(staging)
    folders.create(spark, folder)
    _recover_month_partitions(spark, folder)
    for partition in folders.list_names(spark, staging, "year_month="):
        folders.publish(
            spark, f"{staging}/{partition}", f"{folder}/{partition}", replace=True
        )


def read_month_partitions(
    spark: SparkSession, folder: str, schema: str, months: Sequence[str] = ()
) -> DataFrame:
    """Read the given ``months`` (default: all) of a table written by :func:`overwrite_month_partitions`."""
    _recover_month_partitions(spark, folder)
    df = spark.read.schema(f"{schema}, year_month string").parquet(
        folders.literal(folder)
    )
    return df.filter(F.col("year_month").isin(*months)) if months else df


def _recover_month_partitions(spark: SparkSession, folder: str) -> None:
    for partition in folders.list_names(spark, f"{folder}/{folders.BACKUP_FOLDER}"):
        folders.recover_replacement(spark, f"{folder}/{partition}")
