"""Readers for raw input files that tag each row with its file's delivery sequence number."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spotrisk.functions.clock import instant_to_market_time
from spotrisk.operators.ordered import add_row_index

# Takes distinct ``path`` values and returns the files to read, with a ``delivery`` sequence number (lower is earlier).
FileNumberer = Callable[[DataFrame], DataFrame]


def number_by_name(paths: DataFrame, first: int = 1) -> DataFrame:
    """Assign sequence numbers to files in path order, starting at ``first``."""
    return add_row_index(paths, ["path"], "delivery").withColumn(
        "delivery", F.col("delivery") + first
    )


def read_csv_lines(
    spark: SparkSession, folder: str, file_numberer: FileNumberer = number_by_name
) -> DataFrame:
    """Read every line of the numbered files under ``folder`` as (file_id, line_no, line_text).

    Large files are split into blocks and read in parallel. Lines are numbered within each block, then
    offset by the line count of the file's preceding blocks.
    """
    numbered_files_df = file_numberer(_paths(spark, folder))
    lines_df = (
        spark.read.text(folder, recursiveFileLookup=True)
        .filter(_build_file_filter(numbered_files_df))
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("read_order"),
            F.col("value").alias("line_text"),
        )
    )
    block_counts_df = lines_df.groupBy("path", "block").agg(F.count("*").alias("lines"))
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = block_counts_df.withColumn(
        "lines_before", F.zeroifnull(F.sum("lines").over(preceding_window))
    ).join(numbered_files_df, "path")
    line_in_block = F.row_number().over(
        Window.partitionBy("path", "block").orderBy("read_order")
    )
    return lines_df.join(offsets_df, ["path", "block"]).select(
        F.col("delivery").alias("file_id"),
        (F.col("lines_before") + line_in_block).alias("line_no"),
        "line_text",
    )


def read_saved_responses(
    spark: SparkSession, folder: str, file_numberer: FileNumberer = number_by_name
) -> DataFrame:
    """Read each numbered ``region=<code>/<name>`` file under ``folder`` as the body of a successful HTTP response."""
    numbered_files_df = file_numberer(_paths(spark, folder))
    payloads_df = (
        spark.read.schema("value string, region string")
        .text(folder, wholetext=True)
        .filter(_build_file_filter(numbered_files_df))
    )
    return (
        payloads_df.select(
            F.col("_metadata.file_path").alias("path"),
            "region",
            instant_to_market_time("_metadata.file_modification_time").alias(
                "fetched_at"
            ),
            F.lit(200).alias("http_status"),
            F.col("value").alias("payload"),
        )
        .join(numbered_files_df, "path")
        .select(
            F.col("delivery").alias("response_id"),
            "region",
            "fetched_at",
            "http_status",
            "payload",
        )
    )


def _paths(spark: SparkSession, folder: str) -> DataFrame:
    """List the file paths under ``folder`` without opening the files."""
    files_df = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    return files_df.select(F.col("_metadata.file_path").alias("path"))


def _build_file_filter(numbered_files_df: DataFrame) -> Column:
    """Build a predicate that Spark uses to prune its file listing, so only the numbered files are opened.

    This collects one hash per selected file to the driver, which is smaller than the listing itself.
    """
    hashes = ", ".join(
        str(path_hash)
        for (path_hash,) in numbered_files_df.select(F.xxhash64("path")).collect()
    )
    return (
        F.expr(f"xxhash64(_metadata.file_path) IN ({hashes})")
        if hashes
        else F.lit(False)
    )
