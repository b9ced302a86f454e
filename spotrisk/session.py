"""Helpers for Spark session setup, shared storage, DataFrame materialization and concurrent job submission."""

import os
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from spotrisk.sources import folders

Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Prevent long-running streams from accumulating checkpoints from every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
}

_shared_folder_lock = Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("spotrisk").config(
        map=DEFAULT_SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and not spark.sparkContext.getConf().contains(
        "spark.sql.shuffle.partitions"
    ):
        spark.conf.set("spark.sql.shuffle.partitions", os.cpu_count())
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; a local session without one gets a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _shared_folder_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not is_local(spark):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach."
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="spotrisk-"))
    return configured_dir or sc.getCheckpointDir()


def application_folder(spark: SparkSession) -> str:
    """Return this Spark application's subfolder of the shared folder."""
    return f"{shared_folder(spark)}/spotrisk-{spark.sparkContext.applicationId}"


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a unique run folder under the shared folder."""
    return out_dir or f"{application_folder(spark)}/run-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder. The result survives executor loss and preserves partitioning."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared folder, so later scans can prune columns and push down filters.

    The files are deleted when the application exits.
    """
    return _materialize_to_parquet(rows, _create_scratch_folder(rows.sparkSession))


@contextmanager
def staged_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` like :func:`staged`, but delete the files when the context exits."""
    scratch = _create_scratch_folder(rows.sparkSession)
    try:
        yield _materialize_to_parquet(rows, scratch)
    finally:
        scratch.release()


def _create_scratch_folder(spark: SparkSession) -> folders.Scratch:
    return folders.Scratch(spark, application_folder(spark))


def _materialize_to_parquet(rows: DataFrame, scratch: folders.Scratch) -> DataFrame:
    folder = f"{scratch.path}/rows"
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folders.literal(folder))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Build a DataFrame from a few literals, such as model coefficients, without needing a Python worker."""
    literals = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return spark.range(0, 1, 1, 1).select(
        F.inline(literals.cast(ArrayType(StructType.fromDDL(schema))))
    )


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps in a thread pool, so their short stages can use otherwise idle cores.

    Results are returned in the order of ``steps``. All steps finish before the first failure is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def meanwhile(
    spark: SparkSession, step: Callable[[], Result]
) -> Iterator[Future[Result]]:
    """Run ``step`` in a background thread and yield its future. Exiting the context waits for it to finish."""
    with ThreadPoolExecutor(1) as pool:
        yield pool.submit(inheritable_thread_target(spark)(step))
