"""Fault injection helpers for simulating job failures and executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from spotrisk.sources import folders


@contextmanager
def stopped_before_publishing(path: str) -> Iterator[None]:
    """Inject a failure after an output under ``path`` is staged but before it is published, and expect it to raise."""
    original_publish = folders.publish

    def publish_or_fail(spark, staging, folder, *args, **kwargs):
        if f"{folder}/".startswith(f"{path}/"):
            raise OSError("stopped by the test")
        original_publish(spark, staging, folder, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(folders, "publish", publish_or_fail)
        yield


def simulate_executor_loss(spark: SparkSession) -> None:
    """Remove all shuffle outputs and cached blocks, as Spark does when their executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
