"""Temporary views that are refreshed when their source tables change.

A DataFrame is a snapshot of a table at read time, so each view is rebuilt whenever this Spark application writes to
one of its source tables. Readers only need the view name. Building a view is lazy and reads no rows.
"""

from collections.abc import Callable, Iterable
from threading import Lock
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from spotrisk.sources import folders


class _View(NamedTuple):
    build: Callable[[SparkSession], DataFrame]
    table_paths: set[str]


_views: WeakKeyDictionary[SparkSession, dict[str, _View]] = WeakKeyDictionary()
# Prices and weather load concurrently; the lock stops either from publishing a stale view missing the other's write.
_publish_lock = Lock()


def publish(
    spark: SparkSession,
    name: str,
    build: Callable[[SparkSession], DataFrame],
    table_paths: Iterable[str] = (),
) -> None:
    """Create or replace a temporary view and register it for refresh on writes to the tables at ``table_paths``."""
    view = _View(build, {folders.qualify_path(spark, path) for path in table_paths})
    with _publish_lock:
        build(spark).createOrReplaceTempView(name)
        _views.setdefault(spark, {})[name] = view


def refresh_dependent_views(spark: SparkSession, path: str) -> None:
    """Refresh the views that depend on the table at ``path``. Dropped views are not recreated."""
    qualified_path = folders.qualify_path(spark, path)
    with _publish_lock:
        for session, views in _views.items():
            for name, view in views.items():
                is_dependent = (
                    qualified_path in view.table_paths
                    and session.sparkContext is spark.sparkContext
                )
                if is_dependent and session.catalog.tableExists(name):
                    view.build(session).createOrReplaceTempView(name)
