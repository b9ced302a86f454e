"""Parallel JDBC reads and writes for relational database tables and views."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from spotrisk.session import is_local

SETTINGS_PREFIX = "spark.spotrisk.jdbc."
EMBEDDED_URL = "jdbc:derby:memory:spotrisk;create=true"
# Spark maps strings to a CLOB type by default in several databases, which cannot index or compare it.
KEY_TEXT_TYPE = "varchar(32000)"
ROWS_PER_ROUND_TRIP = 10_000


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``options`` holds Spark's JDBC options: ``url``, plus ``user`` and ``password`` if needed."""

    spark: SparkSession
    options: dict[str, str] = field(repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        """The database that the session's ``spark.spotrisk.jdbc.*`` settings name.

        A local session that names none gets the in-memory Derby that ships with Spark. Only its own JVM
        sees that database, so it opens no port and is of no use on a cluster.
        """
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" not in options and not is_local(spark):
            raise ValueError(
                f"Set {SETTINGS_PREFIX}url to a database that every executor can reach."
            )
        connections = int(options.pop("numPartitions", cls.connections))
        return cls(spark, {"url": EMBEDDED_URL} | options, connections)

    def write_table(self, df: DataFrame, name: str, keys: Sequence[str]) -> None:
        """Overwrite table ``name`` with ``df``, creating the table if it does not exist."""
        key_types = [
            f"{key} {KEY_TEXT_TYPE}"
            for key, dtype in df.select(*keys).dtypes
            if dtype == "string"
        ]
        options = {
            "dbtable": name,
            "batchsize": str(ROWS_PER_ROUND_TRIP),
            "truncate": "true",
        }
        if key_types:
            options["createTableColumnTypes"] = ", ".join(key_types)
        writer = df.repartition(self.connections, *keys).write.format("jdbc")
        writer.options(**options).options(**self.options).save(mode="overwrite")

    def read_table(self, name: str, time_column: str) -> DataFrame:
        """Read a table or view in parallel, with one equal-width range of ``time_column`` per connection.

        A write task that commits and then loses its executor is retried, so a table written by Spark
        can contain duplicate rows. Callers should deduplicate by key.
        """
        # Disable predicate pushdown: many databases ignore trailing spaces or case, but regions must match exactly.
        options = {
            "fetchsize": str(ROWS_PER_ROUND_TRIP),
            "pushDownPredicate": "false",
        } | self._read_options()
        predicates = self._time_spans(name, f'"{time_column}"')
        return self.spark.read.jdbc(
            options.pop("url"), name, predicates=predicates, properties=options
        )

    def _time_spans(self, name: str, column: str) -> list[str]:
        """Build predicates that cover each row exactly once. Spark's own JDBC partitioning rejects TIMESTAMP_NTZ."""
        query = (
            f"SELECT MIN({column}) AS first_ts, MAX({column}) AS last_ts FROM {name}"
        )
        min_ts, max_ts = (
            self.spark.read.format("jdbc")
            .load(query=query, **self._read_options())
            .first()
        )
        if min_ts is None or self.connections == 1:
            return ["1 = 1"]
        split_points = (
            min_ts + (max_ts - min_ts) * (i / self.connections)
            for i in range(1, self.connections)
        )
        bounds = [
            f"{{ts '{split_point.isoformat(' ', 'seconds')}'}}"
            for split_point in split_points
        ]
        return [
            f"{column} < {bounds[0]} OR {column} IS NULL",
            *(
                f"{column} >= {start} AND {column} < {end}"
                for start, end in pairwise(bounds)
            ),
            f"{column} >= {bounds[-1]}",
        ]

    def _read_options(self) -> dict[str, str]:
        return {"preferTimestampNTZ": "true"} | self.options
