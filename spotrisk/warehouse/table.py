"""A merge-on-read Parquet table stored as a log of immutable batches.

Each write creates one directory, ``batch=<number>-<kind>-<note>/change=<change>/year_month=<month>``, and commits
it with a single atomic rename. A job that fails mid-write therefore leaves the table unchanged, and the cost of a
write depends only on its own rows. Concurrent writers are not supported.

Consecutive recent batches are compacted as they accumulate, so a streaming table stays at a few dozen directories
however long it runs. Superseded batches remain in place until the next compaction, which moves them to ``archive``.
Until then, a DataFrame remains a valid snapshot of the table as of the time it was read.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import cached_property, reduce
from itertools import pairwise, takewhile
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spotrisk.functions import ColumnOrName, as_column
from spotrisk.functions.clock import DAY, day_of, moment
from spotrisk.operators.keyed import BROADCAST_LIMIT_BYTES
from spotrisk.session import checkpoint
from spotrisk.sources import folders
from spotrisk.sources.exports import build_monthly_writer
from spotrisk.warehouse import views

# Row-level change types: insert, update and delete.
ADD, REPLACE, REMOVE = "add", "replace", "remove"
# Batch kinds: incremental changes, a full overwrite, or a compacted snapshot with no data changes.
PART, FULL, COPY = "part", "full", "copy"
# Batch kind prefix, followed by a batch number: holds the net changes of all batches since then and supersedes them.
SINCE = "since"
# Compaction fan-in: roughly this many batches of one size tier are merged into one batch of the next tier.
MERGE_FACTOR = 8
# Maximum number of date ranges in a pushed-down day filter.
MAX_DAY_RANGES = 16
# Keys are far larger in a hash table than in Parquet, so updates and deletes above this file size are never broadcast.
BROADCAST_FILE_BYTES = 1024 * 1024


class Batch(NamedTuple):
    number: int
    kind: str
    note: str

    @classmethod
    def named(cls, name: str) -> "Batch":
        number, kind, note = name.removeprefix("batch=").split("-", 2)
        return cls(int(number), kind, note)

    @property
    def name(self) -> str:
        return f"batch={self.number:09d}-{self.kind}-{self.note}"

    @property
    def first(self) -> int:
        """The number of the oldest batch that this batch includes or supersedes."""
        return {PART: self.number, FULL: 1, COPY: 1}.get(self.kind) or int(
            self.kind.removeprefix(SINCE)
        )


class AffectedDays(NamedTuple):
    """The distinct ``days`` in a DataFrame, their ``combinations`` with the non-time keys, and that set's byte size."""

    combinations: DataFrame
    days: list[date]
    size: int

    @property
    def fits_broadcast(self) -> bool:
        return self.size <= BROADCAST_LIMIT_BYTES


def upsert_change_type(is_stored: ColumnOrName = "is_stored") -> Column:
    """Return the ``change`` value for an upsert: ``REPLACE`` for an existing key, otherwise ``ADD``."""
    return F.when(as_column(is_stored), REPLACE).otherwise(ADD)


@dataclass(frozen=True, eq=False)
class Table:
    """A keyed table. ``time_column``, if set, must be one of the ``keys`` and partitions each batch by month."""

    spark: SparkSession
    path: str
    schema: str
    keys: list[str]
    time_column: str | None = None

    def batches(self) -> list[Batch]:
        return [
            Batch.named(name)
            for name in folders.list_names(self.spark, self.path, "batch=")
        ]

    @property
    def version(self) -> int:
        """The latest batch number, or 0 if the table does not exist."""
        return max((batch.number for batch in self.batches()), default=0)

    @property
    def note(self) -> str:
        """The latest batch's metadata note. A batch written without a note inherits the previous one."""
        return next((batch.note for batch in reversed(self.batches())), "")

    def append(self, rows: DataFrame, note: str = "") -> None:
        """Append rows, whose keys must not already exist in the table. Missing columns are filled with nulls."""
        self.commit(rows.withColumn("change", F.lit(ADD)), note)

    def append_missing(self, rows: DataFrame) -> None:
        """Append only the rows whose keys are not yet in the table, making the write idempotent."""
        self.append(rows.join(self.read(), self.keys, "left_anti"))

    def upsert(self, rows: DataFrame, is_stored: ColumnOrName = "is_stored") -> None:
        """Insert or update rows. ``is_stored`` must be true for every existing key; false positives are allowed."""
        self.commit(rows.withColumn("change", upsert_change_type(is_stored)))

    def replace_all(self, rows: DataFrame, note: str = "") -> None:
        """Overwrite the table with ``rows``."""
        self.commit(rows.withColumn("change", F.lit(ADD)), note, FULL)

    def compact(self) -> list[str]:
        """Compact the table into a single batch and return the obsolete directories, which are safe to delete."""
        active_batches = _active_batches(self.batches())
        if active_batches and active_batches[-1].kind not in (FULL, COPY):
            self._write(self.read().withColumn("change", F.lit(ADD)), COPY)
        archive_paths = [self._archive.path] if self._archive.version else []
        return archive_paths + [
            f"{self.path}/{batch.name}" for batch in self.batches()[:-1]
        ]

    def commit(self, changes: DataFrame, note: str = "", kind: str = PART) -> None:
        """Commit one batch. Rows must have unique keys and a ``change`` column holding the change type."""
        self._write(changes, kind, note)
        self._merge_recent()

    def read(self) -> DataFrame:
        """Return the current snapshot, or an empty DataFrame if the table does not exist."""
        return self._current(lambda df: df)

    def touched_by(self, rows: DataFrame, time: str | None = None) -> AffectedDays:
        """Compute the lookup keys for :meth:`read_near` in one pass, reusable by tables with the same non-time keys."""
        non_time_keys = [key for key in self.keys if key != self.time_column]
        keys_df = checkpoint(
            rows.select(
                *non_time_keys, day_of(time or self.time_column).alias("_day")
            ).distinct()
        )
        days, size_bytes = keys_df.agg(
            F.collect_set("_day"), F.sum(F.octet_length(F.to_json(F.struct("*"))))
        ).first()
        return AffectedDays(keys_df, days, size_bytes or 0)

    def read_near(
        self, rows: DataFrame | AffectedDays, time: str | None = None
    ) -> DataFrame:
        """Return the current rows that match ``rows`` on the day of ``time`` and on all non-time keys.

        Other month partitions are pruned before file listing. If the lookup keys are too large to broadcast, the
        result may include extra rows.
        """
        if not self.version:
            return self.read()
        affected = (
            rows if isinstance(rows, AffectedDays) else self.touched_by(rows, time)
        )
        days = affected.days
        keys_df = affected.combinations
        if not days:
            return self.read().limit(0)

        def filter_to_affected(df: DataFrame) -> DataFrame:
            df = df.filter(
                overlaps_days(days, F.col(self.time_column), F.col(self.time_column))
            )
            if not affected.fits_broadcast:
                return df
            with_day_df = df.withColumn("_day", day_of(self.time_column))
            return with_day_df.join(
                F.broadcast(keys_df), keys_df.columns, "left_semi"
            ).select(df.columns)

        return self._current(
            filter_to_affected,
            sorted({f"year_month={day.year:04d}-{day.month:02d}" for day in days}),
        )

    def read_newest_batch(self) -> DataFrame:
        """Return the inserted and updated rows of the latest batch that has any."""
        non_empty_paths = filter(
            None,
            (
                self._paths([batch], [ADD, REPLACE])
                for batch in reversed(self.batches())
            ),
        )
        return self._scan(next(non_empty_paths, []))

    def changes_since(self, version: int) -> DataFrame | None:
        """Return the change feed after ``version``, including the ``change`` column.

        Return None if it cannot be reconstructed because the table was overwritten or required batches were deleted.
        """
        newer = [batch for batch in self.batches() if batch.number > version]
        num_missing = newer[-1].number - version - len(newer) if newer else 0
        archived = (
            [batch for batch in self._archive.batches() if batch.number > version]
            if num_missing
            else []
        )
        if len(archived) < num_missing or any(
            batch.kind == FULL and batch.number > 1 for batch in newer + archived
        ):
            return None

        def read_changes(table: Table, batches: list[Batch]) -> DataFrame:
            return table._changes(
                [batch for batch in batches if batch.kind in (PART, FULL)]
            ).drop("batch")

        return (
            read_changes(self, newer).unionByName(read_changes(self._archive, archived))
            if archived
            else read_changes(self, newer)
        )

    def _write(self, changes: DataFrame, kind: str, note: str = "") -> None:
        template_df = self._empty.drop("batch", "year_month")
        aligned_df = template_df.unionByName(changes, allowMissingColumns=True).to(
            template_df.schema
        )
        if self.time_column:
            writer = build_monthly_writer(aligned_df, self.time_column, "change")
        else:
            writer = aligned_df.hint("rebalance", *self.keys).write.partitionBy(
                "change"
            )
        batch = Batch(self.version + 1, kind, note or self.note)
        with folders.published(self.spark, f"{self.path}/{batch.name}") as staging_path:
            writer.parquet(staging_path)
        views.refresh_dependent_views(self.spark, self.path)

    def _merge_recent(self) -> None:
        batches = self.batches()
        active_batches = _active_batches(batches)
        if not (to_compact := select_batches_to_compact(active_batches)):
            return
        for batch in sorted(set(batches) - set(active_batches)):
            folders.rename(
                self.spark,
                f"{self.path}/{batch.name}",
                f"{self._archive.path}/{batch.name}",
            )
        net_df = (
            self._changes(to_compact)
            .groupBy(self.keys)
            .agg(
                F.max_by(F.struct("*"), "batch").alias("last"),
                F.min_by("change", "batch").alias("first_change"),
            )
        )
        change = F.when(F.col("last.change") == REMOVE, REMOVE).otherwise(
            upsert_change_type(F.col("first_change") != ADD)
        )
        merged_df = (
            net_df.select(F.col("last").withField("change", change).alias("last"))
            .select("last.*")
            .drop("batch")
        )
        self._write(merged_df, f"{SINCE}{to_compact[0].first}")

    def _current(
        self,
        filter_fn: Callable[[DataFrame], DataFrame],
        month_partitions: list[str] | None = None,
    ) -> DataFrame:
        active_batches = _active_batches(self.batches())
        df = filter_fn(
            self._scan(self._paths(active_batches, [ADD, REPLACE], month_partitions))
        )
        # Only updated and deleted keys need a join, so reading an append-only table is a plain scan.
        if revision_paths := self._paths(
            active_batches[1:], [REPLACE, REMOVE], month_partitions
        ):
            batch_number = F.substring_index("batch", "-", 1).cast("int")
            revisions_df = (
                filter_fn(self._scan(revision_paths))
                .groupBy(self.keys)
                .agg(F.max(batch_number).alias("_last"))
            )
            if folders.size(self.spark, revision_paths) > BROADCAST_FILE_BYTES:
                revisions_df = revisions_df.hint("merge")
            df = (
                df.join(revisions_df, self.keys, "left")
                .filter(batch_number >= F.zeroifnull("_last"))
                .select(df.columns)
            )
        return df.drop("batch", "change", "year_month")

    def _changes(self, batches: list[Batch]) -> DataFrame:
        return self._scan(self._paths(batches, [ADD, REPLACE, REMOVE])).drop(
            "year_month"
        )

    def _paths(
        self,
        batches: list[Batch],
        change_types: list[str],
        month_partitions: list[str] | None = None,
    ) -> list[str]:
        levels = [
            [batch.name for batch in batches],
            [f"change={change}" for change in change_types],
            month_partitions,
        ]
        return (
            folders.list_subfolders(self.spark, self.path, *filter(None, levels))
            if batches
            else []
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self._empty
        reader = self.spark.read.schema(self._empty.schema).option(
            "basePath", self.path
        )
        return reader.parquet(*map(folders.literal, paths))

    @cached_property
    def _archive(self) -> "Table":
        return replace(self, path=f"{self.path}/archive")

    @cached_property
    def _empty(self) -> DataFrame:
        """An empty DataFrame with the table schema plus the partition columns."""
        full_schema = StructType.fromDDL(
            f"{self.schema}, batch string, change string, year_month string"
        )
        null_exprs = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in full_schema
        )
        return self.spark.range(0).selectExpr(*null_exprs).limit(0)


def overlaps_days(
    days: list[date], start: Column, end: Column, margin: timedelta = timedelta(0)
) -> Column:
    """Build a predicate for ``start``-``end`` intervals within ``margin`` of any of ``days``. May over-match."""
    days = sorted(days)
    widest_gaps = sorted(pairwise(days), key=lambda gap: gap[0] - gap[1])[
        : MAX_DAY_RANGES - 1
    ]
    bounds = sorted(
        [
            *days[:1],
            *days[-1:],
            *(day for gap in widest_gaps if gap[1] - gap[0] > DAY for day in gap),
        ]
    )
    ranges = zip(bounds[::2], bounds[1::2])
    predicates = (
        (end >= moment(first) - margin) & (start < moment(last) + (DAY + margin))
        for first, last in ranges
    )
    return reduce(or_, predicates, F.lit(False))


def select_batches_to_compact(active_batches: list[Batch]) -> list[Batch]:
    """Select the batches for size-tiered compaction.

    Return the longest run of latest batches that are each smaller than a power of ``MERGE_FACTOR`` and together
    reach it. A batch's size is the number of batches it covers. The oldest batch is excluded because it may hold
    the table's entire history.
    """
    tier_size, selected = MERGE_FACTOR, []
    while active_batches and tier_size <= active_batches[-1].number:
        run = list(
            takewhile(
                lambda batch: batch.number - batch.first + 1 < tier_size,
                reversed(active_batches[1:]),
            )
        )[::-1]
        if run and run[-1].number - run[0].first + 1 >= tier_size:
            selected = run
        tier_size *= MERGE_FACTOR
    return selected


def _active_batches(batches: list[Batch]) -> list[Batch]:
    """Return the batches that have not been superseded, oldest first."""
    active = []
    for batch in reversed(batches):
        if not active or batch.number < active[-1].first:
            active.append(batch)
    return active[::-1]
