"""Load any number of delivered price files or weather responses in a single set-based pass.

A load commits its data first and its log second. Each log commit records the table's version and row count. Log
counts are computed from the rows written since the previous log commit, which carry their source delivery ID. If a
load fails between the two commits, the next one therefore completes it exactly, and logged rows are never recounted.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotrisk.operators import merges
from spotrisk.operators.keyed import join_lookup
from spotrisk.operators.ordered import running_sums
from spotrisk.session import cached, checkpoint, run_concurrently
from spotrisk.sources import price_csv, weather_json
from spotrisk.warehouse.layout import Warehouse
from spotrisk.warehouse.messages import with_ids_and_load_time
from spotrisk.warehouse.table import ADD, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Summary of one load, covering only the deliveries that no earlier load had completed.

    ``rows`` and the time range cover accepted deliveries only; ``table_rows`` is the row count after the load.
    """

    deliveries: int
    rejected: int
    rows: int
    first_ts: datetime | None
    last_ts: datetime | None
    table_rows: int

    def __str__(self) -> str:
        return (
            f"{self.deliveries:,} new deliveries, {self.rejected:,} rejected, {self.rows:,} rows "
            f"from {self.first_ts} to {self.last_ts}; the table has {self.table_rows:,} rows"
        )


def load_price_files(
    warehouse: Warehouse, lines: DataFrame, loaded_at: datetime | None = None
) -> LoadReport:
    """Insert new intervals from every file that has no invalid lines. Existing rows are never updated."""
    with cached(
        price_csv.validate_lines(
            _exclude_completed_deliveries(lines, warehouse.price_log, "line_no")
        )
    ) as validated:
        validation_summary = checkpoint(price_csv.summarize_file_validation(validated))

        def insert() -> None:
            staged = price_csv.stage_valid_rows(validated, validation_summary).filter(
                "file_ok"
            )
            new_prices = merges.insert_new_prices(
                warehouse.prices.read_near(validated), staged, ["file_id", "line_no"]
            )
            warehouse.prices.append(
                with_ids_and_load_time(warehouse, new_prices, loaded_at)
            )

        def quarantine() -> None:
            warehouse.bad_lines.append_missing(price_csv.bad_lines(validated))

        return _write_and_log(
            validation_summary,
            [insert, quarantine],
            warehouse.prices,
            "file_id",
            warehouse.price_log,
        )


def load_weather_responses(warehouse: Warehouse, responses: DataFrame) -> LoadReport:
    """Upsert the hourly readings of every valid response. Later responses overwrite earlier ones."""
    with cached(
        weather_json.validate_responses(
            _exclude_completed_deliveries(responses, warehouse.weather_log, "region")
        )
    ) as validated:
        validation_summary = weather_json.summarize_response_validation(validated)

        def upsert() -> None:
            readings = merges.clean_weather_readings(
                weather_json.explode_hourly_rows(
                    validated.filter(F.col("reason").isNull())
                )
            )
            changes = merges.upsert_weather(
                warehouse.weather.read_near(readings), readings, "response_id"
            )
            first_response_id = F.when(
                F.col("is_stored"), F.col("first_response_id")
            ).otherwise(F.col("first_id"))
            warehouse.weather.upsert(
                changes.withColumn("first_response_id", first_response_id)
            )

        def quarantine() -> None:
            warehouse.bad_responses.append_missing(
                weather_json.bad_responses(validated)
            )

        return _write_and_log(
            validation_summary,
            [upsert, quarantine],
            warehouse.weather,
            "first_response_id",
            warehouse.weather_log,
        )


def price_load_history(warehouse: Warehouse) -> DataFrame:
    """Return each processed file's total, inserted and skipped line counts, and the table's row count after it."""
    skipped = F.when(
        F.col("status") == "loaded", F.col("rows") - F.col("inserted")
    ).otherwise(0)
    return _with_table_rows(warehouse.price_log, warehouse.prices).select(
        "file_id",
        "status",
        F.col("rows").alias("data_lines"),
        "inserted",
        skipped.alias("skipped"),
        "table_rows",
    )


def weather_load_history(warehouse: Warehouse) -> DataFrame:
    """Return each processed response's insert and update counts, time range, and the table's row count after it."""
    return _with_table_rows(warehouse.weather_log, warehouse.weather).select(
        "response_id",
        "status",
        "inserted",
        (F.col("rows") - F.col("inserted")).alias("updated"),
        F.col("first_ts").alias("first_hour"),
        F.col("last_ts").alias("last_hour"),
        "table_rows",
    )


def _exclude_completed_deliveries(
    df: DataFrame, load_log: Table, salt_column: str
) -> DataFrame:
    if not load_log.version:
        return df
    (key,) = load_log.keys
    return join_lookup(df, load_log.read().select(key), key, salt_column, "left_anti")


def _write_and_log(
    validation_summary: DataFrame,
    write_tasks: list[Callable[[], None]],
    table: Table,
    lineage_column: str,
    load_log: Table,
) -> LoadReport:
    """Run ``write_tasks``, then log each delivery with the number of rows it inserted, based on ``lineage_column``."""
    (key,), is_ok = load_log.keys, F.col("is_ok")
    delivery_count, *metrics = validation_summary.agg(
        F.count("*"),
        F.count_if(~is_ok),
        F.zeroifnull(F.sum(F.when(is_ok, F.col("rows")))),
        F.min(F.when(is_ok, F.col("first_ts"))),
        F.max(F.when(is_ok, F.col("last_ts"))),
    ).first()
    if delivery_count:
        run_concurrently(table.spark, write_tasks)
    added_rows, table_row_count = _read_rows_added_since_log(table, load_log)
    if delivery_count:
        insert_counts = added_rows.groupBy(F.col(lineage_column).alias(key)).agg(
            F.count("*").alias("inserted")
        )
        log_entries = validation_summary.join(insert_counts, key, "left").fillna(
            0, ["inserted"]
        )
        status = F.when(is_ok, "loaded").otherwise("rejected")
        load_log.append(
            log_entries.withColumn("status", status),
            f"{table.version}.{table_row_count}",
        )
    report = LoadReport(delivery_count, *metrics, table_row_count)
    log.log(
        logging.WARNING if report.rejected else logging.INFO,
        "Loaded %s: %s",
        table.path,
        report,
    )
    return report


def _read_rows_added_since_log(table: Table, load_log: Table) -> tuple[DataFrame, int]:
    """Return the rows added since the last log commit and the table's current row count.

    Falls back to returning the full table only if batches written since that commit have been deleted.
    """
    logged_version, logged_row_count = map(int, (load_log.note or "0.0").split("."))
    changes = table.changes_since(logged_version)
    if changes is None:
        return table.read(), table.read().count()
    added_rows = changes.filter(F.col("change") == ADD)
    return added_rows, logged_row_count + added_rows.count()


def _with_table_rows(load_log: Table, table: Table) -> DataFrame:
    """Return the load log with ``table_rows``: the table's row count excluding inserts from later deliveries."""
    log_with_totals = running_sums(load_log.read(), load_log.keys[0], ["inserted"])
    _, table_row_count = _read_rows_added_since_log(table, load_log)
    return log_with_totals.withColumn(
        "table_rows",
        table_row_count - F.col("inserted_total") + F.col("inserted_so_far"),
    )
