"""Tests for exports to downstream tools: monthly partitions, sorted files and JDBC tables."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from spotrisk.plans import dashboard
from spotrisk.schemas import PRICE_KEY
from spotrisk.sources import folders
from spotrisk.sources.database import Database
from spotrisk.sources.exports import (
    read_month_partitions,
    read_result,
    overwrite_month_partitions,
    write_result,
)
from spotrisk.sources.inputs import Inputs
from tests.comparison import assert_rows_equal
from tests.failures import stopped_before_publishing
from tests.tables import PRICE_SCHEMA, make_dataframe, make_price_series


def test_overwriting_one_month_preserves_other_partitions(spark, tmp_path):
    overwrite_month_partitions(
        make_dataframe(spark, make_price_series([1, 2, 3], start="2025-06-30 23:55")),
        str(tmp_path),
    )
    june_files = sorted((tmp_path / "year_month=2025-06").iterdir())
    overwrite_month_partitions(
        make_dataframe(spark, make_price_series([9], start="2025-07-20")), str(tmp_path)
    )

    assert sorted((tmp_path / "year_month=2025-06").iterdir()) == june_files
    assert_rows_equal(
        read_month_partitions(spark, str(tmp_path), PRICE_SCHEMA).select(
            "year_month", "rrp"
        ),
        [("2025-06", 1), ("2025-07", 9)],
    )
    assert_rows_equal(
        read_month_partitions(spark, str(tmp_path), PRICE_SCHEMA, ["2025-07"]).select(
            "rrp"
        ),
        [(9,)],
    )


def test_failed_refresh_preserves_previous_panels(
    spark, small_dir, awkward_dir, tmp_path
):
    panels_dir = str(tmp_path / "dashboard" / "panels")
    previous_rows = dashboard.dashboard_refresh(
        spark, small_dir, str(tmp_path)
    ).collect()
    with stopped_before_publishing(panels_dir):
        dashboard.dashboard_refresh(spark, awkward_dir, str(tmp_path))
    assert_rows_equal(spark.read.parquet(panels_dir), previous_rows)


def test_output_is_restored_from_backup_after_crash_between_renames(spark, tmp_path):
    df = make_dataframe(spark, make_price_series([1, 2], start="2025-06-30 23:55"))
    months_dir = tmp_path / "months"
    result_dir = tmp_path / "one"
    overwrite_month_partitions(df, str(months_dir))
    write_result(df, str(result_dir))
    for output_dir in (months_dir / "year_month=2025-06", result_dir):
        folders.rename(
            spark,
            str(output_dir),
            f"{output_dir.parent}/{folders.BACKUP_FOLDER}/{output_dir.name}",
        )

    assert_rows_equal(
        read_month_partitions(spark, str(months_dir), PRICE_SCHEMA).drop("year_month"),
        df,
    )
    assert_rows_equal(read_result(spark, str(result_dir)), df)


def test_publish_rolls_back_immediately_when_second_rename_fails(spark, tmp_path):
    write_result(spark.range(3), f"{tmp_path}/result")
    with pytest.raises(Exception, match="missing"):
        folders.publish(
            spark, f"{tmp_path}/missing", f"{tmp_path}/result", replace=True
        )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 3


@pytest.mark.parametrize("connections", [1, 3])
def test_jdbc_write_is_idempotent_and_round_trips(spark, awkward_dir, connections):
    database = Database(
        spark, {"url": "jdbc:derby:memory:exports;create=true"}, connections
    )
    prices_df = Inputs(spark, awkward_dir).table("spot_prices")
    database.write_table(prices_df, "prices", PRICE_KEY)
    database.write_table(prices_df, "prices", PRICE_KEY)

    actual_df = database.read_table("prices", "settlement_date")
    assert actual_df.dtypes == prices_df.dtypes
    assert actual_df.select(F.spark_partition_id()).distinct().count() == connections
    assert_rows_equal(actual_df, prices_df)
    assert_rows_equal(
        actual_df.filter("region = 'HOT'"), prices_df.filter("region = 'HOT'")
    )


def test_jdbc_options_come_from_session_config_and_repr_hides_password(spark):
    session = spark.newSession()
    # Dummy credentials; no connection is opened.
    jdbc_options = {"url": "jdbc:example:market", "password": "not-a-real-password"}
    for name, value in (jdbc_options | {"numPartitions": "2"}).items():
        session.conf.set(f"spark.spotrisk.jdbc.{name}", value)
    database = Database.from_session(session)
    assert (database.options, database.connections) == (jdbc_options, 2)
    assert jdbc_options["password"] not in repr(database)
