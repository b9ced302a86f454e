"""Tests for the CLI, which reuses the test suite's SparkSession."""

import pytest

from spotrisk import cli
from spotrisk.operators.dashboard import regional_panels
from spotrisk.operators.history import previous_price
from spotrisk.operators.market_reports import monthly_summary
from spotrisk.plans.sql import load_statement
from spotrisk.sources.inputs import Inputs
from spotrisk.streaming.live_tables import RegionKpis
from spotrisk.warehouse.layout import Warehouse
from tests.comparison import assert_matches_sql, assert_rows_equal


def test_list_prints_jobs_with_descriptions(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert {"price_load", "feature_view", "train_live_model", "end_to_end_run"} <= set(
        descriptions
    )
    assert all(description.endswith(".") for description in descriptions.values())


@pytest.mark.parametrize(
    "arguments", [["saved_model"], ["market_kpis", "--weekday", "Friday"]]
)
def test_rejects_unknown_job_or_unsupported_option(arguments):
    with pytest.raises(SystemExit):
        cli.main(["job", *arguments, "--data", "anywhere"])


def test_option_is_passed_to_job(spark, small_dir, tmp_path):
    cli.main(
        [
            "job",
            "top_days_for_weekday",
            "--data",
            small_dir,
            "--weekday",
            "Friday",
            "--save",
            f"{tmp_path}/days",
        ]
    )
    assert {
        row.day.isoweekday() for row in spark.read.parquet(f"{tmp_path}/days").collect()
    } == {5}


def test_job_result_is_printed_or_saved(spark, small_dir, tmp_path, capsys):
    cli.main(["job", "market_kpis", "--data", small_dir])
    assert "total_intervals" in capsys.readouterr().out
    cli.main(
        ["job", "market_kpis", "--data", small_dir, "--save", str(tmp_path / "kpis")]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "kpis")),
        load_statement("market_kpis"),
        small_dir,
    )


def test_runs_job_without_output_dir_parameter(spark, awkward_dir, capsys):
    cli.main(["job", "flatten_weather_json", "--data", awkward_dir])
    assert "temperature_2m" in capsys.readouterr().out


def test_load_requires_inputs_but_report_requires_only_loaded_tables(
    spark, awkward_dir, tmp_path
):
    out_dir = str(tmp_path / "out")
    with pytest.raises(FileNotFoundError):
        cli.main(["job", "price_load", "--out", out_dir])
    cli.main(
        [
            "job",
            "price_load",
            "--data",
            awkward_dir,
            "--out",
            out_dir,
            "--save",
            f"{tmp_path}/loaded",
        ]
    )
    loaded_df = spark.read.parquet(f"{tmp_path}/loaded")
    assert_matches_sql(loaded_df, load_statement("price_load"), awkward_dir)
    cli.main(
        ["job", "monthly_summary", "--out", out_dir, "--save", f"{tmp_path}/months"]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/months"), monthly_summary(loaded_df)
    )


def test_runs_only_selected_stage(spark, awkward_dir, tmp_path):
    cli.main(
        ["run", "--data", awkward_dir, "--out", str(tmp_path), "--stages", "weather"]
    )
    warehouse = Warehouse(spark, str(tmp_path))
    assert warehouse.weather_log.version and not warehouse.prices.version


def test_reports_models_and_sql_read_data_loaded_by_run(spark, awkward_dir, tmp_path):
    out_dir = tmp_path / "out"
    common_args = ["--data", awkward_dir, "--out", str(out_dir)]

    def run_and_read(name, *command):
        cli.main([*command, *common_args, "--save", str(tmp_path / name)])
        return spark.read.parquet(str(tmp_path / name))

    cli.main(["run", *common_args, "--stages", "prices", "weather", "features"])
    loaded_df = Warehouse(spark, str(out_dir)).prices.read()
    assert (
        spark.table("energy_features").count()
        == loaded_df.count()
        > Inputs(spark, awkward_dir).prices.count()
    )

    assert_rows_equal(
        run_and_read("months", "job", "monthly_summary"), monthly_summary(loaded_df)
    )
    assert_rows_equal(
        run_and_read("panels", "job", "dashboard_refresh"), regional_panels(loaded_df)
    )
    usable_count = run_and_read(
        "usable",
        "sql",
        "SELECT * FROM energy_features WHERE rrp_prev_interval IS NOT NULL",
    ).count()
    assert (
        usable_count
        == previous_price(loaded_df).dropna(subset="rrp_prev_interval").count()
    )
    run_and_read("scores", "job", "train_live_model", "--trees", "1")
    assert (
        sum(
            split.row_count
            for split in spark.read.parquet(f"{out_dir}/reports/live/splits").collect()
        )
        == usable_count
    )


def test_streaming_tables_survive_compaction(spark, awkward_dir, tmp_path, capsys):
    follow_args = [
        "follow",
        "--data",
        awkward_dir,
        "--out",
        str(tmp_path),
        "--tables",
        RegionKpis.name,
    ]
    cli.main(follow_args)
    cli.main(["compact", "--out", str(tmp_path)])
    assert f"{tmp_path}/{RegionKpis.name}/batch=000000001" in capsys.readouterr().out
    cli.main(follow_args)
    assert_matches_sql(
        RegionKpis(Warehouse(spark, str(tmp_path))).read(),
        load_statement("stream_region_kpis"),
        awkward_dir,
    )
