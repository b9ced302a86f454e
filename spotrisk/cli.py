"""Command-line interface. Run ``python -m spotrisk``, or pass ``spotrisk/__main__.py`` to ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from spotrisk import market
from spotrisk.models.classifier import Boosting, Learner, SpikeModel
from spotrisk.models.feature_sets import LIVE
from spotrisk.plans import (
    after_load,
    dashboard,
    end_to_end,
    exports,
    features,
    loads,
    models,
    preparation,
    quality,
    reports,
    streams,
)
from spotrisk.session import build_session
from spotrisk.sources.inputs import Inputs
from spotrisk.streaming import live_tables
from spotrisk.streaming.feeds import MERGE_FUNCTIONS, start_feed_stream
from spotrisk.warehouse.derived import DailyCounts, DerivedTable, FeatureTable
from spotrisk.warehouse.layout import Warehouse
from spotrisk.warehouse.market_data import MarketData

JOB_MODULES = (
    loads,
    quality,
    features,
    exports,
    reports,
    dashboard,
    preparation,
    models,
    streams,
    after_load,
    end_to_end,
)
# Options of the 'job' command that are forwarded to the job as keyword arguments of the same name.
JOB_OPTIONS = ("at", "loaded_at", "months", "weekday")
LIVE_TABLES = {
    table.name: table
    for table in (
        DailyCounts,
        FeatureTable,
        live_tables.DailyTotals,
        live_tables.HourlyPrices,
        live_tables.PriceHistory,
        live_tables.PricesWithWeather,
        live_tables.RegionKpis,
        live_tables.SpikeAlerts,
        live_tables.SpikeRisk,
    )
}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the job modules that return a DataFrame, keyed by name."""
    return {
        name: func
        for module in JOB_MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(func).return_annotation is DataFrame
    }


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spotrisk").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spotrisk", description="Electricity spot-price risk on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list)
    job = add_command("job", _job)
    sql = add_command("sql", _sql)
    run = add_command("run", _run)
    follow = add_command("follow", _follow)
    compact = add_command("compact", _compact)
    for cmd in (job, sql, run, follow):
        cmd.add_argument(
            "--data", required=cmd not in (job, sql), help="the folder of input tables"
        )
    for cmd in (job, sql, run, follow, compact):
        cmd.add_argument(
            "--out",
            required=cmd not in (job, sql),
            help="the folder of loaded tables and models",
        )
    for cmd in (job, run, follow):
        cmd.add_argument(
            "--trees", type=int, help="how many trees a model gets, if one is trained"
        )
    for cmd in (job, sql):
        cmd.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new folder instead of showing it",
        )
    sql.add_argument("query", metavar="QUERY")
    job.add_argument(
        "name", choices=jobs(), metavar="NAME", help="a job named by 'list'"
    )
    job.add_argument(
        "--at",
        type=datetime.fromisoformat,
        help="the moment that a lookup or gauge previews",
    )
    job.add_argument(
        "--loaded-at",
        type=datetime.fromisoformat,
        help="the load time that a merge records",
    )
    job.add_argument(
        "--months",
        nargs="+",
        metavar="YYYY-MM",
        help="the months that a backtest scores",
    )
    job.add_argument(
        "--weekday",
        choices=market.WEEKDAYS,
        help="the weekday whose dearest dates are listed",
    )
    run.add_argument(
        "--stages", nargs="+", choices=end_to_end.STAGES, default=end_to_end.STAGES
    )
    follow.add_argument(
        "--tables",
        nargs="*",
        choices=LIVE_TABLES,
        default=[],
        help="tables to keep current",
    )
    follow.add_argument(
        "--every",
        help="keep running and look for messages this often, such as '1 minute'",
    )
    return parser


def _list(options: argparse.Namespace) -> None:
    """List all jobs with a one-line description of each."""
    for name, job in jobs().items():
        print(f"{name:29}{inspect.getdoc(job).splitlines()[0]}")


def _job(options: argparse.Namespace) -> None:
    """Run one job and show or save its result."""
    job = jobs()[options.name]
    parameters = inspect.signature(job).parameters
    job_kwargs = {
        name: value for name in JOB_OPTIONS if (value := getattr(options, name))
    }
    if unsupported := sorted(set(job_kwargs) - set(parameters)):
        raise SystemExit(
            f"The job {options.name} does not take: {', '.join(unsupported)}"
        )
    if "learner" in parameters:
        job_kwargs["learner"] = _build_learner(options, parameters["learner"].default)
    if "out_dir" in parameters:
        job_kwargs["out_dir"] = options.out
    data_dir = _resolve_data_folder(options)
    _show_or_save(job(build_session(), data_dir, **job_kwargs), options)


def _sql(options: argparse.Namespace) -> None:
    """Run a Spark SQL query over the views spot_prices, hourly_weather and energy_features."""
    data_dir = _resolve_data_folder(options)
    spark = build_session()
    market_data = MarketData(spark, data_dir, options.out)
    for name in ("spot_prices", "hourly_weather"):
        market_data.table(name).createOrReplaceTempView(name)
    features.feature_view(spark, data_dir, options.out)
    _show_or_save(spark.sql(options.query), options)


def _resolve_data_folder(options: argparse.Namespace) -> str:
    """Return ``--data``, falling back to ``--out`` because jobs that only read loaded tables need no inputs."""
    if not (options.data or options.out):
        raise SystemExit(
            "Name the input tables with --data, the loaded ones with --out, or both."
        )
    return options.data or options.out


def _show_or_save(df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(truncate=40)


def _run(options: argparse.Namespace) -> None:
    """Load incoming data, update the features, train both models and refresh the dashboard."""
    end_to_end.PipelineRun(
        build_session(), options.data, options.out, _build_learner(options)
    ).execute(options.stages)


def _follow(options: argparse.Namespace) -> None:
    """Merge the price and weather feeds as streams, and keep the selected tables up to date."""
    spark = build_session()
    inputs = Inputs(spark, options.data)
    warehouse = Warehouse(spark, options.out)
    warehouse.seed_prices(inputs)
    warehouse.seed_weather(inputs)

    def build_live_table(name: str) -> DerivedTable:
        if name != live_tables.SpikeRisk.name:
            return LIVE_TABLES[name](warehouse)
        model_dir = models.saved_model(
            spark, options.data, options.out, LIVE, _build_learner(options)
        )
        return live_tables.SpikeRisk(warehouse, SpikeModel.load(spark, model_dir))

    feeds = inputs.streams(*filter(inputs.has, MERGE_FUNCTIONS))
    start_feed_stream(
        warehouse, feeds, [*map(build_live_table, options.tables)], options.every
    ).awaitTermination()


def _compact(options: argparse.Namespace) -> None:
    """Compact every table into a single batch and print the directories that are no longer read."""
    warehouse = Warehouse(build_session(), options.out)
    for table in (
        *warehouse.tables(),
        *(table_cls.stored_in(warehouse) for table_cls in LIVE_TABLES.values()),
    ):
        for obsolete_dir in table.compact():
            print(obsolete_dir)


def _build_learner(
    options: argparse.Namespace, default: Learner = Boosting()
) -> Learner:
    return replace(default, trees=options.trees or default.trees)
