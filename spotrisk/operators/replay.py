"""Point-in-time features as of each price message's arrival, so late data cannot leak into a backtest.

A message's history consists of the earlier intervals whose messages arrived before it. No window frame can
express that, and a self-join would be quadratic per region. Instead, each message first searches its own
region-week. The few with incomplete history then probe only the earlier weeks that hold the remaining rows,
identified from a summary of each week's first arrivals. The result is exact for any arrival order, and a message
probes at most ``LOOKBACK_ROWS`` other weeks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spotrisk import market
from spotrisk.functions.clock import hour_floor
from spotrisk.functions.measures import to_cents, divide_or_null
from spotrisk.operators.keyed import first_per_key, join_lookup
from spotrisk.operators.merges import clean_weather_readings
from spotrisk.operators.ordered import running_max
from spotrisk.operators.series import REGION_WEEK, latest_rows_per_group, with_week
from spotrisk.schemas import PRICE_KEY, WEATHER_KEY
from spotrisk.session import checkpoint, staged

# Number of preceding rows included in the rolling mean.
LOOKBACK_ROWS = market.INTERVALS_PER_HOUR - 1
MESSAGE_COLUMNS = [*PRICE_KEY, "feed_id", "total_demand", "rrp"]
_LOOKUP_RESULT_SCHEMA = "_arrival bigint, _found bigint, _priced bigint, _total bigint, _previous decimal(10,2)"


def point_in_time_features(messages: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the first message per interval, with the price history and temperature as of its arrival."""
    valid_df = messages.dropna(subset=PRICE_KEY).select(*MESSAGE_COLUMNS, "received_at")
    accepted_df = with_point_in_time_temperature(
        first_per_key(valid_df, PRICE_KEY, ["feed_id"]), readings
    ).drop("received_at")
    return with_point_in_time_history(accepted_df).select(
        *MESSAGE_COLUMNS, "rrp_prev_interval", "rrp_rolling_1hr", "temperature_2m"
    )


def with_point_in_time_temperature(
    messages: DataFrame, readings: DataFrame
) -> DataFrame:
    """Add ``temperature_2m`` via an as-of join to the hour's highest ``reading_id`` received no later than the message."""
    latest_reading = F.max(F.struct("reading_id", "temperature_2m")).alias("_reading")
    revisions_df = (
        clean_weather_readings(readings)
        .groupBy(*WEATHER_KEY, "received_at")
        .agg(latest_reading)
    )
    timeline_df = messages.withColumn("nem_hour", hour_floor()).unionByName(
        revisions_df, allowMissingColumns=True
    )
    is_message = F.isnull("_reading")
    as_of_df = running_max(
        timeline_df, F.struct("received_at", is_message), "_reading", WEATHER_KEY
    )
    return as_of_df.filter(is_message).select(
        *messages.columns, "_reading_so_far.temperature_2m"
    )


def with_point_in_time_history(messages: DataFrame) -> DataFrame:
    """Add ``rrp_prev_interval`` and ``rrp_rolling_1hr`` from the earlier intervals that have a lower ``feed_id``.

    ``messages`` must have one row per interval.
    """
    first_pass_df = staged(
        _look_back(
            with_week(messages).withColumns(
                {"_wanted": F.lit(LOOKBACK_ROWS), "_visits": F.lit(False)}
            )
        )
    )
    # Three later steps need only the first few rows of each week, by time or by arrival, so checkpoint them in one scan.
    week_start_df = checkpoint(
        first_pass_df.filter(
            (F.col("_found") < LOOKBACK_ROWS) | (F.col("_arrival") < LOOKBACK_ROWS)
        )
    )
    incomplete_df = week_start_df.filter(F.col("_found") < LOOKBACK_ROWS)

    probes_df = checkpoint(_build_lookback_probes(incomplete_df, week_start_df))
    candidates_df = _select_lookback_candidates(first_pass_df, probes_df).withColumns(
        {"_wanted": F.lit(0), "_visits": F.lit(False)}
    )
    second_pass_df = _look_back(
        candidates_df.unionByName(probes_df, allowMissingColumns=True)
    )
    prior_weeks_df = second_pass_df.groupBy(PRICE_KEY).agg(
        F.sum("_priced").alias("_older_priced"),
        F.sum("_total").alias("_older_total"),
        F.max_by("_previous", "week").alias("_older_previous"),
    )
    completed_df = incomplete_df.join(prior_weeks_df, PRICE_KEY, "left").withColumns(
        {
            "_priced": F.col("_priced") + F.zeroifnull("_older_priced"),
            "_total": F.col("_total") + F.zeroifnull("_older_total"),
            "_previous": F.when(F.col("_found") > 0, F.col("_previous")).otherwise(
                F.col("_older_previous")
            ),
        }
    )

    history_df = first_pass_df.filter(F.col("_found") == LOOKBACK_ROWS).unionByName(
        completed_df.select(first_pass_df.columns)
    )
    total_cents = F.col("_total") + F.zeroifnull(to_cents("rrp"))
    price_count = F.col("_priced") + F.isnotnull("rrp").cast("int")
    rolling_mean = divide_or_null(total_cents, price_count * 100)
    return history_df.select(
        *messages.columns,
        F.col("_previous").alias("rrp_prev_interval"),
        rolling_mean.alias("rrp_rolling_1hr"),
    )


def _build_lookback_probes(incomplete_df: DataFrame, opening: DataFrame) -> DataFrame:
    """Return one probe row per incomplete message and earlier ``week`` that holds some of its missing history.

    ``_wanted`` is the number of rows still needed at that week. A region's summary holds at most ``LOOKBACK_ROWS``
    ids per week, however dense the series.
    """
    first_ids = F.sort_array(F.collect_list("feed_id")).alias("first_ids")
    weekly_df = (
        opening.filter(F.col("_arrival") < LOOKBACK_ROWS)
        .groupBy(REGION_WEEK)
        .agg(first_ids)
    )
    weeks_descending = F.sort_array(
        F.collect_list(F.struct("week", "first_ids")), asc=False
    )
    summaries_df = weekly_df.groupBy("region").agg(weeks_descending.alias("_weeks"))

    def append_probe(acc: Column, week_summary: Column) -> Column:
        available_count = F.size(
            F.filter(
                week_summary["first_ids"], lambda feed_id: feed_id < F.col("feed_id")
            )
        )
        probes = F.array_append(
            acc["stops"], F.struct(week_summary["week"], acc["wanted"].alias("_wanted"))
        )
        updated_acc = F.struct(
            (acc["wanted"] - available_count).alias("wanted"), probes.alias("stops")
        )
        return F.when(
            (acc["wanted"] > 0)
            & (week_summary["week"] < F.col("week"))
            & (available_count > 0),
            updated_acc,
        ).otherwise(acc)

    acc_type = (
        "struct<wanted: bigint, stops: array<struct<week: int, _wanted: bigint>>>"
    )
    probe_plan = F.aggregate(
        "_weeks",
        F.struct(LOOKBACK_ROWS - F.col("_found"), F.array()).cast(acc_type),
        append_probe,
    )
    joined_df = join_lookup(incomplete_df, summaries_df, "region", spread_by="feed_id")
    return joined_df.select(
        *PRICE_KEY,
        "feed_id",
        F.inline(probe_plan["stops"]),
        F.lit(True).alias("_visits"),
    )


def _select_lookback_candidates(
    first_pass_df: DataFrame, probes_df: DataFrame
) -> DataFrame:
    """Return the rows of each probed region-week that could match one of its probes.

    Rows that arrived after the last probe cannot match. Rows that arrived before the first probe are visible to
    every probe, so only the latest ``LOOKBACK_ROWS`` of those are needed.
    """
    join_key = F.struct(*REGION_WEEK).alias("_place")
    probe_bounds_df = probes_df.groupBy(join_key).agg(
        F.min("feed_id").alias("_first"), F.max("feed_id").alias("_last")
    )
    columns = [*PRICE_KEY, "week", "feed_id", "rrp"]
    feed_id = F.col("feed_id")
    joined_df = join_lookup(
        first_pass_df.select(*columns, join_key),
        probe_bounds_df,
        "_place",
        spread_by="feed_id",
    )
    visible_df = joined_df.filter(feed_id < F.col("_last")).withColumn(
        "_between", F.when(feed_id >= F.col("_first"), feed_id)
    )
    return latest_rows_per_group(
        visible_df, [*REGION_WEEK, "_between"], LOOKBACK_ROWS
    ).select(columns)


def _look_back(rows: DataFrame) -> DataFrame:
    """For each row with ``_wanted`` > 0, aggregate the last ``_wanted`` rows of its region-week with a lower time and id.

    Adds the match count (``_found``), the non-null price count (``_priced``), the price sum in cents (``_total``) and
    the latest match's price (``_previous``). ``_arrival`` is the zero-based dense rank of ``feed_id`` within the week.
    Probe rows, flagged by ``_visits``, are never matched by other rows.
    """

    def search_week(table: pa.Table) -> pa.Table:
        table = table.sort_by("settlement_date")
        arrival_rank = np.unique(table["feed_id"].to_numpy(), return_inverse=True)[1]
        # Sparse table for range minimum queries: min_rank[level][pos] covers the 2**level rows ending at pos (1-based).
        min_rank = [
            np.append(
                -1, np.where(table["_visits"].to_numpy(), len(table), arrival_rank)
            )
        ]
        while (span := 2 ** (len(min_rank) - 1)) < len(table):
            min_rank.append(
                np.minimum(
                    min_rank[-1], np.append(np.full(span, -1), min_rank[-1][:-span])
                )
            )

        query_indices = np.flatnonzero(lookback_counts := table["_wanted"].to_numpy())
        pos = query_indices + 1
        arrival_rank = arrival_rank[query_indices]
        matches = []
        for step in range(LOOKBACK_ROWS):
            pos = np.where(
                step < lookback_counts[query_indices], np.maximum(pos - 1, 0), 0
            )
            for level in reversed(range(len(min_rank))):
                pos = pos - (min_rank[level][pos] >= arrival_rank) * 2**level
            matches.append(pos)

        match_positions = np.array(matches)
        result_columns = {
            "_arrival": arrival_rank,
            "_found": np.count_nonzero(match_positions, axis=0),
            "_priced": np.append(0, table["_cents"].is_valid().to_numpy())[
                match_positions
            ].sum(axis=0),
            "_total": np.append(0, table["_cents"].fill_null(0).to_numpy())[
                match_positions
            ].sum(axis=0),
            "_previous": table["rrp"].take(
                pa.array(match_positions[0] - 1, mask=match_positions[0] == 0)
            ),
        }
        query_rows = table.drop_columns("_cents").take(query_indices)
        return pa.table(
            dict(zip(query_rows.column_names, query_rows.columns)) | result_columns
        )

    schema = StructType(
        [*rows.schema, *StructType.fromDDL(_LOOKUP_RESULT_SCHEMA)]
    ).toNullable()
    return (
        rows.withColumn("_cents", to_cents("rrp"))
        .groupBy(REGION_WEEK)
        .applyInArrow(search_week, schema)
    )
