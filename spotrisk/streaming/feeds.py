"""A single streaming query that merges the feeds into the warehouse and refreshes the derived tables.

Messages are accepted no matter how late they arrive, so there is no watermark for evicting state.
The warehouse tables hold the state instead: each micro-batch reads only the days it affects.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spotrisk.session import cached, run_concurrently
from spotrisk.warehouse.derived import DerivedTable
from spotrisk.warehouse.layout import Warehouse
from spotrisk.warehouse.messages import merge_price_messages, merge_weather_readings

MERGE_FUNCTIONS = {
    "price_feed": merge_price_messages,
    "weather_feed": merge_weather_readings,
}


def start_feed_stream(
    warehouse: Warehouse,
    feeds: dict[str, DataFrame],
    derived_tables: Sequence[DerivedTable] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Start consuming ``feeds`` (streams keyed by 'price_feed' or 'weather_feed') from the last checkpoint.

    ``every`` is the trigger interval, such as "1 minute". If omitted, the query processes the available data
    and stops. Both feeds share one query, so the tables have a single writer. Merges and refreshes are
    idempotent, so a micro-batch that is replayed after a failure takes effect exactly once.
    """
    if not feeds or not feeds.keys() <= MERGE_FUNCTIONS.keys():
        raise ValueError(
            f"Expected one or both of the feeds {sorted(MERGE_FUNCTIONS)}, but got {sorted(feeds)}."
        )

    def refresh_tables() -> None:
        run_concurrently(warehouse.spark, (table.refresh for table in derived_tables))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        for name in feeds:
            with cached(
                batch.filter(F.col(name).isNotNull()).select(f"{name}.*")
            ) as messages:
                if messages.count():
                    MERGE_FUNCTIONS[name](warehouse, messages)
        refresh_tables()

    refresh_tables()
    feed_names = sorted(feeds)
    combined, *other_streams = (
        feeds[name].select(F.struct("*").alias(name)) for name in feed_names
    )
    for stream in other_streams:
        combined = combined.unionByName(stream, allowMissingColumns=True)
    return (
        combined.writeStream.foreachBatch(process_batch)
        .option(
            "checkpointLocation", f"{warehouse.root}/streams/{'-'.join(feed_names)}"
        )
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )
