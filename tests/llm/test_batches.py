"""Tests for the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa
import pytest

from spotrisk.llm.batches import (
    MAX_ARROW_BATCH_BYTES,
    ARROW_BATCH_BYTES_CONF,
    map_text_batches,
)


@pytest.mark.parametrize("own_limit", [None, 500_000])
def test_batches_cover_all_rows_within_default_or_session_size_limit(spark, own_limit):
    session = spark.newSession()
    if own_limit:
        session.conf.set(ARROW_BATCH_BYTES_CONF, own_limit)

    def count_rows(batches):
        return (pa.record_batch({"texts": [len(batch)]}) for batch in batches)

    texts_df = session.range(0, 150, 1, 1).selectExpr("repeat('a', 100000) AS text")
    batch_sizes = [
        row.texts
        for row in map_text_batches(texts_df, count_rows, "texts long").collect()
    ]
    assert sum(batch_sizes) == 150
    assert max(batch_sizes) <= (own_limit or MAX_ARROW_BATCH_BYTES) // 100_000 + 1
