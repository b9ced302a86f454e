"""Tests that the risk stream starts while its model is still being fitted."""

from threading import Event

import pytest

from spotrisk.models.feature_sets import LIVE
from spotrisk.plans import streams
from spotrisk.streaming import feeds


def test_messages_are_merged_before_model_is_ready(
    spark, trainer, awkward_dir, monkeypatch
):
    merge_done = Event()
    original_merge = feeds.MERGE_FUNCTIONS["price_feed"]
    model_path = trainer.save_model(LIVE)

    def merge_and_signal(warehouse, messages):
        original_merge(warehouse, messages)
        merge_done.set()

    def blocking_fit(*_):
        assert merge_done.wait(300)
        return model_path

    monkeypatch.setitem(feeds.MERGE_FUNCTIONS, "price_feed", merge_and_signal)
    monkeypatch.setattr(streams, "saved_model", blocking_fit)
    scored_rows = streams.stream_spike_risk(spark, awkward_dir).collect()
    assert scored_rows and all(0 <= row.risk <= 1 for row in scored_rows)


def test_fit_error_propagates_even_when_stream_is_empty(spark, empty_dir):
    with pytest.raises(ValueError, match="both spikes and non-spikes"):
        streams.stream_spike_risk(spark, empty_dir)
