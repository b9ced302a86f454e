"""Tests that the pipeline deletes each intermediate table once the next stage has consumed it."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from tests.comparison import assert_rows_equal

ROWS = [(1, "one", "a"), (2, "two", "b")]


class SpyStage:
    """Pass-through stage that records, on each call, which of its input tables so far still exist."""

    def __init__(self):
        self.files, self.seen = [], []

    def __call__(self, spark, docs, data_dir):
        self.files.append(Path(urlparse(docs.inputFiles()[0]).path))
        self.seen.append(self.existing())
        return docs

    def existing(self) -> list[int]:
        return [index for index, file in enumerate(self.files) if file.exists()]


def test_only_input_and_latest_intermediate_table_are_retained(
    spark, folder_of, monkeypatch
):
    spy = SpyStage()
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("pass", spy)] * 4)
    assert_rows_equal(corpus_pipeline.run(spark, folder_of(ROWS)), ROWS)
    assert [*spy.seen, spy.existing()] == [[0], [0, 1], [0, 2], [0, 3], [0]]


def test_intermediate_tables_are_cleaned_up_on_stage_failure(
    spark, folder_of, monkeypatch
):
    def failing_stage(spark, docs, data_dir):
        raise RuntimeError("broken stage")

    spy = SpyStage()
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("pass", spy)] * 3 + [("broken", failing_stage), ("pass", spy)],
    )
    with pytest.raises(RuntimeError, match="broken stage"):
        corpus_pipeline.run(spark, folder_of(ROWS))
    assert spy.existing() == [0]
