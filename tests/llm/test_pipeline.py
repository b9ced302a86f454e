"""Tests for the end-to-end corpus pipeline and for invariants shared by all queries."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spotrisk.llm import queries
from spotrisk.session import staged
from tests.comparison import assert_rows_equal
from tests.failures import simulate_executor_loss
from tests.llm import samples
from tests.llm.samples import edge_case_rows, generate_text, table, split_words

QUERIES = (
    queries.quality_verdicts,
    queries.source_mix,
    queries.packed_pieces,
    queries.exact_copies,
    queries.license_findings,
    queries.near_copy_classes,
    queries.shard_placement,
    queries.deduplicated_lines,
    corpus_pipeline.run,
)


def test_each_stage_consumes_previous_stage_output(spark):
    boilerplate = "home shop contact"
    shared_line = generate_text(500, 10)
    clean_rows = [(n, generate_text(n, 60 + n), "abc"[n % 3]) for n in range(30)]
    rows = [
        (n, f"{boilerplate}\n{text}" + f"\n{shared_line}" * (n < 3), source)
        for n, text, source in clean_rows
    ]
    rows += [
        (40, "too short", "a"),
        (41, f"{clean_rows[9][1]} more", "b"),
        *edge_case_rows(),
    ]
    docs = samples.with_conflicting_columns(table(spark, rows)).withColumn(
        "n_chars", F.lit(0).cast("bigint")
    )
    results, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = staged(stage(spark, docs, "unused"))
        results.append(docs.collect())
    filtered, line_deduped, doc_deduped, mixed, sequences = results

    def get_texts_by_id(stage_rows):
        return {
            row.doc_id: row.text for row in stage_rows if row.source in ("a", "b", "c")
        }

    assert set(get_texts_by_id(filtered)) == {*range(30), 41}
    assert not any(boilerplate in text for text in get_texts_by_id(filtered).values())
    assert [
        doc_id
        for doc_id, text in get_texts_by_id(line_deduped).items()
        if shared_line in text
    ] == [2]
    assert get_texts_by_id(doc_deduped) == {
        n: text + f"\n{shared_line}" * (n == 2) for n, text, _ in clean_rows
    }
    assert all(row.n_chars == len(row.text) for row in filtered + mixed)
    assert sum(len(split_words(row.text)) for row in mixed) > sum(
        len(split_words(row.text)) for row in doc_deduped
    )
    assert_rows_equal(
        [(row.doc_id,) for row in sequences if row.start == 0],
        [(row.doc_id,) for row in mixed],
    )
    samples.assert_extra_columns_unchanged(mixed)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, folder_of, query):
    assert query(spark, folder_of([])).collect() == []


@pytest.mark.parametrize(
    "query", [queries.source_mix, queries.packed_pieces, queries.shard_placement]
)
def test_row_numbering_is_stable_after_executor_loss(
    spark, small_dir, many_partitions, query
):
    result = query(spark, small_dir)
    before = result.collect()
    simulate_executor_loss(spark)
    assert_rows_equal(result, before)
