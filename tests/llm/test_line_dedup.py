"""Tests for line-level deduplication and its keep bitmaps."""

import pytest

from spotrisk.llm import line_dedup, queries, statements
from tests.comparison import assert_rows_equal
from tests.llm import samples
from tests.llm.samples import edge_case_texts, table
from tests.plans import physical_plan

LINE = "a line that is long enough to count"


def test_deduplicated_lines_match_reference_sql(spark, sample_rows, folder_of):
    variants = [
        f" {LINE.upper()}\t\r",
        f"É{LINE}",
        f"é{LINE}",
        f" {LINE}",
        "😀" * 19,
        "😀" * 20,
        LINE,
        LINE,
    ]
    rows = [(10_000 + n, "\n".join(variants[n:] + variants[:1])) for n in range(7)]
    data_dir = folder_of([*sample_rows, *edge_case_texts(), *rows])
    samples.assert_query_matches_sql(
        queries.deduplicated_lines, statements.DEDUPLICATED_LINES_SQL, spark, data_dir
    )


@pytest.mark.parametrize("hot_from", [2, 1000])
def test_bitmaps_are_independent_of_hot_key_threshold(spark, many_partitions, hot_from):
    rows = [
        (n, f"{LINE}\n{LINE}\n{LINE} of pair {n // 2}\n{LINE} of trio {n // 3}")
        for n in range(300)
    ]
    expected = [(n, [0, 2] if n % 3 == 2 else [0, 2, 1, 1]) for n in range(299)] + [
        (299, [])
    ]
    assert_rows_equal(
        line_dedup.build_keep_bitmaps(table(spark, rows), hot_from=hot_from).select(
            "doc_id", "keep_runs"
        ),
        expected,
    )


@pytest.mark.parametrize("hot_from", [2, 1000])
def test_duplicate_rows_count_once_and_null_ids_rank_last(spark, hot_from):
    unchanged_rows = [(1, f"other {LINE}", None)] * 3 + [
        (2, f"other {LINE}", None),
        (3, None, None),
    ]
    docs_df = samples.with_conflicting_columns(
        table(
            spark, [*unchanged_rows, (None, LINE), (-5, LINE), (-4, LINE), (-4, LINE)]
        )
    )
    deduped = line_dedup.apply_bitmaps(
        docs_df, line_dedup.build_keep_bitmaps(docs_df, hot_from=hot_from)
    ).collect()
    assert_rows_equal(
        [row[:3] for row in deduped],
        [*unchanged_rows, (None, "", None), (-5, "", None), *[(-4, LINE, None)] * 2],
    )
    samples.assert_extra_columns_unchanged(deduped)


def test_windows_share_one_range_shuffle_and_sort(spark, many_partitions):
    plan = physical_plan(line_dedup.build_keep_bitmaps(table(spark, [(1, LINE)])))
    window_subplan = plan[
        plan.index("Window") : plan.index("Exchange rangepartitioning")
    ]
    assert "Exchange" not in window_subplan
    assert window_subplan.count("Sort ") == 1
