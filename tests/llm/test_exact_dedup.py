"""Tests for exact deduplication, covering both the broadcast and shuffle paths."""

import pytest

from spotrisk.llm import exact_dedup, queries, statements
from tests.comparison import assert_rows_equal
from tests.llm import samples
from tests.llm.samples import edge_case_rows, table

# A third of the rows share one normalized text (a hot key), and the first of those rows is duplicated.
SKEWED_ROWS = [
    (n, ["same  text", "same\n\ttext"][n % 2] if n % 3 == 1 else f"text {n // 2}")
    for n in [1, *range(900)]
]


def test_exact_duplicates_match_reference_sql(spark, sample_rows, folder_of):
    variants = [
        (10_000 + n, text)
        for n, text in enumerate(["a b", "a \r\n b", "a\x0bb", " a b", "a b", "A b"])
    ]
    data_dir = folder_of([*sample_rows, *edge_case_rows(), *variants])
    samples.assert_query_matches_sql(
        queries.exact_copies, statements.EXACT_DUPLICATES_SQL, spark, data_dir
    )


def test_result_is_independent_of_broadcast_digest_limit(spark, monkeypatch):
    winner_dfs = []
    original_fn = exact_dedup.heavy_winners
    monkeypatch.setattr(
        exact_dedup,
        "heavy_winners",
        lambda *args: winner_dfs.append(original_fn(*args)) or winner_dfs[-1],
    )
    docs_df = table(spark, SKEWED_ROWS)
    low_limit_df = exact_dedup.find_exact_duplicates(docs_df, heavy_digests=8)
    assert_rows_equal(low_limit_df, exact_dedup.find_exact_duplicates(docs_df))
    assert_rows_equal(
        low_limit_df.filter("group_size = 301 AND kept").select("doc_id", "keep_id"),
        [(1, 1)],
    )
    assert 301 in {row.group_size for row in winner_dfs[0].collect()}
    assert winner_dfs[0].count() <= 8 < winner_dfs[1].count()


@pytest.mark.parametrize("heavy_digests", [2, 4096])
def test_drop_exact_duplicates_preserves_input_columns(spark, heavy_digests):
    docs_df = samples.with_conflicting_columns(
        table(spark, SKEWED_ROWS + edge_case_rows())
    )
    deduped = exact_dedup.drop_exact_duplicates(docs_df, heavy_digests).collect()
    assert_rows_equal(
        [row[:1] for row in deduped],
        exact_dedup.find_exact_duplicates(docs_df).filter("kept").select("doc_id"),
    )
    samples.assert_extra_columns_unchanged(deduped)
