"""Tests that near-duplicate removal avoids all-pairs comparison in large groups and still finds the same clusters."""

from spotrisk.llm import jaccard_join
from tests.comparison import assert_rows_equal
from tests.llm.samples import generate_text, table

SMALL_BLOCKS = jaccard_join.Settings(block_nodes=16)
LARGE_GROUP_SIZE = 400


def generate_edited_text(seed: int, replacements: dict[int, str]) -> str:
    return " ".join(
        replacements.get(i, word)
        for i, word in enumerate(generate_text(seed, 200).split())
    )


def test_tile_rows_scale_linearly_with_group_size_without_losing_external_links(
    spark, monkeypatch
):
    # Two 200-word texts are near duplicates if they differ in at most four widely spaced words, but not five or more.
    texts = [
        generate_edited_text(seed, {199: f"variant{i}"})
        for seed in (1, 2)
        for i in range(LARGE_GROUP_SIZE)
    ]
    texts += [
        generate_edited_text(
            1, dict.fromkeys(range(10, 10 + 30 * steps, 10), "chained")
        )
        for steps in (1, 2, 3)
    ]
    texts += [
        generate_edited_text(1, dict.fromkeys(range(120, 170, 10), "apart")),
        generate_text(3, 200),
    ]
    docs_df = table(spark, [(doc_id, text, "web") for doc_id, text in enumerate(texts)])

    tile_row_counts = []
    original_prune = jaccard_join._prune

    def prune_spy(tiles, settings):
        tile_row_counts.append(tiles.count())
        return original_prune(tiles, settings)

    monkeypatch.setattr(jaccard_join, "_prune", prune_spy)
    deduped_df = jaccard_join.drop_near_duplicates(docs_df, SMALL_BLOCKS)
    assert_rows_equal(
        deduped_df.select("doc_id"),
        zip([0, LARGE_GROUP_SIZE, len(texts) - 2, len(texts) - 1]),
    )
    assert sum(tile_row_counts) < 5 * len(texts)
