"""Tests for the Jaccard similarity join against a brute-force all-pairs baseline."""

import random
from itertools import combinations

import numpy as np
import pytest

from spotrisk.llm import jaccard_join
from spotrisk.llm.jaccard_join import Settings
from tests.comparison import assert_rows_equal
from tests.llm import samples
from tests.llm.samples import edge_case_rows, generate_text, table, split_words


def brute_force_similarity_join(rows):
    """Return (doc_id, class_id, n_links, best_similarity) for each row by comparing all pairs."""
    tokenized = [split_words(row[1]) for row in rows]
    shingles = [
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    similarities = [[] for _ in rows]
    clusters = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        intersection = len(shingles[a] & shingles[b])
        if 5 * intersection >= 4 * (
            union := len(shingles[a]) + len(shingles[b]) - intersection
        ):
            similarities[a].append(intersection / union)
            similarities[b].append(intersection / union)
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    cluster_ids = [
        min((rows[n][0] for n in members if rows[n][0] is not None), default=None)
        for members in clusters
    ]
    return [
        (
            row[0],
            cluster_ids[n],
            len(similarities[n]),
            max(similarities[n], default=None),
        )
        for n, row in enumerate(rows)
    ]


def near_duplicate_rows() -> list[tuple]:
    """Return a group with pairs on both sides of the threshold, a transitive chain, and pairs at and just below it."""
    rng = random.Random(0)
    base_words = split_words(generate_text(1, 150))
    chain_words = split_words(generate_text(2, 400))
    texts = [
        [word if rng.random() > 0.012 else f"x{rng.random()}" for word in base_words]
        for _ in range(70)
    ]
    texts += [chain_words[start : start + 104] for start in range(0, 120, 10)]
    texts += [
        split_words(generate_text(seed, 104))[:count]
        for seed, count in [(3, 104), (3, 84), (4, 104), (4, 83)]
    ]
    return [(10_000 + n, " ".join(words), "near") for n, words in enumerate(texts)]


@pytest.mark.parametrize(
    "settings", [Settings(), Settings(block_nodes=6)], ids=["whole", "tiled"]
)
def test_clusters_and_links_match_brute_force(spark, sample_rows, settings):
    rows = [
        *sample_rows,
        *near_duplicate_rows(),
        *edge_case_rows(),
        (20_000, generate_text(-1, 59_000)),
        (20_001, "one\n"),
    ]
    clusters_df = jaccard_join.find_similarity_clusters(table(spark, rows), settings)
    assert_rows_equal(
        clusters_df.select("doc_id", "class_id", "n_links", "best_similarity"),
        brute_force_similarity_join(rows),
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = near_duplicate_rows() + edge_case_rows()
    deduped = jaccard_join.drop_near_duplicates(
        samples.with_conflicting_columns(table(spark, rows))
    ).collect()
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    representatives = {
        cluster_id
        for _, cluster_id, *_ in brute_force_similarity_join(
            [(i, row[1]) for i, row in enumerate(sorted_rows)]
        )
    }
    assert_rows_equal(
        [row[:3] for row in deduped], [sorted_rows[i] for i in representatives]
    )
    samples.assert_extra_columns_unchanged(deduped)


def test_pruning_bounds_match_where_posterior_crosses_tolerance():
    settings = Settings()
    similarity = np.linspace(0, 1, 200_001)

    def posterior(num_matches, num_hashes):
        density = similarity**num_matches * (1 - similarity) ** (
            num_hashes - num_matches
        )
        return density[similarity >= settings.threshold].sum() / density.sum()

    for num_hashes, min_matches in settings.least_matches().items():
        assert (
            posterior(min_matches - 1, num_hashes)
            < settings.tolerance
            <= posterior(min_matches, num_hashes)
        )
    assert settings.miss_chance() < 1.5e-4


@pytest.mark.parametrize(
    ("similarity", "survivors"), [(0.2, 0), (0.5, 0), (0.8, 500), (1.0, 500)]
)
def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold(
    similarity, survivors
):
    signatures = (
        np.random.default_rng(0).random((501, Settings().values)) >= similarity
    ).astype(np.uint16)
    signatures[0] = 0
    candidates = np.zeros((501, 501), bool)
    candidates[0, 1:] = True
    assert (
        jaccard_join.prune_candidate_pairs(
            signatures, candidates, Settings().least_matches()
        ).sum()
        == survivors
    )
