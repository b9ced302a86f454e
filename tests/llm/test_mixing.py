"""Tests for source mixing: per-source targets, the knapsack solver and document sampling."""

from collections import Counter
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spotrisk.llm import mixing, queries
from tests.comparison import assert_rows_equal
from tests.llm import samples
from tests.llm.samples import edge_case_rows, table, split_words


def expected_source_targets(sizes: dict, weights: dict, volume: float) -> dict:
    """Compute per-source targets, capping each at twice the source size and redistributing the excess by weight."""
    capped = {}
    while True:
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        remaining = volume * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining * weight / uncapped_weight
            for source, weight in weights.items()
            if source not in capped
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in targets
                if targets[source] > 2 * sizes[source]
            }
        ):
            return capped | targets
        capped |= newly_capped


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(0, 40), st.integers(1, 5), min_size=1, max_size=4),
    st.floats(0, 1),
)
def test_fit_budget_finds_nearest_subset_sum(histogram, fraction):
    lengths, counts = np.array(list(histogram.items())).T
    budget = int(fraction * (lengths @ counts))
    selected = mixing.fit_budget(lengths, counts, budget, fitted_tokens=10_000, seed=0)
    subset_sums = {
        int(lengths @ selection)
        for selection in product(*(range(count + 1) for count in counts))
    }
    assert lengths @ selected == min(
        subset_sums, key=lambda total: (abs(total - budget), total)
    )
    assert ((selected >= 0) & (selected <= counts)).all()


def test_fit_budget_meets_large_budget_exactly_and_samples_uniformly():
    lengths = np.arange(1, 5000)
    counts = np.random.default_rng(0).integers(10**5, 10**6, len(lengths))
    budget = int(0.37 * (lengths @ counts))
    selected = mixing.fit_budget(lengths, counts, budget, fitted_tokens=65_536, seed=0)
    assert lengths @ selected == budget
    assert selected / counts == pytest.approx(0.37, abs=0.01)


def test_fit_budget_handles_huge_documents_in_bounded_memory():
    selected = mixing.fit_budget(
        np.array([10**12, 7 * 10**11]), np.array([1, 1]), 6 * 10**11, 65_536, seed=0
    )
    assert selected.tolist() == [0, 1]


def test_source_mix_meets_per_source_targets(spark, sample_rows, folder_of):
    rows = [
        *sample_rows,
        *edge_case_rows(),
        (9000, None, "Émpty"),
        *[(9001, "a b c", "ties")] * 4000,
    ]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = expected_source_targets(
        sizes,
        {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)},
        1.5,
    )

    actual = queries.source_mix(spark, folder_of(rows)).collect()
    expected = [
        (doc_id, len(split_words(text)), sizes[source], float(targets[source]))
        for doc_id, text, source in rows
    ]
    assert_rows_equal([row[:4] for row in actual], expected)
    for source, target in targets.items():
        source_rows = [row for row in actual if row.source == source]
        assert max(row.copies for row in source_rows) <= min(
            2, min(row.copies for row in source_rows) + 1
        )
        # Subset-sum bitset: bit n is set if some subset of the documents totals n words.
        subset_sums = 1
        for row in source_rows:
            subset_sums |= subset_sums << row.size
        budget = round(target) % max(sizes[source], 1)
        min_error = min(
            abs(n - budget)
            for n, bit in enumerate(reversed(f"{subset_sums:b}"))
            if bit == "1"
        )
        assert abs(sum(row.taken for row in source_rows) - round(target)) <= min_error


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = table(
        spark,
        [(n, "word " * (n % 7), "ab"[n % 2]) for n in range(400)]
        + [(400, "left out", "c")],
    )
    config = mixing.MixConfig(mixing.named_weights({"a": 3, "b": 1}), volume=0.5)
    baseline = mixing.mix(docs, config).collect()
    assert {row.source for row in baseline} == {"a", "b"}
    assert_rows_equal(mixing.mix(docs.repartition(7), config), baseline)
    assert set(mixing.mix(docs, replace(config, seed=1)).collect()) != set(baseline)


def test_unreachable_volume_upsamples_every_edge_case_row_to_the_cap(spark):
    docs = samples.with_conflicting_columns(table(spark, edge_case_rows()))
    mixed = mixing.mix(
        docs, mixing.MixConfig(mixing.round_robin_weights(1), volume=9)
    ).collect()
    assert_rows_equal([row[:3] for row in mixed], edge_case_rows() * 2)
    samples.assert_extra_columns_unchanged(mixed)
