"""Tests for array expressions, bitmaps, the heavy-hitters sketch, connected components and the Bloom join."""

import operator
import random
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from spotrisk.llm import sieve
from spotrisk.llm.arrays import prefix_scan
from spotrisk.llm.bitmaps import filter_lines, encode_keep_runs
from spotrisk.llm.components import connected_components
from spotrisk.llm.frequent import frequent_values
from tests.llm.samples import table


def test_prefix_scan_computes_cumulative_sums_for_varying_lengths(spark):
    arrays_df = table(
        spark,
        [(list(range(1, length + 1)),) for length in range(35)],
        "values array<int>",
    )
    for values, sums in arrays_df.select(
        "values", prefix_scan(F.col("values"), operator.add)
    ).collect():
        assert sums == list(accumulate(values))


def test_bitmap_round_trips_every_subset_of_lines(spark):
    subsets_df = table(
        spark,
        [(subset[::-1],) for n in range(7) for subset in combinations(range(6), n)],
        "out array<int>",
    )
    runs = encode_keep_runs(F.col("out"))
    for dropped, bitmap, text in subsets_df.select(
        "out", runs, filter_lines(F.lit("0\n1\n2\n3\n4\n5"), runs)
    ).collect():
        assert text == "\n".join(
            str(line_no) for line_no in range(6) if line_no not in dropped
        )
        assert sum(bitmap[1::2]) == len(dropped)
        assert all(bitmap[1:])


def test_frequent_values_finds_heavy_hitters_in_high_cardinality_input(spark):
    value = F.when(F.col("id") % 100 < 21, F.col("id") % 100 % 3).otherwise(F.col("id"))
    candidates = {
        row.candidate
        for row in frequent_values(
            spark.range(0, 200_000, 1, 7), value, limit=30
        ).collect()
    }
    assert candidates >= {0, 1, 2}
    assert len(candidates) <= 30


def test_connected_components_of_chain_star_and_isolated_pairs(spark):
    groups = [list(range(30)), list(range(100, 140)), [200, 201], [300, 301]]
    edges = [(n, n + 1) for n in range(29)] + [(139, n) for n in groups[1]]
    edges += [(201, 200), (300, 301)] * 2 + [(9999, 9999)]
    random.Random(0).shuffle(edges)
    components_df = connected_components(
        table(spark, edges, "node long, neighbour long")
    )
    members = components_df.groupBy("component").agg(F.collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in members) == groups


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_bloom_join_is_exact_regardless_of_filter_saturation(spark, monkeypatch, words):
    monkeypatch.setattr(sieve, "WORDS", words)
    joined_df = sieve.bloom_join(spark.range(5000), spark.range(0, 9000, 7), "id")
    assert sorted(row.id for row in joined_df.collect()) == list(range(0, 5000, 7))
