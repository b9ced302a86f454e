"""Tests that gradient boosting on packed cells reproduces MLlib's trees without running MLlib's fit."""

import gc
import socket
from dataclasses import replace

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassifier

from spotrisk.functions.labels import is_training
from spotrisk.models import boosting, cell_blocks, classifier, packed
from spotrisk.models.binning import TrainingCells
from spotrisk.models.classifier import SpikeModel
from spotrisk.models.feature_sets import LIVE
from spotrisk.schemas import PRICE_KEY
from tests.failures import simulate_executor_loss
from tests.scores import SMALL_LEARNER


@pytest.fixture(scope="module")
def training(trainer):
    return LIVE.drop_incomplete(trainer.features).filter(is_training())


@pytest.fixture(scope="module")
def cells(training):
    return TrainingCells.count(training, LIVE, SMALL_LEARNER.bins)


def risks(model, df):
    return [
        row.risk for row in model.score(df).orderBy(PRICE_KEY).select("risk").collect()
    ]


def fit_packed_tree_nodes(cells, trees):
    return boosting.fit_packed(
        cells, classifier.Boosting(trees).estimator()
    ).toDebugString.splitlines()[1:]


def test_packed_fit_matches_mllib_risks_without_calling_mllib_fit(
    spark, training, cells, live_model, monkeypatch, tmp_path
):
    monkeypatch.setattr(classifier, "CELLS_WORTH_PACKING", cells.cells)
    monkeypatch.setattr(GBTClassifier, "fit", None)
    SpikeModel.fit(cells, SMALL_LEARNER).save(spark, f"{tmp_path}/model")
    model = SpikeModel.load(spark, f"{tmp_path}/model")
    assert risks(model, training) == pytest.approx(
        risks(live_model, training), abs=1e-9
    )
    assert model.ensemble.getMaxDepth() == SMALL_LEARNER.max_depth
    # When two features split a node's rows identically, MLlib's rounding errors decide which gets the importance.
    expected = live_model.ensemble.featureImportances.toArray()
    assert model.ensemble.featureImportances.toArray() == pytest.approx(
        expected, abs=0.005
    )


def test_packed_trees_are_unaffected_by_partitioning_and_executor_loss(
    spark, cells, monkeypatch
):
    def fit_tree_nodes():
        return boosting.fit_packed(
            cells, SMALL_LEARNER.estimator()
        ).toDebugString.splitlines()[1:]

    expected = fit_tree_nodes()
    original_grow = boosting._grow
    grown_trees = []

    def grow_with_executor_loss(*args):
        grown_trees.append(original_grow(*args))
        if len(grown_trees) in (3, 5):
            simulate_executor_loss(spark)
        return grown_trees[-1]

    for name, value in {
        "FEWEST_CELLS": 9000,
        "CACHE_EVERY": 2,
        "CHECKPOINT_EVERY": 4,
        "_grow": grow_with_executor_loss,
    }.items():
        monkeypatch.setattr(boosting, name, value)
    assert fit_tree_nodes() == expected


def test_blocks_preserve_row_counts_and_partitions_scale_with_cell_count(
    cells, monkeypatch
):
    monkeypatch.setattr(cell_blocks, "CELLS_PER_BLOCK", 1000)
    label_counts = (
        packed.blocks(cells, cells.cells)
        .map(lambda block: (block["label"], int(block["counts"].sum())))
        .collect()
    )
    assert len(label_counts) > 2
    assert (
        sum(count for _, count in label_counts),
        sum(label * count for label, count in label_counts),
    ) == (cells.rows, cells.spikes)
    monkeypatch.setattr(packed, "MOST_CELLS", 500)
    assert packed.blocks(cells, 100).getNumPartitions() >= cells.cells / 500


def test_margins_are_dictionary_encoded(cells):
    block = packed.blocks(cells, cells.cells).first()
    stump = [(0, cells.binning.layout.names.index("total_demand"), 60)], np.array(
        [0, -0.25, 0.5]
    )
    updated_block = cell_blocks.advance(cell_blocks.advance(block, [stump]), [stump])
    assert sorted(updated_block["margins"]) == [-0.5, 1]
    assert (
        updated_block["margins"][updated_block["entries"]]
        == np.where(block["fine"][0] > 60, 1, -0.5)
    ).all()
    assert updated_block["entries"].itemsize == 1


def test_uses_packed_fit_when_cells_exceed_one_mllib_task(
    training, cells, live_model, monkeypatch
):
    monkeypatch.setattr(classifier, "CELLS_PER_TASK", cells.cells - 1)
    monkeypatch.setattr(GBTClassifier, "fit", None)
    assert risks(SpikeModel.fit(cells, SMALL_LEARNER), training) == pytest.approx(
        risks(live_model, training), abs=1e-9
    )


def test_large_tasks_apply_each_tree_once_and_produce_identical_trees(
    cells, monkeypatch
):
    expected = fit_packed_tree_nodes(cells, 3)
    pending_counts = []
    original_sum_level = boosting._sum_level

    def spy_sum_level(blocks, sizes, pending_trees, scale, paths):
        pending_counts.append(len(pending_trees))
        return original_sum_level(blocks, sizes, pending_trees, scale, paths)

    monkeypatch.setattr(boosting, "_sum_level", spy_sum_level)
    monkeypatch.setattr(boosting, "MANY_CELLS", cells.cells - 1)
    assert fit_packed_tree_nodes(cells, 3) == expected
    assert set(pending_counts) == {0}


def test_residual_is_computed_once_per_distinct_margin(cells, monkeypatch):
    block = packed.blocks(cells, cells.cells).first()
    sizes = packed.bin_counts(cells)
    block = cell_blocks.advance(block, [([(0, 0, 60)], np.array([0, -0.25, 0.5]))])
    margins = np.where(block["fine"][0] > 60, 0.5, -0.25)
    residuals = np.rint(2**20 / (1 + np.exp(margins * (2 if block["label"] else -2))))
    input_lengths, original_exp = [], np.exp
    monkeypatch.setattr(
        np,
        "exp",
        lambda values, out: input_lengths.append(len(values))
        or original_exp(values, out=out),
    )
    residual_sums = cell_blocks.compute_histograms([block], sizes, [], [()], 2**20)[
        0, block["label"], 1, : sizes[0]
    ]
    assert (
        residual_sums
        == np.bincount(block["fine"][0], residuals * block["counts"], sizes[0])
    ).all()
    assert input_lengths == [2]


def test_lookahead_reduces_passes_without_changing_trees(cells, monkeypatch):
    passes = []
    original_sum_level = boosting._sum_level
    monkeypatch.setattr(
        boosting,
        "_sum_level",
        lambda *args: passes.append(1) or original_sum_level(*args),
    )
    lookahead_nodes = fit_packed_tree_nodes(cells, 6)
    lookahead_pass_count = len(passes)
    passes.clear()
    monkeypatch.setattr(boosting, "NODES_PER_PASS", 0)
    assert fit_packed_tree_nodes(cells, 6) == lookahead_nodes
    assert lookahead_pass_count < len(passes) == 30


def test_blocks_are_sorted_by_length_within_partition(cells):
    lengths = (
        packed.blocks(cells, cells.cells)
        .map(lambda block: len(block["counts"]))
        .collect()
    )
    assert len(lengths) > 1 and lengths == sorted(lengths)


def test_worker_sockets_have_tcp_nodelay_enabled(cells):
    def count_sockets_without_nodelay(block):
        cell_blocks.advance(block, [])
        gc.unfreeze()
        open_sockets = [
            obj
            for obj in gc.get_objects()
            if type(obj) is socket.socket and obj.fileno() >= 0
        ]
        tcp_sockets = [
            sock
            for sock in open_sockets
            if sock.family in (socket.AF_INET, socket.AF_INET6)
        ]
        return sum(
            not sock.getsockopt(socket.IPPROTO_TCP, socket.TCP_NODELAY)
            for sock in tcp_sockets
        )

    assert (
        packed.blocks(cells, cells.cells).map(count_sockets_without_nodelay).sum() == 0
    )


def test_million_cells_use_up_to_six_partitions_with_no_pending_trees(
    spark, cells, monkeypatch
):
    passes = set()
    original_sum_level = boosting._sum_level

    def spy_sum_level(blocks, sizes, pending_trees, scale, paths):
        passes.add((blocks.getNumPartitions(), len(pending_trees)))
        return original_sum_level(blocks, sizes, pending_trees, scale, paths)

    monkeypatch.setattr(boosting, "_sum_level", spy_sum_level)
    fit_packed_tree_nodes(replace(cells, cells=1_100_000), 2)
    assert passes == {(min(6, spark.sparkContext.defaultParallelism), 0)}


def test_worker_functions_are_pickled_at_most_once(cells, monkeypatch):
    pickled_functions = []
    original_reducer = cloudpickle.CloudPickler.reducer_override

    def spy_reducer(pickler, value):
        if value is cell_blocks.zipped_histograms or value is cell_blocks.advance:
            pickled_functions.append(value)
        return original_reducer(pickler, value)

    monkeypatch.setattr(cloudpickle.CloudPickler, "reducer_override", spy_reducer)
    monkeypatch.setattr(boosting, "CACHE_EVERY", 1)
    fit_packed_tree_nodes(cells, 3)
    assert len(pickled_functions) == len(set(pickled_functions))
