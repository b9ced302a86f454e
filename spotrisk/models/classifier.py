"""Tree ensemble learners and the fitted spike model, bundled with the metadata needed for scoring."""

from dataclasses import asdict, dataclass, field, replace
from functools import cached_property

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spotrisk.functions.labels import flag, is_alert
from spotrisk.models import boosting, fitted_trees, forest
from spotrisk.models.binning import CELLS_PER_TASK, Binning, TrainingCells
from spotrisk.models.cell_blocks import Tree
from spotrisk.models.encoding import Layout
from spotrisk.session import application_folder, create_small_dataframe
from spotrisk.sources import folders

_COLUMN_PARAMS = {
    "featuresCol": "features",
    "labelCol": "is_spike",
    "weightCol": "weight",
}
_ENSEMBLE_CLASSES = {
    cls.__name__: cls
    for cls in (GBTClassificationModel, RandomForestClassificationModel)
}
# Below this cell count, job startup overhead dominates each pass, so packing would save little.
CELLS_WORTH_PACKING = 200_000


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees. Each level of each tree takes at most one pass over the cells.

    ``bins`` is the maximum number of bins per feature. Fewer bins give fewer cells and coarser splits.
    """

    trees: int = 300
    max_depth: int = 5
    learning_rate: float = 0.05
    seed: int = 42
    bins: int = 256

    def estimator(self) -> GBTClassifier:
        return GBTClassifier(
            maxIter=self.trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            seed=self.seed,
            maxBins=self.bins,
            **_COLUMN_PARAMS,
        )

    def fit(self, cells: TrainingCells) -> GBTClassificationModel:
        # With more than one task, MLlib shuffles split statistics for every level of every tree.
        if cells.cells < min(CELLS_WORTH_PACKING, CELLS_PER_TASK):
            return self.estimator().fit(cells.weighted_vectors())
        return boosting.fit_packed(cells, self.estimator())


@dataclass(frozen=True)
class Forest:
    """A random forest. All trees are trained together, so it needs only about one pass per level.

    Trees differ only through per-split feature subsampling. Bootstrapping is disabled because it would drop whole
    cells, regardless of how many rows they represent. See :class:`Boosting` for ``bins``.
    """

    trees: int = 100
    max_depth: int = 6
    seed: int = 42
    bins: int = 256

    def estimator(self) -> RandomForestClassifier:
        return RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            seed=self.seed,
            maxBins=self.bins,
            bootstrap=False,
            **_COLUMN_PARAMS,
        )

    def fit(self, cells: TrainingCells) -> RandomForestClassificationModel:
        if cells.cells < CELLS_WORTH_PACKING:
            return self.estimator().fit(cells.weighted_vectors())
        return forest.fit_packed(cells, self.estimator())


Learner = Boosting | Forest


@dataclass(frozen=True)
class SpikeModel:
    binning: Binning
    ensemble: fitted_trees.Ensemble
    train_rows: int
    saved_trees: list[Tree] | None = field(default=None, repr=False, compare=False)

    @classmethod
    def fit(cls, cells: TrainingCells, learner: Learner) -> "SpikeModel":
        return cls(cells.binning, learner.fit(cells), cells.rows)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SpikeModel":
        metadata = folders.read_json(spark, f"{folder}/inputs.json")
        ensemble = _ENSEMBLE_CLASSES[metadata["ensemble"]].load(f"{folder}/ensemble")
        trees = fitted_trees.read_trees(spark, ensemble, f"{folder}/ensemble")
        return cls(
            Binning(Layout(**metadata["layout"]), metadata["edges"]),
            ensemble,
            metadata["train_rows"],
            trees,
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Atomically save the ensemble and its feature layout to a new ``folder``."""
        metadata = {
            "ensemble": type(self.ensemble).__name__,
            "train_rows": self.train_rows,
        }
        with folders.published(spark, folder) as staging:
            self.ensemble.write().save(f"{staging}/ensemble")
            folders.write_json(
                spark, f"{staging}/inputs.json", metadata | asdict(self.binning)
            )

    @property
    def layout(self) -> Layout:
        return self.binning.layout

    @cached_property
    def trees(self) -> list[Tree]:
        """The ensemble as arrays. MLlib only exposes its nodes in bulk through the saved model."""
        if self.saved_trees:
            return self.saved_trees[: self.ensemble.getNumTrees]
        spark = SparkSession.active()
        scratch = folders.Scratch(spark, application_folder(spark))
        try:
            self.ensemble.write().save(f"{scratch.path}/ensemble")
            return fitted_trees.read_trees(
                spark, self.ensemble, f"{scratch.path}/ensemble"
            )
        finally:
            scratch.release()

    def first_trees(self, spark: SparkSession, count: int) -> "SpikeModel":
        """Truncate the boosted model to its first ``count`` trees, which later iterations never modify."""
        java_model = self.ensemble._java_obj
        # Only MLlib's JVM class has a constructor that accepts fitted trees.
        java_class = getattr(
            spark._jvm, "org.apache.spark.ml.classification.GBTClassificationModel"
        )
        truncated = java_class(
            f"{java_model.uid()}_{count}",
            java_model.trees()[:count],
            java_model.treeWeights()[:count],
        )
        return replace(self, ensemble=GBTClassificationModel(truncated))

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``risk``, the spike probability, and ``predicted``. Rows with missing features are also scored."""
        return (
            self.binning.with_bins(features)
            .select(*features.columns, self._risk())
            .withColumn("predicted", flag(is_alert()))
        )

    def score_cells(self, cell_counts: DataFrame) -> DataFrame:
        """Return ``is_spike``, ``count`` and ``risk`` for the cells from :meth:`Binning.count_cells`.

        All rows in a cell have the same risk, so the trees are evaluated once per cell.
        """
        return cell_counts.select(*self.binning.from_cell_key(), "count").select(
            "is_spike", "count", self._risk()
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each feature's importance (its share of the total split gain), ranked from 1."""
        importances = zip(
            self.layout.names, self.ensemble.featureImportances.toArray().tolist()
        )
        ranked = sorted(importances, key=lambda entry: (-entry[1], entry[0]))
        rows = [
            (name, importance, rank)
            for rank, (name, importance) in enumerate(ranked, 1)
        ]
        return create_small_dataframe(
            spark, rows, "feature string, importance double, position int"
        )

    def _risk(self) -> Column:
        total = fitted_trees.sum_tree_outputs(self.trees, self.binning.bin_columns)
        is_boosted = isinstance(self.ensemble, GBTClassificationModel)
        return (
            1 - 1 / (1 + F.exp(total)) if is_boosted else total / len(self.trees)
        ).alias("risk")
