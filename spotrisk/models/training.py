"""Model training and out-of-time evaluation, including comparisons, backtests and hyperparameter tuning."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotrisk import market
from spotrisk.evaluation import alerts
from spotrisk.evaluation.ranking import roc_auc
from spotrisk.functions.clock import year_month
from spotrisk.functions.labels import is_training
from spotrisk.models.binning import TrainingCells
from spotrisk.models.classifier import Boosting, Learner, SpikeModel
from spotrisk.models.feature_sets import FeatureSet
from spotrisk.models.preparation import split_summary
from spotrisk.models.store import ModelStore
from spotrisk.operators.keyed import union_all
from spotrisk.session import run_concurrently, create_small_dataframe, staged
from spotrisk.sources.exports import write_reports

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Trainer:
    """Fits models on ``features``, which is scanned several times and so should be a materialised table.

    With ``reuse``, fitting is skipped when a saved model has the same training rows and settings.
    """

    features: DataFrame
    store: ModelStore
    learner: Learner = Boosting()
    cutoff: datetime = market.TEST_START
    reuse: bool = True

    def save_model(self, feature_set: FeatureSet, name: str | None = None) -> str:
        """Train on the complete rows before the cutoff, and return the path of the saved model."""
        train_df = feature_set.drop_incomplete(self.features).filter(
            is_training(cutoff=self.cutoff)
        )
        cells = TrainingCells.count(train_df, feature_set, self.learner.bins)
        return self.store.train(
            name or feature_set.name, cells, self.learner, self.reuse
        )

    def model(self, feature_set: FeatureSet, name: str | None = None) -> SpikeModel:
        """Run :meth:`save_model` and reload the result, so that evaluation uses the persisted model."""
        return SpikeModel.load(self.store.spark, self.save_model(feature_set, name))

    def test_rows(self, feature_set: FeatureSet) -> DataFrame:
        return feature_set.drop_incomplete(self.features).filter(
            ~is_training(cutoff=self.cutoff)
        )

    def train_and_report(self, feature_set: FeatureSet, report_dir: str) -> DataFrame:
        """Train a model, write its evaluation reports under ``report_dir``, and return its scored test rows."""
        model = self.model(feature_set)
        scored = staged(model.score(self.test_rows(feature_set)))
        reports = {
            "splits": split_summary(self.features, [feature_set], self.cutoff),
            "classification": alerts.classification_report(scored),
            "confusion_matrix": alerts.confusion_matrix(scored),
            "roc_auc": roc_auc(scored),
            "inputs_by_importance": model.importances(self.store.spark),
        }
        if "rrp_prev_interval" in scored.columns:
            reports["missed_spikes"] = alerts.missed_spikes(scored)
        written = write_reports(
            self.store.spark, reports, f"{report_dir}/{feature_set.name}"
        )
        metrics = {
            "auc": written["roc_auc"].first().auc,
            **written["confusion_matrix"].first().asDict(),
        }
        log.info(
            "Tested the %s model: %s. Its reports are under %s",
            feature_set.name,
            metrics,
            report_dir,
        )
        return scored

    def compare(self, feature_sets: Sequence[FeatureSet]) -> DataFrame:
        """Return each feature set's row counts and test ROC AUC, using the same split and settings."""

        def evaluate(feature_set: FeatureSet) -> DataFrame:
            model = self.model(feature_set)
            return roc_auc(model.score(self.test_rows(feature_set))).select(
                F.lit(feature_set.name).alias("feature_set"),
                F.lit(model.train_rows).cast("bigint").alias("train_rows"),
                (F.col("spikes") + F.col("non_spikes")).alias("test_rows"),
                F.col("spikes").alias("test_spikes"),
                "auc",
            )

        return union_all(
            run_concurrently(
                self.store.spark, (partial(evaluate, fs) for fs in feature_sets)
            )
        )

    def compare_versions(
        self, feature_set: FeatureSet, versions: Mapping[str, SpikeModel]
    ) -> DataFrame:
        """Return each model version's alert counts by threshold and ROC AUC on the same test rows.

        Each model encodes the rows with its own feature layout.
        """

        def evaluate(version: str, model: SpikeModel) -> DataFrame:
            scored = staged(
                model.score(self.test_rows(feature_set)).select("is_spike", "risk")
            )
            return alerts.threshold_sweep(scored).select(
                F.lit(version).alias("model_version"),
                "threshold",
                F.lit(model.train_rows).cast("bigint").alias("train_rows"),
                *("test_rows", "test_spikes", "alerts", "caught"),
                roc_auc(scored).select("auc").scalar().alias("auc"),
            )

        return union_all(
            run_concurrently(
                self.store.spark,
                (partial(evaluate, *item) for item in versions.items()),
            )
        )

    def walk_forward(self, feature_set: FeatureSet, months: Sequence[str]) -> DataFrame:
        """Score each of ``months`` (yyyy-MM) with a model trained on all earlier data."""

        def score_month(month: str) -> DataFrame:
            trainer = replace(self, cutoff=datetime.strptime(month, "%Y-%m"))
            name = (
                feature_set.name
                if trainer.cutoff == self.cutoff
                else f"{feature_set.name}_before_{month}"
            )
            model = trainer.model(feature_set, name)
            test_df = trainer.test_rows(feature_set).withColumn(
                "test_month", year_month()
            )
            scored = model.score(test_df.filter(F.col("test_month") == month))
            return scored.withColumn(
                "train_rows", F.lit(model.train_rows).cast("bigint")
            )

        return union_all(
            run_concurrently(
                self.store.spark, (partial(score_month, month) for month in months)
            )
        )

    def tune(
        self,
        feature_set: FeatureSet,
        validation_start: datetime,
        depths: Sequence[int],
        trees: Sequence[int],
    ) -> DataFrame:
        """Grid-search depth and tree count, validating on the rows from ``validation_start`` up to the cutoff.

        One boosted model is fitted per depth and truncated for the smaller tree counts. The best trial has the
        highest AUC; ties are broken by fewer trees, then by lower depth.
        """
        spark = self.store.spark
        train_df = feature_set.drop_incomplete(self.features).filter(
            is_training(cutoff=self.cutoff)
        )
        is_fit_row = is_training(cutoff=validation_start)
        cells = TrainingCells.count(
            train_df.filter(is_fit_row), feature_set, self.learner.bins
        )
        learners = (
            replace(self.learner, trees=max(trees), max_depth=depth) for depth in depths
        )
        models = dict(
            zip(
                depths,
                run_concurrently(
                    spark,
                    (partial(SpikeModel.fit, cells, learner) for learner in learners),
                ),
            )
        )
        validation_cells = staged(
            cells.binning.count_cells(train_df.filter(~is_fit_row))
        )

        def validate(tree_count: int, depth: int) -> tuple:
            model = models[depth].first_trees(spark, tree_count)
            spikes, non_spikes, auc = roc_auc(
                model.score_cells(validation_cells), counts="count"
            ).first()
            return depth, tree_count, cells.rows, spikes + non_spikes, auc

        sorted_grid = product(sorted(trees), sorted(depths))
        trials = run_concurrently(
            spark, (partial(validate, *params) for params in sorted_grid)
        )
        best = max(trials, key=lambda trial: -1 if trial[-1] is None else trial[-1])
        schema = "max_depth int, trees int, fit_rows bigint, validation_rows bigint, auc double, is_best boolean"
        return create_small_dataframe(
            spark, [(*trial, trial is best) for trial in trials], schema
        )
