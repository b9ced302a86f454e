"""Encode feature rows as ordered numeric arrays for model input."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotrisk.functions.labels import flag
from spotrisk.models.feature_sets import CATEGORICAL, FeatureSet
from spotrisk.operators.keyed import join_lookup


@dataclass(frozen=True)
class Layout:
    """A model's feature order: numeric columns, then a one-hot indicator per category seen in training.

    An unseen category has no indicator, so it is encoded as all zeros for its column.
    """

    numeric: list[str]
    categories: dict[str, list[str]]

    @classmethod
    def fit(cls, training: DataFrame, feature_set: FeatureSet) -> "Layout":
        categories_df = training.agg(
            *(F.sort_array(F.collect_set(name)).alias(name) for name in CATEGORICAL)
        )
        return cls(list(feature_set.numeric), categories_df.first().asDict())

    @property
    def names(self) -> list[str]:
        return self.numeric + [f"{name}_{value}" for name, value in self._indicators()]

    def columns(self) -> dict[str, Column]:
        """Map each feature name, in order, to its column cast to double. Numeric nulls are preserved."""
        indicators = (flag(F.col(name) == value) for name, value in self._indicators())
        feature_cols = (*map(F.col, self.numeric), *indicators)
        return {
            name: value.cast("double") for name, value in zip(self.names, feature_cols)
        }

    def encode(self, df: DataFrame) -> DataFrame:
        """Add a ``features`` array column, with the feature names in its column metadata."""
        features = F.array(*self.columns().values())
        return df.select(
            "*", features.alias("features", metadata={"names": self.names})
        )

    def _indicators(self) -> list[tuple[str, str]]:
        return [
            (name, value)
            for name, values in self.categories.items()
            for value in values
        ]


def encode_by_region(
    df: DataFrame, training: DataFrame, feature_set: FeatureSet
) -> DataFrame:
    """Add ``indicators`` and ``features``, using a separate layout fitted on each region's ``training`` rows.

    Rows from regions with no training data are dropped.
    """
    category_labels = [F.concat(F.lit(f"{name}_"), name) for name in CATEGORICAL]
    layouts = (
        training.select("region", *CATEGORICAL)
        .distinct()
        .groupBy("region")
        .agg(
            F.sort_array(F.concat(*map(F.collect_set, category_labels))).alias(
                "indicators"
            )
        )
    )
    numeric_values = F.array(
        *(F.col(name).cast("double") for name in feature_set.numeric)
    )
    one_hot = F.transform(
        "indicators", lambda name: flag(name.isin(*category_labels)).cast("double")
    )
    joined = join_lookup(df, layouts, "region", spread_by="settlement_date")
    return joined.withColumn("features", F.concat(numeric_values, one_hot))
