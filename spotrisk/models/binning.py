"""Aggregate training rows into weighted cells for tree learners.

Trees only compare features with bin edges, so rows with the same bins and label are indistinguishable. For a
learner that uses all rows without subsampling, they are equivalent to a single cell with their combined weight.
Each training pass then scans a number of cells that is bounded by the binning, however long the history is.
"""

import math
import sys
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from spotrisk.models.encoding import Layout
from spotrisk.models.feature_sets import CATEGORICAL, FeatureSet
from spotrisk.session import checkpoint, staged

# Candidate bin edges per power of two, which spaces them less than 1% apart at any magnitude.
EDGES_PER_OCTAVE = 128
# Approximate maximum number of cells per training task, so the task count scales with the data.
CELLS_PER_TASK = 40_000


@dataclass(frozen=True)
class Binning:
    """A feature layout with the bin edges of its numeric features. Bin 0 is reserved for missing values."""

    layout: Layout
    edges: dict[str, list[float]]

    @property
    def bin_columns(self) -> list[str]:
        return [f"_bin_{name}" for name in self.layout.names]

    @property
    def sizes(self) -> list[int]:
        """The number of bins for each feature."""
        return [len(self.edges.get(name, ())) + 2 for name in self.layout.names]

    def with_bins(self, rows: DataFrame) -> DataFrame:
        """Add ``bin_columns``. Indicator features use their value as the bin index."""
        features = self.layout.columns()
        numeric = self.layout.numeric
        values = {
            f"_value_{name}": F.coalesce(features.pop(name), F.lit(-math.inf))
            for name in numeric
        }
        indicators = {f"_bin_{name}": value for name, value in features.items()}
        bucketizer = Bucketizer(
            inputCols=list(values),
            outputCols=self.bin_columns[: len(numeric)],
            splitsArray=[
                [-math.inf, -sys.float_info.max, *self.edges[name], math.inf]
                for name in numeric
            ],
        )
        return bucketizer.transform(rows.withColumns(values | indicators)).drop(*values)

    def with_vector(self, binned: DataFrame) -> DataFrame:
        """Replace ``bin_columns`` with the MLlib vector column ``features``."""
        # Bucketizer marks its output as nominal. Strip that metadata so the bins are treated as ordered.
        ordinal = binned.select(
            *(F.col(name).alias(name, metadata={}) for name in binned.columns)
        )
        assembler = VectorAssembler(inputCols=self.bin_columns, outputCol="features")
        return assembler.transform(ordinal).drop(*self.bin_columns)

    def count_cells(self, rows: DataFrame) -> DataFrame:
        """Return the ``count`` of ``rows`` for each :meth:`cell_key`."""
        return self.with_bins(rows).groupBy(*self.cell_key()).count()

    def cell_key(self) -> list[Column]:
        """Bit-pack ``bin_columns`` and ``is_spike`` into as few longs as needed, usually one."""
        words = {}
        for name, (word, shift, _) in self._key_fields().items():
            words[word] = words.get(word, 0) + F.shiftleft(
                F.col(name).cast("bigint"), shift
            )
        return [bits.alias(word) for word, bits in words.items()]

    def from_cell_key(self) -> list[Column]:
        """Unpack the :meth:`cell_key` columns into integer ``bin_columns`` and ``is_spike``."""
        values = {
            name: F.shiftright(word, shift).bitwiseAND(2**width - 1).cast("int")
            for name, (word, shift, width) in self._key_fields().items()
        }
        return [values[name].alias(name) for name in (*self.bin_columns, "is_spike")]

    def _key_fields(self) -> dict[str, tuple[str, int, int]]:
        """Return each column's word, shift and bit width. Keys sort by label, then by the features with fewest bins."""
        fields, word_index, free_bits = {}, 0, 63
        for size, name in [(2, "is_spike"), *sorted(zip(self.sizes, self.bin_columns))]:
            width = (size - 1).bit_length()
            if width > free_bits:
                word_index, free_bits = word_index + 1, 63
            free_bits -= width
            fields[name] = f"_key_{word_index}", free_bits, width
        return fields


@dataclass(frozen=True)
class TrainingCells:
    """Training row counts grouped by bins and label. ``checksum`` changes whenever the counts do.

    ``keyed`` holds each cell's :meth:`Binning.cell_key` and ``count``, which is far smaller than a column per feature.
    """

    binning: Binning
    keyed: DataFrame
    cells: int
    rows: int
    spikes: int
    checksum: int

    @classmethod
    def count(
        cls, train_df: DataFrame, feature_set: FeatureSet, bins: int
    ) -> "TrainingCells":
        """Scan ``train_df`` once to fit categories and bin edges and once to count cells. Requires both classes."""
        binning = _fit_binning(train_df, feature_set, bins)
        cell_counts = staged(binning.count_cells(train_df))
        num_cells, num_rows, num_spikes, checksum = (
            _decode_cell_keys(cell_counts, binning)
            .agg(
                F.count("*"),
                F.sum("count"),
                F.sum(F.col("count") * F.col("is_spike")),
                F.bit_xor(F.xxhash64("*")),
            )
            .first()
        )
        if not num_spikes or num_spikes == num_rows:
            raise ValueError(
                f"The {feature_set.name} model needs both spikes and non-spikes to train on."
            )
        return cls(binning, cell_counts, num_cells, num_rows, num_spikes, checksum)

    @property
    def spike_weight(self) -> float:
        """The class weight for spikes that balances the two classes, given a weight of 1 for non-spikes."""
        return (self.rows - self.spikes) / self.spikes

    def placed(self, num_partitions: int) -> DataFrame:
        """Return the cells as (integer bins, is_spike, count), evenly partitioned and sorted to cluster similar cells."""
        key_columns = self.keyed.columns[:-1]
        partitioned = self.keyed.repartition(
            num_partitions, *key_columns
        ).sortWithinPartitions(key_columns)
        return partitioned.select(*self.binning.from_cell_key(), "count")

    def weighted_vectors(self) -> DataFrame:
        """Return the cells as (features, is_spike, weight), with balanced class weights.

        Partitioning and sort order depend only on the cells' content, so the same rows always produce the same model.
        """
        keys = [*self.binning.bin_columns, "is_spike"]
        num_partitions = math.ceil(self.cells / CELLS_PER_TASK)
        cells = (
            _decode_cell_keys(self.keyed, self.binning)
            .repartition(num_partitions, *keys)
            .sortWithinPartitions(keys)
        )
        class_weight = F.when(F.col("is_spike") == 1, self.spike_weight).otherwise(1.0)
        weighted = cells.withColumn("weight", class_weight * F.col("count")).drop(
            "count"
        )
        return checkpoint(self.binning.with_vector(weighted))


def _decode_cell_keys(cell_counts: DataFrame, binning: Binning) -> DataFrame:
    """Unpack the cell keys, casting the bins to doubles to match :meth:`Binning.with_bins`."""
    cells = cell_counts.select(*binning.from_cell_key(), "count")
    return cells.withColumns(
        {name: F.col(name).cast("double") for name in binning.bin_columns}
    )


def _fit_binning(train_df: DataFrame, feature_set: FeatureSet, bins: int) -> Binning:
    """Fit bin edges as class-balanced quantiles of each numeric feature, so rare spikes get half the bins.

    Values are counted exactly on a logarithmic grid of a few thousand steps. Unlike a quantile sketch, this gives
    the same edges for any partitioning. A low-cardinality feature gets one bin per distinct value.
    """
    features = [*feature_set.numeric, *CATEGORICAL]
    histogram = _count_on_grid(train_df, features)
    by_feature = Window.partitionBy("input", "category")
    preceding = by_feature.orderBy("edge").rowsBetween(Window.unboundedPreceding, -1)
    cdfs = (
        F.try_divide(F.sum(name).over(preceding), F.sum(name).over(by_feature))
        for name in ("spikes", "others")
    )
    quantile = F.floor(F.zeroifnull(sum(cdfs) / 2) * (bins - 1))
    bin_index = F.when(
        F.count("*").over(by_feature) < bins, F.count("*").over(preceding)
    ).otherwise(quantile)
    binned = histogram.withColumn("bin", bin_index).filter(
        "bin > 0 OR category IS NOT NULL"
    )
    bin_rows = (
        binned.groupBy("input", "category", "bin")
        .agg(F.min("edge").alias("edge"))
        .collect()
    )

    def group_by_feature(field: str, names: tuple[str, ...]) -> dict[str, list]:
        return {
            name: sorted(row[field] for row in bin_rows if features[row.input] == name)
            for name in names
        }

    layout = Layout(
        list(feature_set.numeric), group_by_feature("category", CATEGORICAL)
    )
    return Binning(layout, group_by_feature("edge", feature_set.numeric))


def _count_on_grid(train_df: DataFrame, features: list[str]) -> DataFrame:
    """Count ``spikes`` and ``others`` by ``input`` (an index into ``features``), ``category`` and lower ``edge``.

    Categorical and integer features have few distinct combinations, so they are pre-aggregated before unpivoting.
    """

    def to_struct(name: str) -> Column:
        value, category = (
            (F.lit(0), F.col(name))
            if name in CATEGORICAL
            else (F.col(name), F.lit(None))
        )
        fields = F.struct(F.lit(features.index(name)), value, category)
        return fields.cast("struct<input: int, value: double, category: string>")

    def unpivot(rows: DataFrame, names: list[str]) -> DataFrame:
        return rows.select(
            "is_spike", "count", F.inline(F.array(*map(to_struct, names)))
        )

    integer_columns = {
        field.name
        for field in train_df.schema
        if isinstance(field.dataType, IntegralType)
    }
    discrete = [
        name for name in features if name in CATEGORICAL or name in integer_columns
    ]
    values = unpivot(train_df.groupBy(*{"is_spike", *discrete}).count(), discrete)
    if continuous := [name for name in features if name not in discrete]:
        values = values.union(
            unpivot(train_df.withColumn("count", F.lit(1)), continuous)
        )
    step = F.pow(2, F.floor(F.log2(F.abs("value")))) / EDGES_PER_OCTAVE
    lower_edge = F.coalesce(
        F.floor(F.col("value") / F.col("step")) * F.col("step"), F.lit(0.0)
    )
    spike_count = F.col("count") * F.col("is_spike")
    return (
        values.dropna(subset="value")
        .withColumn("step", step)
        .groupBy("input", "category", lower_edge.alias("edge"))
        .agg(
            F.sum(spike_count).alias("spikes"),
            F.sum(F.col("count") - spike_count).alias("others"),
        )
    )
