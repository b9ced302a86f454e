"""Sample whole documents from each source to match target weights, with token-level precision.

Each source is first repeated in full as many times as fits in its target. Filling the remaining budget is a
subset-sum problem, solved on a histogram of exact document lengths, which stays small regardless of source size.
For each length, the first documents in a seeded random order then get one extra copy.

Null text is treated as empty, and empty documents are only included in full passes over their source. Documents
with a null source are grouped as one source. Every row counts as a document, including duplicates and rows with
a null id. Texts are never truncated. Other columns only break ties, and empty input produces empty output.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotrisk.llm import corpus
from spotrisk.llm.arrays import array_literal
from spotrisk.operators.ordered import add_row_index
from spotrisk.session import staged

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weights = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixConfig:
    weights: Weights
    # Output size as a multiple of the corpus size.
    volume: float = 1.0
    # Maximum copies per document. A source's shortfall is redistributed to the other sources by weight.
    max_copies: int = 2
    seed: int = 0
    # Tokens of each budget allocated by dynamic programming. The rest is sampled proportionally across lengths.
    fitted_tokens: int = 65_536


def named_weights(weights: Mapping[str | None, float]) -> Weights:
    """Assign weights by source name. Unlisted sources get a weight of 0."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))


def round_robin_weights(*weights: float) -> Weights:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight = array_literal(weights, "double")[
            (F.col("turn") % len(weights)).cast("int")
        ]
        return (
            add_row_index(sources, [F.asc_nulls_last("source")], "turn")
            .withColumn("weight", weight)
            .drop("turn")
        )

    return assign_weights


def plan_mix(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Compute how many copies of each input row to include in the mix.

    Returns ``document``, ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.
    ``size`` is the document length in tokens and defaults to the word count; null is treated as 0.
    """
    size = (
        corpus.word_count(corpus.text())
        if size is None
        else F.greatest(size.cast("bigint"), F.lit(0))
    )
    # A global range-partitioned sort spreads even a skewed length across many tasks.
    # Wrapping the source in a struct makes the join key null-safe.
    keys = {
        "origin": F.struct(F.col("source").cast("string").alias("source")),
        "size": size,
        "draw": F.xxhash64(F.lit(config.seed), corpus.document_key()),
        "document": corpus.row_key(),
        "serial": F.monotonically_increasing_id(),
    }
    ranked = add_row_index(
        staged(docs.select(*(key.alias(name) for name, key in keys.items()))),
        list(keys),
        "place",
    )
    histogram = staged(
        ranked.groupBy("origin", "size").agg(
            F.count("*").alias("n"), F.min("place").alias("front")
        )
    )
    copies = F.col("passes") + (F.col("place") < F.col("cut")).cast("int")
    return ranked.join(
        _compute_sampling_cutoffs(histogram, config), ["origin", "size"]
    ).select(
        "document",
        "document.doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
    )


def mix(docs: DataFrame, config: MixConfig, size: Column | None = None) -> DataFrame:
    """Repeat each row of ``docs`` as many times as :func:`plan_mix` specifies, preserving all columns."""
    rows = corpus.join_distinct_rows(
        docs, plan_mix(docs, config, size).where("copies > 0")
    )
    return corpus.unpack_rows(
        rows.select("row", F.explode(F.sequence(F.lit(1), "copies")))
    )


def source_targets(sources: DataFrame, volume: float, max_copies: int) -> DataFrame:
    """Add a ``target`` token count for each source, based on its ``source_size`` and ``weight``.

    Uses water-filling: the tokens per unit of weight increase until no additional source reaches its cap.
    """
    sources = staged(sources)
    weight = F.col("weight")
    cap = max_copies * F.col("source_size")
    tokens_per_weight = 0.0
    while True:
        is_capped = cap <= tokens_per_weight * weight
        remaining_tokens = volume * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        (next_tokens_per_weight,) = sources.agg(
            F.try_divide(remaining_tokens, F.sum(F.when(~is_capped, weight)))
        ).first()
        if (
            next_tokens_per_weight is None
            or next_tokens_per_weight <= tokens_per_weight
        ):
            return sources.withColumn(
                "target", F.least(cap.cast("double"), tokens_per_weight * weight)
            )
        tokens_per_weight = next_tokens_per_weight


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, fitted_tokens: int, seed: int
) -> np.ndarray:
    """Return how many documents of each length to select so that their token total is closest to ``budget``.

    All but ``fitted_tokens`` of the budget is allocated proportionally across lengths, carrying the rounding error
    over to the next shorter length. The remainder can only be much larger than that if every unselected document
    is longer still. In that case the knapsack uses coarser units, so that its DP table never exceeds four times
    ``fitted_tokens``.
    """
    selected = np.zeros_like(counts)
    proportional_budget = max(budget - fitted_tokens, 0)
    total_tokens = int(lengths @ counts)
    cumulative_tokens = allocated = 0
    for i in np.argsort(-lengths):
        if length := int(lengths[i]):
            cumulative_tokens += length * int(counts[i])
            selected[i] = min(
                counts[i],
                (cumulative_tokens * proportional_budget // total_tokens - allocated)
                // length,
            )
            allocated += length * int(selected[i])
    unit = (budget - allocated) // (2 * fitted_tokens) + 1
    return selected + _solve_bounded_knapsack(
        lengths // unit, counts - selected, (budget - allocated) // unit, seed
    )


def _solve_bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return the counts whose total length is closest to ``budget``, preferring the lower total on ties.

    Each count is split into bundles of 1, 2, 4, ... documents (binary splitting). The bundles are processed in a
    seeded random order to avoid bias toward any length.
    """
    max_sum = 2 * budget
    bundles = []
    for i in np.flatnonzero(lengths):
        remaining = min(counts[i], max_sum // lengths[i])
        bundle_size = 1
        while remaining > 0:
            bundles.append((i, min(bundle_size, remaining)))
            remaining = remaining - bundle_size
            bundle_size = 2 * bundle_size

    reachable = np.zeros(max_sum + 1, bool)
    reachable[0] = True
    last_bundle = np.zeros(max_sum + 1, np.int32)
    for bundle_idx in np.random.default_rng(seed).permutation(len(bundles)):
        if reachable[budget]:
            break
        i, n_docs = bundles[bundle_idx]
        n_tokens = lengths[i] * n_docs
        new_sums = (
            np.flatnonzero(reachable[:-n_tokens] & ~reachable[n_tokens:]) + n_tokens
        )
        reachable[new_sums], last_bundle[new_sums] = True, bundle_idx

    sums = np.flatnonzero(reachable)
    remaining_sum = sums[np.abs(sums - budget).argmin()]
    selected = np.zeros_like(counts)
    while remaining_sum:
        i, n_docs = bundles[last_bundle[remaining_sum]]
        selected[i] += n_docs
        remaining_sum -= lengths[i] * n_docs
    return selected


def _compute_sampling_cutoffs(histogram: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the number of full ``passes`` and the cutoff index ``cut`` for each source and size.

    Rows with an index below ``cut`` get one extra copy.
    """
    sources = histogram.groupBy("origin").agg(
        F.sum(F.col("size") * F.col("n")).alias("source_size")
    )
    weighted = config.weights(sources.withColumn("source", F.col("origin.source")))
    targets = source_targets(weighted, config.volume, config.max_copies).select(
        "origin", "source_size", "target"
    )
    fitted_tokens = config.fitted_tokens
    seed = config.seed

    def fit_source(counts: pd.DataFrame) -> pd.DataFrame:
        counts = counts.sort_values("size")
        passes, budget = divmod(
            round(counts["target"].iloc[0]), max(int(counts["source_size"].iloc[0]), 1)
        )
        extra = fit_budget(
            counts["size"].to_numpy(),
            counts["n"].to_numpy(),
            budget,
            fitted_tokens,
            seed,
        )
        return counts.assign(passes=passes, cut=counts["front"] + extra).drop(
            columns=["n", "front"]
        )

    schema = "origin struct<source: string>, size long, source_size long, target double, passes int, cut long"
    return (
        histogram.join(targets, "origin")
        .groupBy("origin")
        .applyInPandas(fit_source, schema)
    )
