"""Run-length encoded bitmaps that mark which lines of a text to keep.

A bitmap is an array of run lengths that alternate between kept and dropped lines, starting with kept. Lines after
the last run are kept, so an empty array leaves the text unchanged and ``[0, 2, 5, 1]`` drops lines 0, 1 and 7.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spotrisk.llm import corpus
from spotrisk.llm.arrays import let


def encode_keep_runs(dropped_indices: Column) -> Column:
    """Build the bitmap that drops the lines at ``dropped_indices``, which need not be sorted."""

    def run_lengths(ends: Column) -> Column:
        return F.transform(
            ends, lambda end, i: end - F.coalesce(F.get(ends, i - 1), F.lit(0))
        )

    def run_ends(indices: Column) -> Column:
        next_indices = F.transform(indices, lambda index: index + 1)
        return F.sort_array(
            F.concat(
                F.array_except(indices, next_indices),
                F.array_except(next_indices, indices),
            )
        )

    return let(let(dropped_indices, run_ends), run_lengths)


def filter_lines(text: Column, bitmap: Column) -> Column:
    """Remove the lines of ``text`` that ``bitmap`` marks as dropped."""

    def apply_mask(mask: Column) -> Column:
        return F.filter(
            corpus.lines(text), lambda _, i: F.coalesce(F.get(mask, i), F.lit(True))
        )

    keep_mask = F.flatten(
        F.transform(bitmap, lambda length, i: F.array_repeat(i % 2 == 0, length))
    )
    return F.when(
        F.size(bitmap) > 0, F.array_join(let(keep_mask, apply_mask), "\n")
    ).otherwise(text)
