"""Executor-side NumPy routines that operate on a partition of training cells, stored as blocks of arrays.

A block holds the cells of one class. Its ``coarse`` (low-cardinality) features have few distinct combinations, so they
are run-length encoded and aggregated once per run. Cells that reach the same leaf in every tree share a margin, so
margins are dictionary-encoded: ``entries`` holds each cell's index into ``margins``. A cell takes six to ten bytes.

A tree is a list of ``splits``, each (node, feature, threshold), and one output per node. Bins up to and including the
threshold go left. Split i creates nodes 2i + 1 and 2i + 2. A path is the sequence of split conditions from the root to
a node, each (feature, threshold, goes_right).
"""

import gc
import socket
import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress

import numpy as np

CELLS_PER_BLOCK = 200_000
COARSE_BINS = 32
# A Python worker with more GC-tracked objects than this has just imported its libraries.
GC_FREEZE_THRESHOLD = 20_000

Splits = list[tuple[int, int, int]]
Tree = tuple[Splits, np.ndarray]
Path = tuple[tuple[int, int, bool], ...]


def pack_blocks(
    batches: Iterable[Sequence[np.ndarray]], sizes: np.ndarray
) -> Iterator[dict]:
    """Pack column batches (*bins, is_spike, count) into blocks. ``sizes`` is the number of bins per feature."""
    buffer, num_cells = [], 0
    for *bins, labels, counts in batches:
        buffer.append(
            (np.array(bins, np.min_scalar_type(sizes.max() - 1)), labels, counts)
        )
        num_cells += len(labels)
        if num_cells >= CELLS_PER_BLOCK:
            yield from _blocks_by_class(buffer, sizes)
            buffer, num_cells = [], 0
    if buffer:
        yield from _blocks_by_class(buffer, sizes)


def advance(block: dict, trees: Sequence[Tree]) -> dict:
    """Return the block with the outputs of ``trees`` added to its margins.

    Each margin entry takes the leaf of one of its cells. Only the few cells that reach another leaf need new entries.
    """
    _prepare_worker()
    bins = _unpack_bins(block)
    entries = block["entries"].astype(np.intp)
    margins = block["margins"]
    for splits, outputs in trees:
        leaves = np.broadcast_to(find_leaf_nodes(bins, splits), entries.shape)
        entry_leaves = np.zeros(len(margins), leaves.dtype)
        entry_leaves[entries] = leaves
        diverged = np.flatnonzero(entry_leaves.take(entries) != leaves)
        pairs, pair_indices = np.unique(
            entries[diverged] * len(outputs) + leaves[diverged], return_inverse=True
        )
        entries[diverged] = len(margins) + pair_indices
        old_entries, new_leaves = np.divmod(pairs, len(outputs))
        margins = np.r_[
            margins + outputs.take(entry_leaves),
            margins[old_entries] + outputs[new_leaves],
        ]
    return block | {
        "entries": entries.astype(np.min_scalar_type(len(margins) - 1)),
        "margins": margins,
    }


def compute_histograms(
    blocks: Iterable[dict],
    sizes: np.ndarray,
    trees: Sequence[Tree],
    paths: list[Path],
    units: float,
) -> np.ndarray:
    """Compute row counts and residual sums per feature bin over all ``blocks``, indexed by path and class.

    A row's residual is the predicted probability of the opposite class after adding ``trees`` to its margin. It is
    quantised to multiples of 1 / ``units``, so sums are exact regardless of summation order.
    """
    _prepare_worker()
    # Store counts in the real part and residuals in the imaginary part, so one addition accumulates both.
    histograms = np.zeros((2, len(paths), sizes.sum()), complex)
    for block in blocks:
        # The root contains every cell, so processing it separately from the other paths avoids a copy.
        for path_slice in (
            (slice(1), slice(1, None))
            if paths[0] == () and paths[1:]
            else (slice(None),)
        ):
            _accumulate_block(
                histograms[block["label"], path_slice],
                block,
                sizes,
                trees,
                paths[path_slice],
                units,
            )
    return np.stack([histograms.real, histograms.imag], 2).swapaxes(0, 1)


def zipped_histograms(
    sizes: np.ndarray,
    trees: Sequence[Tree],
    paths: list[Path],
    units: float,
    _partition: int,
    blocks: Iterable[dict],
) -> Iterator[bytes]:
    """Yield a partition's compressed histograms. Most bins are empty, and smaller task results transfer faster."""
    yield zlib.compress(
        compute_histograms(blocks, sizes, trees, paths, units).tobytes(), 1
    )


def rows_by_bin(
    blocks: Iterable[dict], sizes: np.ndarray, paths: list[Path]
) -> Iterator[tuple[int, np.ndarray]]:
    """Return (path index, histogram) pairs, each histogram holding row counts by class and feature bin."""
    _prepare_worker()
    histograms = np.zeros((len(paths), 2, sizes.sum()))
    bin_offsets = sizes.cumsum() - sizes
    for block in blocks:
        class_histograms = histograms[:, block["label"]]
        run_bounds = np.r_[0, block["runs"].cumsum()]
        fine = list(
            zip(
                bin_offsets[~block["coarse"]].tolist(),
                sizes[~block["coarse"]].tolist(),
                block["fine"],
            )
        )
        flat_bins = np.ascontiguousarray(
            bin_offsets[block["coarse"]] + block["patterns"].T
        )
        for indices, hist in zip(
            _cell_indices_by_path(_unpack_bins(block), paths), class_histograms
        ):
            if not len(indices):
                continue
            counts = block["counts"].take(indices).astype(float)
            bounds = indices.searchsorted(run_bounds)
            (runs,) = (bounds[1:] > bounds[:-1]).nonzero()
            run_counts = np.add.reduceat(counts, bounds.take(runs))
            hist += np.bincount(
                flat_bins.take(runs, 0).ravel(),
                run_counts.repeat(flat_bins.shape[1]),
                len(hist),
            )
            for offset, size, bins in fine:
                hist[offset : offset + size] += np.bincount(
                    bins.take(indices), counts, size
                )
    return enumerate(histograms)


def find_leaf_nodes(bins: list[np.ndarray], splits: Splits) -> np.ndarray | int:
    """Return each cell's leaf node ID. Works bottom-up: each split selects between the leaves of its two subtrees."""
    leaves = {}
    node_dtype = np.min_scalar_type(2 * len(splits)).type
    for index, (node, feature, threshold) in reversed(list(enumerate(splits))):
        left, right = (
            leaves.pop(child, node_dtype(child))
            for child in (2 * index + 1, 2 * index + 2)
        )
        leaves[node] = (bins[feature] > threshold).view(np.uint8) * (left ^ right)
        leaves[node] ^= left
    return leaves.get(0, 0)


def _prepare_worker() -> None:
    """Tune a new Python worker to remove two delays that follow every task and take longer than a pass.

    Freezing the GC excludes imported libraries from garbage collection. TCP_NODELAY sends the end of a large result
    immediately instead of waiting 40 ms for the previous segment's ACK.
    """
    tracked = gc.get_objects()
    if len(tracked) > GC_FREEZE_THRESHOLD:
        for connection in [obj for obj in tracked if type(obj) is socket.socket]:
            # Closed and Unix sockets reject this option and do not need it.
            with suppress(OSError):
                connection.setsockopt(socket.IPPROTO_TCP, socket.TCP_NODELAY, 1)
        tracked.clear()
        gc.collect()
        gc.freeze()


def _blocks_by_class(batches: list[tuple], sizes: np.ndarray) -> Iterator[dict]:
    bins, labels, counts = (np.concatenate(parts, -1) for parts in zip(*batches))
    coarse = sizes <= COARSE_BINS
    order = np.lexsort([*bins[coarse], labels])
    for label in np.unique(labels).tolist():
        indices = order[labels[order] == label]
        patterns = bins[coarse].take(indices, 1)
        run_starts = np.flatnonzero(
            np.r_[True, (patterns[:, 1:] != patterns[:, :-1]).any(0)]
        )
        yield {
            "label": label,
            "coarse": coarse,
            "patterns": patterns.take(run_starts, 1),
            "runs": np.diff(run_starts, append=len(indices)),
            "fine": bins[~coarse].take(indices, 1),
            "counts": counts[indices].astype(np.min_scalar_type(counts.max())),
            "entries": np.zeros(len(indices), np.uint8),
            "margins": np.zeros(1),
        }


def _unpack_bins(block: dict) -> list[np.ndarray]:
    """Decode the block's bins, indexed by feature and cell."""
    patterns = iter(block["patterns"].repeat(block["runs"], 1))
    fine = iter(block["fine"])
    return [next(patterns if is_coarse else fine) for is_coarse in block["coarse"]]


def _cell_indices_by_path(
    bins: list[np.ndarray], paths: Iterable[Path]
) -> Iterator[np.ndarray]:
    """Yield the indices of the cells matching each path, reusing masks for the prefix shared with the previous path."""
    prefix, masks = (), [np.ones(len(bins[0]), bool)]
    for path in paths:
        while prefix != path[: len(prefix)]:
            prefix = prefix[:-1]
            masks.pop()
        for feature, threshold, goes_right in path[len(prefix) :]:
            masks.append(
                masks[-1]
                & (
                    bins[feature] > threshold
                    if goes_right
                    else bins[feature] <= threshold
                )
            )
        prefix = path
        yield np.flatnonzero(masks[-1])


def _select_cells(
    block: dict, paths: list[Path]
) -> tuple[dict, np.ndarray, Sequence[int]]:
    """Return a block of the matching cells ordered by path, each run's path index, and each path's end offset."""
    if paths == [()]:
        return block, np.zeros(len(block["runs"]), np.intp), [len(block["counts"])]
    path_cells = list(_cell_indices_by_path(_unpack_bins(block), paths))
    run_bounds = np.r_[0, block["runs"].cumsum()]
    run_lengths = np.diff([indices.searchsorted(run_bounds) for indices in path_cells])
    (path_indices, runs), selected = run_lengths.nonzero(), np.concatenate(path_cells)
    cells = {
        "patterns": block["patterns"].take(runs, 1),
        "runs": run_lengths[path_indices, runs],
        "fine": [bins.take(selected) for bins in block["fine"]],
        "counts": block["counts"].take(selected),
        "entries": block["entries"].take(selected),
    }
    return block | cells, path_indices, run_lengths.sum(1).cumsum()


def _compute_margins(block: dict, trees: Sequence[Tree]) -> np.ndarray:
    """Return each cell's margin with the outputs of ``trees`` added."""
    margins = block["margins"].take(block["entries"])
    bins = _unpack_bins(block)
    for splits, outputs in trees:
        margins += outputs.take(find_leaf_nodes(bins, splits))
    return margins


def _accumulate_block(
    histograms: np.ndarray,
    block: dict,
    sizes: np.ndarray,
    trees: Sequence[Tree],
    paths: list[Path],
    units: float,
) -> None:
    """Add the block's row counts and residuals to ``histograms``, indexed by path and flattened feature bin."""
    cells, path_indices, path_ends = _select_cells(block, paths)
    if not len(path_indices):
        return
    stats = cells["counts"].astype(complex)
    np.multiply(_compute_residuals(cells, trees, units), stats.real, out=stats.imag)

    bin_offsets = sizes.cumsum() - sizes
    run_stats = np.add.reduceat(stats, cells["runs"].cumsum() - cells["runs"])
    flat_indices = (
        path_indices * histograms.shape[1]
        + bin_offsets[block["coarse"], None]
        + cells["patterns"]
    )
    np.add.at(
        histograms.reshape(-1),
        flat_indices.ravel(),
        np.tile(run_stats, len(flat_indices)),
    )
    for hist, start, end in zip(histograms, [0, *path_ends], path_ends):
        for offset, bins in zip(bin_offsets[~block["coarse"]], cells["fine"]):
            np.add.at(hist[offset:], bins[start:end], stats[start:end])


def _compute_residuals(cells: dict, trees: Sequence[Tree], units: float) -> np.ndarray:
    """Return each cell's residual in steps of 1 / ``units``, computed once per margin entry if no trees are pending."""
    per_entry = not trees and len(cells["margins"]) < len(cells["entries"])
    residuals = cells["margins"].copy() if per_entry else _compute_margins(cells, trees)
    residuals *= 2 if cells["label"] else -2
    np.exp(residuals, out=residuals)
    residuals += 1
    np.rint(np.divide(units, residuals, out=residuals), out=residuals)
    return residuals.take(cells["entries"]) if per_entry else residuals
