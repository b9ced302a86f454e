"""Executor-side helpers that convert the texts in an Arrow batch to flat numeric arrays."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_ARROW_BATCH_BYTES = 4_000_000


class Ragged(NamedTuple):
    """A ragged array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows(self) -> list[np.ndarray]:
        return [
            self.values[start:end] for start, end in zip(self.bounds, self.bounds[1:])
        ]

    def padded(self, pad_widths: np.ndarray | int, pad_value: int) -> "Ragged":
        """Return a copy with each row right-padded by ``pad_widths`` copies of ``pad_value``."""
        return Ragged.of(
            np.insert(self.values, np.repeat(self.bounds[1:], pad_widths), pad_value),
            self.lengths + pad_widths,
        )

    def to_arrow(self) -> pa.LargeListArray:
        return pa.LargeListArray.from_arrays(self.bounds, self.values)


def map_text_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call ``mapInArrow``, first setting the session's Arrow batch limit to ``MAX_ARROW_BATCH_BYTES`` if it is unset.

    Several copies of each batch are held off-heap, and Spark's default limit lets text batches grow very large.
    """
    conf = df.sparkSession.conf
    if conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(ARROW_BATCH_BYTES_CONF, MAX_ARROW_BATCH_BYTES)
    return df.mapInArrow(func, schema)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_text_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``max_text_bytes`` of ``text``, not counting its first row."""
    for batch in filter(len, batches):
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        split_points = [
            0,
            *(np.flatnonzero(np.diff(cumulative_bytes // max_text_bytes)) + 1),
            len(batch),
        ]
        yield from (
            batch.slice(start, end - start)
            for start, end in zip(split_points, split_points[1:])
        )
        # Python workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def map_words(
    texts: pa.Array, encode_words: Callable[[pa.Array], pa.LargeListArray]
) -> Ragged:
    """Encode each word as a list of numbers and concatenate the lists for each text.

    ``encode_words`` receives each distinct word once, and may receive ``""``.
    """
    words = pc.ascii_split_whitespace(texts)
    dict_array = words.flatten().dictionary_encode()
    encoded = encode_words(dict_array.dictionary).take(dict_array.indices)
    return Ragged(
        encoded.flatten().to_numpy(),
        encoded.offsets.to_numpy()[words.offsets.to_numpy()],
    )
