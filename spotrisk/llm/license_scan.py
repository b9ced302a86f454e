"""Detect licence texts and notices anywhere in a document, even if reformatted or slightly modified.

A notice is a small fraction of a long text, so MinHash bands are computed over short sliding windows with 50%
overlap. Templates are split into chunks of half a window, so every occurrence of a chunk is fully contained in some
window. When a window shares a band with a chunk, the chunk's template becomes a candidate and is verified by exact
shingle containment. The template index is shipped in the task closure, and documents are never shuffled.

Texts are tokenised into lowercase alphanumeric terms. Each row is scanned independently and without truncation, so
duplicate rows and null ids are preserved. Null text is treated as empty. Other columns are not read, and empty
input produces an empty result.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spotrisk.llm import corpus, minhash
from spotrisk.llm.batches import Ragged, map_text_batches, map_words, split_batches
from spotrisk.llm.license_templates import TEMPLATES

FINDINGS_SCHEMA = "doc_id long, licenses array<struct<license: string, start: long, end: long, containment: double>>"
SEPARATOR_PATTERN = r"[^\pL\pN]"
BATCH_BYTES = 1 << 20
# Limits the size of the index shipped to each task.
MAX_TEMPLATE_CHARS = 1 << 20


@dataclass(frozen=True)
class Settings:
    shingle_words: int = 3
    # A match must contain this fraction of a template's distinct shingles within ``stretch`` times its length.
    containment: float = 0.8
    stretch: float = 1.5
    # Shingles per template chunk. A window is twice this size.
    piece_shingles: int = 4
    # Minimum probability of retrieving a match, and the maximum number of MinHash values used to achieve it.
    recall: float = 0.9999
    values: int = 224

    def needed(self, distinct_shingles: int) -> int:
        return max(math.ceil(round(self.containment * distinct_shingles, 9)), 1)

    def least_similarity(self, template: np.ndarray) -> float:
        """Return the minimum Jaccard similarity between a match's best-preserved chunk and its window.

        Assumes that the chunk's shingles occur together in the document.
        """
        shingle_counts = np.sort(np.unique(template, return_counts=True)[1])
        chunk_size = min(self.piece_shingles, len(template))
        num_missing = shingle_counts[self.needed(len(shingle_counts)) :].sum() // (
            len(template) // chunk_size
        )
        num_matched = max(chunk_size - int(num_missing), 1)
        return num_matched / (2 * self.piece_shingles + chunk_size - num_matched)

    def banding(self, similarity: float) -> tuple[int, int]:
        """Return the (bands, rows per band) that reach ``recall`` at this similarity with fewest false positives."""
        for band_rows in range(self.values, 0, -1):
            for bands in range(1, self.values // band_rows + 1):
                if (
                    minhash.collision_probability(similarity, bands, band_rows)
                    >= self.recall
                ):
                    return bands, band_rows
        raise ValueError(
            f"{self.values} MinHash values cannot reach a recall of {self.recall}."
        )


def find_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    settings: Settings = Settings(),
) -> DataFrame:
    """Return each row's licence matches as ``FINDINGS_SCHEMA``, ordered by their zero-based code point offsets.

    ``templates`` contains (licence, text) pairs. When matches overlap, the one with the highest score (template
    shingles found minus shingles missing) is kept. Ties go to the shorter match, then the earlier one, then the
    first in ``templates``.
    """
    index = TemplateIndex(templates, settings)
    schema = to_arrow_schema(StructType.fromDDL(FINDINGS_SCHEMA))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "licenses": index.scan(batch["text"])},
                schema,
            )

    return map_text_batches(
        docs.select(corpus.doc_id(), corpus.text().alias("text")),
        scan_batches,
        FINDINGS_SCHEMA,
    )


class _Match(NamedTuple):
    """A template match; the best match sorts first. ``first`` and ``length`` are measured in terms."""

    demerit: int
    length: int
    first: int
    template: int
    containment: float


class TemplateIndex:
    """LSH index of the templates: their shingle sets and, per banding, the sorted band keys of their chunks."""

    def __init__(self, templates: Sequence[tuple[str, str]], settings: Settings):
        if not 0 < sum(len(text) for _, text in templates) <= MAX_TEMPLATE_CHARS:
            raise ValueError(
                f"The templates must have between 1 and {MAX_TEMPLATE_CHARS} characters in all."
            )
        terms = map_words(pa.array([text for _, text in templates]), _hash_terms)
        if terms.lengths.min() < settings.shingle_words:
            raise ValueError(
                f"Every template needs at least {settings.shingle_words} words."
            )
        shingles = minhash.shingles(terms, settings.shingle_words)

        self.settings = settings
        self.multipliers = minhash.hash_multipliers(settings.values)
        self.names = [name for name, _ in templates]
        self.sets = [frozenset(row.tolist()) for row in shingles.rows()]
        self.reaches = np.ceil(settings.stretch * shingles.lengths).tolist()
        self.all_shingles = np.unique(shingles.values)

        entries = defaultdict(list)
        for template_id, template in enumerate(shingles.rows()):
            banding = settings.banding(settings.least_similarity(template))
            chunk_size = min(settings.piece_shingles, len(template))
            starts = np.minimum(
                np.arange(0, len(template), chunk_size), len(template) - chunk_size
            )
            chunks = template[starts[:, None] + np.arange(chunk_size)]
            keys = minhash.band_keys(self._sign(chunks), self.multipliers, *banding)
            entries[banding].append(
                np.stack([keys.ravel(), np.full(keys.size, template_id, np.uint64)])
            )
        self.tables = {
            banding: np.unique(np.hstack(parts), axis=1)
            for banding, parts in entries.items()
        }

    def scan(self, texts: pa.Array) -> list[list[dict]]:
        shingles = minhash.shingles(
            map_words(texts, _hash_terms), self.settings.shingle_words
        )
        hit_positions = np.flatnonzero(
            pc.is_in(shingles.values, value_set=pa.array(self.all_shingles))
        )
        findings = [[] for _ in range(len(texts))]
        for row, template_ids in self.retrieve(shingles, hit_positions).items():
            start, end = np.searchsorted(hit_positions, shingles.bounds[row : row + 2])
            positions = hit_positions[start:end]
            row_hits = list(
                zip(
                    (positions - shingles.bounds[row]).tolist(),
                    shingles.values[positions].tolist(),
                )
            )
            if matches := [
                match
                for template_id in template_ids
                for match in self._verify(row_hits, template_id)
            ]:
                findings[row] = self._report(texts.slice(row, 1), matches)
        return findings

    def retrieve(
        self, shingles: Ragged, hit_positions: np.ndarray
    ) -> dict[int, set[int]]:
        """Map each row to the ids of the templates that share a band with one of its windows.

        A window can only share a band if it contains a template shingle, so signatures are computed only for the
        windows around ``hit_positions``.
        """
        stride = self.settings.piece_shingles
        row_starts = shingles.bounds[
            np.searchsorted(shingles.bounds, hit_positions, "right") - 1
        ]
        aligned_starts = hit_positions - (hit_positions - row_starts) % stride
        window_starts = np.unique(
            np.concatenate(
                [aligned_starts, np.maximum(aligned_starts - stride, row_starts)]
            )
        )
        rows = np.searchsorted(shingles.bounds, window_starts, "right") - 1
        positions = np.minimum(
            window_starts[:, None] + np.arange(2 * stride),
            shingles.bounds[rows + 1, None] - 1,
        )
        signatures = self._sign(shingles.values[positions])

        candidates = defaultdict(set)
        for banding, (index_keys, template_ids) in self.tables.items():
            keys = minhash.band_keys(signatures, self.multipliers, *banding)
            low = np.searchsorted(index_keys, keys)
            high = np.searchsorted(index_keys, keys, "right")
            hits = np.nonzero(low < high)
            for row, start, end in zip(
                rows[hits[0]].tolist(), low[hits].tolist(), high[hits].tolist()
            ):
                candidates[row].update(template_ids[start:end].tolist())
        return candidates

    def _sign(self, sets: np.ndarray) -> np.ndarray:
        return minhash.signatures(
            Ragged.of(sets.ravel(), np.full(len(sets), sets.shape[1])), self.multipliers
        )

    def _verify(
        self, row_hits: list[tuple[int, int]], template_id: int
    ) -> Iterator[_Match]:
        """Slide a window over the (position, shingle) pairs and yield the tightest match ending at each."""
        template_shingles = self.sets[template_id]
        hits = [
            (position, shingle)
            for position, shingle in row_hits
            if shingle in template_shingles
        ]
        required = self.settings.needed(len(template_shingles))
        window_counts = Counter()
        left = 0
        for position, shingle in hits:
            window_counts[shingle] += 1
            start, left_shingle = hits[left]
            while (
                position - start >= self.reaches[template_id]
                or window_counts[left_shingle] > 1
            ):
                window_counts[left_shingle] -= 1
                if not window_counts[left_shingle]:
                    del window_counts[left_shingle]
                left += 1
                start, left_shingle = hits[left]
            if (overlap := len(window_counts)) >= required:
                length = position - start + self.settings.shingle_words
                yield _Match(
                    len(template_shingles) - 2 * overlap,
                    length,
                    start,
                    template_id,
                    overlap / len(template_shingles),
                )

    def _report(self, text: pa.Array, matches: list[_Match]) -> list[dict]:
        lengths = pc.utf8_length(
            pc.split_pattern_regex(text, SEPARATOR_PATTERN).flatten()
        ).to_numpy()
        ends = (np.cumsum(lengths + 1) - 1)[lengths > 0]
        starts = ends - lengths[lengths > 0]
        is_covered = np.zeros(len(ends), bool)
        findings = []
        for _, length, first_term, template_id, containment in sorted(matches):
            if not is_covered[first_term : first_term + length].any():
                is_covered[first_term : first_term + length] = True
                span = {
                    "start": starts[first_term],
                    "end": ends[first_term + length - 1],
                }
                findings.append(
                    {
                        "license": self.names[template_id],
                        **span,
                        "containment": containment,
                    }
                )
        return sorted(findings, key=lambda finding: finding["start"])


def _hash_terms(words: pa.Array) -> pa.LargeListArray:
    """Split each word into lowercase alphanumeric terms and return their hashes."""
    terms = pc.split_pattern_regex(words, SEPARATOR_PATTERN)
    hashes = minhash.hash_words(pc.utf8_lower(terms.flatten()))
    return pa.LargeListArray.from_arrays(
        hashes.offsets.take(terms.offsets), hashes.values
    )
