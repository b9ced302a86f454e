"""Cross-document line deduplication using sorted line hashes and per-document bitmaps.

Line hashes are range-partitioned and sorted by hash, document (descending) and position. The first document for
each hash owns the line. The result is a small bitmap per document, so the text itself is never sorted.

A line's deduplication key is the line with surrounding whitespace trimmed and A-Z lowercased. If a key has at least
``min_chars`` code points and occurs in at least ``min_documents`` documents, it is kept only in the document with
the largest id, which retains all its occurrences.

Null or empty text is treated as one empty line, and texts are read without truncation. Documents with a null id
have the lowest priority, and ties on id are broken by a hash of the text. Rows with the same id and text count as
one document and share a bitmap. Other columns are ignored, and empty input produces an empty result.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotrisk.llm import corpus
from spotrisk.llm.arrays import let
from spotrisk.llm.bitmaps import filter_lines, encode_keep_runs
from spotrisk.llm.frequent import frequent_values
from spotrisk.session import staged

HASH_COLUMNS = ["high", "low"]
# Limits the size of the broadcast table of hot-line owners.
MAX_HOT_LINES = 16_384


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 20, min_documents: int = 3, hot_from: int = 1000
) -> DataFrame:
    """Return a row per document: ``document``, ``doc_id``, ``n_lines``, ``n_dropped`` and the ``keep_runs`` bitmap.

    A hash cannot be split across range partitions, so to avoid skew the owners of the most frequent lines (at least
    ``hot_from`` occurrences) are computed by aggregation instead. This threshold does not affect the result.
    """
    hashed_docs = docs.select(
        corpus.document_key(), _hashed_lines(corpus.text(), min_chars).alias("hashed")
    )
    documents = staged(hashed_docs.select("document", "hashed.*"))
    occurrences = documents.select("document", F.inline("lines")).select(
        "hash.*", "document", "position"
    )

    hot_owners = F.broadcast(_find_hot_line_owners(occurrences, hot_from))
    cold_dups = _find_duplicate_lines(
        occurrences.join(hot_owners, HASH_COLUMNS, "left_anti"), min_documents
    )
    is_duplicate = (F.col("holders") >= min_documents) & (
        F.col("owner") != F.col("document")
    )
    dropped = cold_dups.unionByName(
        occurrences.join(hot_owners, HASH_COLUMNS)
        .filter(is_duplicate)
        .select(cold_dups.columns)
    )

    return (
        documents.select("document", "n_lines")
        .unionByName(dropped, allowMissingColumns=True)
        .groupBy("document")
        .agg(
            F.max("n_lines").alias("n_lines"),
            F.collect_set("position").alias("dropped"),
        )
        .select(
            "document",
            "document.doc_id",
            "n_lines",
            F.size("dropped").cast("bigint").alias("n_dropped"),
            encode_keep_runs(F.col("dropped")).alias("keep_runs"),
        )
    )


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, with_counts: bool = False
) -> DataFrame:
    """Return all rows and columns of ``docs`` with dropped lines removed from ``text``. Null text stays null.

    ``with_counts`` adds ``n_lines`` and ``n_dropped``, replacing any existing columns with those names.
    """
    rows = corpus.join_decisions(
        corpus.pack_rows(docs, corpus.document_key()), bitmaps, "left"
    )
    counts = {name: F.col(name) for name in ("n_lines", "n_dropped") if with_counts}
    return corpus.unpack_rows(
        rows,
        text=filter_lines(F.col("row.text").cast("string"), F.col("keep_runs")),
        **counts,
    )


def _hashed_lines(text: Column, min_chars: int) -> Column:
    """Return a struct of ``n_lines`` and ``lines``: the ``position`` and ``hash`` of keys of at least ``min_chars``."""

    def hash_line(line: Column, position: Column) -> Column:
        def hash_key(key: Column) -> Column:
            entry = F.struct(
                position.alias("position"), corpus.hash128(key).alias("hash")
            )
            return F.when(F.length(key) >= min_chars, entry)

        return let(F.btrim(line, F.lit(corpus.WHITESPACE_CHARS)), hash_key)

    def summarise_lines(lines: Column) -> Column:
        entries = F.array_compact(F.transform(lines, hash_line))
        return F.struct(
            F.size(lines).cast("bigint").alias("n_lines"), entries.alias("lines")
        )

    return let(
        corpus.lines(F.translate(text, ascii_uppercase, ascii_lowercase)),
        summarise_lines,
    )


def _find_hot_line_owners(occurrences: DataFrame, hot_from: int) -> DataFrame:
    """Return the ``owner`` and distinct document count (``holders``) of each hot line hash."""
    candidates = frequent_values(occurrences, F.col("high"), MAX_HOT_LINES).filter(
        F.col("estimate") >= hot_from
    )
    return staged(
        occurrences.join(
            F.broadcast(candidates), F.col("high") == F.col("candidate"), "left_semi"
        )
        .groupBy(HASH_COLUMNS)
        .agg(
            F.max("document").alias("owner"),
            F.count_distinct("document").alias("holders"),
        )
    )


def _find_duplicate_lines(occurrences: DataFrame, min_documents: int) -> DataFrame:
    """Return the ``document`` and ``position`` of lines to drop. Both windows reuse the sorted range partitions."""
    sorted_lines = occurrences.repartitionByRange(*HASH_COLUMNS).sortWithinPartitions(
        *HASH_COLUMNS, F.desc("document"), "position"
    )
    hash_window = Window.partitionBy(*HASH_COLUMNS)
    return (
        sorted_lines.withColumn(
            "holder", F.dense_rank().over(hash_window.orderBy(F.desc("document")))
        )
        .withColumn("holders", F.max("holder").over(hash_window))
        .filter((F.col("holder") > 1) & (F.col("holders") >= min_documents))
        .select("document", "position")
    )
