"""Queries that run each operator with production settings on the full ``documents`` table of a data directory.

The results are reports that contain counts, offsets and digests instead of texts and token ids.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spotrisk.llm import (
    corpus,
    exact_dedup,
    jaccard_join,
    license_scan,
    line_dedup,
    mixing,
    packing,
    quality,
    sharding,
)

TRAINING_MIX = mixing.MixConfig(
    mixing.round_robin_weights(5, 2, 1), volume=1.5, max_copies=2
)


def training_vocabulary(tokenizer_dir: str | None = None) -> packing.Vocabulary:
    """Return the word-level BPE vocabulary in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return packing.Vocabulary(path, end_id=2, by_words=True)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, its boilerplate removal counts and whether it passes the filter."""
    results = quality.assess_quality(corpus.read_table(spark, data_dir))
    signal_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    n_removed_lines = F.size("removed_lines").cast("bigint").alias("n_removed_lines")
    return results.select(
        "doc_id",
        *signal_cols,
        "base_failed",
        "kept",
        n_removed_lines,
        "n_removed_words",
        "depleted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    plan = mixing.plan_mix(corpus.read_table(spark, data_dir), TRAINING_MIX)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's power-of-two pieces with their token id checksums and sequence ids."""
    pieces = packing.decompose(
        corpus.read_table(spark, data_dir), training_vocabulary()
    )
    checksummed = pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    offset = F.lit(0).cast("bigint").alias("offset")
    return packing.assign_length_buckets(checksummed).select(
        *checksummed.columns, "sequence_id", offset, "bucket"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    duplicates = exact_dedup.find_exact_duplicates(corpus.read_table(spark, data_dir))
    return duplicates.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence texts and notices detected in each document."""
    matches = license_scan.find_licenses(corpus.read_table(spark, data_dir))
    license_ids = F.array_join(F.sort_array(F.array_distinct("licenses.license")), ",")
    return matches.select(
        "doc_id",
        F.size("licenses").cast("bigint").alias("n_matches"),
        license_ids.alias("license_ids"),
        F.array_max("licenses.containment").alias("best_containment"),
        _format_spans(F.col("licenses"), "license").alias("spans"),
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similarity links."""
    clusters = jaccard_join.find_similarity_clusters(corpus.read_table(spark, data_dir))
    return clusters.select("doc_id", "class_id", "n_links", "best_similarity")


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of roughly equal byte size, keeping exact duplicates in the same shard."""
    docs = corpus.read_table(spark, data_dir).select("doc_id", "text")
    return sharding.shard_documents(
        docs, sharding.link_exact_duplicates(docs), shards=16
    ).select(
        "doc_id",
        sharding.text_size_bytes(corpus.text()).alias("size"),
        F.crc32(corpus.text().cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of lines dropped as cross-document duplicates and a digest of the remaining text."""
    docs = corpus.read_table(spark, data_dir).select("doc_id", "text")
    deduped = line_dedup.apply_bitmaps(
        docs, line_dedup.build_keep_bitmaps(docs), with_counts=True
    )
    return deduped.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(corpus.text(), 256).alias("kept_sha256"),
    )


def _format_spans(spans: Column, label: str) -> Column:
    """Format spans as a comma-separated list of ``label:start:end``."""
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span[label], span["start"], span["end"]),
        ),
        ",",
    )
