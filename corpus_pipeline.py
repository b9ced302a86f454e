"""Build training sequences from raw documents: filter, deduplicate lines and documents, mix, and pack.

Each stage takes the session, the previous stage's output, and the input directory. All stages but the last
preserve their input columns, whatever their names, and update ``n_chars`` when the text changes.
See each operator's module for how it handles nulls, duplicate rows, long texts and empty tables.
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotrisk.llm import corpus, jaccard_join, line_dedup, mixing, packing, quality
from spotrisk.llm.queries import TRAINING_MIX, training_vocabulary
from spotrisk.session import build_session, staged, staged_briefly


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and drop documents that are short, repetitive or lost too much text."""
    return _refresh_char_count(quality.clean_documents(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each frequently repeated line in only one document, then drop documents with no words left."""
    deduped_df = line_dedup.apply_bitmaps(
        docs, staged(line_dedup.build_keep_bitmaps(docs).filter("n_dropped > 0"))
    )
    return _refresh_char_count(deduped_df.filter(corpus.text().rlike(r"\S")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. A document sampled twice appears as two identical rows."""
    return mixing.mix(docs, TRAINING_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row into token ID sequences whose lengths are powers of two."""
    return packing.pack(docs, training_vocabulary())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet.

    A staging table is released once the next is written, so at most two exist at a time, and none after a failure.
    """
    docs = corpus.read_table(spark, sf_dir)
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as stack:
        for stage in intermediate_stages:
            with stack.pop_all():
                docs = stack.enter_context(staged_briefly(stage(spark, docs, sf_dir)))
        return staged(final_stage(spark, docs, sf_dir))


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--save",
        required=True,
        help="a new folder for the sequences, with a subfolder per length",
    )
    options = parser.parse_args()
    packing.write_buckets(run(build_session(), options.data), options.save)
