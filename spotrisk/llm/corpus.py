"""Shared helpers for the corpus operators: text access, word and line splitting, and document join keys.

An operator scans the texts once, makes its decisions on narrow rows of hashes and counts, and joins them back
to the texts only if the caller needs the texts. IDs may be null or duplicated, so the join key is
:func:`document_key`. The caller's columns are nested in a single struct meanwhile, to avoid name collisions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spotrisk.sources import folders

# Word delimiters. In Spark's regular expressions, \s matches exactly these characters.
WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
# The key's type after a Parquet round trip. Any other type would need a cast in the join, causing an extra shuffle.
DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, content: bigint>"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{folders.literal(data_dir)}/{name}.parquet")


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text(col_name: str = "text") -> Column:
    """Return the text column, replacing null with an empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def words(text_col: Column) -> Column:
    return F.regexp_extract_all(text_col, F.lit(r"\S+"), 0)


def word_count(text_col: Column) -> Column:
    return F.size(words(text_col)).cast("bigint")


def lines(text_col: Column) -> Column:
    return F.split(text_col, "\n")


def collapse_whitespace(text_col: Column) -> Column:
    """Replace each whitespace run with one space. For speed, the regex skips single spaces, the most common case."""
    return F.regexp_replace(text_col, r"\s(?:\s+|(?<! ))", " ")


def hash128(*cols: Column) -> Column:
    """Return a 128-bit hash as a struct. A 64-bit hash would have collisions among the lines of a large corpus."""
    return F.struct(
        F.xxhash64(*cols).alias("high"), F.xxhash64(F.lit(1), *cols).alias("low")
    )


def document_key(*extra_cols: Column) -> Column:
    """Build the non-null ``document`` join key from the ID and a hash of the text and ``extra_cols``."""
    return (
        F.struct(doc_id(), F.xxhash64(text(), *extra_cols))
        .cast(DOCUMENT_KEY_TYPE)
        .alias("document")
    )


def row_key() -> Column:
    """Build a :func:`document_key` over all columns, so that rows with the same key are interchangeable."""
    metadata = F.struct("*").withField("text", F.isnull("text"))
    # Hash both forms: JSON distinguishes null from "null" but loses timestamp precision; a string cast is the reverse.
    return document_key(F.to_json(metadata), metadata.cast("string"))


def document_sort_key(document: Column) -> Column:
    """Build a sort key that orders documents with a null ID last."""
    return F.struct(
        document["doc_id"].isNull().alias("nameless"), document.alias("document")
    )


def pack_rows(docs: DataFrame, key: Column) -> DataFrame:
    """Select ``key`` and a ``row`` struct that holds all columns of ``docs``."""
    return docs.select(key, F.struct("*").alias("row"))


def join_decisions(
    packed_df: DataFrame, decisions_df: DataFrame, how: str
) -> DataFrame:
    """Join at most one narrow decision row per ``document``, using a shuffle hash join to avoid sorting the texts."""
    return packed_df.join(decisions_df.hint("shuffle_hash"), "document", how)


def join_distinct_rows(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Add the ``row`` struct to decisions keyed by :func:`row_key`. Rows are deduplicated before the shuffle."""
    return (
        pack_rows(docs, row_key())
        .dropDuplicates(["document"])
        .join(decisions_df, "document")
    )


def unpack_rows(packed_df: DataFrame, **overrides: Column) -> DataFrame:
    """Expand the ``row`` struct into columns, adding or replacing those named in ``overrides``."""
    row = F.col("row")
    for name, value in overrides.items():
        row = row.withField(name, value)
    return packed_df.select(row.alias("row")).select("row.*")
