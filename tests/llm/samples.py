"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.comparison import assert_rows_equal

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "document row key digest kept size copies place host lines keep_runs n_lines count origin length".split()


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from ``rows``, padding short rows with nulls."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema).repartition(3)


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    extra_columns = [F.lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, "a.b")]
    return rows.select(
        "*", *extra_columns, F.create_map(F.lit(1), F.lit(2)).alias("tags")
    )


def assert_extra_columns_unchanged(rows: list) -> None:
    assert rows
    assert all(
        tuple(row)[3 : len(CONFLICTING_COLUMNS) + 5]
        == (*CONFLICTING_COLUMNS, "a.b", {1: 2})
        for row in rows
    )


def generate_text(seed: int, num_words: int, per_line: int = 12) -> str:
    """Generate a text of ``num_words`` random words, nearly all of them unique."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeioubdklmnrsté", k=rng.randint(4, 9)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + per_line])
        for start in range(0, num_words, per_line)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_texts() -> list[tuple]:
    """Return rows with unique IDs and null, empty, whitespace-only, unusual Unicode and very long texts."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "\n",
        "one",
        " a b c\x1cd\x85e \x00 😀 É́ ",
        generate_text(-1, 60_000),
    ]
    return [(-i, text, None if i % 2 else "odd") for i, text in enumerate(texts, 1)]


def edge_case_rows() -> list[tuple]:
    """Return :func:`edge_case_texts` plus duplicate rows, a duplicate ID and rows with null IDs."""
    duplicate_rows = [(-100, generate_text(-100, 70), "odd")] * 3
    null_id_rows = [
        (None, generate_text(-102, 70), "odd"),
        (None, generate_text(-100, 70), None),
        (None, None, None),
    ]
    return [
        *edge_case_texts(),
        *duplicate_rows,
        (-100, generate_text(-101, 70), "odd"),
        *null_id_rows,
    ]


def assert_query_matches_sql(
    query, sql: str, spark: SparkSession, data_dir: str
) -> None:
    connection = duckdb.connect()
    connection.register(
        "documents", spark.read.parquet(f"{data_dir}/documents.parquet").toArrow()
    )
    result = query(spark, data_dir)
    expected = connection.sql(sql)
    assert result.columns == expected.columns
    assert_rows_equal(result, expected.fetchall())
