import pytest

from tests.llm.samples import table


@pytest.fixture
def folder_of(spark, tmp_path_factory):
    """Return a function that writes rows as the ``documents`` table in a new input directory and returns its path."""

    def write_documents(rows) -> str:
        data_dir = tmp_path_factory.mktemp("corpus")
        table(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
        return str(data_dir)

    return write_documents


@pytest.fixture(scope="session")
def sample_rows(spark, small_dir) -> list[tuple]:
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    return [tuple(row) for row in docs_df.select("doc_id", "text", "source").collect()]
