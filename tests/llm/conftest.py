import pytest

from roadlake.sources.inputs import create_small_df
from tests.llm.corpus import documents, add_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"


@pytest.fixture
def stored(spark, tmp_path):
    """Return a function that writes the input tables as Parquet and returns their directory."""

    def write_inputs(docs=(), labels=(), pages=()):
        tables = {
            "documents": documents(spark, docs),
            "labels": add_conflicting_columns(
                create_small_df(spark, labels, "doc_id long, quality int")
            ),
            "pages": add_conflicting_columns(
                create_small_df(spark, pages, PAGE_SCHEMA)
            ),
        }
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_inputs
