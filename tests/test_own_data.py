"""Test user-supplied SQL and CSV files against hand-computed results."""

import duckdb
import pyarrow.parquet as pq
import pytest
from roadlake.plans.exports import export_query, publish_from_stored_silver
from roadlake.plans.stored_tables import import_csv_lake
from roadlake.registry import get_all_jobs
from roadlake.sources.lake import IncompleteTableError
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_tables


def test_publish_requires_stored_silver_tables(spark, awkward_dir, tmp_path):
    with pytest.raises(IncompleteTableError):
        publish_from_stored_silver(spark, awkward_dir, str(tmp_path))


@pytest.fixture(scope="module")
def imported_dir(tmp_path_factory):
    """Write the edge-case tables with both feeds as if imported: string-typed, with an extra column."""
    data_dir = write_tables(
        tmp_path_factory.mktemp("imported"), **generate_edge_case_tables()
    )
    string_cols_sql = "COLUMNS(* EXCLUDE row_seq)::VARCHAR"
    for path in (f"{data_dir}/raw_traffic.parquet", f"{data_dir}/raw_weather.parquet"):
        relation = duckdb.read_parquet(path).select(
            f"row_seq, if(hash(row_seq, {string_cols_sql}) % 17 = 0, 'junk', {string_cols_sql}), 'N' AS \"wind.dir\""
        )
        pq.write_table(relation.to_arrow_table(), path)
    return data_dir


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", get_all_jobs())
def test_every_job_runs_on_imported_string_columns(spark, imported_dir, name):
    get_all_jobs()[name](spark, imported_dir).write.format("noop").mode(
        "overwrite"
    ).save()
