import duckdb
import pytest

from shelfcast.llm import queries, queries_sql
from tests.llm.corpus import make_edge_case_documents, read_documents, write_documents
from tests.support import assert_same_rows, get_test_data_dir

SQL_BY_QUERY = {
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.shared_lines: queries_sql.SHARED_LINES,
    queries.near_duplicates: queries_sql.NEAR_DUPLICATE_GROUPS,
}


@pytest.mark.parametrize("report", SQL_BY_QUERY)
def test_report_matches_sql(spark, tmp_path, report):
    sample_docs = [
        (1000 + id_, text) for id_, text in read_documents(get_test_data_dir("sf0.001"))
    ]
    data_dir = write_documents(tmp_path, sample_docs + make_edge_case_documents())
    with duckdb.connect() as conn:
        conn.sql(f"create view documents as from '{data_dir}/documents.parquet'")
        expected = conn.sql(SQL_BY_QUERY[report]).to_arrow_table()
    assert_same_rows(report(spark, data_dir).toArrow(), expected)
