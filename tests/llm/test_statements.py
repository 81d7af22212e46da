import duckdb
import pytest

from fleetcast.llm import queries, statements
from tests.helpers import assert_rows_equal


@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(
            queries.nearest_vectors, statements.NEAREST_VECTORS_SQL, id="vectors"
        ),
        pytest.param(
            queries.near_duplicate_groups,
            statements.NEAR_DUPLICATE_GROUPS_SQL,
            id="duplicates",
        ),
    ],
)
def test_query_matches_reference_sql(spark, corpus_dir, query, statement):
    with duckdb.connect() as connection:
        for table in "documents", "embeddings":
            connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        assert_rows_equal(
            query(spark, corpus_dir), connection.sql(statement).to_arrow_table()
        )
