"""Corpus queries with a reference SQL statement match the result of running it in DuckDB."""

import duckdb
import pytest

from playfactor.llm import queries
from tests.comparison import assert_same_rows


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.nearest_embeddings, queries.NEAREST_EMBEDDINGS_SQL),
        (queries.mark_near_copies, queries.MARK_NEAR_DUPLICATES_SQL),
        (queries.mark_exact_copies, queries.MARK_EXACT_DUPLICATES_SQL),
    ],
    ids=["nearest_embeddings", "mark_near_copies", "mark_exact_copies"],
)
def test_query_matches_duckdb_on_typical_tables(query, statement, medium):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(medium.path(table)).create_view(table)
        assert_same_rows(
            query(medium.spark, medium.folder),
            connection.sql(statement).to_arrow_table(),
        )
