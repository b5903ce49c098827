from __future__ import annotations

import duckdb
import pytest

from leadlink.llm import queries, queries_sql
from tests.helpers import assert_same_rows, read_arrow_table


@pytest.mark.parametrize(
    "job, statement",
    [
        pytest.param(
            queries.embedding_neighbours,
            queries_sql.EMBEDDING_NEIGHBOURS,
            id="embedding_neighbours",
        ),
        pytest.param(
            queries.benchmark_hits, queries_sql.BENCHMARK_HITS, id="benchmark_hits"
        ),
        pytest.param(
            queries.benchmark_rankings,
            queries_sql.BENCHMARK_RANKINGS,
            id="benchmark_rankings",
        ),
        pytest.param(
            queries.top_collocations,
            queries_sql.TOP_COLLOCATIONS,
            id="top_collocations",
        ),
    ],
)
def test_job_matches_reference_sql(spark, medium_dir, job, statement):
    with duckdb.connect() as connection:
        for table_name in ("embeddings", "documents", "benchmark"):
            connection.from_arrow(read_arrow_table(medium_dir, table_name)).create(
                table_name
            )
        result_df = job(spark, medium_dir)
        expected = connection.sql(statement)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected)
