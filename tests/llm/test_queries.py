"""Test every corpus query on edge-case and empty tables, using DuckDB SQL where possible."""

import duckdb
import pyarrow.parquet as pq
import pytest

from meterlake.llm import queries
from meterlake.llm.crosscheck import corpus_sql
from tests.comparing import assert_same_table

REFERENCE_SQL = {
    queries.repeated_passages: "repeated_passages",
    queries.license_mentions: "base_license_mentions",
    queries.archived_pages: "archived_pages",
    queries.near_duplicates: "near_duplicates",
    queries.quality_verdicts: "quality_measures",
}
ROW_PRESERVING_QUERIES = {
    queries.source_mix: "documents",
    queries.document_tokens: "documents",
    queries.similar_lines: "documents",
    queries.page_texts: "pages",
}


@pytest.fixture(params=["odd_corpus", "empty_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_matches_reference_sql(spark, corpus, query):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{corpus}/{name}.parquet").create_view(name)
        expected = connection.sql(corpus_sql(REFERENCE_SQL[query])).to_arrow_table()
    assert_same_table(query(spark, corpus).select(expected.schema.names), expected)


@pytest.mark.parametrize("query", ROW_PRESERVING_QUERIES)
def test_returns_one_row_per_input_row(spark, corpus, query):
    expected = pq.read_table(f"{corpus}/{ROW_PRESERVING_QUERIES[query]}.parquet")[
        0
    ].to_pylist()
    assert sorted(query(spark, corpus).toArrow()[0].to_pylist()) == sorted(expected)


def test_finds_neighbours_for_each_valid_query_vector(spark, odd_corpus, empty_corpus):
    counts = (
        queries.find_embedding_neighbours(spark, odd_corpus).groupBy("query_id").count()
    )
    assert sorted(counts.collect()) == [
        (query_id, 10) for query_id in range(0, 500, 100)
    ]
    assert queries.find_embedding_neighbours(spark, empty_corpus).collect() == []
