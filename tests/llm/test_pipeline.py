"""Test the corpus pipeline per stage and end to end."""

from collections import Counter

import pytest

import corpus_pipeline
from meterlake.llm.inputs import piece_model_path, read_table
from meterlake.llm.staging import stored
from meterlake.llm.tokenization import load_model
from tests.llm.conftest import CONFLICTING_COLUMNS
from tests.llm.corpora import sort_rows, split_words


@pytest.fixture(scope="module")
def tables(spark, odd_corpus):
    """Run the stages in order and return the input and each stage's output as Arrow tables."""
    docs = read_table(spark, odd_corpus, "documents")
    tables_by_stage = {"documents": docs.toArrow()}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, odd_corpus))
        tables_by_stage[name] = docs.toArrow()
    return tables_by_stage


def get_id_text_pairs(table):
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def test_intermediate_stages_preserve_columns_and_passthrough_values(tables):
    for table in list(tables.values())[:-1]:
        assert table.schema.names == tables["documents"].schema.names
        assert {
            value for name in CONFLICTING_COLUMNS for value in table[name].to_pylist()
        } == {"mine"}


def test_quality_stage_drops_low_quality_documents_and_keeps_most_unchanged(tables):
    before = set(get_id_text_pairs(tables["documents"]))
    after = set(get_id_text_pairs(tables["quality_rules"]))
    assert after < before
    assert len(after) > 0.7 * len(before)
    assert all(len(split_words(text)) >= 10 for _, text in after)


def test_line_dedup_leaves_no_duplicate_lines_or_empty_documents(tables):
    cleaned = tables["line_dedup"]
    line_counts = Counter(
        line
        for _, text in get_id_text_pairs(cleaned)
        for line in text.split("\n")
        if split_words(line)
    )
    assert max(line_counts.values()) == 1
    assert all(split_words(text) for _, text in get_id_text_pairs(cleaned))
    assert cleaned["n_chars"].to_pylist() == [
        len(text) for _, text in get_id_text_pairs(cleaned)
    ]


def test_document_dedup_drops_near_duplicate_with_different_line_breaks(tables):
    def get_long_doc_ids(stage_name):
        return [
            doc_id
            for doc_id, text in get_id_text_pairs(tables[stage_name])
            if len(text) > 200_000
        ]

    assert len(get_long_doc_ids("line_dedup")) == 2
    assert get_long_doc_ids("near_duplicates") == [min(get_long_doc_ids("line_dedup"))]


def test_mixing_upsamples_documents_and_token_ids_round_trip(tables):
    mixed_rows = get_id_text_pairs(tables["source_mixing"])
    encoded = tables["sentencepiece"]
    assert max(Counter(mixed_rows).values()) == 2
    decoded = load_model(piece_model_path()).decode(
        encoded["token_ids"].combine_chunks()
    )
    assert sort_rows(zip(encoded["doc_id"].to_pylist(), decoded)) == sort_rows(
        mixed_rows
    )


def test_pipeline_handles_empty_corpus(spark, empty_corpus):
    result = corpus_pipeline.run(spark, empty_corpus)
    assert result.count() == 0
    assert "token_ids" in result.columns
